"""Tests for file sources, catalog tables, shared storage and output publishing."""

import csv
import io
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom import scratch
from tallyloom.sources import catalog
from tallyloom.sources.delimited import (
    export_table,
    import_table,
    parse_records,
    read_lines,
    split_records,
)
from tallyloom.sources.inference import infer_types, read_csv_inferred
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.partitioned import PartitionedTable, Partitioning
from tallyloom.sources.releases import OutputFolder
from tests.support import assert_same_rows, create_df, collect_rows, settings


def create_lines_df(spark, lines):
    return create_df(
        spark,
        enumerate(["header", *lines], start=1),
        "line_no bigint, line_text string",
    )


def test_malformed_lines_are_kept_and_flagged(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "a,1": ("a", 1, False),
        '"a,""b""","-2"': ('a,"b"', -2, False),
        '"",': (None, None, False),
        " a , 1": (" a ", None, True),
        "a,99999999999999999999": ("a", None, True),
        "a": ("a", None, True),
        "a,1,extra": ("a", 1, True),
        '"a,1': (None, None, True),
        'a"b,1': (None, None, True),
        '"a" ,1': (None, None, True),
    }
    parsed_df = parse_records(
        create_lines_df(spark, ["", "  ", *cases]), "name string, id bigint"
    )
    assert {
        row.line_text: (row.name, row.id, row.is_malformed)
        for row in parsed_df.collect()
    } == cases


def test_split_records_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        tuple("".join(rng.choices('a ,"\\😀', k=rng.randrange(1, 6))) for _ in "abc")
        for _ in range(300)
    ]
    records.append(("x", 'long ", ' * 30_000, "y"))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert_same_rows(
        split_records(
            create_lines_df(spark, buffer.getvalue().splitlines()), "abc"
        ).select(*"abc"),
        records,
    )


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path, many_partitions):
    files = {
        name: [f"{name}{line_no}" * (line_no % 4) for line_no in range(1, 400)]
        for name in "ab"
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = sorted(collect_rows(read_lines(spark, str(tmp_path))))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert [(path[-1], line_no, line) for _, path, line_no, line in rows] == expected
    assert len({row[0] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("sid bigint", [(1,), (None,), (-(2**63),)]),
        (
            "a string, b string",
            [
                (None, None),
                ("", " "),
                (' "x", ', "back\\"),
                ("#1", "a\nb"),
                ("a\r\nb", "c\r"),
            ],
        ),
        ("a string", [(r"\N",), (r"\n",), ("\\\n",), (r"\\r",), ("\\" * 3,)]),
    ],
)
def test_lossless_round_trip(spark, tmp_path, schema, rows):
    path = str(tmp_path / "table.csv")
    export_table(create_df(spark, rows, schema), path)
    assert_same_rows(import_table(spark, path, schema), rows)


def test_exported_file_is_splittable(spark, tmp_path):
    source_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "'two\\nlines' AS note"
    )
    path = str(tmp_path / "notes")
    export_table(source_df, path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        imported_df = import_table(spark, path, "id bigint, note string")
        assert imported_df.select(F.spark_partition_id()).distinct().count() > 5
        assert_same_rows(imported_df, source_df)


def test_import_table_fails_on_malformed_value(spark, tmp_path):
    (tmp_path / "alumni.csv").write_text("sid\n1\nx2\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        import_table(spark, str(tmp_path / "alumni.csv"), "sid bigint").collect()


def test_single_nonconforming_value_widens_inferred_type(spark):
    columns = ["whole", "too_big", "decimal", "stray", "empty"]
    rows = [("1", "1", "1", "1", None), ("-2", "9" * 19, "1e3", "1 ", None)]
    raw_df = create_df(spark, rows, ", ".join(f"{name} string" for name in columns))
    types = [
        data_type.simpleString() for data_type in infer_types(raw_df, columns).values()
    ]
    assert types == ["bigint", "double", "double", "string", "string"]


def test_read_csv_inferred_uses_header_names_and_infers_types(spark, tmp_path):
    (tmp_path / "films.csv").write_text(
        'the title,votes,avg.score\n"A ""B"", C",NA,1.5e0\nnull,7,2\n'
    )
    films_df = read_csv_inferred(spark, str(tmp_path))
    assert films_df.dtypes == [
        ("the title", "string"),
        ("votes", "bigint"),
        ("avg.score", "double"),
    ]
    assert collect_rows(films_df) == [('A "B", C', None, 1.5), (None, 7, 2.0)]


def test_recreated_table_is_empty_and_insert_casts_by_position(spark, tmp_path):
    table = f"{catalog.register_external_tables(spark, str(tmp_path), [])}.staging"
    for _ in range(2):
        catalog.recreate_table(spark, table, "label string, amount decimal(3,0)")
        assert spark.table(table).isEmpty()
        catalog.insert_select(
            create_df(spark, [(1, -2.5), (2, 1000.0)], "amount int, label double"),
            table,
        )
        assert_same_rows(spark.table(table), [("1", Decimal(-3)), ("2", None)])
    with pytest.raises(ValueError, match="2 columns"):
        catalog.insert_select(spark.range(1), table)


def test_recreate_table_does_not_drop_managed_table(spark, tmp_path):
    table = f"{catalog.register_external_tables(spark, str(tmp_path), [])}.precious"
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(ValueError, match="managed"):
        catalog.recreate_table(spark, table, "id bigint")
    assert spark.table(table).count() == 3


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        assert all(
            str(tmp_path) in path
            for path in scratch.materialize(spark.range(3)).inputFiles()
        )
        scratch.checkpoint(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_run_keeps_previous_outputs_visible(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.replacing() as draft:
        draft.write_all({"a": lambda: spark.range(1), "old": lambda: spark.range(1)})
    failing_df = spark.range(1).filter(F.raise_error("stop").isNull())
    with pytest.raises(SparkRuntimeException), output.replacing() as draft:
        draft.write_all({"a": lambda: spark.range(2), "b": lambda: failing_df})
    assert output.read("a").count() == 1
    with output.replacing() as draft:
        draft.write("a", spark.range(3))
        assert output.read("a").count() == 1
    assert output.read("a").count() == 3
    with pytest.raises(KeyError, match="old"):
        output.read("old")
    unused = output.unused_folders()
    assert len(unused) == 2 and not any(
        folder in path for folder in unused for path in output.read("a").inputFiles()
    )


def test_concurrent_run_that_publishes_second_fails(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.replacing(), output.replacing() as first_to_publish:
        first_to_publish.write("a", spark.range(1))
    assert output.read("a").count() == 1


def test_write_split_creates_both_outputs_when_one_is_empty(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.replacing() as draft:
        draft.write_split(
            spark.range(3), F.when(F.col("id") > 5, True), "large", "small"
        )
    assert (
        output.read("large").count(),
        collect_rows(output.read("small").orderBy("id")),
    ) == (0, [(0,), (1,), (2,)])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", Partitioning("tens", F.expr("id div 10"))
    )
    assert table.read().isEmpty()
    table.replace(spark.range(25))
    snapshot_df = table.read()
    table.replace(spark.range(20, 32), [2, 3])
    assert_same_rows(table.read(), spark.range(32))
    assert_same_rows(snapshot_df, spark.range(25))
    retained_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert {Path(path).parent.name for path in retained_files} == {"tens=0", "tens=1"}


def test_partition_overwrite_allows_empty_input_and_rejects_rows_outside_targets(
    spark, tmp_path
):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", Partitioning("tens", F.expr("id div 10"))
    )
    table.replace(spark.range(20))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(spark.range(5, 15), [1])
    table.replace(spark.range(0), [1])
    assert_same_rows(table.read(), spark.range(10))


def test_partition_overwrite_rejects_mismatched_partitioning(spark, tmp_path):
    PartitionedTable(
        spark, str(tmp_path), "id bigint", Partitioning("twos", F.expr("id % 2"))
    ).replace(spark.range(5))
    reopened = PartitionedTable(
        spark, str(tmp_path), "id bigint", Partitioning("threes", F.expr("id % 3"))
    )
    with pytest.raises(ValueError, match="partitioned by twos"):
        reopened.replace(spark.range(1), [0])


def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyloom.sources.merged.MAX_LAYERS", 2)
    table = MergedTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    assert table.read().isEmpty()
    table.replace(spark.range(1000))
    snapshot_df = table.read()
    for start_id in (990, 995, 1000, 1005):
        table.merge(spark.range(start_id, start_id + 10))
    table.merge(spark.range(0))
    assert_same_rows(table.read(), spark.range(1015))
    assert_same_rows(snapshot_df, spark.range(1000))
    assert (table.changes(), table.versions().count()) == (6, 1025)
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
