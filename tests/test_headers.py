"""Test header-based loading of files with unknown schemas."""

from tallyloom.commands import load_files
from tallyloom.plans.films.sql import CSV_INFERRED_LOAD
from tallyloom.plans.recipes.storage import deliveries_by_header
from tallyloom.sources.headers import load_by_header, output_name
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, assert_same_rows, create_df

# Synthetic test files, several of which are intentionally malformed.
FILES = {
    ("pets", "a.csv"): [
        'ID,"Name",weight',
        '1,"Rex, ""the"" dog",.5',
        "2,NA",
        " ",
        '3,"open',
        "4,a,1,extra",
    ],
    ("pets", "b.csv"): [
        "weight,id,note",
        "5.,9223372036854775807,null",
        "",
        '1e1,"7",""',
    ],
    ("pets", "twice.csv"): ["id,ID", "1,2"],
    ("pets", "unnamed.csv"): ["id,", "1,2"],
    ("../Odd *", "c.csv"): ["É,é,a.b `c`", "É,1,x"],
    ("bare", "d.csv"): ["x"],
    ("broken", "e.csv"): ['"x', "1"],
}


def test_load_by_header_matches_columns_by_name_and_rejects_malformed_lines(
    spark, tmp_path
):
    rows = [
        (*file, line_no, line)
        for file, lines in FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows.append(("pets", "headless.csv", 2, "8,Tom,3"))
    lines_df = create_df(
        spark,
        [(line_id, *row) for line_id, row in enumerate(rows)],
        SCHEMAS["csv_lines"],
    )
    expected = [
        ("pets", "id", "bigint", 4, 0, 2.0**63),
        ("pets", "name", "string", 4, 3, None),
        ("pets", "weight", "double", 4, 1, 15.5),
        ("pets", "note", "string", 4, 4, None),
        ("../Odd *", "É", "string", 1, 0, None),
        ("../Odd *", "é", "bigint", 1, 0, 1.0),
        ("../Odd *", "a.b `c`", "string", 1, 0, None),
        ("bare", "x", "string", 0, 0, None),
    ]
    assert_same_rows(load_by_header(lines_df, str(tmp_path)), expected)
    output = OutputFolder(spark, str(tmp_path))
    expected_pets = [
        (1, 'Rex, "the" dog', 0.5),
        (2, None, None),
        (2**63 - 1, None, 5.0),
        (7, None, 10.0),
    ]
    assert_same_rows(
        output.read(output_name("pets")).select("id", "name", "weight"), expected_pets
    )
    assert_same_rows(output.read(output_name("../Odd *")), [("É", 1, "x")])
    rejected_counts = [
        ("a.csv", 2),
        ("twice.csv", 2),
        ("unnamed.csv", 2),
        ("e.csv", 2),
        ("headless.csv", 1),
    ]
    assert_same_rows(
        output.read("rejected").groupBy("file_name").count(), rejected_counts
    )


def test_header_load_matches_films_sql_and_file_load(
    spark, sample_dir, delivered_files, tmp_path
):
    column_stats = deliveries_by_header(spark, sample_dir)
    assert_matches_sql(
        column_stats.filter("dataset = 'movies'").drop("dataset"),
        CSV_INFERRED_LOAD,
        sample_dir,
    )
    assert_same_rows(
        load_files(spark, files=delivered_files, output=str(tmp_path)), column_stats
    )


def test_empty_input_returns_no_column_stats(spark, empty_dir):
    assert deliveries_by_header(spark, empty_dir).isEmpty()
