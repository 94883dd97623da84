"""Test that query plans scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.cleaning import fill_from_peers, peers_of_gaps
from tallyloom.operators.cohorts import filter_by_membership
from tallyloom.operators.duplicates import find_duplicates, mark_duplicates
from tallyloom.operators.encoding import encode_sorted, mean_ranks
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import (
    number_rows,
    row_number,
    add_running_sum,
    sort_rows,
)
from tallyloom.plans.epidemic import queries as epidemic
from tallyloom.plans.epidemic.running import publish_running_view, running_vaccinations
from tallyloom.plans.films import queries as films
from tallyloom.plans.housing import queries as housing
from tallyloom.plans.university import queries as university
from tests.event_log import LARGE_DATA_SETTINGS, watch_tasks
from tests.support import settings


def build_feeds(df: DataFrame, offset_expr: str) -> tuple[DataFrame, DataFrame]:
    keys = df.selectExpr(
        "key AS location_name",
        f"timestamp_ntz'2021-01-01' + {offset_expr} AS report_date",
        "id",
    )
    reports = (
        keys.drop("id")
        .distinct()
        .selectExpr("*", "'East' AS continent", "1d AS population")
    )
    return reports, keys.selectExpr("*", "string(id) AS new_vaccinations")


SKEWED_KEY_OPERATORS = {
    "attach": lambda df: join_summary(df, df.groupBy("key").count(), ["key"]),
    "members": lambda df: filter_by_membership(df, "key", within=[df]),
    "fill_from_peers": lambda df: fill_from_peers(df, "rare", "key"),
    "peers_of_gaps": lambda df: peers_of_gaps(df, "common", "key", "id"),
    "mark_duplicates": lambda df: mark_duplicates(df, ["key"], "id"),
    "find_duplicates": lambda df: find_duplicates(df, ["key"], "id"),
    "row_number": lambda df: row_number(df, ["key"], ["id"]),
    "sort_rows": lambda df: sort_rows(df.select("key"), ["key"]),
    "number_rows": lambda df: number_rows(df, ["key", "id"]),
    "running_sum over ties": lambda df: add_running_sum(
        df, "id", ["key"], ["rare"], "total"
    ),
    "encode_sorted": encode_sorted,
    "mean_ranks": lambda df: mean_ranks(df, {"id": "rank"}, by=["key"]),
    "running totals of a location": lambda df: running_vaccinations(
        *build_feeds(df, "id * INTERVAL 5 MINUTES")
    ),
    "running totals of a day": lambda df: running_vaccinations(
        *build_feeds(df, "id * INTERVAL 1 SECOND")
    ),
    "running totals of a second": lambda df: running_vaccinations(
        *build_feeds(df, "id * INTERVAL 1 MICROSECOND")
    ),
    "running totals of a timestamp": lambda df: running_vaccinations(
        *build_feeds(df, "INTERVAL 0 DAYS")
    ),
}


def run_with_skewed_key(
    spark, operator: str, overrides: dict[str, str]
) -> tuple[float, int]:
    """Run `operator` on skewed data and return the largest partition's share of output rows and a result checksum."""
    with settings(spark, LARGE_DATA_SETTINGS | overrides):
        df = spark.range(60_000, numPartitions=24).selectExpr(
            "id",
            "if(id % 3 = 0, string(id), 'hot') AS key",
            "if(id = 1, 1, NULL) AS rare",
            "if(id < 5, NULL, 1) AS common",
        )
        result = SKEWED_KEY_OPERATORS[operator](df).select(
            F.spark_partition_id().alias("task"), F.hash("*").alias("row")
        )
        _, sizes, checksums = zip(
            *result.groupBy("task").agg(F.count("*"), F.sum("row")).collect(),
            strict=True,
        )
    return max(sizes) / sum(sizes), sum(checksums)


@pytest.mark.parametrize("operator", SKEWED_KEY_OPERATORS)
def test_skewed_key_is_distributed_across_tasks(spark, operator):
    with watch_tasks(spark) as metrics:
        max_partition_share, _ = run_with_skewed_key(spark, operator, {})
    assert max_partition_share < 0.2
    assert metrics.most_rows_read < 25_000


def test_view_handles_skew_introduced_after_publishing(spark, tmp_path):
    df = spark.range(60_000, numPartitions=24).selectExpr(
        "id", "if(id % 3 = 0, string(id), 'hot') AS key"
    )
    feeds = dict(
        zip(
            ("growing_deaths", "growing_doses"),
            build_feeds(df, "id * INTERVAL 1 SECOND"),
            strict=True,
        )
    )
    for name, feed in feeds.items():
        feed.limit(0).write.saveAsTable(name, path=str(tmp_path / name))
    with settings(spark, LARGE_DATA_SETTINGS):
        publish_running_view(spark, "growing_totals", *feeds)
        for name, feed in feeds.items():
            feed.write.insertInto(name)
        with watch_tasks(spark) as metrics:
            count, max_total = (
                spark.table("growing_totals")
                .agg(F.count("*"), F.max("running_vaccinations"))
                .first()
            )
    assert (count, max_total) == (
        60_000,
        sum(row_id for row_id in range(60_000) if row_id % 3),
    )
    assert metrics.most_rows_read < 25_000


def test_encoding_shuffle_count_is_independent_of_column_count(spark):
    def run_encoding(
        num_columns: int, overrides: dict[str, str]
    ) -> tuple[int, list[tuple]]:
        df = spark.range(300).selectExpr(
            *(f"string(nullif(id % {n + 3}, 1)) AS c{n}" for n in range(num_columns))
        )
        with settings(spark, overrides), watch_tasks(spark) as metrics:
            codes = sorted(encode_sorted(df).collect())
        return metrics.shuffles, codes

    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    shuffles, codes = run_encoding(8, no_broadcast_conf)
    assert shuffles == run_encoding(2, no_broadcast_conf)[0]
    assert codes == run_encoding(8, {})[1]


@pytest.mark.parametrize(
    "operator", ["attach", "members", "running_sum over ties", "encode_sorted"]
)
def test_salting_gives_same_result_when_aqe_skew_join_is_disabled(
    spark, monkeypatch, operator
):
    monkeypatch.setattr("tallyloom.operators.joins.HOT_ROWS", 1000)
    max_partition_share, checksum = run_with_skewed_key(
        spark, operator, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    )
    assert max_partition_share < 0.2
    assert checksum == run_with_skewed_key(spark, operator, {})[1]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        epidemic.vaccination_coverage,
        housing.clean,
        housing.cleaning_audit,
        films.gross_outliers,
        films.corr_spearman,
        university.grade_points,
        university.grades_csv_rows,
        university.grad_rate_by_gpa_bin,
        university.major_distribution,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, capsys, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_query_plan(query(spark, sample_dir), capsys)
    )


@pytest.mark.parametrize(
    ("query", "pushed", "read"),
    [
        (
            epidemic.deaths_by_region,
            "IsNull(continent)",
            "continent:string,location_name:string,total_deaths:string",
        ),
        (
            university.dept_enrollment,
            "EqualTo(term_id,2021A)",
            "term_id:string,course:string",
        ),
        (
            university.grades_csv_rows,
            "EqualTo(dataset,grades)",
            "dataset:string,line_no:bigint,line_text:string",
        ),
        (university.student_status, "IsNotNull(sid)", "sid:bigint"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, query, pushed, read
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert pushed in plan and f"ReadSchema: struct<{read}>" in plan


def test_gpa_histogram_avoids_global_sort_by_gpa(spark, sample_dir, capsys):
    assert "rangepartitioning(gpa" not in get_query_plan(
        university.gpa_histogram(spark, sample_dir), capsys
    )
