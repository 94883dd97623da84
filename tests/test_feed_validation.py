"""Tests that feed validation distinguishes every timestamp despite counting keys in weekly buckets. Data is synthetic."""

from datetime import datetime, timedelta

import pytest

from tallyloom.operators.joins import count_keys_by_table
from tallyloom.plans.epidemic.feeds import validate_feeds
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS
from tests.event_log import LARGE_DATA_SETTINGS, watch_tasks
from tests.support import assert_same_rows, create_df, settings

MONDAY = datetime(2021, 1, 4)


def test_rows_in_same_week_are_validated_individually(spark, tmp_path):
    tuesday = MONDAY + timedelta(days=1)
    sunday = MONDAY + timedelta(days=6)
    deaths = [
        ("A", MONDAY, "1", []),
        ("A", tuesday, "1", ["repeated_key"]),
        ("A", tuesday, "", ["repeated_key", "bad_count"]),
        ("A", sunday, None, ["unmatched_key"]),
        ("A", None, "1", ["missing_key"]),
        (None, MONDAY, "1", ["missing_key"]),
    ]
    vaccinations = [
        ("A", MONDAY, "1", []),
        ("A", tuesday, None, []),
        ("A", sunday + timedelta(microseconds=1), "1", ["unmatched_key"]),
        *[("A ", sunday, "1", ["repeated_key", "unmatched_key"])] * 2,
        *[("A", None, "1", ["missing_key"])] * 2,
    ]
    reports = [
        ("East", name, day, 1.0, 1.0, 1.0, count, None, MONDAY)
        for name, day, count, _ in deaths
    ]
    vaccinations_df = create_df(
        spark, [(*row, MONDAY) for *row, _ in vaccinations], SCHEMAS["epi_vaccinations"]
    )
    validate_feeds(
        create_df(spark, reports, SCHEMAS["epi_deaths"]), vaccinations_df, str(tmp_path)
    )
    output = OutputFolder(spark, str(tmp_path))
    for feed, count_col, rows in [
        ("epi_deaths", "total_deaths", deaths),
        ("epi_vaccinations", "new_vaccinations", vaccinations),
    ]:
        validated_df = output.read(f"{feed}_valid").union(
            output.read(f"{feed}_quarantine")
        )
        assert_same_rows(
            validated_df.select("location_name", "report_date", count_col, "findings"),
            rows,
        )


@pytest.mark.parametrize("data_type", ["timestamp_ntz", "timestamp"])
def test_bucketed_key_counts_match_unbucketed_across_dst_and_extreme_timestamps(
    spark, data_type
):
    hours = [datetime(2018, 10, 27) + timedelta(hours=hour) for hour in range(400)]
    timestamps = [*hours, *hours[:30], None, None, -1, 0, -(2**63) + 1, 2**63 - 1]
    df = create_df(
        spark, [(timestamp,) for timestamp in timestamps], f"moment {data_type}"
    )
    tables = {"all": df, "some": df.filter("hash(moment) > 0"), "none": df.limit(0)}
    bucketed_df, unbucketed_df = (
        count_keys_by_table(tables, ["moment"], date_col)
        for date_col in ("moment", None)
    )
    assert bucketed_df.dtypes == unbucketed_df.dtypes
    assert_same_rows(
        *(
            counts_df.selectExpr("string(moment)", "* EXCEPT (moment)")
            for counts_df in (bucketed_df, unbucketed_df)
        )
    )


def test_validation_shuffle_volume_stays_close_to_input_size(spark, tmp_path):
    num_rows = 7000
    keys_df = spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id % 100) AS location_name",
        f"timestamp_ntz'{MONDAY}' + (id div 100) * INTERVAL 1 DAY AS report_date",
    )
    deaths_df = keys_df.selectExpr("*", "'1' AS total_deaths", "'1' AS new_deaths")
    vaccinations_df = keys_df.filter("location_name != '0'").selectExpr(
        "*", "'1' AS new_vaccinations"
    )
    with settings(spark, LARGE_DATA_SETTINGS), watch_tasks(spark) as metrics:
        validate_feeds(deaths_df, vaccinations_df, str(tmp_path))
    assert metrics.rows_shuffled < 1.2 * 2 * num_rows
