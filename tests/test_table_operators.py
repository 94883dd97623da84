"""Test cleaning, deduplication, join, cohort and summary operators against hand-computed results."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.operators import cleaning, cohorts, duplicates, joins, profile, summaries
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture
def parcels(spark):
    rows = [
        (1, "p", None),
        (2, "p", "B"),
        (3, "p", "A"),
        (4, "q", None),
        (5, None, "C"),
        (6, None, None),
    ]
    return create_df(spark, rows, "id int, parcel string, address string")


def test_column_operations_preserve_types_and_reject_invalid_names(spark):
    sales_df = create_df(
        spark, [(datetime(2019, 5, 1, 13), " a ")], "sold timestamp_ntz, note string"
    )
    truncated_df = cleaning.update_columns(
        sales_df, {"sold": F.col("sold").cast("date")}
    )
    assert collect_rows(truncated_df) == [(datetime(2019, 5, 1), " a ")]
    assert cleaning.add_columns(sales_df, {"day": "date"}).dtypes[-1] == ("day", "date")
    assert cleaning.map_columns(sales_df, F.trim, StringType).first().note == "a"
    with pytest.raises(ValueError, match="nite"):
        cleaning.drop_columns(sales_df, ["nite"])
    with pytest.raises(ValueError, match="nite"):
        cleaning.update_columns(sales_df, {"nite": F.lit(1)})
    with pytest.raises(ValueError, match="note"):
        cleaning.add_columns(sales_df, {"note": "int"})


def test_drop_incomplete_keeps_zero_and_empty_string(spark):
    rows = [("", 0.0), ("a", nan), ("a", -inf), ("a", None), (None, 1.0)]
    assert collect_rows(
        cleaning.drop_incomplete(
            create_df(spark, rows, "`the text` string, `v.1` double")
        )
    ) == [("", 0.0)]


def test_fill_nulls_by_key_uses_group_minimum_and_skips_null_keys(parcels):
    filled_df = cleaning.fill_from_peers(parcels, "address", "parcel")
    assert [row.address for row in filled_df.orderBy("id").collect()] == [
        "A",
        "B",
        "A",
        None,
        "C",
        None,
    ]
    assert_same_rows(
        cleaning.fill_from_peers(filled_df, "address", "parcel", once=True), filled_df
    )


def test_find_peers_of_null_rows(parcels):
    assert_same_rows(
        cleaning.peers_of_gaps(parcels, "address", "parcel", "id"),
        [("p", 1, 2, "B"), ("p", 1, 3, "A")],
    )


def test_deduplication_keeps_lowest_id_and_treats_nulls_as_equal(parcels):
    duplicates_df = duplicates.find_duplicates(parcels, ["parcel"], "id")
    assert_same_rows(duplicates_df.select("id", "row_num"), [(2, 2), (3, 3), (6, 2)])
    marked_df = duplicates.mark_duplicates(parcels, ["parcel"], "id")
    assert_same_rows(
        marked_df.filter("is_duplicate").select("id"), duplicates_df.select("id")
    )
    assert_same_rows(
        marked_df.filter("NOT is_duplicate").select("id", "n_entries"),
        [(1, 3), (4, 1), (5, 2)],
    )
    assert_same_rows(
        duplicates.deduplicate_rows(parcels.drop("address"), "id"),
        [(1, "p"), (4, "q"), (5, None)],
    )


def test_join_summary_is_null_safe_and_match_is_not(spark, parcels):
    counts_df = create_df(spark, [("q", 1), (None, 2)], "parcel string, n int")
    assert_same_rows(
        joins.join_summary(parcels, counts_df, ["parcel"]).filter("id > 2").select("n"),
        [(None,), (1,), (2,), (2,)],
    )
    assert_same_rows(joins.match(parcels, counts_df, ["parcel"]), [(4, "q", None, 1)])
    assert_same_rows(
        joins.join_summary(counts_df, parcels.agg(F.max("id")), []),
        [("q", 1, 6), (None, 2, 6)],
    )


def test_count_keys_by_table(parcels):
    key_counts_df = joins.count_keys_by_table(
        {"all": parcels, "gaps": parcels.filter("address IS NULL AND id > 1")},
        ["parcel"],
    )
    assert_same_rows(key_counts_df, [("p", 3, 0), ("q", 1, 1), (None, 2, 1)])


def test_hot_key_predicate_selects_large_groups(parcels):
    assert joins.hot_key_predicate(parcels, ["parcel"], min_rows=3) is None
    hot_rows_df = parcels.filter(
        joins.hot_key_predicate(parcels, ["parcel"], min_rows=1)
    )
    assert_same_rows(hot_rows_df, parcels.filter("id != 4"))


def test_filter_by_membership_does_not_duplicate_rows_or_match_nulls(spark, parcels):
    def get_filtered_ids(**filters):
        tables = {
            kind: [create_df(spark, zip(keys), "parcel string") for keys in key_lists]
            for kind, key_lists in filters.items()
        }
        return sorted(
            row.id
            for row in cohorts.filter_by_membership(
                parcels, "parcel", **tables
            ).collect()
        )

    assert get_filtered_ids(within=[["p", "p", None]]) == [1, 2, 3]
    assert get_filtered_ids(outside=[["p", None], ["x"]]) == [4, 5, 6]
    assert get_filtered_ids(within=[["p", "q"], ["q", "x"]]) == [4]
    assert get_filtered_ids(within=[["p", "q"]], outside=[["q"]]) == [1, 2, 3]
    assert get_filtered_ids() == [1, 2, 3, 4, 5, 6]


def test_cohort_rate_excludes_empty_and_null_groups_by_default(parcels):
    outcome = F.col("address").isNotNull()
    assert_same_rows(
        cohorts.cohort_rate(parcels, outcome, ["parcel"]), [("p", 2, 3, 0.6667)]
    )
    all_groups = [("p", 2, 3, 0.6667), ("q", 0, 1, 0.0), (None, 1, 2, 0.5)]
    assert_same_rows(
        cohorts.cohort_rate(parcels, outcome, ["parcel"], keep_empty=True), all_groups
    )


def test_value_counts_returns_zero_for_null(parcels):
    assert_same_rows(
        summaries.value_counts(parcels, "parcel"), [("p", 3), ("q", 1), (None, 0)]
    )


def test_category_shares_and_share_of_total(spark, parcels):
    grades_df = create_df(spark, zip("AABW"), "grade string")
    shares_df = summaries.category_shares(
        grades_df, "grade", {"a": "A", "b": "B", "c": "C"}, by=[]
    )
    assert collect_rows(shares_df) == [(4, 0.5, 0.25, 0.0)]
    counts_df = grades_df.filter("grade != 'W'").groupBy("grade").count()
    assert_same_rows(
        summaries.share_of_total(counts_df, "count"),
        [("A", 2, 0.6667), ("B", 1, 0.3333)],
    )
    assert_same_rows(
        summaries.share_of_total(counts_df, "count", population=grades_df),
        [("A", 2, 0.5), ("B", 1, 0.25)],
    )


def test_weighted_mean_includes_weights_of_null_values_unless_skipped(spark):
    grades_df = create_df(spark, [(4, 3), (None, 1)], "points int, credits int")
    means_df = grades_df.agg(
        *(
            summaries.weighted_mean("points", "credits", skip_nulls)
            for skip_nulls in (False, True)
        )
    )
    assert collect_rows(means_df) == [(3.0, 4.0)]


def test_histogram_keeps_empty_bins_and_includes_last_edge(spark):
    df = create_df(spark, zip([0.0, 1.0, 4.0, 4.1, nan, None]), "v double")
    expected = [(0.0, 1.0, 1), (1.0, 2.0, 1), (2.0, 3.5, 0), (3.5, 4.0, 1)]
    assert collect_rows(summaries.histogram(df, "v", [0, 1, 2, 3.5, 4])) == expected


def test_missing_report_counts_nan_but_not_infinity(spark):
    df = create_df(
        spark,
        [("", nan), (None, inf), ("a", None), ("b", 0.0)],
        "`first name` string, v double",
    )
    assert collect_rows(profile.missing_report(df)) == [
        ("first name", "string", 1, 25),
        ("v", "double", 2, 50),
    ]
