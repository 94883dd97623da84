"""Monthly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing sales of the same parcel controls for size and location. Spark aggregates the sale pairs to a count
and a sum per pair of months, so the size of the resulting linear system depends only on the time span.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import to_calendar_date

BASE_INDEX = 100


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Estimate the index for each month with a repeat sale by least squares on the parcels' log price changes.

    Months connected by sale pairs, directly or transitively, share the earliest of them as their `base_month`.
    """
    month_pairs = (
        _aggregate_sale_pairs(sales)
        .toArrow()
        .sort_by([("earlier", "ascending"), ("later", "ascending")])
    )
    earlier, later, n_pairs, log_change = (
        column.to_numpy() for column in month_pairs.columns
    )
    months, month_indices = np.unique([earlier, later], return_inverse=True)
    earlier, later = month_indices.reshape(2, -1)
    counts, changes = np.zeros((2, len(months), len(months)))
    counts[later, earlier] = counts[earlier, later] = n_pairs
    changes[later, earlier], changes[earlier, later] = log_change, -log_change

    base_indices = _find_connected_components(counts > 0)
    free_indices = np.flatnonzero(base_indices != np.arange(len(months)))
    log_index = np.zeros(len(months))
    normal_matrix = np.diag(counts.sum(1)) - counts
    log_index[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], changes.sum(1)[free_indices]
    )
    output_columns = {
        "sale_month": months,
        "base_month": months[base_indices],
        "n_pairs": counts.sum(1).astype(np.int64),
        "price_index": BASE_INDEX * np.exp(log_index),
    }
    return sales.sparkSession.createDataFrame(pa.table(output_columns))


def _aggregate_sale_pairs(sales: DataFrame) -> DataFrame:
    """Count pairs of consecutive sales of a parcel and sum their log price changes per pair of months.

    Only the record with the lowest `unique_id` is used for each parcel and month.
    """
    valid_sales = sales.filter(
        "parcel_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0"
    )
    by_parcel_month = valid_sales.groupBy(
        "parcel_id", F.trunc(to_calendar_date("sale_date"), "month").alias("later")
    )
    prices = by_parcel_month.agg(
        F.log(F.min_by("sale_price", "unique_id")).alias("log_price")
    )
    # Each window partition has at most one row per month, however often the parcel was sold.
    parcel_window = Window.partitionBy("parcel_id").orderBy("later")
    log_change = F.col("log_price") - F.lag("log_price").over(parcel_window)
    pairs = prices.select(
        F.lag("later").over(parcel_window).alias("earlier"),
        "later",
        log_change.alias("change"),
    ).dropna()
    return pairs.groupBy("earlier", "later").agg(F.count("*"), F.sum("change"))


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the index of the earliest month in its connected component."""
    labels = np.full(len(adjacency), -1)
    for month in range(len(adjacency)):
        frontier = [month] if labels[month] < 0 else []
        while len(frontier):
            labels[frontier] = month
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (labels < 0))
    return labels
