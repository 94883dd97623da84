"""Survival curves with competing risks, using the Kaplan-Meier and Aalen-Johansen estimators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(
    df: DataFrame, duration: str, outcomes: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Build a survival table per group, with one row per time step from 1 to its maximum integer `duration`.

    The conditions in `outcomes` must be mutually exclusive. Each yields an event count `n_<name>` and a
    cumulative incidence `<name>_share`. The incidences and the survival probability `retained_share` sum to 1.
    Rows with no outcome are right-censored and count toward `n_at_risk` for as long as they were observed.
    The windows process at most one row per time step, regardless of group size.
    """
    counts = {
        f"n_{name}": F.count_if(condition) for name, condition in outcomes.items()
    }
    grouped = df.filter(F.col(duration) >= 1).groupBy(
        *by, F.col(duration).cast("bigint").alias("_end")
    )
    exits = grouped.agg(
        F.count("*").alias("_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    exit_window = Window.partitionBy(*by).orderBy("_end")
    at_risk = F.sum("_rows").over(exit_window.rowsBetween(0, Window.unboundedFollowing))
    intervals = exits.withColumns(
        {"n_at_risk": at_risk, "_start": F.lag("_end", default=0).over(exit_window) + 1}
    )
    steps = intervals.withColumn(duration, F.explode(F.sequence("_start", "_end")))
    steps = steps.withColumns(
        {
            name: F.col(name) * (F.col(duration) == F.col("_end")).cast("int")
            for name in counts
        }
    )

    step_window = Window.partitionBy(*by).orderBy(duration)
    conditional_survival = 1 - sum(map(F.col, counts)) / F.col("n_at_risk")
    survival = steps.withColumn(
        "retained_share", F.product(conditional_survival).over(step_window)
    )
    survival = survival.withColumn(
        "_before", F.lag("retained_share", default=1.0).over(step_window)
    )
    incidences = (
        F.sum(F.col("_before") * F.col(f"n_{name}") / F.col("n_at_risk"))
        .over(step_window)
        .alias(f"{name}_share")
        for name in outcomes
    )
    return survival.select(
        *by, duration, "n_at_risk", *counts, "retained_share", *incidences
    )
