"""Estimate each rater's effect on scores while controlling for the subjects they rate.

The model is score = overall mean + subject effect + rater effect, fitted by ridge regression. Given the
rater effects, each subject's effect has a closed form. Substituting it leaves one sparse linear system
over the raters, which the preconditioned conjugate gradient method solves in a few iterations. All vectors
are DataFrames; only scalars such as their dot products are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize, materialize_bucketed

# Broadcast vectors with up to this many entries (about 100 MB); join larger ones to a bucketed pairs table.
BROADCAST_ENTRIES = 2_000_000

# Number of salt values per key, so that a hot key does not skew any one bucket.
_PIECES = "ceil(count(*) / 10000) AS pieces"

_MAX_PASSES = 500


def estimate_rater_effects(
    df: DataFrame,
    rater: str,
    subject: str,
    score: str,
    penalty: float = 5.0,
    tolerance: float = 0.004,
) -> DataFrame:
    """Return each rater's score count `n`, `mean_score` and `effect`, guaranteed accurate to within `tolerance`.

    `df` is aggregated once to one row per (rater, subject) pair. Each iteration moves only the vectors and
    partial sums, without reshuffling the pairs.
    """
    if penalty <= 0:
        raise ValueError("The effects are only unique with a positive penalty")
    scores_df = drop_incomplete(df, [rater, subject, score]).selectExpr(
        f"{quoted(rater)} AS rater",
        f"{quoted(subject)} AS subject",
        f"double({quoted(score)}) AS score",
    )
    solution_df = _solve_conjugate_gradient(_RaterSystem(scores_df, penalty), tolerance)
    return solution_df.selectExpr(
        f"rater AS {quoted(rater)}", "n", "total / n AS mean_score", "effect"
    )


class _RaterSystem:
    """Linear system for rater effects. `equations` holds `diagonal`, `row_sum` and the right-hand side `target`."""

    def __init__(self, scores_df: DataFrame, penalty: float):
        pair_aggs = [F.count("*").alias("times"), F.sum("score").alias("score")]
        self._pairs = materialize(scores_df.groupBy("rater", "subject").agg(*pair_aggs))
        self._bucketed: dict[str, DataFrame] = {}
        self._penalty = f"{float(penalty)!r}d"
        subject_aggs = [
            f"1 / (sum(times) + {self._penalty}) AS share",
            "sum(score) AS subject_total",
            _PIECES,
        ]
        subjects_df = materialize(
            self._pairs.groupBy("subject").agg(*map(F.expr, subject_aggs))
        )
        self._entries = {"subject": subjects_df.count()}
        rater_aggs = [
            "sum(times) AS n",
            "sum(score) AS total",
            "sum(times * share) AS shares",
            "sum(score - times * share * subject_total) AS excess",
            _PIECES,
        ]
        raters_df = materialize(
            self._spread(subjects_df, "subject")
            .groupBy("rater")
            .agg(*map(F.expr, rater_aggs))
        )
        self._entries["rater"], global_mean = raters_df.selectExpr(
            "count(*)", "coalesce(sum(total) / sum(n), 0)"
        ).first()
        self.equations = raters_df.selectExpr(
            "rater",
            "n",
            "total",
            "pieces",
            f"{self._penalty} + n - shares AS diagonal",
            f"{self._penalty} * (1 + shares) AS row_sum",
            f"excess - {global_mean!r}d * {self._penalty} * shares AS target",
        )

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add `image`, the product of the system matrix and `direction`, by aggregating per subject, then per rater."""
        subject_agg = F.expr(
            f"sum(times * direction) / (sum(times) + {self._penalty}) AS absorbed"
        )
        joined_df = self._spread(state.select("rater", "pieces", "direction"), "rater")
        subjects_df = joined_df.groupBy("subject").agg(subject_agg, F.expr(_PIECES))
        raters_df = (
            self._spread(subjects_df, "subject")
            .groupBy("rater")
            .agg(F.expr("sum(times * absorbed) AS echo"))
        )
        product = F.expr(f"(n + {self._penalty}) * direction - echo")
        return raters_df.join(state, "rater").withColumn("image", product).drop("echo")

    def _spread(self, vector_df: DataFrame, key: str) -> DataFrame:
        """Join `vector_df` to the pairs on `key`, using a broadcast join if it is small and a salted join otherwise."""
        if self._entries[key] <= BROADCAST_ENTRIES:
            return self._pairs.join(F.broadcast(vector_df), key)
        if key not in self._bucketed:
            joined_df = join_summary(
                self._pairs, vector_df.select(key, "pieces"), [key]
            )
            salted_df = joined_df.selectExpr(
                "* EXCEPT (pieces)", "pmod(xxhash64(rater, subject), pieces) AS piece"
            )
            self._bucketed[key] = materialize_bucketed(salted_df, [key, "piece"])
        replicated_df = vector_df.withColumn(
            "piece", F.expr("explode(sequence(0L, pieces - 1))")
        )
        return self._bucketed[key].join(
            replicated_df.hint("shuffle_hash"), [key, "piece"]
        )


def _solve_conjugate_gradient(system: _RaterSystem, tolerance: float) -> DataFrame:
    state = system.equations.selectExpr(
        "* EXCEPT (target)", "0d AS effect", "target AS residual", "0d AS direction"
    )
    previous_norm = float("inf")
    for _ in range(_MAX_PASSES):
        # The inverse of the system matrix has no negative entries, so this bounds the error of every effect.
        error_bound, norm = state.selectExpr(
            "coalesce(max(abs(residual) / row_sum), 0)",
            "sum(residual * residual / diagonal)",
        ).first()
        if error_bound <= tolerance:
            return state
        direction = F.expr(
            f"residual / diagonal + {norm / previous_norm!r}d * direction"
        )
        state = materialize(system.with_image(state.withColumn("direction", direction)))
        step_size = norm / state.selectExpr("sum(direction * image)").first()[0]
        updates = {
            "effect": f"effect + {step_size!r}d * direction",
            "residual": f"residual - {step_size!r}d * image",
        }
        state = state.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("image")
        previous_norm = norm
    raise RuntimeError(
        f"The effects did not come within {tolerance} in {_MAX_PASSES} passes"
    )
