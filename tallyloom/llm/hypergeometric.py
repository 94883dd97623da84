"""Allocate exact quotas across shards with a tree of multivariate hypergeometric draws, using only SQL functions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.sql_text import let

# Approximate limit on the number of source quotas per tree node. Larger inputs are split across multiple trees.
SOURCES_PER_TREE = 512


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Allocate each source's `quota` of blocks across shards, returning (source, shard, first, length).

    Each tree node represents a range of shards and holds a block count per source. The left child samples its
    share without replacement and the right child gets the remainder. Every quota is therefore met exactly, shard
    sizes within a tree differ by at most one block, and each shard's composition has the same distribution as
    under a global random shuffle. A source's ranges [first, first + length) are disjoint and cover 0 to quota - 1.
    """
    n_trees = max(1, math.ceil(quotas.count() / SOURCES_PER_TREE))
    members = F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("members")
    roots = quotas.groupBy(
        F.pmod(F.xxhash64("source"), F.lit(n_trees)).alias("tree")
    ).agg(members)
    root_runs = "transform(members, m -> struct(m.source AS source, 0L AS first, m.quota AS length))"
    nodes = roots.selectExpr(
        "tree", "0 AS low", f"{shards} AS width", f"{root_runs} AS runs"
    )
    size_exprs = [
        "int(width div 2) AS half",
        "aggregate(runs.length, 0L, (a, b) -> a + b) AS total",
    ]
    left_runs = "zip_with(runs, drawn, (r, x) -> struct(r.source AS source, r.first AS first, x AS length))"
    right_runs = "zip_with(runs, drawn, (r, x) -> struct(r.source AS source, r.first + x AS first, r.length - x AS length))"
    children_sql = f"stack(2, low, half, {left_runs}, low + half, width - half, {right_runs}) AS (low, width, runs)"
    sample_sql = multivariate_hypergeometric_sql(
        "runs.length", "total", "total * half div width", f"{seed}L, tree, low, width"
    )
    for level in range((shards - 1).bit_length()):
        if level and level % 6 == 0:
            nodes = nodes.repartition("tree", "low")
        parents = nodes.selectExpr("*", *size_exprs).withColumn(
            "drawn", F.expr(sample_sql)
        )
        nodes = parents.selectExpr("tree", children_sql).filter("width > 0")
    return nodes.selectExpr(f"int((low + tree) % {shards}) AS shard", "inline(runs)")


def multivariate_hypergeometric_sql(
    counts: str, total: str, draws: str, seed: str
) -> str:
    """Build SQL for the count per category after `draws` draws without replacement from `counts`, which sum to `total`.

    Each category is sampled against all later ones. `seed` lists the SQL expressions that determine the outcome.
    """
    category_sample = _hypergeometric_sql(
        "urn.balls", "marked", "urn.draws", f"{seed}, size(urn.drawn)"
    )
    next_state = "struct(urn.balls - marked AS balls, urn.draws - got AS draws, array_append(urn.drawn, got) AS drawn)"
    initial_state = f"struct({total} AS balls, {draws} AS draws, cast(array() AS array<bigint>) AS drawn)"
    return f"aggregate({counts}, {initial_state}, (urn, marked) -> {let('got', category_sample, next_state)}).drawn"


def _hypergeometric_sql(population: str, successes: str, draws: str, seed: str) -> str:
    """Build SQL that samples one hypergeometric variate using the Gumbel-max trick.

    Each log-probability is computed from the previous one. Outcomes outside the Hoeffding bound are skipped;
    their combined probability is below 1e-21.
    """
    mean = f"double({draws}) * {successes} / greatest({population}, 1)"
    max_deviation = f"5 * sqrt(least({draws}, {successes}))"
    lower_bound = f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({seed}, x), 12) + 0.5D) / {2**52}D"
    best = f"greatest(walk.best, struct(walk.log_chance - ln(-ln({uniform})) AS merit, x AS outcome))"
    pmf_ratio = f"double({successes} - x) * ({draws} - x) / (x + 1) / ({population} - {successes} - {draws} + x + 1)"
    initial_state = "struct(0D AS log_chance, struct(double('-inf') AS merit, 0L AS outcome) AS best)"
    step = f"(walk, x) -> struct(walk.log_chance + ln({pmf_ratio}) AS log_chance, {best} AS best)"
    return f"aggregate(sequence({lower_bound}, {upper_bound}), {initial_state}, {step}).best.outcome"
