"""Transitive closure of a directed graph, with shortest path lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import match
from tallyloom.scratch import materialize


def transitive_closure(df: DataFrame, source: str, target: str) -> DataFrame:
    """Return one row (`source`, `target`, `n_links`) per reachable pair. A node on a cycle reaches itself.

    Each iteration doubles the search depth, so chains of depth d take about log2(d) iterations. Any longer
    shortest path starts with a shortest path of exactly the current depth, so only those are extended.
    Each iteration materializes only the newly discovered pairs.
    """
    edges = (
        df.select(F.col(source).alias("start"), F.col(target).alias("end"))
        .dropna()
        .distinct()
    )
    paths = materialize(edges.withColumn("n_links", F.lit(1).cast("bigint")))
    depth = 1
    while not (frontier := paths.filter(F.col("n_links") == depth)).isEmpty():
        extensions = paths.selectExpr(
            "start AS via", "end", f"n_links + {depth} AS n_links"
        )
        extended_paths = match(
            frontier.selectExpr("start", "end AS via"), extensions, ["via"]
        ).drop("via")
        shortest_paths = extended_paths.groupBy("start", "end").agg(
            F.min("n_links").alias("n_links")
        )
        paths = paths.unionByName(
            materialize(shortest_paths.join(paths, ["start", "end"], "left_anti"))
        )
        depth *= 2
    return paths.toDF(source, target, "n_links")
