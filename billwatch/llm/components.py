"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.plans.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges ``a, b`` (longs, any order, repeats allowed) to ``node, component``.

    ``component`` is the smallest node reachable.  Nodes without an edge to
    another node do not appear.  Large-star and small-star steps alternate until
    every component is a star around its smallest node, in about log(n) rounds.
    Each round is written to the shared folder, so a lost executor costs one
    round at most, and no node's neighbours are ever gathered in one place.
    """
    spark = edges.sparkSession
    stars = materialize(spark, edges.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(spark, small.union(least).distinct(), "components")
