"""Order statistics per group that never gather a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


#: Cuts of a range of values that a bracket is chosen from when the first one missed.
_CUTS = 64


def _ranks(n: Column) -> tuple[Column, Column]:
    """Ranks, from 1, of the two middle values (the same for odd n)."""
    return F.floor((n + 1) / 2), F.floor(n / 2) + 1


def _middle_inside(rows: DataFrame, brackets: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The values with the middle ranks, if the bracket ``_lo`` to ``_hi`` holds them, and counts that prove it.

    Every row is placed: below the bracket (counted only), inside it (counted for each
    different value) or above it (dropped).
    """
    tagged = rows.join(brackets.select(*keys, "_lo", "_hi"), keys).where(F.col(value) <= F.col("_hi"))
    placed = tagged.groupBy(*keys, F.when(F.col(value) >= F.col("_lo"), F.col(value)).alias("_v")).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.withColumn("_reach", F.sum("_c").over(running)).join(brackets.select(*keys, "n"), keys)
    r1, r2 = _ranks(F.col("n"))
    found = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_reach") >= r1, F.col("_v"))).alias("_v1"), F.min(F.when(F.col("_reach") >= r2, F.col("_v"))).alias("_v2"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("_below"), F.max("_reach").alias("_reached"))
    return brackets.join(found, keys, "left").fillna(0, ["_below", "_reached"]).withColumn(
        "_proven", (F.col("_below") < r1) & (F.col("_reached") >= r2))


def _next_brackets(rows: DataFrame, missed: DataFrame, keys: list[str], value: str, accuracy: int) -> DataFrame:
    """Brackets in the part of each group that must hold the middle, as the counts of the last ones show."""
    r1, r2 = _ranks(F.col("n"))
    low = F.when(F.col("_reached") < r1, F.col("_hi")).when(F.col("_reached") < r2, F.greatest("_lo", "_from")).otherwise(F.col("_from"))
    high = F.when(F.col("_below") >= r2, F.col("_lo")).when(F.col("_below") >= r1, F.least("_hi", "_to")).otherwise(F.col("_to"))
    part = missed.select(*keys, "n", "min_value", "max_value", F.greatest(low, "_from").alias("_from"), F.least(high, "_to").alias("_to"))
    inside = F.col(value).between(F.col("_from"), F.col("_to"))
    cuts = rows.join(part.select(*keys, "_from", "_to"), keys).groupBy(*keys).agg(
        F.count_if(F.col(value) < F.col("_from")).alias("_before"), F.count_if(inside).alias("_inside"),
        F.percentile_approx(F.when(inside, F.col(value)), [i / _CUTS for i in range(_CUTS + 1)], accuracy).alias("_cuts"))
    at = F.floor((r1 - F.col("_before")) * _CUTS / F.col("_inside")).cast("int")
    return part.join(cuts, keys).select(
        *keys, "n", "min_value", "max_value", "_from", "_to",
        F.when(at >= 2, F.get("_cuts", at - 2)).otherwise(F.col("_from")).alias("_lo"),
        F.when(at <= _CUTS - 3, F.get("_cuts", at + 3)).otherwise(F.col("_to")).alias("_hi"))


def exact_median(spark: SparkSession, rows: DataFrame, keys: Sequence[str], value: str,
                 accuracy: int = DEFAULT_ACCURACY, materialize=None, around: float = 0.5) -> DataFrame:
    """Exact median per group: ``keys``, ``n``, ``min_value``, ``median``, ``max_value``.

    The median is the middle value for odd n and the mean of the two middle
    values for even n.  Approximate quantiles (rank error at most n/accuracy)
    give each group a bracket around the share ``around`` of its ranks, and only the
    different values inside are ranked, about 6n/accuracy of them.  Exact counts show
    whether the bracket holds the middle.  Where it does not, the group gets
    another one in the part that must hold it, until all are proven.  A group of a
    billion rows therefore never has to fit in one task.
    """
    keys, keep = list(keys), materialize or (lambda df: df)
    margin = 3.0 / accuracy
    qs = [max(0.0, around - margin), min(1.0, around + margin)]
    brackets = keep(rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.percentile_approx(value, qs, accuracy).alias("_b")).select(
        *keys, "n", "min_value", "max_value", F.col("min_value").alias("_from"), F.col("max_value").alias("_to"),
        F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    median = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * 0.5
    done = None
    while True:
        found = keep(_middle_inside(rows, brackets, keys, value))
        proven = found.where("_proven").select(*keys, "n", "min_value", median.alias("median"), "max_value")
        done = proven if done is None else done.union(proven)
        missed = found.where("not _proven")
        if missed.isEmpty():
            return done
        brackets = keep(_next_brackets(rows, missed, keys, value, accuracy))


def approx_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``n`` and approximate quantiles per group (rank error at most n/accuracy)."""
    names = list(quantiles)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(value, [quantiles[k] for k in names], accuracy)
                                  .alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def competition_rank(counts: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """``rank`` = 1 + the number of rows with a strictly larger ``value`` (ties share a rank).

    Ranks are computed over the distinct values and how often each occurs,
    a table far smaller than ``counts``, then joined back on the value.
    """
    freq = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    larger = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(value, (F.coalesce(F.sum("_k").over(larger), F.lit(0)) + 1).cast("int")
                        .alias(rank_col))
    return counts.join(ranks, value)
