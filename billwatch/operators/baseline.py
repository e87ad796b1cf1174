"""Fitting and combining baselines: mean and population deviation per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.functions.dates import previous_month, valid_year_month
from billwatch.functions.numbers import round_half_away

REGION_MONTH = ("region", "year_month")


def fit_baseline(rows: DataFrame, keys: Sequence[str] = REGION_MONTH, value: str = "amount",
                 digits: int = 6, with_count: bool = False) -> DataFrame:
    """Mean and population standard deviation (divide by n) of ``value`` per group.

    Both are rounded half away from zero to ``digits`` decimals, so a stored
    and a freshly fitted baseline score alike.  The aggregation is partial on
    every input partition, so only one small row per group and partition is
    shuffled, however skewed the keys are.  A non-finite value gives the group
    a non-finite mean or deviation.
    """
    aggs = [round_half_away(F.avg(value), digits).alias("mean"),
            round_half_away(F.stddev_pop(value), digits).alias("std_dev")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n"))
    return rows.groupBy(*keys).agg(*aggs)


def last_wins(rows: DataFrame, keys: Sequence[str], order_col: str,
              value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``."""
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), order_col).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in value_cols])


def merge_baselines(stored: DataFrame, fitted: DataFrame,
                    keys: Sequence[str] = REGION_MONTH) -> DataFrame:
    """Upsert ``fitted`` into ``stored``: fitted values win, new keys are added.

    Adds ``source`` = ``fitted`` or ``stored``.  Merging the result again with
    the same fitted input gives the same table.
    """
    f = fitted.select(*keys, "mean", "std_dev", F.lit("fitted").alias("source"))
    s = stored.select(*keys, "mean", "std_dev", F.lit("stored").alias("source"))
    kept = s.join(f.select(*keys), list(keys), "left_anti")
    return f.unionByName(kept)


def compare_baselines(fitted: DataFrame, stored: DataFrame,
                      keys: Sequence[str] = REGION_MONTH) -> DataFrame:
    """Key-by-key comparison: status both / fitted_only / stored_only and the mean change."""
    f = fitted.select(*keys, F.col("mean").alias("fitted_mean"),
                      F.col("std_dev").alias("fitted_std_dev"), F.lit(True).alias("_f"))
    s = stored.select(*keys, F.col("mean").alias("stored_mean"),
                      F.col("std_dev").alias("stored_std_dev"), F.lit(True).alias("_s"))
    both = f.join(s, list(keys), "full_outer")
    status = (F.when(F.col("_f") & F.col("_s"), "both")
              .when(F.col("_f"), "fitted_only").otherwise("stored_only"))
    return both.select(*keys, status.alias("status"), "fitted_mean", "fitted_std_dev",
                       "stored_mean", "stored_std_dev",
                       F.when(F.col("_f") & F.col("_s"),
                              F.col("fitted_mean") - F.col("stored_mean")).alias("mean_diff"))


def month_over_month(baseline: DataFrame, group: str = "region") -> DataFrame:
    """Each group's mean next to the mean of the calendar month before.

    Months that are not ``YYYY-MM`` are left out.  The previous month is found
    by an equi-join on the shifted month, so a gap is never bridged and no
    window has to hold a whole group.
    """
    months = baseline.where(valid_year_month(F.col("year_month"))).select(group, "year_month", "mean")
    prev = months.select(group, F.col("year_month").alias("_prev_ym"), F.col("mean").alias("prev_mean"))
    joined = months.withColumn("_prev_ym", previous_month(F.col("year_month"))) \
        .join(prev, [group, "_prev_ym"], "left")
    change = F.col("mean") - F.col("prev_mean")
    rel = F.when(F.col("prev_mean").isNull() | (F.col("prev_mean") == 0), F.lit(None)) \
        .otherwise(change / F.col("prev_mean"))
    return joined.select(group, "year_month", "mean", "prev_mean", change.alias("change"),
                         rel.alias("rel_change"))
