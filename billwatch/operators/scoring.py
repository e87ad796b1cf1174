"""Scoring rows against a baseline and flagging unusual values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.operators.baseline import REGION_MONTH
from billwatch.operators.skew import salted_join

DEFAULT_THRESHOLD = 2.0


def z_score(value: Column, mean: Column, std_dev: Column) -> Column:
    """``(value - mean) / std_dev``, and 0 when the deviation is 0.  Not rounded."""
    return F.when(std_dev == 0, F.lit(0.0)).otherwise((value - mean) / std_dev)


def is_flagged(z: Column, std_dev: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Flag when the deviation is 0, or when ``|z| >= threshold`` and z is not NaN.

    Spark orders NaN above every number, so the NaN guard is needed: a group
    poisoned by a non-finite amount is never flagged by its scores.
    """
    return (std_dev == 0) | (~F.isnan(z) & (F.abs(z) >= F.lit(threshold)))


def score_rows(rows: DataFrame, baseline: DataFrame, keys: Sequence[str] = REGION_MONTH,
               value: str = "amount", threshold: float = DEFAULT_THRESHOLD,
               how: str = "inner", spread: bool = False) -> DataFrame:
    """Join rows to their group's baseline and add ``z_score`` and ``is_anomaly``.

    The baseline is one row per key.  No join strategy is forced: Spark
    broadcasts the baseline when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (materialize a fitted baseline
    first so its real size is known) and otherwise falls back to a shuffle
    join, where adaptive execution splits skewed keys.  Also adds
    ``std_dev_zero``, true for rows flagged only because the deviation is 0.
    With ``how='left'`` rows without a baseline are kept with NULL scores.  With
    ``spread`` a key with a large share of the rows is dealt over several tasks
    whatever follows the join, at the cost of counting the rows first.
    """
    b = baseline.select(*keys, F.col("mean").alias("_mean"), F.col("std_dev").alias("_std"),
                        F.lit(True).alias("_has_baseline"))
    joined = salted_join(rows, b, keys, how) if spread else rows.join(b, list(keys), how)
    z = z_score(F.col(value), F.col("_mean"), F.col("_std"))
    return joined.select(
        *rows.columns,
        F.col("_mean").alias("mean"), F.col("_std").alias("std_dev"),
        F.coalesce(F.col("_has_baseline"), F.lit(False)).alias("has_baseline"),
        z.alias("z_score"),
        is_flagged(z, F.col("_std"), threshold).alias("is_anomaly"),
        (F.col("_std") == 0).alias("std_dev_zero"),
    )
