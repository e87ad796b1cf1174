"""Counting flags and data-quality counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.sources.lines import INVALID_BILLING_AMOUNT, INVALID_FIELDS, MALFORMED_LINE


def count_flags(scored: DataFrame, keys: Sequence[str] = ("region",),
                flag: str = "is_anomaly") -> DataFrame:
    """Flagged rows per group; groups without a flag are absent."""
    return scored.where(F.col(flag)).groupBy(*keys).agg(F.count(F.lit(1)).alias("anomaly_count"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as BIGINT."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def reject_counters(reason: Column | None = None) -> list[Column]:
    """``total_lines`` and one counter per reject reason (default column ``reason``)."""
    reason = F.col("reason") if reason is None else reason
    return [F.count(F.lit(1)).alias("total_lines"),
            count_if(reason == MALFORMED_LINE).alias("malformed_line"),
            count_if(reason == INVALID_FIELDS).alias("invalid_fields"),
            count_if(reason == INVALID_BILLING_AMOUNT).alias("invalid_billing_amount")]


def label_counters() -> list[Column]:
    """Counters of a labeling pass over lines left-joined to the baseline.

    Expects ``reason``, ``has_baseline``, ``std_dev_zero`` and ``is_anomaly``
    (see :func:`billwatch.operators.scoring.score_rows` with ``how='left'``).
    """
    valid = F.col("reason").isNull()
    labeled = valid & F.col("has_baseline")
    return reject_counters() + [
        count_if(valid & ~F.col("has_baseline")).alias("no_baseline_found"),
        count_if(labeled & F.col("std_dev_zero")).alias("zero_std_dev"),
        count_if(labeled & ~F.col("std_dev_zero") & F.col("is_anomaly")).alias("anomalies"),
    ]
