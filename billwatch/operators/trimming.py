"""Baselines without outliers: fit, drop what the fit flags, and fit again until nothing is dropped.

What a group keeps is always one range of values, since scores rise with the value.  A
group of limited size is sorted and trimmed in one task.  The values of a larger group are
cut once into slots of about equal size, and each slot is summed up.  A round then
takes whole slots by their sums and reads only the slots that may hold an end of the range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from billwatch.functions.numbers import round_half_away
from billwatch.operators.scoring import DEFAULT_THRESHOLD, is_flagged, z_score
from billwatch.plans.staging import materialize
from billwatch.session import run_folder

#: Slots for the values of a group.  Each slot is one folder of the stored values.
SLOTS = 32
#: Values of a group that one task sorts; larger groups go by slots.
LOCAL_VALUES = 200_000
_SUMMARY = ["n", "center", "spread", "least", "most"]


def _summary(value: str) -> list[Column]:
    """Count, mean, sum of squared deviations and ends: all that a fit over several slots needs."""
    return [F.count("*").alias("n"), F.avg(value).alias("center"), (F.var_pop(value) * F.count("*")).alias("spread"),
            F.min(value).alias("least"), F.max(value).alias("most")]


def _flagged(value: Column, threshold: float) -> Column:
    return is_flagged(z_score(value, F.col("mean"), F.col("std_dev")), F.col("std_dev"), threshold) & (F.col("std_dev") != 0)


def slotted(spark: SparkSession, rows: DataFrame, keys: Sequence[str], value: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the values by slot, and return them with one summary row for each group and slot.

    A summary row also has its group's first fit (``mean``, ``std_dev``), the range
    ``low`` to ``high`` and number ``kept`` of its values, and how many the last round ``removed``.
    """
    keys = list(keys)
    cuts = [i / SLOTS for i in range(1, SLOTS)]
    fit = materialize(spark, rows.groupBy(*keys).agg(
        round_half_away(F.avg(value)).alias("mean"), round_half_away(F.stddev_pop(value)).alias("std_dev"),
        F.min(value).alias("low"), F.max(value).alias("high"), F.count("*").alias("kept"),
        F.percentile_approx(value, cuts, 1000).alias("cuts")), "fit", path=f"{folder}/fit")
    slot = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    rows.select(*keys, F.col(value).cast("double").alias("value")).join(fit.select(*keys, "cuts"), keys).select(
        *keys, "value", slot.alias("slot")).hint("rebalance", "slot").write.partitionBy("slot").parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    slots = values.groupBy(*keys, "slot").agg(*_summary("value")).join(fit.drop("cuts"), keys).withColumn("removed", F.col("kept"))
    return values, materialize(spark, slots, "slots", path=f"{folder}/slots-0")


def trimming_round(keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A round over stored values and their slots: drop what the latest fits flag, and fit the groups that lost some again.

    The expressions are the same in every round, so they are built once.
    """
    keys = list(keys)
    low, high, mean = F.col("low"), F.col("high"), F.col("mean")

    def stays(value: Column) -> Column:
        return value.between(low, high) & ~_flagged(value, threshold)

    least, most = F.col("least"), F.col("most")
    active, whole, value_stays = F.col("removed") > 0, stays(least) & stays(most), stays(F.col("value"))
    outside = (most < low) | (least > high) | ((most < mean) & _flagged(most, threshold)) | ((least > mean) & _flagged(least, threshold))
    partly, summary = active & ~whole & ~outside, _summary("value")
    sums = [F.sum("n").alias("left"), (F.sum(F.col("n") * F.col("center")) / F.sum("n")).alias("center"), F.min("least").alias("new_low"),
            F.max("most").alias("new_high"), F.collect_list(F.struct("n", "center", "spread")).alias("parts")]
    spread = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p.spread + p.n * (p.center - F.col("center")) ** 2)
    refit = [*keys, "left", "new_low", "new_high", round_half_away(F.col("center")).alias("new_mean"),
             round_half_away(F.sqrt(spread / F.col("left"))).alias("new_std_dev")]
    # A group that lost nothing keeps its fit and takes no part in later rounds.
    lost = F.coalesce(F.col("left") < F.col("kept"), F.lit(False))
    fit = {"mean": "new_mean", "std_dev": "new_std_dev", "low": "new_low", "high": "new_high", "kept": "left"}
    after = [*keys, "slot", *_SUMMARY, *[F.when(lost, F.col(new)).otherwise(F.col(old)).alias(old) for old, new in fit.items()],
             F.when(lost, F.col("kept") - F.col("left")).otherwise(0).alias("removed")]

    def run(values: DataFrame, slots: DataFrame) -> DataFrame:
        ends = slots.where(partly).select(*keys, "slot", "mean", "std_dev", "low", "high")
        edges = values.join(ends, [*keys, "slot"]).where(value_stays).groupBy(*keys, "slot").agg(*summary)
        parts = slots.where(active & whole).select(*keys, *_SUMMARY).union(edges.select(*keys, *_SUMMARY))
        return slots.join(parts.groupBy(*keys).agg(*sums).select(*refit), keys, "left").select(*after)
    return run


def _rounded(number: float) -> float:
    """Half away from zero to 6 decimals, as the baseline is stored."""
    return float(Decimal(repr(number)).quantize(Decimal("0.000001"), ROUND_HALF_UP)) if np.isfinite(number) else number


def trim_values(values: np.ndarray, threshold: float, max_rounds: int) -> tuple[float, float, int, int]:
    """Mean, deviation and number of the values that stay, and the rounds it took."""
    values = np.sort(values)
    for rounds in range(1, max_rounds + 1):
        with np.errstate(invalid="ignore", over="ignore"):
            # Equal values have no deviation, whatever their mean is rounded to.
            mean, std_dev = _rounded(float(values.mean())), _rounded(float(values.std())) if values[0] != values[-1] else 0.0
            kept = values[~(np.abs((values - mean) / std_dev) >= threshold)] if std_dev else values
        if len(kept) == len(values):
            return mean, std_dev, len(values), rounds
        values = kept
    return _rounded(float(values.mean())), _rounded(float(values.std())), len(values), max_rounds


def _trim_in_tasks(rows: DataFrame, keys: list[str], threshold: float, max_rounds: int) -> DataFrame:
    def run(group: pa.Table) -> pa.Table:
        found = trim_values(group["value"].to_numpy(), threshold, max_rounds)
        out = group.select(keys).slice(0, 1)
        for name, value in zip(("mean", "std_dev", "n_kept", "rounds"), found):
            out = out.append_column(name, pa.array([value], pa.int32() if name == "rounds" else None))
        return out

    fields = [*rows.select(*keys).schema.fields, *(StructField(c, t) for c, t in (
        ("mean", DoubleType()), ("std_dev", DoubleType()), ("n_kept", LongType()), ("rounds", IntegerType())))]
    return rows.groupBy(*keys).applyInArrow(run, StructType(fields))


def _trim_by_slots(spark: SparkSession, rows: DataFrame, keys: list[str], threshold: float, max_rounds: int, folder: str) -> DataFrame:
    values, slots = slotted(spark, rows, keys, "value", folder)
    next_fit = trimming_round(keys, threshold)
    for rounds in range(1, max_rounds + 1):
        lost = Observation(f"trim-{rounds}")
        step = next_fit(values, slots).observe(lost, F.max("removed").alias("removed"))
        slots = materialize(spark, step, "slots", path=f"{folder}/slots-{rounds}")
        if not lost.get["removed"]:
            break
    return slots.select(*keys, "mean", "std_dev", F.col("kept").alias("n_kept"), F.lit(rounds).alias("rounds")).distinct()


def trimmed_baseline(spark: SparkSession, rows: DataFrame, keys: Sequence[str], value: str, threshold: float = DEFAULT_THRESHOLD,
                     max_rounds: int = 20) -> DataFrame:
    """Mean and population deviation per group over the values that its own fit does not flag.

    Returns the keys, ``mean``, ``std_dev``, ``n_kept`` and ``rounds``, the number of rounds
    until no group lost a value, at most ``max_rounds``.  A group with a deviation of 0
    or a value that is not finite keeps all its values.  Null values do not count.
    """
    keys, folder = list(keys), run_folder(spark, "trimmed-baseline")
    rows = materialize(spark, rows.select(*keys, F.col(value).cast("double").alias("value")).where("value is not null"), "rows",
                       path=f"{folder}/rows")
    large = materialize(spark, rows.groupBy(*keys).count().where(F.col("count") > LOCAL_VALUES).select(*keys), "large", path=f"{folder}/large")
    if large.isEmpty():
        result = _trim_in_tasks(rows, keys, threshold, max_rounds)
    else:
        result = _trim_in_tasks(rows.join(large, keys, "left_anti"), keys, threshold, max_rounds).union(
            _trim_by_slots(spark, rows.join(large, keys), keys, threshold, max_rounds, folder))
    result = materialize(spark, result, "trimmed", path=f"{folder}/trimmed")
    return result.withColumn("rounds", F.lit(result.agg(F.max("rounds")).first()[0]).cast("int"))
