"""Confidence bands of group means by resampling, without a task that holds a large group.

A group of limited size draws its resamples in one task.  In a larger one every value
gets a number of draws of its own in each resample (one on average, Poisson), computed from
its id.  A resample is then two sums, which tasks add up and merge in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from billwatch.plans.staging import materialize

#: Values of a group that one task resamples; rows whose draws a task holds at once; tasks that merge a group's sums first.
LOCAL_VALUES, STEP, MERGES = 2000, 1000, 64
_DRAWS = np.searchsorted(np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1.0)) for k in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def draws(ids: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each id is drawn in each resample; the same for an id wherever it lies."""
    count = -(-resamples // 4)
    x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(seed * count, (seed + 1) * count, dtype=np.uint64) * np.uint64(
        0xD6E8FEB86659FD93)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return _DRAWS[x.view(np.uint16)[:, :resamples]]


def _ends(means: np.ndarray, values: tuple[float, float], share: float) -> list[float]:
    """The band that holds ``share`` of the means, within the group's own ends."""
    return np.clip(np.quantile(means, [(1 - share) / 2, (1 + share) / 2], method="inverted_cdf"), *values).tolist()


def mean_bands(spark: SparkSession, rows: DataFrame, keys: Sequence[str], value: str, id: str, resamples: int = 1000,
               share: float = 0.95, seed: int = 42) -> DataFrame:
    """The keys, ``n``, ``mean``, ``band_low`` and ``band_high`` of each group.

    The band holds ``share`` of the means of ``resamples`` draws with replacement.  It is null for
    a single value or a group with a value that is not finite.  The same seed gives the same band
    under any partitioning.  Null values do not count.
    """
    keys, names = list(keys), [f"key{i}" for i in range(len(keys))]
    rows = materialize(spark, rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(id).cast("long").alias("id"),
                                          F.col(value).cast("double").alias("value")).where("value is not null"), "values")
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    groups = materialize(spark, rows.groupBy(*names).agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("least"),
                                                         F.max("value").alias("most"), F.every(finite).alias("finite")), "groups")
    fields = rows.select(*names).schema.fields
    band = StructType([*fields, StructField("band_low", DoubleType()), StructField("band_high", DoubleType())])
    sums = StructType([*fields, *(StructField(c, ArrayType(DoubleType())) for c in ("drawn", "total"))])

    def with_band(group: pa.Table, ends: list[float]) -> pa.Table:
        out = group.select(names).slice(0, 1)
        return out.append_column("band_low", pa.array(ends[:1])).append_column("band_high", pa.array(ends[1:]))

    def resample(group: pa.Table) -> pa.Table:
        values = np.sort(group["value"].to_numpy())
        random = np.random.default_rng([seed, zlib.crc32(repr([group[n][0].as_py() for n in names]).encode())])
        means = values[random.integers(0, len(values), (resamples, len(values)))].mean(axis=1)
        return with_band(group, _ends(means, (values[0], values[-1]), share))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                groups = list(zip(*[part.column(i).to_pylist() for i in range(len(names))]))
                drawn, values = draws(part.column(len(names)).to_numpy(), resamples, seed), part.column(len(names) + 1).to_numpy()
                places: dict[tuple, list[int]] = {}
                for row, group in enumerate(groups):
                    places.setdefault(group, []).append(row)
                for group, at_rows in places.items():
                    mine = drawn[at_rows]
                    held[group] = held.get(group, 0) + np.stack([mine.sum(axis=0), values[at_rows] @ mine])
        if held:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*held), batch.schema)]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array([s[i] for s in held.values()], pa.list_(pa.float64())) for i in (0, 1)]],
                                             names=[*names, "drawn", "total"])

    def merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.sum([row.values.to_numpy() for row in group[c]], axis=0) for c in ("drawn", "total"))

    def merge(group: pa.Table) -> pa.Table:
        out = group.select(names).slice(0, 1)
        for name, total in zip(("drawn", "total"), merged(group)):
            out = out.append_column(name, pa.array([total], pa.list_(pa.float64())))
        return out

    def finish(group: pa.Table) -> pa.Table:
        drawn, total = merged(group)
        return with_band(group, _ends(total / drawn, (-np.inf, np.inf), share))

    usable = groups.where("n > 1 and finite")
    small = rows.join(usable.where(F.col("n") <= LOCAL_VALUES).select(*names), names).groupBy(*names).applyInArrow(resample, band)
    large = rows.join(usable.where(F.col("n") > LOCAL_VALUES).select(*names), names).select(*names, "id", "value").mapInArrow(add_up, sums)
    large = large.groupBy(*names, (F.spark_partition_id() % MERGES).alias("part")).applyInArrow(merge, sums).groupBy(*names).applyInArrow(finish, band)
    on = [groups[n].eqNullSafe(F.col(f"b.{n}")) for n in names]
    joined = groups.join(materialize(spark, small.union(large), "bands").alias("b"), on, "left")
    inside = [F.greatest("least", F.least("most", c)) for c in ("band_low", "band_high")]
    return joined.select(*[groups[n].alias(k) for k, n in zip(keys, names)], "n", "mean",
                         *[F.when(F.col(c).isNotNull(), end).alias(c) for c, end in zip(("band_low", "band_high"), inside)])
