"""Joins that spread a key with a large share of all rows over several tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that stay together at least, and keys that can be spread at most.
HOT_ROWS, HOT_KEYS = 50_000, 1000


def salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``table`` with one row for each key (``how``: inner or left).

    A key is hot when it has more than ``HOT_ROWS`` rows and more than one in
    ``HOT_KEYS`` of all rows, so there are fewer than ``HOT_KEYS`` of them and their list can be sent to
    all tasks.  The rows of a hot key are dealt into parts, and only its row of the
    table is repeated for each.  ``rows`` are read twice, so store them first if they are costly.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    limit = max(HOT_ROWS, (counts.agg(F.sum("_n")).first()[0] or 0) // HOT_KEYS)
    hot = F.broadcast(counts.where(F.col("_n") > limit).select(*keys, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    dealt = rows.join(hot, keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")
    copies = table.join(hot, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
