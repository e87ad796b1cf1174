"""Move documents from their present shards to shards of given capacities, moving the fewest bytes.

A minimum-cost flow from present shard sizes to new capacities says how many bytes
go from each shard to each other one.  Documents move in blocks, the hash buckets
of a shard, so the plan is a bounded table however many documents there are.
Only shards that gain or lose a block are written again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.llm.rows import KEYS, keeps_columns, with_row_key
from billwatch.session import run_folder
from billwatch.sources.tables import read_table

#: Blocks in each present shard.  The plan has at most this many rows a shard.
BLOCKS = 4096
#: Bytes of text aimed at in one written file.
FILE_BYTES = 128 << 20


def minimum_cost_flow(held: Sequence[int], wanted: Sequence[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each source to each target so that the total cost is least.

    ``sum(held)`` must equal ``sum(wanted)``.  By default keeping bytes in their own
    shard is free and moving one costs 1.  Successive shortest augmenting paths.
    """
    n, m = len(held), len(wanted)
    price = cost if cost is not None else 1.0 - np.eye(n, m)
    flow, left, short = np.zeros((n, m), np.int64), np.array(held, np.int64), np.array(wanted, np.int64)
    while left.any():
        # Bellman-Ford over forward arcs (source to target) and the way back over arcs in use.
        source, target = np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)
        from_source, from_target = np.full(m, -1), np.full(n, -1)
        while True:
            forward = source[:, None] + price
            via = forward.argmin(axis=0)
            better = forward[via, np.arange(m)] < target - 1e-12
            target[better], from_source[better] = forward[via, np.arange(m)][better], via[better]
            back = np.where(flow > 0, target[None, :] - price, np.inf)
            via = back.argmin(axis=1)
            closer = back[np.arange(n), via] < source - 1e-12
            source[closer], from_target[closer] = back[np.arange(n), via][closer], via[closer]
            if not better.any() and not closer.any():
                break
        end = int(np.where(short > 0, target, np.inf).argmin())
        path, j = [], end
        while True:
            i = int(from_source[j])
            path.append((i, j, 1))
            if from_target[i] < 0:
                break
            j = int(from_target[i])
            path.append((i, j, -1))
        amount = min(left[path[-1][0]], short[end], *[flow[i, j] for i, j, sign in path if sign < 0])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[path[-1][0]] -= amount
        short[end] -= amount
    return flow


def plan_transfers(blocks: pd.DataFrame, capacities: Sequence[float]) -> pd.DataFrame:
    """Give each block (``old``, ``block``, ``bytes``, ``rows``) its new ``shard``, first ``slot`` and ``file``.

    Blocks follow the flow, the largest first, each to the target that still lacks most.
    """
    sources = max(int(blocks["old"].max()) + 1 if len(blocks) else 0, len(capacities))
    held = np.bincount(blocks["old"], weights=blocks["bytes"], minlength=sources).astype(np.int64)
    share = np.round(np.cumsum(np.array(capacities, float) / sum(capacities)) * held.sum()).astype(np.int64)
    wanted = np.diff(share, prepend=0)
    open_flow, lack = minimum_cost_flow(held, wanted).astype(float), wanted.astype(float)
    plan = blocks.sort_values(["bytes", "old", "block"], ascending=[False, True, True]).reset_index(drop=True)
    shard = np.empty(len(plan), np.int64)
    for row, (old, size) in enumerate(zip(plan["old"], plan["bytes"])):
        lanes = np.flatnonzero(open_flow[old] > 0)
        to = lanes[lack[lanes].argmax()] if len(lanes) else lack.argmax()
        shard[row] = to
        open_flow[old, to] -= size
        lack[to] -= size
    plan = plan.assign(shard=shard).sort_values(["shard", "old", "block"])
    by_shard = plan.groupby("shard")
    return plan.assign(slot=by_shard["rows"].cumsum() - plan["rows"], file=by_shard["bytes"].cumsum() // FILE_BYTES)


@keeps_columns("old", "text")
def reshard(df: DataFrame, old: str, capacities: Sequence[float], path: str, text: str = "text") -> DataFrame:
    """Place all rows in ``len(capacities)`` shards and write the changed ones below ``path``.

    ``old`` holds the present shard's number, from 0 (null: 0).  A row's size is its text's
    UTF-8 bytes (null: none) plus 8.  Returns the input with ``size``, ``shard`` and
    ``slot``, the row's place in its shard from 0, read back from the written files;
    rows of unchanged shards come from the input.  Equal rows move together.
    """
    spark = df.sparkSession
    size = F.coalesce(F.octet_length(F.col(f"`{text}`").cast("string")), F.lit(0)).cast("long") + 8
    keyed = with_row_key(df).withColumns({"size": size, "_old": F.coalesce(F.col(f"`{old}`").cast("int"), F.lit(0)),
                                          "_block": F.pmod(F.col(KEYS[0]), F.lit(BLOCKS)).cast("int")})
    sizes = keyed.groupBy("_old", "_block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    plan = plan_transfers(sizes.rename(columns={"_old": "old", "_block": "block"}), capacities)
    schema = "_old int, _block int, shard int, _first long, _file int"
    moves = spark.createDataFrame(list(plan[["old", "block", "shard", "slot", "file"]].itertuples(index=False, name=None)), schema)
    changed = sorted({int(x) for c in ("old", "shard") for x in plan.loc[plan["old"] != plan["shard"], c]})
    # The plan's size is bounded by the shards and BLOCKS, so every task can have it.
    placed = keyed.join(F.broadcast(moves), ["_old", "_block"])
    order = Window.partitionBy("shard", "_file", "_old", "_block").orderBy(*KEYS)
    names = [*[f"`{c}`" for c in df.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot"]
    placed = placed.repartition("shard", "_file").withColumn("slot", F.col("_first") + F.row_number().over(order) - 1).select(*names)
    placed.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    kept = placed.where(~F.col("shard").isin(changed))
    if not changed:
        return kept
    written = spark.read.schema(placed.schema).parquet(path).select(*names)
    return written.union(kept) if len(changed) < len(capacities) else written


def resharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread the documents, now stored by source, over 24 shards of near equal size."""
    documents = read_table(spark, sf_dir, "documents")
    sources = [r[0] for r in documents.select("source").distinct().orderBy("source").collect()]
    number = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), i) for i, s in enumerate(sources)], F.lit(0))
    placed = reshard(documents.select("doc_id", "text", number.alias("old_shard")), "old_shard", [1.0] * 24,
                     run_folder(spark, "shards"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
