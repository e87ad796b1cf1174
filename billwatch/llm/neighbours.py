"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

A table's hash of a vector is ``floor((a . v / |v| + b) / width)`` for several
Gaussian directions ``a``.  Each query visits its own bucket and then the buckets
next to it, those first that a near neighbour most likely fell into: a step over a
boundary costs the squared distance to it.  Candidates of all tables are ranked by
their exact cosine on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType

from billwatch.llm.vectors import dense, widest
from billwatch.llm.words import mix
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Vectors of one bucket that are compared in one step; larger buckets are split into blocks.
BLOCK = 4096
#: Queries compared with a block at once, and queries whose probes a task works out at once.
ASKED, PROBED = 512, 64
#: Groups of buckets that tasks search by themselves, at least, and vectors in each of more groups.
GROUPS, GROUP_VECTORS = 32, 100_000
WIDTH = 2.5
#: Queries whose exact neighbours are known when the probes are chosen, and the most probes tried for each table.
MEASURED, MOST_PROBES = 200, 400


def usable(vector: Column) -> Column:
    """Whether a vector is present, has only finite components and is not zero."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def _matrix(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length together: their places and their unit vectors."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(at), length)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        yield at, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _places(unit: np.ndarray, table: int, hashes: int) -> np.ndarray:
    random = np.random.default_rng([table, hashes, unit.shape[1]])
    return (unit @ random.normal(size=(unit.shape[1], hashes)) + random.uniform(0, WIDTH, hashes)) / WIDTH


def _codes(cells: np.ndarray, table: int, length: int) -> np.ndarray:
    """One long for each row of cells, different for each table and vector length."""
    code = np.full(len(cells), table * 65_536 + length, np.uint64)
    for column in cells.astype(np.int64).view(np.uint64).T if cells.shape[1] else []:
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + column)
    return mix(code).view(np.int64)


@cache
def _ranked_moves(hashes: int, probes: int) -> np.ndarray:
    """For each probe, which of the moves to a neighbouring cell it makes, cheapest move first.

    The order follows the moves' expected costs, so it is the same for all vectors.  The two
    moves of one hash lie at equal distances from the ends of the ranking.
    """
    ranked = (np.arange(1, 2 * hashes + 1) / (2 * hashes + 1)) ** 2
    moves = np.zeros((probes, 2 * hashes), np.int8)
    heap, count = ([(ranked[0], (0,))] if hashes else []), 1
    while heap and count < probes:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < 2 * hashes:
            heapq.heappush(heap, (cost + ranked[last + 1], (*chosen, last + 1)))
            heapq.heappush(heap, (cost - ranked[last] + ranked[last + 1], (*chosen[:-1], last + 1)))
        if not any(2 * hashes - 1 - m in chosen for m in chosen):
            moves[count, list(chosen)] = 1
            count += 1
    return moves[:count]


def probe_steps(inside: np.ndarray, probes: int) -> np.ndarray:
    """Cell offsets by (row, probe, hash), the likeliest first, from each row's fractions in its cells."""
    hashes = inside.shape[1]
    rank = np.argsort(np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1, kind="stable"), axis=1)
    moves = _ranked_moves(hashes, probes)[:, rank].transpose(1, 0, 2)
    return moves[:, :, hashes:] - moves[:, :, :hashes]


def _buckets(df: DataFrame, tables: int, hashes: int, with_rows: bool = True) -> DataFrame:
    """The bucket of each (id, vector) in every table; without its row, if only buckets are wanted."""
    schema = df.select("*").schema.add("bucket", "long") if with_rows else "bucket long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, unit in _matrix(batch.column(1)):
                taken = [c.take(pa.array(at)) for c in batch.columns] if with_rows else []
                for table in range(tables):
                    codes = _codes(np.floor(_places(unit, table, hashes)), table, unit.shape[1])
                    yield pa.RecordBatch.from_arrays([*taken, pa.array(codes)], names=["id", "vector", "bucket"][-len(taken) - 1:])

    return df.mapInArrow(run, schema)


def _probed(unit: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The buckets of a table that each unit vector visits, by (row, probe)."""
    places = _places(unit, table, hashes)
    cells = np.floor(places)
    steps = probe_steps(places - cells, probes)
    cells = (cells[:, None] + steps).reshape(steps.shape[0] * steps.shape[1], hashes)
    return _codes(cells, table, unit.shape[1]).reshape(steps.shape[:2])


def _visits(queries: DataFrame, tables: int, hashes: int, probes: int, groups: int) -> DataFrame:
    """Each query (id, vector) once for every group of buckets that it enters, with the ``buckets`` it visits there.

    A query visits thousands of buckets in a large table, so its vector is not repeated for each of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, unit in _matrix(batch.column(1)):
                for i in range(0, len(at), PROBED):
                    codes = np.concatenate([_probed(unit[i:i + PROBED], t, hashes, probes) for t in range(tables)], axis=1)
                    codes = np.take_along_axis(codes, np.argsort(codes % groups, axis=1), axis=1)
                    group = codes % groups
                    row, column = np.nonzero(np.diff(group, axis=1, prepend=-1))
                    starts = np.append(row * codes.shape[1] + column, codes.size)
                    taken = [c.take(pa.array(at[i + row])) for c in batch.columns]
                    buckets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(codes.ravel()))
                    yield pa.RecordBatch.from_arrays([*taken, pa.array(group[row, column]), buckets], names=["id", "vector", "_group", "buckets"])

    return queries.mapInArrow(run, queries.select("*").schema.add("_group", "long").add("buckets", ArrayType(LongType())))


def _close_pairs(names: np.ndarray, asked: pa.Array, ids: np.ndarray, members: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, member and cosine of at least the ``k`` nearest members of one block for each query."""
    width = widest(members)
    q, x = (dense(vectors, width).astype(float) for vectors in (asked, members))
    size, sizes = np.sqrt((q * q).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
    close = (q / size[:, None]) @ (x / sizes[:, None]).T
    close[names[:, None] == ids] = -np.inf
    least = np.partition(close, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(names), -2.0)
    row, found = np.nonzero(close >= np.maximum(least, -2)[:, None] - 1e-9)
    score = np.concatenate([(x[found[i:i + BLOCK]] * q[row[i:i + BLOCK]]).sum(axis=1) for i in range(0, len(row), BLOCK)] or [np.empty(0)])
    return names[row], ids[found], score / (sizes[found] * size[row])


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best different pairs of each query."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    new = (np.diff(queries, prepend=queries[:1] - 1) != 0) | (np.diff(ids, prepend=ids[:1] - 1) != 0)
    queries, ids, scores = queries[new], ids[new], scores[new]
    first = np.searchsorted(queries, queries)
    kept = np.arange(len(queries)) - first < k
    return queries[kept], ids[kept], scores[kept]


def _nearest_in_group(k: int):
    """The ``k`` nearest members of every query among the buckets that it visits in a group."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        names, asked, lists = queries["id"].to_numpy(), queries["vector"].combine_chunks(), queries["buckets"].combine_chunks()
        members = members.sort_by("bucket").combine_chunks()
        ids, vectors = members["id"].to_numpy(), members["vector"].combine_chunks()
        held, starts = np.unique(members["bucket"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(ids))
        row, visited = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        met = np.isin(visited, held)
        row, place = row[met], np.searchsorted(held, visited[met])
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        best, found, waiting = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), [], 0
        for a, b in zip(cuts, cuts[1:]):
            c, d = starts[place[a]], ends[place[a]]
            for some in (row[i:min(i + ASKED, b)] for i in range(a, b, ASKED)):
                found.append(_close_pairs(names[some], asked.take(pa.array(some)), ids[c:d], vectors.slice(c, d - c), k))
                waiting += len(found[-1][0])
            if waiting > 1_000_000:
                best, found, waiting = _best(*map(np.concatenate, zip(best, *found)), k), [], 0
        return pa.table(dict(zip(("query_id", "vec_id", "score"), _best(*map(np.concatenate, zip(best, *found)), k))))
    return run


def _search(index: DataFrame, queries: DataFrame, k: int, tables: int, hashes: int, probes: int, rows: int) -> DataFrame:
    groups = max(GROUPS, rows * tables // GROUP_VECTORS)
    large = materialize(index.sparkSession, _buckets(index, tables, hashes, with_rows=False).groupBy("bucket").agg(
        F.count("*").alias("n")).where(F.col("n") > BLOCK).select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    members, visits = _buckets(index, tables, hashes), _visits(queries, tables, hashes, probes, groups)
    if not large.isEmpty():
        # Each block of a large bucket is a bucket of its own, and who visits the large one visits them all.
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        members = members.join(large, "bucket", "left").select("id", "vector", F.when(
            F.col("blocks").isNotNull(), F.xxhash64("bucket", block)).otherwise(F.col("bucket")).alias("bucket"))
        split = visits.select("id", F.explode("buckets").alias("bucket")).join(large, "bucket").select(
            "id", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select("id", F.xxhash64("bucket", "block").alias("bucket"))
        visits = visits.unionByName(split.groupBy("id", F.pmod("bucket", F.lit(groups)).alias("_group")).agg(
            F.collect_list("bucket").alias("buckets")).join(queries, "id"))
    found = visits.groupBy("_group").cogroup(members.withColumn("_group", F.pmod("bucket", F.lit(groups))).groupBy("_group")).applyInArrow(
        _nearest_in_group(k), "query_id long, vec_id long, score double")
    # A pair found in several tables has one score, so it takes one rank.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()


def hits_by_probes(asked: np.ndarray, near: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """Share of the pairs of unit vectors that meet in some table, for 1 to ``probes`` probes a table."""
    first = np.full(len(asked), probes)
    for table in range(tables):
        places = _places(asked, table, hashes)
        own = np.floor(places)
        met = (probe_steps(places - own, probes) == (np.floor(_places(near, table, hashes)) - own)[:, None]).all(axis=2)
        first = np.minimum(first, np.where(met.any(axis=1), met.argmax(axis=1), probes))
    return np.cumsum(np.bincount(first, minlength=probes + 1)[:probes]) / len(asked)


def choose_probes(pairs: pd.DataFrame, total: int, tables: int, recall: float) -> tuple[int, int]:
    """Numbers of hashes and probes with which the known ``pairs`` of neighbours reach ``recall``.

    The hashes follow the logarithm of the table.  Where no number of probes is enough there
    are fewer of them; without any, all rows are compared.
    """
    hashes = max(0, round(1.5 * log2(max(total, 1) / 500)))

    def hits(some: pd.DataFrame) -> np.ndarray:
        out = np.zeros(MOST_PROBES)
        for _, same in some.groupby(some["asked"].map(len)):
            asked, near = (np.stack(same[c].to_numpy()).astype(float) for c in ("asked", "near"))
            asked, near = (x / np.abs(x).max(axis=1, keepdims=True) for x in (asked, near))
            asked, near = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (asked, near))
            out += hits_by_probes(asked, near, tables, hashes, MOST_PROBES) * len(same) / len(some)
        return out

    while hashes and len(pairs):
        enough = np.flatnonzero(hits(pairs) >= recall)
        if len(enough):
            return hashes, int(enough[0]) + 1
        hashes -= 1
    return 0, 1


def nearest(df: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 5,
            tables: int = 10, recall: float = 0.93) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id.  Rows with a null id or an unusable
    vector take no part; of repeated ids one vector is used.  Vectors are only
    compared with those of the same length.  Some queries are compared with all rows
    first, and the numbers of hashes and probes are chosen so that ``recall`` of their
    neighbours are found.  A query with fewer than ``k`` finds is compared with all rows, too.
    """
    spark = df.sparkSession
    kind = "float" if df.select(F.col(f"`{vector}`")).schema[0].dataType == ArrayType(FloatType()) else "double"
    rows = df.where(F.col(f"`{id}`").isNotNull() & usable(F.col(f"`{vector}`"))).select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast(f"array<{kind}>").alias("vector"), is_query.alias("asks"))
    rows = materialize(spark, rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    index, queries = rows.select("id", "vector"), rows.where("asks").select("id", "vector")
    total = rows.count()
    some = materialize(spark, queries.orderBy(F.xxhash64("id"), "id").limit(MEASURED), "queries")
    exact = materialize(spark, _search(index, some, k, 1, 0, 1, total), "neighbours")
    pairs = exact.join(some.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id").join(
        index.select(F.col("id").alias("vec_id"), F.col("vector").alias("near")), "vec_id").orderBy("query_id", "vec_id").select("asked", "near").toPandas()
    hashes, probes = choose_probes(pairs, total, tables, recall)
    found = materialize(spark, _search(index, queries, k, tables if hashes else 1, hashes, probes, total), "neighbours")
    if hashes:
        full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
        rest = materialize(spark, queries.join(full, "id", "left_anti"), "queries")
        if not rest.isEmpty():
            found = found.join(rest.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
                _search(index, rest, k, 1, 0, 1, total))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every row whose id is divisible by 50."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
