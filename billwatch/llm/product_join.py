"""The rows with the largest inner products, exactly: a Voronoi join of queries and data.

Vectors are rounded down to whole numbers, so products have no rounding.  Pivots, a
sample of the rows, cut the space into cells.  Of each cell a summary keeps the
distances of the rows nearest to its pivot.  They prove, before any search, a product that
each query's best rows reach.  Queries are grouped around centres, and a row of
the data is copied only to groups in which some query could have it among its best.
Each group is then solved by itself, in blocks of the rows it received.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.llm.vectors import dense, widest
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Rows taken as pivots of the data, whatever its size.
PIVOTS = 256
#: Groups of queries at least, and queries in a group at most; a larger group is split.
GROUPS, GROUP_QUERIES = 4, 2048
#: Blocks in which a group's rows are dealt over tasks, at least, and rows in a block.
BLOCKS, BLOCK_ROWS = 8, 50_000
#: Rows compared in one step within a task.
STEP = 4096
_LARGEST, _NONE = (1 << 63) - 1, -(1 << 63)


def sizes_of(vectors: pa.Array) -> np.ndarray:
    """Euclidean norms of the whole vectors, rounded up."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)[vectors.offsets[0].as_py():]
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    return np.sqrt(np.bincount(row, weights=values[:len(row)] ** 2, minlength=len(vectors))) * (1 + 1e-9)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; beyond a long they take its nearest end."""
    out = left @ right.T
    size, largest = np.abs(left).sum(axis=1), np.abs(right).max(axis=1, initial=0)
    if size.max(initial=0) * largest.max(initial=0) < 1 << 53:
        return out.astype(np.int64)
    wide = np.outer(size, largest) >= 1 << 53
    exact = np.where(wide, 0, out).astype(np.int64)
    for i, j in np.argwhere(wide):
        total = sum(int(a) * int(b) for a, b in zip(left[i], right[j]) if a and b)
        exact[i, j] = min(max(total, -_LARGEST), _LARGEST)
    return exact


@dataclass
class Groups:
    """Groups of queries: centre, largest distance from it, the product that all their best rows reach, and parts."""

    centres: np.ndarray
    radius: np.ndarray
    reached: np.ndarray
    parts: np.ndarray


def _sample(rows: DataFrame, count: int) -> np.ndarray:
    """Different vectors of up to ``count`` rows, those whose ids have the smallest hashes."""
    vectors = rows.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").toArrow()["vector"].combine_chunks()
    return np.unique(dense(vectors, widest(vectors)), axis=0)


def _distances(vectors: pa.Array, points: np.ndarray) -> np.ndarray:
    """Distances of vectors from points, rounded up."""
    squares = sizes_of(vectors)[:, None] ** 2 + (points * points).sum(axis=1)
    return np.sqrt(np.maximum(squares * (1 + 1e-12) - 2 * (dense(vectors, points.shape[1]) @ points.T), 0))


def cell_summaries(rows: DataFrame, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest distances of each cell's rows from its pivot, as (pivot, distance)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(batch.column(0), pivots)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(far[np.arange(len(cell)), cell])], names=["cell", "distance"])

    order = Window.partitionBy("cell").orderBy("distance")
    near = rows.select("vector").mapInArrow(run, "cell long, distance double").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).toArrow()
    return near["cell"].to_numpy(), near["distance"].to_numpy()


def grouped_queries(queries: DataFrame, pivots: np.ndarray, near: tuple[np.ndarray, np.ndarray], centres: np.ndarray, k: int) -> DataFrame:
    """Each query with its nearest centre (``near``), its distance ``away`` and a product that ``k`` other rows reach.

    A row at distance t from pivot p has a product with q of at least q.p - |q| t.  One of the rows counted may be the
    query itself, so the (k + 1)-th largest of these is taken.
    """
    cell, distance = near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            far, size = _distances(vectors, centres), sizes_of(vectors)
            reached = np.full(len(size), -np.inf)
            if len(cell) > k:
                least = (dense(vectors, pivots.shape[1]) @ pivots.T)[:, cell] - size[:, None] * distance
                slack = 1e-9 * size * (np.sqrt((pivots * pivots).sum(axis=1)).max() + distance.max())
                reached = np.partition(least, -k - 1, axis=1)[:, -k - 1] - slack
            centre = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(centre), pa.array(far[np.arange(len(centre)), centre]), pa.array(reached)],
                names=["id", "vector", "near", "away", "reached"])

    return queries.select("id", "vector").mapInArrow(run, "id long, vector array<double>, near long, away double, reached double")


def needed_rows(rows: DataFrame, groups: Groups) -> DataFrame:
    """Copy each row to every part of the groups that may need it.

    With a query at most r from centre c, a row x has a product of at most c.x + r |x|.
    """
    part_of = np.repeat(np.arange(len(groups.parts)), groups.parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, size = batch.column(1), sizes_of(batch.column(1))[:, None]
            reach = np.sqrt((groups.centres ** 2).sum(axis=1)) + groups.radius
            most = dense(vectors, groups.centres.shape[1]) @ groups.centres.T + size * (groups.radius + 1e-9 * reach)
            row, part = np.nonzero((most >= groups.reached)[:, part_of])
            for at in range(0, len(row), STEP * 4):
                taken = pa.array(row[at:at + STEP * 4])
                yield pa.RecordBatch.from_arrays([*[c.take(taken) for c in batch.columns], pa.array(part[at:at + STEP * 4])],
                                                 names=["id", "vector", "part"])

    return rows.select("id", "vector").mapInArrow(run, "id long, vector array<double>, part long")


def best_rows(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows with the largest products for each query, ties to the smaller id, never the query's own."""
    asked, names = queries["vector"].combine_chunks(), queries["id"].to_numpy()
    rows, every = rows.sort_by("id"), np.arange(len(names))
    ids, scores = np.zeros((len(names), k), np.int64), np.full((len(names), k), _NONE)
    for at in range(0, len(rows), STEP):
        vectors, others = rows["vector"].slice(at, STEP).combine_chunks(), rows["id"].slice(at, STEP).to_numpy()
        width = min(widest(asked), widest(vectors))
        found = products(dense(asked, width), dense(vectors, width))
        found[names[:, None] == others] = _NONE
        # Earlier finds come first and ids ascend, so the first of equal scores has the smallest id.
        found, chosen = np.concatenate([scores, found], axis=1), []
        for _ in range(k):
            place = found.argmax(axis=1)
            kept = np.where(place < k, ids[every, np.minimum(place, k - 1)], others[np.maximum(place - k, 0)])
            chosen.append((kept, found[every, place]))
            found[every, place] = _NONE
        ids, scores = (np.stack(c, axis=1) for c in zip(*chosen))
    held = scores != _NONE
    return pa.table({"query_id": np.repeat(names, held.sum(axis=1)), "vec_id": ids[held], "score": scores[held]})


def whole_vectors(df: DataFrame, is_query: Column, id: str, vector: str, scale: float) -> DataFrame:
    """One row for each id with a usable vector: its components times ``scale``, rounded down, and whether it ``asks``."""
    held = F.col(f"`{vector}`")
    usable = held.isNotNull() & F.forall(held, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(f"`{id}`").isNotNull() & usable).select(
        F.col(f"`{id}`").cast("long").alias("id"), held.cast("array<double>").alias("vector"), is_query.alias("asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            values = np.clip(np.floor(vectors.values.to_numpy(zero_copy_only=False) * scale), -2.0 ** 62, 2.0 ** 62)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(vectors.offsets, pa.array(values)), batch.column(2)],
                                             names=["id", "vector", "asks"])

    return rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).mapInArrow(
        run, "id long, vector array<double>, asks boolean")


def largest_products(df: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 5,
                     scale: float = 256) -> DataFrame:
    """The ``k`` other rows with the largest inner product, for each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product of the vectors times
    ``scale`` rounded down.  Ties go to the smaller id.  Rows with a null id, a null vector or a
    component that is null or not finite take no part; of repeated ids one vector is used.  A shorter
    vector counts as ending in zeros, and a zero vector has the product 0 with all.  Components are
    held within 2**62 and scores within a long.
    """
    spark = df.sparkSession
    rows = materialize(spark, whole_vectors(df, is_query, id, vector, scale), "vectors")
    queries = rows.where("asks").select("id", "vector")
    total, asked = rows.count(), queries.count()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _sample(rows, PIVOTS)
    centres = _sample(queries, max(GROUPS, -(-asked // GROUP_QUERIES)))
    grouped = materialize(spark, grouped_queries(queries, pivots, cell_summaries(rows, pivots, k + 1), centres, k), "queries")
    held = grouped.groupBy("near").agg(F.max("away").alias("away"), F.min("reached").alias("reached"),
                                       F.ceil(F.count("*") / GROUP_QUERIES).alias("parts")).orderBy("near").toPandas()
    groups = Groups(centres[held["near"]], held["away"].to_numpy(), held["reached"].to_numpy(), held["parts"].to_numpy())
    held["first"] = held["parts"].cumsum() - held["parts"]
    # A tile is one part of a group with one block of its rows.
    blocks = max(BLOCKS, -(-total // BLOCK_ROWS))
    tiles = int(held["parts"].sum()) * blocks
    members = needed_rows(rows, groups).select("id", "vector", (F.col("part") * blocks + F.pmod(F.xxhash64("id"), F.lit(blocks))).alias("tile"))
    part = F.col("first") + F.pmod(F.xxhash64("id"), "parts")
    asking = grouped.join(spark.createDataFrame(held[["near", "first", "parts"]]), "near").select(
        "id", "vector", F.explode(F.sequence(part * blocks, part * blocks + blocks - 1)).alias("tile"))
    found = asking.repartition(tiles, "tile").groupBy("tile").cogroup(members.repartition(tiles, "tile").groupBy("tile")).applyInArrow(
        lambda some, others: best_rows(some, others, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every row whose id is divisible by 50."""
    return largest_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
