"""Find benchmark passages in documents, in any order, by greedy string tiling.

A document and a benchmark item that share a run of ``match`` tokens are compared:
the longest run of tokens that both have and that no earlier match has marked is
marked in both, again and again.  The item's share of marked tokens is its
coverage.  Reordered passages still tile an item, and common phrases do not.
An item shorter than ``match`` must be there whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwatch.llm.rows import KEYS, keeps_columns, with_row_key
from billwatch.llm.words import ASCII_NON_WORD, mix, powers, sequence_hashes, words_of
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Bits in the filter of benchmark seeds that every task gets: 512 KB, whatever the benchmark's size.
FILTER_BITS = 22
LONGS = T.ArrayType(T.LongType())


def tiles(document: np.ndarray, item: np.ndarray, match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two token arrays: (start in document, start in item, length), longest first.

    Running Karp-Rabin hashes of one length tell at once whether an unmarked run of
    that length is common, and a binary search finds the longest.  Ties go to the
    leftmost run in the item, then in the document.
    """
    power, inverse = powers(max(len(document), len(item)) + 1)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * power[:len(x)])]) for x in (document, item)]
    marked = [np.zeros(len(x) + 1, np.int64) for x in (document, item)]

    def common(size: int) -> tuple[int, int] | None:
        starts, hashes = [], []
        for s, m in zip(sums, marked):
            start = np.flatnonzero(m[size:] == m[:-size])
            starts.append(start)
            hashes.append((s[start + size] - s[start]) * inverse[start])
        shared = np.flatnonzero(np.isin(hashes[1], hashes[0]))
        if not len(shared):
            return None
        return int(starts[0][np.argmax(hashes[0] == hashes[1][shared[0]])]), int(starts[1][shared[0]])

    found, most = [], min(len(document), len(item))
    while True:
        low, high, best = match, most, None
        while low <= high:
            size = (low + high) // 2
            if place := common(size):
                best, low = (*place, size), size + 1
            else:
                high = size - 1
        if best is None:
            return found
        found.append(best)
        most = best[2]
        for m, start in zip(marked, best):
            m[start + 1:start + most + 1] += np.arange(1, most + 1)
            m[start + most + 1:] += most


def _cells(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds >> np.uint64(64 - FILTER_BITS), mix(seeds) >> np.uint64(64 - FILTER_BITS)


def token_rows(df: DataFrame, match: int, keep: np.ndarray | None = None, short: Sequence[int] = ()) -> DataFrame:
    """Row keys and ``id`` with token hashes and seeds, the hashes of each ``match`` tokens in a row.

    Without a filter, a row of fewer tokens has one seed, the hash of them all.  Given a
    filter, there are also seeds of the ``short`` lengths; only those that pass it are
    kept, and only rows that have one.
    Tokens are runs of letters and digits in lower case; texts in ``text``.
    """
    names = [c for c in df.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(pc.utf8_lower(batch.column(len(names))), ASCII_NON_WORD):
                length = np.diff(words.bounds)
                holder, found = [], []
                for size in (match, *(range(1, match) if keep is None else short)):
                    seeds = sequence_hashes(words.hashes, size)
                    row = np.repeat(np.arange(len(length)), length)[:len(seeds)]
                    inside = np.arange(len(seeds)) + size <= words.bounds[row + 1]
                    if keep is not None:
                        one, two = _cells(seeds)
                        inside &= keep[one] & keep[two]
                    elif size < match:
                        inside &= length[row] == size
                    holder.append(row[inside])
                    found.append(seeds[inside])
                row, seeds = np.concatenate(holder), np.concatenate(found)
                if not len(row):
                    continue
                order = np.argsort(row, kind="stable")
                row, seeds = row[order], seeds[order]
                rows, first = np.unique(row, return_index=True)
                tokens = [words.hashes[words.bounds[r]:words.bounds[r + 1]].view(np.int64) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [*[c.take(pa.array(rows + words.first_row)) for c in batch.columns[:-1]],
                     pa.array(tokens, pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array([*first, len(row)], pa.int32()), pa.array(seeds.view(np.int64)))],
                    names=[*names, "tokens", "seeds"])

    given = df.select(*names, F.col("text").cast("string"))
    return given.mapInArrow(run, given.drop("text").schema.add("tokens", LONGS).add("seeds", LONGS))


def _seed_filter(items: DataFrame) -> np.ndarray:
    """One bit for each cell, set where a benchmark seed falls; merged by Spark in blocks of 4 KB."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_cells(seeds)).astype(np.int64))], names=["cell"])

    cells = items.select(F.explode("seeds").alias("seed")).mapInArrow(both, "cell long")
    blocks = cells.groupBy(F.expr("cell div 32768").alias("block")).agg(
        F.bitmap_construct_agg(F.col("cell") % 32768).alias("bits")).collect()
    keep = np.zeros(1 << FILTER_BITS, bool)
    for block, bits in blocks:
        keep[block << 15:(block + 1) << 15] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return keep


def benchmark_matches(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", match: int = 8, coverage: float = 0.5) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's tokens in runs of ``match`` or more.

    One row for each different (id, text) and item: row keys, ``id``, ``item_id``,
    ``coverage`` and ``tiles`` (start in document, start in item, length).  Items of fewer
    than ``match`` tokens are found where all their tokens stand in a row.  Null texts and texts without
    tokens match nothing.
    """
    spark = df.sparkSession
    given = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    items = materialize(spark, token_rows(with_row_key(given).withColumnsRenamed(
        {k: f"item{k}" for k in KEYS}), match).dropDuplicates([f"item{k}" for k in KEYS]), "benchmark")
    keep = spark.sparkContext.broadcast(_seed_filter(items))
    short = [r[0] for r in items.select(F.size("tokens")).where(F.size("tokens") < match).distinct().collect()]
    documents = df.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))

    class Filter:  # read in the task, so that the closure stays small
        def __getitem__(self, cells: np.ndarray) -> np.ndarray:
            return keep.value[cells]

    hits = materialize(spark, token_rows(with_row_key(documents), match, Filter(), short).dropDuplicates(KEYS), "seeded")
    keys = [f"item{k}" for k in KEYS]
    # A tile consists of common seeds, so only pairs whose common seeds cover enough of the item are compared.
    places = items.select(*keys, F.size("tokens").alias("n"), F.posexplode("seeds").alias("at", "seed"))
    common = hits.select(*KEYS, F.explode(F.array_distinct("seeds")).alias("seed")).join(places, "seed").groupBy(*KEYS, *keys, "n").agg(
        F.array_sort(F.collect_set("at")).alias("found"))
    steps = F.transform("found", lambda p, i: F.least(F.lit(match), F.coalesce(F.get("found", i + 1), F.col("n")) - p))
    pairs = common.where(F.aggregate(steps, F.lit(0), lambda a, b: a + b) >= F.lit(coverage) * F.col("n")).select(*KEYS, *keys)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for document, item in zip(batch.column("tokens"), batch.column("item_tokens")):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (document, item))
                found.append([{"start": x, "item_start": y, "length": n} for x, y, n in tiles(a, b, min(match, len(b)))])
                shares.append(sum(t["length"] for t in found[-1]) / len(b))
            kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "item_start", "length")]))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in (*KEYS, "id", "item_id")],
                                              pa.array(shares, pa.float64()), pa.array(found, kind)],
                                             names=[*KEYS, "id", "item_id", "coverage", "tiles"])

    both = pairs.join(hits.select(*KEYS, "id", "tokens"), KEYS).join(
        items.select(*keys, "item_id", F.col("tokens").alias("item_tokens")), keys).drop(*keys)
    tile_type = T.StructType().add("start", "integer").add("item_start", "integer").add("length", "integer")
    schema = both.select(*KEYS, "id", "item_id").schema.add("coverage", "double").add("tiles", T.ArrayType(tile_type))
    return both.mapInArrow(tile, schema).where(F.col("coverage") >= coverage)


@keeps_columns("id", "text")
def drop_contaminated(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", match: int = 8,
                      coverage: float = 0.5) -> DataFrame:
    """The rows of ``df`` that hold no benchmark item; rows without a text stay."""
    found = benchmark_matches(df, benchmark, id, text, match=match, coverage=coverage)
    found = materialize(df.sparkSession, found.select(*KEYS).distinct(), "contaminated")
    return with_row_key(df, id, text).join(found, KEYS, "left_anti").drop(*KEYS)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    documents, benchmark = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return benchmark_matches(documents, benchmark).select(
        F.col("id").alias("doc_id"), "item_id", "coverage", F.size("tiles").alias("n_tiles"), "tiles")
