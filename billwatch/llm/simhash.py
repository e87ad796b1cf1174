"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Documents are linked when their 64-bit fingerprints differ in at most
``max_distance`` bits.  Candidates come from the generalised pigeonhole
principle: the bits are grouped into parts, correlated bits together, and part
``i`` gets a threshold ``t[i]`` of its own with ``sum(t[i] + 1) = max_distance + 1``.
Two fingerprints within ``max_distance`` then differ in at most ``t[i]`` bits in
at least one part, so looking up each part within its threshold loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.components import connected_components
from billwatch.llm.rows import KEYS, keeps_columns, with_row_key
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

BITS = 64
#: Buckets of more fingerprints are divided by further bits before any comparison.
BUCKET_LIMIT = 1000
#: A bucket with so few free bits holds 4096 different fingerprints at most.
FREE_BITS = 12


def fingerprint(text: str | None, words: int = 3) -> int:
    """Majority vote of the shingles' XXH64 bits, as a signed long; zero without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, votes, total = b" ".join(parts), np.zeros(BITS, np.int64), max(1, len(parts) - words + 1)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:total].tolist(), ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    for i in range(0, total, 1 << 15):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[i:i + (1 << 15)], ends[i:i + (1 << 15)])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Replace the text column by ``fingerprint``; other columns stay."""
    rest = [c for c in df.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, words) for t in batch.column(len(rest)).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*rest, "fingerprint"])

    given = df.select(*[f"`{c}`" for c in rest], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = given.drop("_text").schema.add("fingerprint", "long")
    return given.mapInArrow(run, schema)


def bit_pairs(distinct: DataFrame) -> np.ndarray:
    """Over all fingerprints, how many have both bit i and bit j set (64 x 64)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["cell", "n"])

    counts = distinct.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros(BITS * BITS)
    for cell, n in counts:
        pairs[cell] = n
    return pairs.reshape(BITS, BITS)


class Pigeonhole:
    """Chooses parts and thresholds from the bit statistics of all fingerprints."""

    def __init__(self, pairs: np.ndarray, rows: int, max_distance: int):
        self.rows, self.max_distance = max(rows, 1), max_distance
        one = np.diag(pairs) / self.rows
        both = pairs / self.rows
        # Chance that two fingerprints agree on bit i, and on both i and j.
        self.agree = one ** 2 + (1 - one) ** 2
        self.agree_both = (both ** 2 + (one[:, None] - both) ** 2 + (one[None, :] - both) ** 2
                           + (1 - one[:, None] - one[None, :] + both) ** 2)
        spread = np.sqrt(np.outer(one * (1 - one), one * (1 - one))) + 1e-12
        self.correlation = np.abs(both - np.outer(one, one)) / spread

    def chain(self, bits: list[int]) -> list[int]:
        """Order bits so that each follows the one it correlates with most."""
        left, order = list(bits[1:]), list(bits[:1])
        while left:
            order.append(max(left, key=lambda b: self.correlation[order[-1], b]))
            left.remove(order[-1])
        return order

    def close(self, part: list[int], threshold: int) -> float:
        """Estimated chance that two fingerprints differ in at most ``threshold`` bits of a part."""
        first = self.agree[part[0]]
        same, other = np.zeros(threshold + 2), np.zeros(threshold + 2)
        same[0], other[1] = first, 1 - first
        for a, b in zip(part, part[1:]):
            p, q, both = self.agree[a], self.agree[b], self.agree_both[a, b]
            stay = both / max(p, 1e-12)
            turn = (q - both) / max(1 - p, 1e-12)
            differ = same * (1 - stay) + other * (1 - turn)
            same, other = same * stay + other * turn, np.concatenate([[0], differ[:-1]])
        return float(np.clip((same + other)[:threshold + 1].sum(), 0, 1))

    def cost(self, part: list[int], threshold: int, rows: float) -> float:
        """Lookups plus estimated candidates when a part is probed within a threshold."""
        if threshold < 0:
            return 0.0
        return rows * comb(len(part), threshold) + rows * rows / 2 * self.close(part, threshold)

    def allocate(self, parts: list[list[int]], rows: float) -> tuple[float, list[int]]:
        """Thresholds (-1: part unused) of least total cost, by dynamic programming over the parts."""
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for threshold in range(-1, min(self.max_distance - used, len(part) - 1) + 1):
                    total = cost + self.cost(part, threshold, rows)
                    if total < step.get(used + threshold + 1, (np.inf,))[0]:
                        step[used + threshold + 1] = (total, [*chosen, threshold])
            best = step
        return best[self.max_distance + 1]

    def masks(self, fixed: int, rows: float) -> list[int]:
        """Bit masks to look fingerprints up by, given that they agree on the ``fixed`` bits."""
        free = self.chain([b for b in range(BITS) if not fixed >> b & 1])
        options = []
        for m in range(1, self.max_distance + 2):
            parts = [part.tolist() for part in np.array_split(free, m)]
            options.append((*self.allocate(parts, rows), parts))
        _, thresholds, parts = min(options)
        found = []
        for part, threshold in zip(parts, thresholds):
            for skipped in combinations(part, threshold) if threshold >= 0 else ():
                found.append(fixed | sum(1 << b for b in part if b not in skipped))
        return found


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                x = np.sort(members.values.to_numpy().view(np.uint64))
                label = np.arange(len(x))
                near = [np.flatnonzero(np.bitwise_count(x ^ v) <= max_distance) for v in x]
                changed = len(x) > 1
                while changed:
                    least = np.array([label[n].min() for n in near])
                    least = least[least]
                    changed = bool((least != label).any())
                    label = least
                moved = np.flatnonzero(label != np.arange(len(x)))
                left.append(x[moved])
                right.append(x[label[moved]])
            a, b = (np.concatenate(c or [np.empty(0, np.uint64)]).view(np.int64) for c in (left, right))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a, b`` that connect all different fingerprints within ``max_distance`` bits.

    Members of a bucket are compared with each other and linked to their local
    component's first member, so a bucket of n gives fewer than n edges.  Buckets
    over ``BUCKET_LIMIT`` are divided again by the same principle over their free
    bits, until they are small or so few bits are free that their size is bounded.
    """
    spark = distinct.sparkSession
    rows = distinct.count()
    plan = Pigeonhole(bit_pairs(distinct), rows, max_distance)
    level = distinct.select("fingerprint", F.explode(F.array(
        *[F.lit(_signed(m)) for m in plan.masks(0, rows)])).alias("mask"))
    edges = None
    while True:
        keyed = level.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = materialize(spark, keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        final = (F.col("n") <= BUCKET_LIMIT) | (F.bit_count("mask") >= BITS - FREE_BITS)
        members = keyed.join(sizes.where(final), ["mask", "value"]).groupBy("mask", "value").agg(
            F.collect_list("fingerprint").alias("members"))
        found = materialize(spark, members.select("members").mapInArrow(
            _links(max_distance), "a long, b long").distinct(), "links")
        edges = found if edges is None else edges.union(found)
        large = sizes.where(~final)
        again = large.groupBy("mask").agg(F.max("n")).collect()
        if not again:
            return edges
        finer = F.create_map(*[x for mask, n in again for x in (F.lit(mask), F.array(
            *[F.lit(_signed(m)) for m in plan.masks(mask % (1 << BITS), n)]))])
        level = materialize(spark, keyed.join(large, ["mask", "value"]).select(
            "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct(), "buckets")


@keeps_columns("id", "text")
def near_duplicate_groups(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """Fingerprint every row and give it its group of near duplicates.

    Returns the input without its text, plus ``fingerprint`` (long) and
    ``component_id``: the smallest id reachable over links, null only if a group
    has no id at all.  Null and blank texts have fingerprint zero and are linked
    like any other.  Equal fingerprints are collapsed before any comparison, so
    groups of exact copies cost one row each.
    """
    spark = df.sparkSession
    rows = materialize(spark, fingerprints(df, text, words), "fingerprints")
    distinct = materialize(spark, rows.groupBy("fingerprint").agg(F.min(f"`{id}`").alias("first_id")), "fingerprints")
    stars = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    joined = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(spark, joined.join(least, "component").select("fingerprint", "component_id", "component"), "groups")
    return rows.join(named, "fingerprint").select(*[f"`{c}`" for c in rows.columns], "component_id", "component")


@keeps_columns("id", "text")
def keep_one_of_each(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                     max_distance: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows without an id come last; of repeated rows one stays.
    """
    keyed = with_row_key(df)
    groups = near_duplicate_groups(keyed.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"), *KEYS),
                                   "id", "text", words, max_distance)
    kept = groups.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", *KEYS)).alias("first")).select(
        *[F.col(f"first.{k}") for k in KEYS])
    return keyed.join(materialize(df.sparkSession, kept, "kept"), KEYS, "left_semi").dropDuplicates(KEYS).drop(*KEYS)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates (3-word shingles, 2 bits)."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
