"""Remove passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one text.  Every word covered by a
window whose word sequence also starts anywhere else is removed.

Each window is represented by its anchor, the ``ANCHOR`` words in it with the
smallest hash, so equal windows have equal anchors and a dozen neighbouring
windows share one.  A first pass counts anchors in a count-min sketch: every
partition fills its own, and the sketches are merged.  A sketch never
underestimates, so windows whose anchor it counts once are unique.  Only the
rest is shuffled and grouped exactly, by 128-bit hashes of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.rows import KEYS, keeps_columns, with_row_key
from billwatch.llm.words import Words, range_hashes, sequence_hashes, words_of
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Words in an anchor; a run of windows with one anchor has at most ``window - ANCHOR + 1`` windows.
ANCHOR = 12
#: Cells in each of the sketch's rows, as a power of two.  The merged sketch is sent to all
#: tasks as one bit a cell, 32 MB in all, whatever the corpus size.  When a corpus fills the
#: sketch, more windows go to the exact pass; the result stays the same.
SKETCH_BITS = 27
_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_CHUNK_BITS = 20
_SECOND_BASE = 0xD6E8FEB86659FD93


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: row, first window, number of windows, anchor hash."""
    count = len(words.hashes) - window + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    anchors = sequence_hashes(words.hashes, ANCHOR)
    at = sliding_window_view(anchors, window - ANCHOR + 1)[:count].argmin(axis=1) + np.arange(count)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:count]
    inside = np.flatnonzero(np.arange(count) + window <= words.bounds[row + 1])
    head = np.ones(len(inside), bool)
    head[1:] = (np.diff(at[inside]) != 0) | (np.diff(inside) != 1)
    heads = np.flatnonzero(head)
    first = inside[heads]
    return row[first], first, np.diff(np.append(heads, len(inside))), anchors[at[first]]


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    return [((anchors * np.uint64(odd)) >> np.uint64(64 - SKETCH_BITS)) + np.uint64(i << SKETCH_BITS)
            for i, odd in enumerate(_ROWS)]


def repeated_anchor_sketch(texts: DataFrame, window: int) -> np.ndarray:
    """One bit for each sketch cell: set where the merged count is two or more."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            held.clear()
            packed = ((cells & np.uint64((1 << _CHUNK_BITS) - 1)).astype(np.uint32) | ((counts > 1).astype(np.uint32) << 31))
            chunk = (cells >> np.uint64(_CHUNK_BITS)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(chunk, prepend=-1))
            return pa.RecordBatch.from_arrays(
                [pa.array(chunk[cuts]), pa.array([p.tobytes() for p in np.split(packed, cuts)[1:]], pa.binary())],
                names=["chunk", "cells"])

        for batch in batches:
            for words in words_of(batch.column(0)):
                held += _cells(_runs(words, window)[3])
            if sum(map(len, held)) > 4_000_000:
                yield counted()
        yield counted()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = merged.setdefault(chunk, np.zeros(1 << _CHUNK_BITS, np.uint8))
                packed = np.frombuffer(cells, np.uint32)
                at = packed & np.uint32((1 << 31) - 1)
                counts[at] = np.minimum(counts[at] + 1 + (packed >> 31).astype(np.uint8), 2)
        for chunk, counts in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                names=["chunk", "cells"])

    schema = "chunk int, cells binary"
    merged = texts.mapInArrow(fill, schema).repartition("chunk").mapInArrow(merge, schema)
    bits = np.zeros(len(_ROWS) << (SKETCH_BITS - 3), np.uint8)
    width = 1 << (_CHUNK_BITS - 3)
    for chunk, cells in merged.toLocalIterator():
        bits[chunk * width:(chunk + 1) * width] = np.frombuffer(cells, np.uint8)
    return bits


def _estimated_repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cells in _cells(anchors):
        found &= (bits[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128) > 0
    return found


def repeated_windows(keyed: DataFrame, text: str, window: int) -> DataFrame:
    """For each row key with repeated windows, an array of (start, mask): windows ``start + bit``."""
    spark = keyed.sparkSession
    bits = spark.sparkContext.broadcast(repeated_anchor_sketch(keyed.select(text), window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                row, first, size, anchor = _runs(words, window)
                keep = np.flatnonzero(_estimated_repeated(bits.value, anchor))
                if not len(keep):
                    continue
                row, first, size, anchor = row[keep], first[keep], size[keep], anchor[keep]
                end = first + size + window - 1
                hashes = sequence_hashes(words.hashes, window).view(np.int64)
                bounds = np.concatenate([[0], np.cumsum(size)])
                each = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first, size)
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(k).take(pa.array(row + words.first_row)) for k in (0, 1)],
                    pa.array((first - words.bounds[row]).astype(np.int64)), pa.array(anchor.view(np.int64)),
                    pa.array(range_hashes(words.hashes, first, end).view(np.int64)),
                    pa.array(range_hashes(words.hashes, first, end, _SECOND_BASE).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes[each]))],
                    names=[*KEYS, "start", "anchor", "run1", "run2", "windows"])

    runs = materialize(spark, keyed.select(*KEYS, text).mapInArrow(
        candidates, f"{KEYS[0]} long, {KEYS[1]} long, start long, anchor long, run1 long, run2 long, "
                    "windows array<long>"), "windows")
    run = ["anchor", "run1", "run2"]
    # Runs that occur twice are repeated as a whole.  Of the others, a window may still occur in
    # another run with the same anchor: those runs are compared window by window, each once.
    different = materialize(spark, runs.groupBy(*run).agg(F.count("*").alias("n"), F.first("windows").alias("windows")), "runs")
    shared = different.groupBy("anchor").agg(F.count("*").alias("runs")).where(
        "runs > 1").select("anchor")
    single = different.join(shared, "anchor").select(*run, "n", F.posexplode("windows").alias("bit", "hash"))
    counts = single.groupBy("anchor", "hash").agg(F.sum("n").alias("times")).where("times > 1")
    partly = single.where("n = 1").join(counts, ["anchor", "hash"]).groupBy(*run).agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    whole = different.where("n > 1").select(*run, F.expr("shiftleft(1L, size(windows)) - 1").alias("mask"))
    verdicts = materialize(spark, whole.union(partly), "verdicts")
    return runs.drop("windows").join(verdicts, run).groupBy(*KEYS).agg(
        F.collect_set(F.struct("start", "mask")).alias("found"))


@keeps_columns("text")
def remove_repeated_passages(df: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Replace each text by its kept words joined by one space; add ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space.  A null text has no
    words and becomes empty.  Texts shorter than the window keep all their words.
    A repeated row counts as another place, so its windows are removed in both.
    """
    if not ANCHOR < window < ANCHOR + 62:
        raise ValueError(f"window must be between {ANCHOR + 1} and {ANCHOR + 61} words")
    rest = [c for c in df.columns if c not in (text, "n_words", "n_removed")]
    keyed = with_row_key(df.select(*[f"`{c}`" for c in rest], F.col(f"`{text}`").cast("string").alias("_text")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for value, found in zip(batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist()):
                words = (value or "").encode().split()
                total.append(len(words))
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in found:
                        starts = run["start"] + np.array([b for b in range(64) if run["mask"] >> b & 1])
                        change[starts] += 1
                        change[starts + window] -= 1
                    covered = np.cumsum(change[:-1]) > 0
                    words = [w for w, gone in zip(words, covered.tolist()) if not gone]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=[*rest, text, "n_words", "n_removed"])

    found = repeated_windows(keyed, "_text", window)
    schema = df.select(*[f"`{c}`" for c in rest]).schema.add(text, "string").add("n_words", "long").add("n_removed", "long")
    return keyed.join(found, KEYS, "left").select(*[f"`{c}`" for c in rest], "_text", "found").mapInArrow(keep, schema)


def document_repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 35-word passages that also start anywhere else."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
