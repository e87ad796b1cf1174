"""Find passages that repeat themselves over and over, and keep one copy of what they repeat.

A run is a stretch of words in which every word equals the one a period before it, at
least a given number of periods long, and as long as it can be.  Words are read in order.
For each power of two, the last completed block of that many words has a catcher, which
compares the words that follow with its block until the next block is complete.  Words
that equal the block, a period of one to two blocks later, start a square; squares with
one period that overlap are one run.  No comparison looks ahead, and each word takes one
comparison for each block size, so a task makes those of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from billwatch.llm.words import mix, range_hashes, sequence_hashes, words_of

RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))


def _caught(words: np.ndarray, block: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks that come again for ``periods`` periods of ``block`` to ``2 * block - 1`` words, and those periods."""
    windows = sequence_hashes(words, block) if block > 1 else words
    at = np.arange(block, len(windows))
    catcher = (at // block - 1) * block
    same = windows[at] == windows[catcher]
    start, period = catcher[same], (at - catcher)[same]
    inside = start + periods * period <= len(words)
    start, period = start[inside], period[inside]
    if not len(start):
        return start, period
    end = start + (periods - 1) * period
    both = range_hashes(words, np.concatenate([start, start + period]), np.concatenate([end, end + period]))
    same = both[:len(start)] == both[len(start):]
    return start[same], period[same]


def find_runs(hashes: np.ndarray, bounds: np.ndarray, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, in order, for texts with words ``bounds[i]`` to ``bounds[i + 1]``.

    A run has at least ``repeats`` (3 or more) of its smallest periods and ``shortest`` words.
    """
    if repeats < 3:
        raise ValueError("a run needs at least 3 repeats")
    # A value of its own follows each text, so that no run crosses into the next.
    ends = bounds[1:]
    words = np.insert(hashes, ends, mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 62)))
    periods, found = repeats - 1, np.empty((0, 3), np.int64)
    block = 1
    while len(ends) and repeats * block <= np.diff(bounds).max():
        start, period = _caught(words, block, periods)
        if len(found) and len(start):
            # What lies inside a run of a smaller period is that run again.
            order = np.argsort(found[:, 0])
            reach = np.maximum.accumulate(found[order, 0] + found[order, 1])
            before = np.searchsorted(found[order, 0], start, "right") - 1
            new = (before < 0) | (reach[before] < start + periods * period)
            start, period = start[new], period[new]
        order = np.lexsort([start, period])
        start, period = start[order], period[order]
        first = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(start, prepend=0) > (periods - 1) * period))
        last = np.append(first[1:], len(start)) - 1
        exact = []
        for low, high, p in zip(start[first].tolist(), start[last[:len(first)]].tolist(), period[first].tolist()):
            low, high = max(low - block, 0), min(high + periods * p + block, len(words))
            equal = np.concatenate([[False], words[low:high - p] == words[low + p:high], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1])
            exact += [(low + a, b - a + p, p) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
                      if b - a + p >= max(shortest, repeats * p)]
        if exact:
            found = np.concatenate([found, np.unique(np.array(exact, np.int64), axis=0)])
        block *= 2
    starts = bounds[:-1] + np.arange(len(ends))
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    runs = np.column_stack([text, found[:, 0] - starts[text] if len(found) else found[:, 0], found[:, 1:]])
    return runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])]


def _without_repeats(text: str | None, runs: np.ndarray) -> str:
    """The words of a text joined by one space, less those of each run after its first period."""
    words = (text or "").encode().split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = [w for w, gone in zip(words, (np.cumsum(change[:-1]) > 0).tolist()) if not gone]
    return b" ".join(words).decode()


def collapse_runs(df: DataFrame, text: str = "text", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Replace each text by its words without the repeats of runs, and add its ``runs``.

    ``runs`` is an array of (start, length, period) in words from 0, ordered by start and then
    period.  Words are characters other than ASCII white space and are joined by one space.  A null
    or blank text becomes empty and has no runs.  Rows are kept as they are, repeated ones too; an input
    column named ``runs`` is replaced.
    """
    rest = [c for c in df.columns if c not in (text, "runs")]
    # Numbers instead of names, so that no column can clash with those used here.
    given = df.select(F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest"),
                      F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                count = len(words.bounds) - 1
                found = find_runs(words.hashes, words.bounds, repeats, shortest)
                bounds = np.searchsorted(found[:, 0], np.arange(count + 1))
                texts = batch.column(1).slice(words.first_row, count).to_pylist()
                kept = [_without_repeats(t, found[a:b]) for t, a, b in zip(texts, bounds[:-1], bounds[1:])]
                values = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first_row, count), pa.array(kept, pa.string()),
                                                  pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)],
                                                 names=["rest", "text", "runs"])

    out = given.mapInArrow(run, StructType([*given.schema.fields, StructField("runs", RUNS)]))
    return out.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(rest)], F.col("text").alias(text), "runs")


def run_digests(collapsed: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: number of runs, the longest one, and digests of all runs and of the kept words.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("least"), r.start, r.length, r.period)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return collapsed.select(
        F.col(f"`{id}`").alias(id), F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(F.col(f"`{text}`"), 256).alias("collapsed_sha256")).select(
        id, "n_runs", "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
