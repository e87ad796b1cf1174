"""Score documents for toxicity with a chain of linear classifiers.

The categories are predicted one after the other.  Each logistic model sees the
presence of every word and of the beginnings of longer words, whose endings vary,
and the log-odds of all earlier categories.  In training those come from models
that did not see the document (out-of-fold), as they will at prediction time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from billwatch.llm.rows import keeps_columns
from billwatch.llm.words import ASCII_NON_WORD, mix, powers, words_of
from billwatch.sources.tables import read_table

WORD_BITS = 22
#: Different labelled texts used for training at most, those with the smallest hashes.
MAX_LABELLED = 10_000
#: Lengths in bytes of the word beginnings that count besides whole words.
STEMS = (4, 6)
FOLDS = 3
#: Rows whose texts are folded to lower case at once, to bound a task's memory.
STEP_ROWS = 500
#: A word in no more texts than this can never have a weight, so it is left out before the fit.
LEAST_PENALTY = 2.0
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Link:
    """One category's model: word cells, their weights, weights of earlier log-odds, intercept."""

    category: str
    cells: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def log_odds(self, rows: np.ndarray, cells: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Of each row of ``before``, given the (row, cell) pairs of the texts in any order."""
        known = np.zeros(1 << WORD_BITS, bool)
        known[self.cells] = True
        held = known[cells]
        both = np.unique((rows[held].astype(np.int64) << WORD_BITS) | cells[held])
        weights = self.weights[np.searchsorted(self.cells, both & ((1 << WORD_BITS) - 1))]
        words = np.bincount(both >> WORD_BITS, weights=weights, minlength=len(before))
        return np.clip(words + before @ self.earlier + self.intercept, -30, 30)


def word_cells(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, number of rows, and (row, cell) of each word and word beginning."""
    power = powers(max(STEMS))[0]
    for at in range(0, len(texts), STEP_ROWS):
        part = pc.utf8_lower(pc.fill_null(texts.slice(at, STEP_ROWS).cast(pa.large_string()), ""))
        for words in words_of(part, ASCII_NON_WORD):
            counts = np.diff(words.bounds)
            row = np.repeat(np.arange(len(counts)), counts)
            rows, hashes = [row], [words.hashes]
            for size in STEMS:
                longer = words.ends - words.starts > size
                starts = words.starts[longer]
                rows.append(row[longer])
                hashes.append(mix(mix(sum(_BYTES[words.data[starts + i]] * power[i] for i in range(size)) + np.uint64(size)) + np.uint64(size)))
            yield (at + words.first_row, len(counts), np.concatenate(rows),
                   (np.concatenate(hashes) >> np.uint64(64 - WORD_BITS)).astype(np.int64))


def _fit(category: str, rows: np.ndarray, cells: np.ndarray, before: np.ndarray, label: np.ndarray,
         least: float = LEAST_PENALTY, deviations: float = 1.0) -> Link:
    """Lasso logistic regression on all cells, by coordinate descent; each (row, cell) is given once, ordered by cell.

    A cell's penalty is ``deviations`` standard deviations of its gradient under chance, and at
    least ``least``.  The descent runs over the cells that can have a weight; after it the
    gradients of all cells are looked at again, until no further cell gains one.
    """
    n = len(label)
    share = min(max(label.mean() if n else 0.0, 1e-6), 1 - 1e-6)
    seen = np.bincount(cells)
    penalty = np.maximum(least, deviations * np.sqrt(seen * share * (1 - share)))
    ends = np.cumsum(seen)
    odds, intercept, earlier = np.full(n, np.log(share / (1 - share))), np.log(share / (1 - share)), np.zeros(before.shape[1])
    weights: dict[int, float] = {}

    def step(at: np.ndarray | slice, x: np.ndarray | float, weight: float, cost: float, ridge: float = 0.0) -> float:
        """Move one weight by at most 1 / max(x), within which the curvature is bounded."""
        reach = 1 / max(np.abs(x).max(), 1e-9) if isinstance(x, np.ndarray) else 1.0
        f = odds[at]
        far = np.maximum(np.abs(f) - 1, 0)
        bound = (x * x / (2 + np.exp(far) + np.exp(-far))).sum() + ridge + 1e-9
        slope = (x * (1 / (1 + np.exp(-f)) - label[at])).sum() + ridge * weight
        target = weight - slope / bound
        target = np.sign(target) * max(abs(target) - cost / bound, 0)
        move = min(max(target - weight, -reach), reach)
        odds[at] = np.clip(f + move * x, -500, 500)
        return move

    while n:
        slopes = np.abs(np.bincount(cells, weights=(1 / (1 + np.exp(-odds)) - label)[rows])) / penalty
        gain = np.flatnonzero(slopes > 1.02)
        new = [int(c) for c in gain[np.argsort(-slopes[gain], kind="stable")] if int(c) not in weights][:400]
        weights.update(dict.fromkeys(new, 0.0))
        for _ in range(3 if new else 50):
            largest = abs(move := step(slice(None), 1.0, intercept, 0.0))
            intercept += move
            for i, column in enumerate(before.T):
                earlier[i] += step(slice(None), column, earlier[i], 0.0, 1.0)
            for cell in weights:
                move = step(rows[ends[cell] - seen[cell]:ends[cell]], 1.0, weights[cell], penalty[cell])
                weights[cell] += move
                largest = max(largest, abs(move))
            if largest < 0.01:
                break
        if not new:
            break
    chosen = np.array(sorted(c for c, w in weights.items() if w), np.int64)
    return Link(category, chosen, np.array([weights[c] for c in chosen.tolist()]), earlier, float(intercept))


def fit_chain(df: DataFrame, labels: DataFrame, categories: Sequence[str], id: str = "doc_id",
              text: str = "text", limit: int = MAX_LABELLED) -> list[Link]:
    """Fit one model for each category, in the given order, on at most ``limit`` different labelled texts.

    Equal texts count once, with the mean of their labels.  Rows with a null id or label are
    left out.  Without labelled documents the chain is empty.
    """
    names = [f"label{i}" for i in range(len(categories))]
    known = labels.select(F.col(f"`{id}`").alias("id"), *[F.col(f"`{c}`").cast("double").alias(n)
                                                         for c, n in zip(categories, names)]).dropna().dropDuplicates(["id"])
    texts = df.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).withColumn("hash", F.xxhash64("text"))
    different = texts.select("id", "hash").join(known, "id").groupBy("hash").agg(F.min("id").alias("id"), *[F.avg(n).alias(n) for n in names])
    # The sample's size is bounded, so it can be sent to the scan of the documents.
    sample = F.broadcast(different.orderBy("hash").limit(limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, cells in word_cells(batch.column(len(names) + 2)):
                both = np.unique((rows << WORD_BITS) | cells)
                bounds = np.searchsorted(both >> WORD_BITS, np.arange(n + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                 pa.array((both & ((1 << WORD_BITS) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*[c.slice(first, n) for c in batch.columns[:-1]], lists],
                                                 names=["id", "hash", *names, "cells"])

    given = texts.join(sample, ["id", "hash"]).select("id", "hash", *names, "text")
    table = given.mapInArrow(run, given.drop("text").schema.add("cells", ArrayType(IntegerType()))).dropDuplicates(["hash"]).toArrow()
    if not len(table):
        return []
    table = table.sort_by("hash").combine_chunks()
    lists = table["cells"].combine_chunks()
    rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    cells = lists.values.to_numpy()
    common = np.bincount(cells, minlength=1 << WORD_BITS) > LEAST_PENALTY
    known, held = np.flatnonzero(common), common[cells]
    rows, cells = rows[held], (np.cumsum(common, dtype=np.int32) - 1)[cells[held]]
    order = np.argsort(cells, kind="stable")
    rows, cells = rows[order], cells[order]
    del order, held, lists
    fold = np.arange(len(table)) % FOLDS
    before, chain = np.zeros((len(table), 0)), []
    for category, name in zip(categories, names):
        label = table[name].to_numpy()
        link = _fit(category, rows, cells, before, label)
        chain.append(replace(link, cells=known[link.cells]))
        held = np.zeros(len(table))
        for k in range(FOLDS):
            inside = fold != k
            number, mine = np.cumsum(inside, dtype=np.int32) - 1, inside[rows]
            link = _fit(category, number[rows[mine]], cells[mine], before[inside], label[inside])
            number = np.cumsum(~inside, dtype=np.int32) - 1
            held[~inside] = link.log_odds(number[rows[~mine]], cells[~mine], before[~inside])
        before = np.column_stack([before, held])
    return chain


def score(df: DataFrame, chain: list[Link], text: str = "text") -> DataFrame:
    """Add a probability ``p_<category>`` for each model of the chain.

    A null or blank text is scored as one without words.  An empty chain adds nothing.
    """
    added = [f"p_{link.category}" for link in chain]
    names = [c for c in df.columns if c not in added]
    if not chain:
        return df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for _, n, rows, cells in word_cells(batch.column(names.index(text))):
                odds = np.zeros((n, 0))
                for link in chain:
                    odds = np.column_stack([odds, link.log_odds(rows, cells, odds)])
                scores.append(1 / (1 + np.exp(-odds)))
            found = np.concatenate(scores) if scores else np.zeros((0, len(chain)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in found.T]], names=[*names, *added])

    given = df.select(*[f"`{c}`" for c in names])
    schema = df.select(*[f"`{c}`" for c in names]).schema
    for name in added:
        schema = schema.add(name, "double")
    return given.mapInArrow(run, schema)


@keeps_columns("text", fixed=["doc_id"])
def drop_toxic(df: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), text: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose probability of the last category is below ``threshold``.

    Without any labelled document all rows stay.
    """
    chain = fit_chain(df, labels, categories, text=text)
    if not chain:
        return df
    return score(df, chain, text).where(F.col(f"p_{chain[-1].category}") < threshold).select(*[f"`{c}`" for c in df.columns])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality and of being toxic, and the decision."""
    documents, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    chain = fit_chain(documents, labels, ("quality", "toxic"))
    scored = score(documents.select("doc_id", "text"), chain)
    for column in ("p_quality", "p_toxic"):
        if column not in scored.columns:
            scored = scored.withColumn(column, F.lit(None).cast("double"))
    return scored.select("doc_id", "p_quality", "p_toxic", F.coalesce(F.col("p_toxic") >= 0.5, F.lit(False)).alias("is_toxic"))
