"""How quality filters interact: what each removes, in any order, and what it costs.

Every document gets one bit for each filter that it fails.  The bits of the text
filters come from one scan.  The filter for copies is an existential self-join: a
document fails it where some document with the same hash, the same text and a
smaller id exists.  Its ids are united with those of the other failures, and only
the counts of each combination of bits go on: every order of the filters follows
from them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table

#: Copies of one text that one join task compares; a larger group is split.
COPIES = 1000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


#: Conditions under which a text fails.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(_words(text))) < 50 * F.size(_words(text)),
    "C": lambda text: 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (id, text, hash1, hash2 and more) whose text a row with a smaller id has too.

    Texts are only compared where their hashes repeat.  The first id of each such text
    stands for all its copies, and a text with many copies is dealt over several tasks.
    """
    hashes = ["hash1", "hash2"]
    repeated = texts.groupBy(*hashes).agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1").select(
        *hashes, "least", F.ceil(F.col("n") / COPIES).cast("int").alias("parts"))
    spark = texts.sparkSession
    copies = materialize(spark, texts.join(materialize(spark, repeated, "repeated"), hashes), "copies")
    first = copies.groupBy(*hashes, "text").agg(F.min("id").alias("first"), F.max("parts").alias("parts")).select(
        *hashes, "text", "first", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part_no"))
    later = copies.where("id > least").withColumn("part_no", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    same = [later[c].eqNullSafe(first[c]) if c == "text" else later[c] == first[c] for c in (*hashes, "part_no", "text")]
    return later.join(first, [*same, first["first"] < later["id"]], "left_semi").select(texts.columns)


def failure_counts(df: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[Column], Column]] | None = None,
                   id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by ``part`` and combination of failed filters: ``failed``, ``n``, ``good`` and ``toxic``.

    Bit i of ``failed`` is the i-th of ``filters``, and the bit after them is being a later
    copy.  Every row is a document, repeated rows too.  A null text is an empty one, a null
    part the empty string, and a row without an id is never a later copy.  ``good`` and ``toxic``
    count documents that some row of ``labels`` gives quality 1 or toxic 1.
    """
    filters = TEXT_FILTERS if filters is None else filters
    texts = df.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                      F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("*", F.xxhash64("text").alias("hash1"), F.xxhash64(F.lit(1), "text").alias("hash2"))
    row = ["id", "part", "hash1", "hash2"]
    bits = sum((F.coalesce(fails(F.col("text")), F.lit(False)).cast("int") * (1 << i)
                for i, fails in enumerate(filters.values())), F.lit(0))
    failures = texts.select(*row, bits.alias("failed"), F.lit(1).alias("n")).unionByName(
        later_copies(texts).select(*row, F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("n")))
    # Repeated rows fail alike, so they are one group with its number of rows.
    documents = failures.groupBy(*row).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    known = labels.groupBy(F.col(f"`{id}`").alias("id")).agg(*[
        F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    return documents.join(known, "id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])


def filter_interactions(counts: DataFrame, names: str) -> DataFrame:
    """Apply the filters in every order: one row for each part, order and step.

    ``counts`` comes from :func:`failure_counts`, and ``names`` has one letter for each bit.  After
    each step there are ``kept`` documents, and its filter has ``removed`` some, among them
    ``good_lost`` and ``toxic_lost``.  Others that fail it were gone already (``redundant``), and
    ``unique_fails`` fail no other filter.  ``shapley`` is what the filter removes summed over all orders.
    """
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[b] for b in order), "step": step, "before": before, "own": 1 << bit})
            before |= 1 << bit
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, before int, own int>>")
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str | Column = "n") -> Column:
        return F.sum(F.when(condition, of if isinstance(of, Column) else F.col(of)).otherwise(0)).cast("long")

    # A document that fails m filters falls to each of them in one of m orders.
    share = F.col("n") * F.floor(F.lit(factorial(len(names))) / F.greatest(F.bit_count("failed"), F.lit(1)))
    return counts.select("*", F.inline(every)).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each language and order of five filters, what every step removes from the documents."""
    documents, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    return filter_interactions(materialize(spark, failure_counts(documents, labels), "failures"), "ABCDE")
