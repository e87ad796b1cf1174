"""Pairs of names that are probably the same: equal after folding, or one edit apart."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.plans.staging import materialize

_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_BASE = 0x9E3779B97F4A7C15


def fold(name: str) -> str:
    """Lower case without accents, each run of white space one space."""
    parts = unicodedata.normalize("NFD", name.lower())
    return _SPACES.sub(" ", "".join(c for c in parts if unicodedata.category(c) != "Mn"))


def shortened(text: str) -> np.ndarray:
    """Hashes of the text and of the text without each one of its characters.

    Texts one edit apart share such a hash.  All are computed from prefix sums,
    so a long text takes time in proportion to its length.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    codes = codes * codes * np.uint64(0xBF58476D1CE4E5B9) + codes
    power = np.full(len(codes) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1])])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
    return np.unique(np.append(without, sums[-1])).view(np.int64)


def close_names(names: DataFrame) -> DataFrame:
    """From ``name, rows`` (names unique) to ``name_a, name_b, edits, rows_a, rows_b``.

    One row for each pair of names whose folded forms are equal (``edits`` 0) or one
    inserted, deleted or replaced character apart (1); ``name_a`` is first by code
    point.  Null names have no pair.  Only folded forms that share a shortened form are
    compared.
    """
    spark = names.sparkSession

    @F.pandas_udf("string")
    def folded(values: pd.Series) -> pd.Series:
        return values.map(fold)

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [shortened(t) for t in batch["folded"]]
            yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(), [len(h) for h in hashes]),
                                "form": np.concatenate(hashes) if hashes else np.empty(0, np.int64)})

    given = materialize(spark, names.where("name is not null").select("name", "rows", folded("name").alias("folded")), "folded-names")
    texts = materialize(spark, given.select("folded").distinct().withColumn("key", F.md5("folded")), "folds")
    shorter = materialize(spark, texts.mapInPandas(forms, "key string, form long"), "short-forms")
    near = shorter.withColumnRenamed("key", "a").join(shorter.withColumnRenamed("key", "b"), "form").where("a < b").select("a", "b").distinct()
    sides = [texts.select(F.col("key").alias(k), F.col("folded").alias(f"folded_{k}")) for k in ("a", "b")]
    near = near.join(sides[0], "a").join(sides[1], "b").where(F.levenshtein("folded_a", "folded_b", 1) == 1)
    one, other = (given.select(F.col("folded").alias(f"folded_{k}"), F.struct("name", "rows").alias(k)) for k in ("a", "b"))
    apart = near.select("folded_a", "folded_b").join(one, "folded_a").join(other, "folded_b").select("a", "b", F.lit(1).alias("edits"))
    same = one.join(other, F.col("folded_a") == F.col("folded_b")).where("a.name < b.name").select("a", "b", F.lit(0).alias("edits"))
    first, last = F.least("a", "b"), F.greatest("a", "b")  # structs compare by name first
    return apart.union(same).select(first["name"].alias("name_a"), last["name"].alias("name_b"), "edits",
                                    first["rows"].alias("rows_a"), last["rows"].alias("rows_b"))
