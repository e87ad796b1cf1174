"""Largest inner products against exact ones in plain Python integers."""

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwatch.llm import product_join

SCHEMA = "vec_id long, embedding array<double>, part string, tile string"


def brute_force(rows, k=5):
    vectors = {}
    for i, v, *_ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors[i] = [floor(256 * x) for x in v]
    out = []
    for q in sorted(i for i in vectors if i % 50 == 0):
        scores = sorted((-min(sum(a * b for a, b in zip(vectors[q], v)), 2 ** 63 - 1), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def found(spark, rows, **more):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in product_join.largest_products(df, F.col("vec_id") % 50 == 0, **more).collect())


def test_products_equal_brute_force_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(product_join, "GROUP_QUERIES", 9)
    monkeypatch.setattr(product_join, "STEP", 64)
    r = np.random.default_rng(4)
    x = r.normal(size=(1500, 8)) / 4
    x[100:600] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [None, 1.0]), (None, x[0].tolist()), (5200, [1.0, 2.0]),
             (5250, []), (5300, [0.5] * 30), (3, x[3].tolist()), (5301, [3e7] * 8), (5350, [3e7] * 8), (5400, [-2e6] * 8)]
    assert found(spark, rows) == brute_force(rows)


def test_far_groups_get_few_rows(spark):
    """Clusters made up for the test lie in different directions, so that most rows are not copied."""
    r = np.random.default_rng(6)
    centres = 4 * np.eye(8)
    rows = [(i, (centres[i % 8] + r.normal(size=8) / 50).tolist()) for i in range(4000)]
    assert found(spark, rows) == brute_force(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    data = product_join.whole_vectors(df, F.col("vec_id") % 50 == 0, "vec_id", "embedding", 256)
    pivots = np.floor(256 * np.array([v for _, v in rows[:64]]))
    near = product_join.cell_summaries(data, pivots, 6)
    grouped = product_join.grouped_queries(data.where("asks"), pivots, near, pivots[:8], 5).toPandas().groupby("near")
    groups = product_join.Groups(pivots[list(grouped.groups)], grouped.away.max().to_numpy(), grouped.reached.min().to_numpy(),
                                 np.ones(len(grouped), int))
    assert product_join.needed_rows(data, groups).count() < 2 * len(rows) < len(rows) * len(grouped)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_rows(spark, count):
    rows = [(50 * i, [1.0, float(i)]) for i in range(count)]
    assert found(spark, rows) == brute_force(rows)
