"""Trimmed baselines: groups trimmed by slots equal those trimmed in one task."""

import numpy as np
import pytest

from billwatch.operators import trimming


@pytest.fixture(scope="module")
def rows():
    """Amounts made up for the test: outliers in several sizes, ties, equal values and values that are not finite."""
    r = np.random.default_rng(8)
    groups = {"normal": r.normal(1000, 50, 4000), "heavy": r.lognormal(5, 1.5, 5000), "ties": r.integers(0, 4, 900).astype(float),
              "equal": np.full(500, 0.1), "far": np.concatenate([r.normal(0, 1, 3000), [1e9, -1e7, 1e5]]),
              "nan": np.array([1.0, 2.0, float("nan"), 900.0] * 50), "inf": np.array([1.0, float("inf")] * 50), "one": np.array([7.0])}
    return [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]


def result(df):
    return {r.k: (r["mean"], r.std_dev, r.n_kept, r.rounds) for r in df.collect()}


def test_slots_equal_whole_groups(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    whole = result(trimming.trimmed_baseline(spark, df, ["k"], "v", max_rounds=4))
    monkeypatch.setattr(trimming, "LOCAL_VALUES", 90)
    slotted = result(trimming.trimmed_baseline(spark, df, ["k"], "v", max_rounds=4))
    assert whole.keys() == slotted.keys() == {k for k, _ in rows} - {"none"}
    for key, expected in whole.items():
        np.testing.assert_allclose(slotted[key], expected, rtol=1e-9, atol=2e-6)
    assert whole["equal"][:3] == (0.1, 0, 500) and whole["nan"][2] == 200 and whole["inf"][2] == 100


def test_a_round_reads_only_the_ends_of_a_group(spark, rows, scratch):
    df = spark.createDataFrame(rows, "k string, v double").where("k = 'normal'")
    values, slots = trimming.slotted(spark, df, ["k"], "v", scratch)
    assert slots.count() == trimming.SLOTS and values.count() == 4000
    after = trimming.trimming_round(["k"])(values.where("slot in (0, 1, 30, 31)"), slots).first()
    exact = trimming.trim_values(np.array([v for k, v in rows if k == "normal"]), 2.0, 1)
    np.testing.assert_allclose([after["mean"], after.std_dev, after.kept], exact[:3], atol=2e-6)
