"""Resampled bands against the exact distribution of resampled means; values are made up for the test."""

from itertools import product

import numpy as np
import pytest

from billwatch.operators import resampling
from billwatch.plans import reports


def bands(spark, groups, partitions, **more):
    rows = [(k, i, float(v)) for k, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, id long, v double").repartition(partitions)
    return {r.k: r for r in resampling.mean_bands(spark, df, ["k"], "v", "id", **more).collect()}


def test_small_groups_keep_the_exact_distribution(spark):
    r = np.random.default_rng(2)
    groups = {f"g{n}": r.lognormal(3, 1.5, n) for n in (2, 3, 4, 5, 6)}
    groups |= {"one": [5.0], "equal": [0.1] * 7, "nan": [1.0, float("nan")], "inf": [1.0, float("inf"), 2.0]}
    found = bands(spark, groups, 3)
    for key, values in groups.items():
        row = found[key]
        assert row.n == len(values)
        if key in ("one", "nan", "inf"):
            assert row.band_low is None and row.band_high is None
        elif key == "equal":
            assert row.band_low == row.band_high == 0.1
        else:
            means = np.array([np.mean(v) for v in product(values, repeat=len(values))])
            slack = 1e-9 * max(values)
            assert np.mean(means <= row.band_low + slack) >= 0.005 and np.mean(means < row.band_low - slack) <= 0.06
            assert np.mean(means >= row.band_high - slack) >= 0.005 and np.mean(means > row.band_high + slack) <= 0.06
    again = bands(spark, groups, 7)
    assert all(again[k][3:] == found[k][3:] for k in groups)


@pytest.mark.parametrize("limit", [2000, 50])
def test_large_groups_agree_with_plain_resampling(spark, monkeypatch, limit):
    monkeypatch.setattr(resampling, "LOCAL_VALUES", limit)
    r = np.random.default_rng(3)
    groups = {"skewed": r.lognormal(3, 1.5, 1500), "plain": r.normal(100, 5, 400), "tiny": [1.0, 2.0, 9.0]}
    found, again = bands(spark, groups, 4), bands(spark, groups, 2)
    for key, values in groups.items():
        values = np.asarray(values)
        means = values[r.integers(0, len(values), (20_000, len(values)))].mean(axis=1)
        assert 0.005 <= np.mean(means <= found[key].band_low) and np.mean(means < found[key].band_low) <= 0.06
        assert 0.005 <= np.mean(means >= found[key].band_high) and np.mean(means > found[key].band_high) <= 0.06
        np.testing.assert_allclose(found[key][3:], again[key][3:], rtol=1e-12)


def test_trend_band_has_the_groups_of_the_trend(spark, data_dir):
    tables, keys = f"{data_dir}/sf0.001", ["region", "year_month"]
    band, trend = (q(spark, tables).toPandas().set_index(keys).sort_index() for q in (reports.resampled_trend_band, reports.monthly_region_trend))
    assert list(band.index) == list(trend.index) and (band.n == trend.n).all()
    np.testing.assert_allclose(band.mean_amount, trend.mean_amount)
    assert band.band_low.isna().equals(~(np.isfinite(trend.mean_amount) & (trend.n > 1)))
