"""Queries without an exact SQL statement, checked against brute force and their laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from billwatch.operators.quantiles import exact_median
from billwatch.plans import billing, reports
from billwatch.sources.lines import valid_billing


def _valid_pandas(spark, tables):
    return valid_billing(spark.read.parquet(f"{tables}/billing_lines.parquet"), with_hospital=True).toPandas()


def _fit(df):
    g = df.groupby(["region", "year_month"])["amount"]
    out = pd.DataFrame({"mean": g.mean(), "std": g.std(ddof=0)}).reset_index()
    out["mean"] = out["mean"].round(6)
    out["std"] = out["std"].round(6)
    return out


def test_iterative_trimmed_baseline_brute_force(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    kept = _valid_pandas(spark, tables)[["region", "year_month", "amount"]]
    rounds = 0
    while rounds < 20:
        rounds += 1
        b = _fit(kept)
        m = kept.merge(b, on=["region", "year_month"])
        with np.errstate(all="ignore"):
            z = (m["amount"] - m["mean"]) / m["std"]
        drop = (m["std"] != 0) & ~np.isnan(z) & (np.abs(z) >= 2.0)
        kept = m.loc[~drop, ["region", "year_month", "amount"]]
        if not drop.any():
            break
    expected = _fit(kept).set_index(["region", "year_month"])
    got = billing.iterative_trimmed_baseline(spark, tables).toPandas().set_index(["region", "year_month"])
    assert len(got) == len(expected)
    assert set(got["rounds"]) == {rounds}
    for key, row in expected.iterrows():
        g = got.loc[key]
        for a, b in ((g["mean"], row["mean"]), (g["std_dev"], row["std"])):
            assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("query,group,cols", [
    ("approx_yearly_amount_quantiles", "year", ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"))),
    ("approx_region_month_median", "year_month", ((0.25, "p25"), (0.5, "median"), (0.75, "p75"))),
])
def test_approximate_quantiles_within_rank_tolerance(spark, data_dir, query, group, cols):
    tables = f"{data_dir}/sf0.01"
    valid = _valid_pandas(spark, tables)
    valid = valid[np.isfinite(valid["amount"])]
    valid["year"] = valid["year_month"].str[:4]
    got = getattr(reports, query)(spark, tables).toPandas()
    for _, row in got.iterrows():
        values = np.sort(valid[(valid.region == row.region) & (valid[group] == row[group])]["amount"].to_numpy())
        n = len(values)
        assert row.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in cols:
            target = math.ceil(q * n)
            ranks = np.nonzero(values == row[col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= tol
        assert list(row[[c for _, c in cols]]) == sorted(row[[c for _, c in cols]])


def test_approximate_distinct_hospitals(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    valid = _valid_pandas(spark, tables)
    exact = valid.groupby("region")["hospital"].nunique()
    got = {r.region: r.hospitals_est for r in reports.approx_distinct_hospitals_per_region(spark, tables).collect()}
    for region, n in exact.items():
        assert got[region] == n if n <= 100 else abs(got[region] - n) <= 0.05 * n


def test_median_bracket_is_exact_on_many_ties(spark):
    rows = [("a", float(v)) for v in [5] * 5000 + list(range(3000))] + [("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "k string, amount double")
    got = {r.k: r.median for r in exact_median(spark, df, ["k"], "amount").collect()}
    assert got["b"] == 1.5
    assert got["a"] == float(np.median([5] * 5000 + list(range(3000))))


@pytest.mark.parametrize("around", [0.0, 0.4995, 0.97])
def test_a_wrong_first_bracket_still_gives_the_true_median(spark, around):
    r = np.random.default_rng(1)
    groups = {"wide": r.lognormal(3, 2, 5001), "ties": r.integers(0, 7, 3000).astype(float), "two": np.array([1.0, 2.0]),
              "gap": np.repeat([10.0, 90.0], 500), "one": np.array([4.0])}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, amount double")
    got = {r.k: (r.n, r.median) for r in exact_median(spark, df, ["k"], "amount", accuracy=1000, around=around).collect()}
    assert got == {k: (len(v), float(np.median(v))) for k, v in groups.items()}


def test_kept_rows_law_between_label_and_missing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    labeled = billing.label_billing_stored_baseline(spark, tables).select("line_id")
    missing = billing.billing_rows_without_baseline(spark, tables).select("line_id")
    valid = valid_billing(spark.read.parquet(f"{tables}/billing_lines.parquet")).select("line_id")
    assert labeled.intersect(missing).count() == 0
    assert labeled.union(missing).count() == valid.count()


def test_labeling_by_period_appends_and_reruns(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    first = billing.label_new_files_since(spark, tables, since="2021-01-01 00:00:00", until="2023-01-01 00:00:00",
                                          out=scratch).count()
    second = billing.label_new_files_since(spark, tables, since="2023-01-01 00:00:00", out=scratch).count()
    again = billing.label_new_files_since(spark, tables, since="2023-01-01 00:00:00", out=scratch).count()
    overlap = billing.label_new_files_since(spark, tables, since="2022-01-01 00:00:00", out=scratch).count()
    everything = billing.labeled_so_far(spark, scratch)
    whole = billing.label_billing_stored_baseline(spark, tables).count()
    assert everything.count() == everything.select("line_id").distinct().count() == whole
    assert first + second == whole and again == second < overlap < whole
    assert billing.label_new_files_since(spark, tables, since="2099-01-01 00:00:00", out=scratch).count() == 0


def test_fit_on_history_equals_the_full_run_when_both_inputs_are_the_same(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    lines = billing.billing_lines(spark, tables)
    counts = billing.fit_and_label(spark, lines, lines, scratch).collect()
    full = {r.region: r.anomaly_count for r in billing.full_anomaly_run(spark, tables).collect()}
    assert {r.region: r.anomaly_count for r in counts if r.anomaly_count} == full
    assert all(r.no_baseline == 0 for r in counts)


def test_merge_is_idempotent(spark, data_dir):
    from billwatch.operators.baseline import merge_baselines
    tables = f"{data_dir}/sf0.001"
    fitted = billing.fitted_baseline(spark, tables)
    once = merge_baselines(billing.stored_baseline(spark, tables), fitted)
    twice = merge_baselines(once.drop("source"), fitted)
    key = lambda df: sorted((r.region, r.year_month, str(r.mean), str(r.std_dev)) for r in df.collect())
    assert key(once) == key(twice)
