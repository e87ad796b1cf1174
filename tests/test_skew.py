"""One key holding a third of all rows: results stay exact and plans keep their shape.

The billing lines are made up for the test.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwatch.operators import skew
from billwatch.operators.baseline import fit_baseline
from billwatch.operators.quantiles import exact_median
from billwatch.operators.scoring import score_rows
from billwatch.sources.lines import valid_billing

SCHEMA = "line_id long, source_file string, line_no int, line string, ingested_at timestamp_ntz"


def _skewed_lines(spark, n=9000):
    rng = np.random.default_rng(7)
    t = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            region, month = "Hot", "2024-01"
        else:
            region, month = f"R{i % 7}", f"2024-0{1 + i % 9}"
        amount = float(np.round(rng.lognormal(10, 0.5), 2))
        rows.append((i, "f", i + 1, f",,,,,{month}-05,,,,{amount},,,,,,H{i % 5},{region}", t))
    repeated = ",,,,,2024-01-05,,,,100.0,,,,,,H0,Hot"
    rows += [(n + j, "g", j + 1, repeated, t) for j in range(n // 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(8)


def test_hot_group_is_fitted_and_scored_exactly(spark, scratch):
    lines = _skewed_lines(spark)
    valid = valid_billing(lines)
    baseline = fit_baseline(valid, with_count=True)
    baseline.write.mode("overwrite").parquet(f"{scratch}/baseline")
    stored = spark.read.parquet(f"{scratch}/baseline")
    pdf = valid.toPandas()
    hot = pdf[(pdf.region == "Hot") & (pdf.year_month == "2024-01")]["amount"].to_numpy()
    row = stored.where("region = 'Hot' AND year_month = '2024-01'").first()
    assert row.n == len(hot) == 3000 + 4500
    assert abs(row.mean - round(hot.mean(), 6)) < 1e-6 and abs(row.std_dev - round(hot.std(), 6)) < 1e-6
    scored = score_rows(valid, stored.drop("n"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    z = (hot - row.mean) / row.std_dev
    got = scored.where("region = 'Hot' AND year_month = '2024-01' AND is_anomaly").count()
    assert got == int((np.abs(z) >= 2.0).sum())


def test_median_of_the_hot_group_is_exact(spark):
    lines = _skewed_lines(spark)
    valid = valid_billing(lines).select("region", "year_month", "amount")
    med = {(r.region, r.year_month): r.median for r in exact_median(spark, valid, ["region", "year_month"],
                                                                      "amount").collect()}
    pdf = valid.toPandas()
    for (region, month), g in pdf.groupby(["region", "year_month"]):
        assert med[(region, month)] == float(np.median(g["amount"].to_numpy()))


def test_repeated_text_collapses_before_the_shuffle(spark, data_dir):
    lines = _skewed_lines(spark)
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert counts.where(F.col("line").endswith(",H0,Hot")).first().n >= 4500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_hospital_is_spread_over_tasks_without_broadcasts(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    rows = spark.range(20_000).selectExpr("id as line_id", "if(id % 2 = 0, 'Hot', concat('H', id % 4000)) as hospital",
                                          "if(id % 7 = 0, null, '2024-01') as year_month", "double(id % 100) as amount")
    baseline = rows.groupBy("hospital", "year_month").agg(F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("std_dev")).where(
        "hospital <> 'H1'")
    keys = ["hospital", "year_month"]
    # Small partitions stay apart, as large ones would.
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in off}
    for k, v in off.items():
        spark.conf.set(k, v)
    try:
        spread = score_rows(rows, baseline, keys=keys, how=how, spread=True)
        tasks = spread.where("hospital = 'Hot' and year_month is not null").select(F.spark_partition_id()).distinct().count()
        plain = score_rows(rows, baseline, keys=keys, how=how)
        assert spread.count() == plain.count() and spread.exceptAll(plain).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 2
