"""Keep a run's baseline, labels and counts up to date as billing files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.operators.baseline import fit_baseline
from billwatch.operators.counting import count_if
from billwatch.operators.scoring import score_rows
from billwatch.plans.staging import materialize
from billwatch.session import run_folder
from billwatch.sinks.text import exists, write_counts_text, write_table
from billwatch.sources.lines import valid_billing
from billwatch.sources.tables import read_table

KEYS = ["region", "year_month"]
LABELED = "line_id BIGINT, amount DOUBLE, z_score DOUBLE, is_anomaly BOOLEAN, region STRING, year_month STRING"
BASELINE = "mean DOUBLE, std_dev DOUBLE, lines BIGINT, anomaly_count BIGINT, region STRING, year_month STRING"


def _replace_months(df: DataFrame, path: str) -> None:
    """Write the region-months in ``df``, grouped by them, over their earlier versions and leave all others alone."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*KEYS).parquet(path)


def update_run(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Add billing lines to the run in ``out`` (a new one, if there is none) and return the changed region-months.

    ``out`` holds ``labeled`` and ``baseline``, a folder for each region-month, and
    the counts per region.  A region-month with new valid lines is fitted and
    labeled again from its labeled lines and the new ones; no other is read or
    written.  Lines that are already labeled are not added again, so an
    update can be repeated, also after a stop: labels, which decide what is new,
    are replaced after the baseline, and counts are always summed anew.
    """
    labeled, baseline = f"{out}/labeled", f"{out}/baseline"
    arrived = materialize(spark, valid_billing(lines), "arrived").withColumn("was", F.lit(None).cast("boolean"))
    if exists(spark, labeled):  # replacing single months leaves no marker of a finished write
        earlier = spark.read.schema(LABELED).parquet(labeled).join(arrived.select(*KEYS).distinct(), KEYS, "left_semi")
        arrived = arrived.join(earlier.select(*KEYS, "line_id"), [*KEYS, "line_id"], "left_anti")
        months = materialize(spark, arrived.select(*KEYS).distinct(), "months")
        earlier = earlier.join(months, KEYS, "left_semi").withColumn("was", F.col("is_anomaly"))
        arrived = arrived.unionByName(earlier.select(*arrived.columns))
    rows = materialize(spark, arrived, "rows")
    fitted = materialize(spark, fit_baseline(rows), "fitted")
    scored = materialize(spark, score_rows(rows, fitted), "scored")
    now, was = F.col("is_anomaly"), F.col("was")
    changes = materialize(spark, scored.groupBy(*KEYS).agg(
        count_if(was.isNotNull()).alias("old_lines"), count_if(was.isNull()).alias("new_lines"),
        count_if(~was & now).alias("newly_flagged"), count_if(was & ~now).alias("cleared"),
        count_if(was.isNull() & now).alias("new_flagged"), count_if(now).alias("anomaly_count")).join(fitted, KEYS), "changes")
    # One row a month: spread over all cores, since each is a file.  Labeled lines are grouped
    # by size, so that a large month is written by several tasks.
    statistics = changes.select("mean", "std_dev", (F.col("old_lines") + F.col("new_lines")).alias("lines"), "anomaly_count", *KEYS)
    _replace_months(statistics.repartition(spark.sparkContext.defaultParallelism, *KEYS), baseline)
    _replace_months(scored.select("line_id", "amount", "z_score", "is_anomaly", *KEYS).hint("rebalance", *KEYS), labeled)
    counts = spark.read.schema(BASELINE).parquet(baseline).groupBy("region").agg(
        F.sum("anomaly_count").alias("anomaly_count")).where("anomaly_count > 0")
    write_table(counts, f"{out}/counts_table")
    write_counts_text(spark.read.parquet(f"{out}/counts_table"), f"{out}/counts")
    return changes.select(*KEYS, "old_lines", "new_lines", "mean", "std_dev", "newly_flagged", "cleared", "new_flagged")


def update_run_with_new_files(spark: SparkSession, tables: str, cutoff: str = "2024-07-01 00:00:00",
                              out: str | None = None) -> DataFrame:
    """Run over the lines uploaded before ``cutoff``, then update that run with all others."""
    target = out or run_folder(spark, "updated-run")
    lines = read_table(spark, tables, "billing_lines")
    old = F.col("ingested_at") < F.to_timestamp_ntz(F.lit(cutoff))
    update_run(spark, lines.where(old), target)
    return update_run(spark, lines.where(~old), target)
