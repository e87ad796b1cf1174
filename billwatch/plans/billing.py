"""Named queries over billing, baseline and labeled lines.

Each function takes a session and the folder holding the tables
(``billing_lines``, ``baseline_lines``, ``labeled_lines``,
``health_regions`` as ``<name>.parquet``) and returns a DataFrame.  Queries
that run a job write its outputs to a fresh folder under the shared work
folder (see :mod:`billwatch.session`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.functions.dates import previous_month, valid_year_month
from billwatch.operators.baseline import (
    compare_baselines,
    fit_baseline,
    merge_baselines,
    month_over_month,
)
from billwatch.operators.counting import count_if, label_counters, reject_counters
from billwatch.operators.scoring import DEFAULT_THRESHOLD, is_flagged, score_rows, z_score
from billwatch.operators.trimming import trimmed_baseline
from billwatch.plans.jobs import (
    LABELED_COLUMNS,
    anomaly_pipeline,
    classify_slim,
    count_job,
    count_paths,
    fit_job,
    label_job,
    write_counters,
)
from billwatch.plans.staging import materialize
from billwatch.session import run_folder
from billwatch.sinks.text import is_complete, read_quarantine, write_baseline_text, write_counts_text, write_quarantine
from billwatch.sources.lines import (
    classify_billing_lines,
    load_stored_baseline as load_baseline_lines,
    parse_labeled_lines,
    parse_stored_baseline,
    valid_billing,
)
from billwatch.sources.tables import read_table, read_text_lines


def billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "billing_lines")


def stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    return load_baseline_lines(read_table(spark, tables, "baseline_lines"))


def fitted_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted region-month baseline, materialized so it can be measured and broadcast."""
    baseline = fit_baseline(valid_billing(billing_lines(spark, tables)))
    return materialize(spark, baseline, "fitted-baseline")


# --- parsing, quarantine, counters -------------------------------------------------------


def parse_billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every billing line typed: field count, month, amount, region and reject reason."""
    parsed = classify_billing_lines(billing_lines(spark, tables), keep_line=False)
    return parsed.select("line_id", "source_file", "line_no", "field_count", "region",
                         "admission_date", "year_month", "amount", "reason")


def quarantine_billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected billing lines verbatim with their first failing rule, from the fit job's side output."""
    fit = fit_job(spark, billing_lines(spark, tables), run_folder(spark, "fit"))
    return read_quarantine(spark, fit.paths["quarantine"])


def fit_job_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Total billing lines and rejects by reason, in one pass."""
    parsed = classify_billing_lines(billing_lines(spark, tables), keep_line=False)
    return parsed.agg(*reject_counters())


def fit_region_month_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Run the fit job (baseline text, quarantine, counters) and return the baseline."""
    return fit_job(spark, billing_lines(spark, tables), run_folder(spark, "fit")).table


def load_stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """The stored baseline, typed, the last line of a repeated key winning."""
    return stored_baseline(spark, tables)


# --- labeling and counting ---------------------------------------------------------------


def label_billing_fitted_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on the billing lines, then label the same lines against that baseline."""
    out = run_folder(spark, "label-fitted")
    lines = billing_lines(spark, tables)
    fit = fit_job(spark, lines, out)
    return label_job(spark, lines, fit.table, out).table


def label_billing_stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Label billing lines against the stored baseline, as for new data."""
    out = run_folder(spark, "label-stored")
    return label_job(spark, billing_lines(spark, tables), stored_baseline(spark, tables), out).table


def label_job_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Labeling counters against the stored baseline, in one pass over the lines."""
    parsed = classify_billing_lines(billing_lines(spark, tables), keep_line=False)
    scored = score_rows(parsed, stored_baseline(spark, tables), how="left")
    return scored.agg(*label_counters())


def count_anomalies_from_labeled_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Run the count job over labeled text lines and return counts per region."""
    counts = count_job(spark, read_table(spark, tables, "labeled_lines"), run_folder(spark, "count")).table
    return counts.orderBy("region")


def count_job_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Total and malformed labeled lines, and how many lines are counted."""
    parsed = parse_labeled_lines(read_table(spark, tables, "labeled_lines"))
    return parsed.agg(F.count(F.lit(1)).alias("total_lines"),
                      count_if(F.col("reason").isNotNull()).alias("malformed_line"),
                      count_if(F.col("counted")).alias("counted"))


def quarantine_labeled_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Labeled lines the count job cannot read (fewer than 5 fields), verbatim."""
    parsed = parse_labeled_lines(read_table(spark, tables, "labeled_lines"))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def full_anomaly_run(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, label and count in one application; anomaly counts per region."""
    return anomaly_pipeline(spark, billing_lines(spark, tables), run_folder(spark, "full-run")).counts


def full_anomaly_run_stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Label and count against the stored baseline; anomaly counts per region."""
    result = anomaly_pipeline(spark, billing_lines(spark, tables), run_folder(spark, "full-run-stored"),
                              baseline=stored_baseline(spark, tables))
    return result.counts


def billing_rows_without_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Valid billing lines whose region and month have no stored baseline entry."""
    valid = valid_billing(billing_lines(spark, tables))
    keys = stored_baseline(spark, tables).select("region", "year_month")
    missing = valid.join(keys, ["region", "year_month"], "left_anti")
    return missing.select("line_id", "region", "year_month", "amount")


# --- baseline maintenance ----------------------------------------------------------------


def baseline_text_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fitted baseline as text, read it back with the stored-baseline loader."""
    folder = run_folder(spark, "baseline-text")
    write_baseline_text(fitted_baseline(spark, tables), folder)
    return load_baseline_lines(read_text_lines(spark, folder))


def sorted_baseline_export(spark: SparkSession, tables: str, files: int | None = None) -> DataFrame:
    """Write the fitted baseline as text in key order across its files; each line read back with its position."""
    folder = run_folder(spark, "baseline-export")
    write_baseline_text(fitted_baseline(spark, tables), folder, files)
    lines = read_text_lines(spark, folder)
    sizes = lines.groupBy("source_file").agg(F.count("*").alias("n"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("source_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = lines.join(offsets, "source_file").select((F.col("offset") + F.col("line_no")).alias("position"), "line")
    return parse_stored_baseline(placed, order_col="position")


def merge_fitted_into_stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the fitted baseline into the stored one and write it as the new stored baseline."""
    folder = run_folder(spark, "merged-baseline")
    merged = materialize(spark, merge_baselines(stored_baseline(spark, tables),
                                                fitted_baseline(spark, tables)), "merged",
                         path=f"{folder}/table")
    write_baseline_text(merged, f"{folder}/text")
    return merged


def compare_fitted_vs_stored_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """New, missing and changed region-months between the fitted and stored baselines."""
    return compare_baselines(fitted_baseline(spark, tables), stored_baseline(spark, tables))


LABELED_SCHEMA = ("line_id BIGINT, region STRING, year_month STRING, amount DOUBLE, z_score DOUBLE, is_anomaly BOOLEAN, "
                  "ingested_at TIMESTAMP_NTZ, run BIGINT")


def label_new_files_since(spark: SparkSession, tables: str, since: str = "2024-01-01 00:00:00",
                          until: str | None = None, out: str | None = None) -> DataFrame:
    """Label only files uploaded in ``[since, until)`` and add them to the labeled output.

    Each run appends its lines and, once they are written, a list of disjoint periods with
    the run that counts for each: the earlier list, cut where this run's period lies, and that
    period.  So periods may overlap, and a rerun replaces its period even when
    it finds no lines.  Earlier runs' files are never rewritten.
    """
    target = out or run_folder(spark, "labeled-by-period")
    period = [F.to_timestamp_ntz(F.lit(since)), F.to_timestamp_ntz(F.lit(until or "9999-12-31 00:00:00"))]
    arrived = (F.col("ingested_at") >= period[0]) & (F.col("ingested_at") < period[1])
    lines = classify_billing_lines(billing_lines(spark, tables).where(arrived), keep_line=False).where("reason is null")
    scored = score_rows(lines, stored_baseline(spark, tables))
    run = time.time_ns()
    scored.select(*LABELED_COLUMNS, "ingested_at").write.parquet(f"{target}/lines/run={run}")
    periods = spark.range(1).select(period[0].alias("since"), period[1].alias("until"), F.lit(run).alias("run"))
    if is_complete(spark, f"{target}/periods"):
        earlier = current_periods(spark, target)
        before = earlier.withColumn("until", F.least("until", period[0]))
        after = earlier.withColumn("since", F.greatest("since", period[1]))
        periods = before.union(after).where("since < until").union(periods)
    periods.withColumn("version", F.lit(run)).write.mode("append").partitionBy("version").parquet(f"{target}/periods")
    return labeled_so_far(spark, target).where(arrived).select(*LABELED_COLUMNS)


def current_periods(spark: SparkSession, out: str) -> DataFrame:
    """Disjoint upload periods ``since`` to ``until`` (exclusive) with the ``run`` whose lines count."""
    periods = spark.read.schema("since TIMESTAMP_NTZ, until TIMESTAMP_NTZ, run BIGINT, version BIGINT").parquet(f"{out}/periods")
    return periods.where(F.col("version") == periods.agg(F.max("version")).first()[0]).drop("version")


def labeled_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All lines labeled by finished runs of :func:`label_new_files_since`, each upload by its latest run."""
    lines = spark.read.schema(LABELED_SCHEMA).parquet(f"{out}/lines")
    periods = current_periods(spark, out).withColumnRenamed("run", "counts")
    return lines.join(periods, (F.col("run") == F.col("counts")) & (F.col("ingested_at") >= F.col("since"))
                      & (F.col("ingested_at") < F.col("until")), "left_semi")


def fit_history_label_new_run(spark: SparkSession, tables: str, cutoff: str = "2023-01-01 00:00:00",
                              baseline: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Fit on lines uploaded before ``cutoff``, label the others and count their anomalies per region.

    A supplied ``baseline`` takes the place of the fitted one.
    """
    lines, before = billing_lines(spark, tables), F.col("ingested_at") < F.to_timestamp_ntz(F.lit(cutoff))
    return fit_and_label(spark, lines.where(before), lines.where(~before), out or run_folder(spark, "history-run"), baseline)


def fit_and_label(spark: SparkSession, history: DataFrame, new: DataFrame, out: str,
                  baseline: DataFrame | None = None) -> DataFrame:
    """Fit a baseline on ``history``, label ``new`` lines against it (or the one supplied), and count anomalies.

    Writes the outputs of the fit, label and count jobs below ``out``, the rejected lines and the
    counters of both inputs among them; the fit's are written with a supplied baseline, too.  Returns, for
    each region with valid new lines, how many there are, how many have no baseline, and how many are flagged.
    """
    if baseline is not None:
        # Stored first, since it may be an earlier run's output in this very folder.
        baseline = materialize(spark, baseline, "supplied-baseline")
    fitted = fit_job(spark, history, out).table
    baseline = fitted if baseline is None else baseline
    classified = materialize(spark, classify_slim(new), "new-lines", path=f"{out}/new_lines")
    write_quarantine(classified.where("reason is not null"), f"{out}/new_quarantine")
    label_job(spark, new, baseline, out, classified=classified)
    scored = score_rows(classified.where("reason is null"), baseline, how="left")
    paths = count_paths(out)
    counts = materialize(spark, scored.groupBy("region").agg(
        F.count("*").alias("valid_lines"), F.count_if(~F.col("has_baseline")).alias("no_baseline"),
        F.count_if(F.col("has_baseline") & F.col("is_anomaly")).alias("anomaly_count")), "counts", path=paths["counts_table"])
    write_counts_text(counts.where("anomaly_count > 0").select("region", "anomaly_count"), paths["counts"])
    total = counts.agg(F.sum(F.col("valid_lines") - F.col("no_baseline")), F.sum("anomaly_count")).first()
    # Labeled lines that were never text cannot be malformed.
    write_counters(spark, {"total_lines": total[0] or 0, "malformed_line": 0, "counted": total[1] or 0}, paths["counters"])
    return counts


def label_against_previous_month_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Score each month's lines against the region's baseline of the month before."""
    valid = valid_billing(billing_lines(spark, tables))
    valid = valid.where(valid_year_month(F.col("year_month")))
    prior = fitted_baseline(spark, tables).withColumnRenamed("year_month", "baseline_month")
    rows = valid.withColumn("baseline_month", previous_month(F.col("year_month")))
    scored = score_rows(rows, prior, keys=("region", "baseline_month"))
    return scored.select("line_id", "region", "year_month", "baseline_month", "amount",
                         "z_score", "is_anomaly")


def nonfinite_amount_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Region-months holding a NaN or infinite amount, and their sizes."""
    valid = valid_billing(billing_lines(spark, tables))
    nonfinite = F.isnan("amount") | F.col("amount").isin(float("inf"), float("-inf"))
    groups = valid.groupBy("region", "year_month").agg(count_if(nonfinite).alias("nonfinite_lines"),
                                                       F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("nonfinite_lines") > 0)


def zero_deviation_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Region-months whose rounded deviation is 0: every line there is flagged."""
    fitted = fit_baseline(valid_billing(billing_lines(spark, tables)), with_count=True)
    return fitted.where(F.col("std_dev") == 0).select("region", "year_month", "n", "mean")


def baseline_drift_month_over_month(spark: SparkSession, tables: str) -> DataFrame:
    """Each region's baseline mean against the calendar month before."""
    return month_over_month(fitted_baseline(spark, tables))


def iterative_trimmed_baseline(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD,
                               max_rounds: int = 20) -> DataFrame:
    """Refit the baseline without the lines it flags until no line is removed."""
    valid = valid_billing(billing_lines(spark, tables)).select("region", "year_month", "amount")
    return trimmed_baseline(spark, valid, ["region", "year_month"], "amount", threshold, max_rounds)


# --- hospital baseline ---------------------------------------------------------------------


def fit_hospital_month_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population deviation per hospital and month (a finer baseline)."""
    valid = valid_billing(billing_lines(spark, tables), with_hospital=True)
    return fit_baseline(valid, keys=("hospital", "year_month"), with_count=True)


def label_hospital_month_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Score every valid line against its hospital's baseline for the month.

    The hospital baseline can be large (one row per hospital and month), so
    it is materialized and Spark picks the join by its measured size; in a
    shuffle join adaptive execution splits the partition of the one very
    large hospital.
    """
    valid = valid_billing(billing_lines(spark, tables), with_hospital=True)
    baseline = materialize(spark, fit_baseline(valid, keys=("hospital", "year_month")), "hospital-baseline")
    scored = score_rows(valid, baseline, keys=("hospital", "year_month"))
    return scored.select("line_id", "hospital", "year_month", "amount", "z_score", "is_anomaly")


def label_stored_hospital_baseline(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Score every valid line against its hospital's stored baseline, or its region's where the hospital has none.

    Writes the labeled lines and, as a counter, how many lines have neither.
    The hospital baseline grows with the hospitals, so Spark picks the join by
    its measured size.
    """
    target = out or run_folder(spark, "label-stored-hospital")
    hospitals = materialize(spark, load_baseline_lines(
        read_table(spark, tables, "hospital_baseline_lines"), order_col="line_id", group="hospital"), "hospital-baseline")
    regions = materialize(spark, stored_baseline(spark, tables), "region-baseline")
    stats = F.struct("mean", "std_dev")
    rows = valid_billing(billing_lines(spark, tables), with_hospital=True).join(
        hospitals.select("hospital", "year_month", stats.alias("_own")), ["hospital", "year_month"], "left").join(
        regions.select("region", "year_month", stats.alias("_region")), ["region", "year_month"], "left")
    level = F.when(F.col("_own").isNotNull(), "hospital").when(F.col("_region").isNotNull(), "region")
    rows = rows.withColumns({"level": level, "_used": F.coalesce("_own", "_region")})
    z = z_score(F.col("amount"), F.col("_used.mean"), F.col("_used.std_dev"))
    missing = Observation("stored-hospital")
    labeled = rows.observe(missing, count_if(F.col("level").isNull()).alias("no_baseline_found")).where("level is not null").select(
        "line_id", "hospital", "region", "year_month", "level", "amount", z.alias("z_score"),
        is_flagged(z, F.col("_used.std_dev")).alias("is_anomaly"))
    labeled = materialize(spark, labeled, "labeled", path=f"{target}/labeled_table")
    write_counters(spark, missing.get, f"{target}/label_counters")
    return labeled
