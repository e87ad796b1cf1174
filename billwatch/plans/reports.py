"""Reports and data-quality queries over billing lines.

Scores come from the labeling of every valid line against the baseline
fitted on the same lines; the charts of the anomaly study are reduced to the
tables behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.functions.dates import month_start, valid_year_month
from billwatch.functions.numbers import round_half_away
from billwatch.operators.baseline import fit_baseline
from billwatch.operators.counting import count_flags, count_if, reject_counters
from billwatch.operators.quantiles import approx_quantiles, competition_rank, exact_median
from billwatch.operators.resampling import mean_bands
from billwatch.operators.scoring import DEFAULT_THRESHOLD, score_rows, z_score
from billwatch.plans.staging import materialize
from billwatch.sources.lines import classify_billing_lines, valid_billing
from billwatch.sources.tables import read_table


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_billing(read_table(spark, tables, "billing_lines"), with_hospital=True)


def labeled_fitted(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every valid line scored against the region-month baseline fitted on the same lines.

    The baseline is materialized first, so Spark measures it and broadcasts
    it; the lines are scanned twice (fit, then score) and never shuffled.
    """
    valid = _valid(spark, tables)
    baseline = materialize(spark, fit_baseline(valid), "fitted-baseline")
    return score_rows(valid, baseline, threshold=threshold)


def monthly_region_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Mean amount per region and month with a 95% normal-approximation band."""
    g = _valid(spark, tables).groupBy("region", "year_month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"))
    half = F.lit(1.96) * F.col("std_amount") / F.sqrt(F.col("n"))
    return g.select("region", "year_month", month_start(F.col("year_month")).alias("month_start"),
                    "n", "mean_amount", "std_amount",
                    F.when(F.col("std_amount").isNotNull(), F.col("mean_amount") - half).alias("band_low"),
                    F.when(F.col("std_amount").isNotNull(), F.col("mean_amount") + half).alias("band_high"))


def resampled_trend_band(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Mean amount per region and month with the 95% band of 1000 resamples, which a few huge bills do not distort."""
    bands = mean_bands(spark, _valid(spark, tables), ["region", "year_month"], "amount", "line_id", seed=seed)
    return bands.withColumnRenamed("mean", "mean_amount")


def zscore_series(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One point per scored line with the threshold lines, the data behind the score chart."""
    s = labeled_fitted(spark, tables, threshold)
    return s.select("line_id", month_start(F.col("year_month")).alias("month_start"), "region",
                    "z_score", "is_anomaly", F.lit(float(threshold)).alias("upper_line"),
                    F.lit(-float(threshold)).alias("lower_line"))


def region_counts(spark: SparkSession, tables: str) -> DataFrame:
    return count_flags(labeled_fitted(spark, tables))


def region_anomaly_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Regions by anomaly count; tied regions share a rank."""
    return competition_rank(region_counts(spark, tables), "anomaly_count") \
        .select("region", "anomaly_count", "rank")


def anomalies_per_million(spark: SparkSession, tables: str) -> DataFrame:
    """Anomalies per million inhabitants of each region (NULL without a population)."""
    pops = read_table(spark, tables, "health_regions").select("region", "population")
    joined = region_counts(spark, tables).join(pops, "region", "left")
    per_million = F.when(F.col("population").isNull() | (F.col("population") == 0), F.lit(None)) \
        .otherwise(F.col("anomaly_count") * 1000000.0 / F.col("population"))
    return joined.select("region", "anomaly_count", "population", per_million.alias("per_million"))


def attach_region_population(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid billing line with its region's population (NULL for unknown spellings)."""
    pops = read_table(spark, tables, "health_regions").select("region", "population")
    return _valid(spark, tables).join(pops, "region", "left").select("line_id", "region", "population")


def _finite(df: DataFrame) -> DataFrame:
    return df.where(~F.isnan("amount") & ~F.col("amount").isin(float("inf"), float("-inf")))


def yearly_amount_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count, minimum, exact median and maximum of finite amounts per region and year."""
    rows = _finite(_valid(spark, tables)).select("region", F.substring("year_month", 1, 4).alias("year"),
                                                 "amount")
    med = exact_median(spark, rows, ["region", "year"], "amount",
                       materialize=lambda df: materialize(spark, df, "median-brackets"))
    return med.select("region", "year", "n", F.col("min_value").alias("min_amount"),
                      F.col("median").alias("median_amount"), F.col("max_value").alias("max_amount"))


def approx_yearly_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of finite amounts per region and year."""
    rows = _finite(_valid(spark, tables)).select("region", F.substring("year_month", 1, 4).alias("year"),
                                                 "amount")
    return approx_quantiles(rows, ["region", "year"], "amount",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})


def approx_region_month_median(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and interquartile range per region and month."""
    q = approx_quantiles(_finite(_valid(spark, tables)), ["region", "year_month"], "amount",
                         {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return q.withColumn("iqr", F.col("p75") - F.col("p25"))


def approx_distinct_hospitals_per_region(spark: SparkSession, tables: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct hospitals per region from mergeable HLL sketches.

    Sketches are built per partition and merged, so the estimate costs one
    small row per region and partition in the shuffle.  Small counts are kept
    exactly by the sketch's list and set modes.
    """
    v = _valid(spark, tables)
    sketches = v.groupBy("region").agg(F.hll_sketch_agg("hospital", lg_config_k).alias("_s"))
    return sketches.select("region", F.hll_sketch_estimate("_s").alias("hospitals_est"))


def anomalies_per_region_month(spark: SparkSession, tables: str) -> DataFrame:
    """Scored and flagged lines per region and month."""
    s = labeled_fitted(spark, tables)
    return s.groupBy("region", "year_month").agg(F.count(F.lit(1)).alias("labeled_rows"),
                                                 count_if(F.col("is_anomaly")).alias("anomaly_count"))


def anomaly_rate_per_region(spark: SparkSession, tables: str) -> DataFrame:
    """Share of scored lines flagged per region."""
    s = labeled_fitted(spark, tables)
    g = s.groupBy("region").agg(F.count(F.lit(1)).alias("labeled_rows"),
                                count_if(F.col("is_anomaly")).alias("anomaly_count"))
    return g.withColumn("rate", F.col("anomaly_count") / F.col("labeled_rows"))


def anomaly_tails_per_region(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each region's flags split into high amounts, low amounts and zero-deviation groups."""
    s = labeled_fitted(spark, tables, threshold).where(F.col("is_anomaly"))
    return s.groupBy("region").agg(count_if(F.col("z_score") >= threshold).alias("high"),
                                   count_if(F.col("z_score") <= -threshold).alias("low"),
                                   count_if(F.col("std_dev_zero")).alias("zero_deviation"))


def zscore_histogram(spark: SparkSession, tables: str, width: float = 0.5) -> DataFrame:
    """Finite z-scores per region in buckets of ``width`` (bucket_low inclusive)."""
    s = labeled_fitted(spark, tables)
    finite = s.where(~F.isnan("z_score") & ~F.col("z_score").isin(float("inf"), float("-inf")))
    bucket = (F.floor(F.col("z_score") / width) * width).cast("double")
    return finite.groupBy("region", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("n"))


def top_hospitals_by_anomalies(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """Hospitals with the most flagged lines: every hospital whose rank is at most ``top``."""
    s = labeled_fitted(spark, tables).where(F.col("is_anomaly"))
    counts = s.groupBy("hospital").agg(F.count(F.lit(1)).alias("anomaly_count"))
    ranked = competition_rank(counts, "anomaly_count")
    return ranked.where(F.col("rank") <= top).select("hospital", "anomaly_count", "rank")


def region_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Regions written in more than one way (compared in lower case) in valid lines."""
    per_spelling = _valid(spark, tables).groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
    folded = per_spelling.groupBy(F.lower("region").alias("folded")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"))
    return folded.where(F.col("spellings") >= 2)


def duplicate_billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line texts occurring more than once, how often, and the first line_id.

    Two passes keep the shuffle small: lines are first counted by a 64-bit
    hash and their length (16 bytes a row instead of the whole text), and
    only lines whose hash occurs twice or more are grouped by their exact
    text.  Hash collisions are therefore harmless; every count is exact.
    Both passes aggregate partially, so a text repeated across a third of the
    table collapses before the shuffle.
    """
    lines = read_table(spark, tables, "billing_lines").select(
        "line_id", "line", F.xxhash64("line").alias("_h"), F.length("line").alias("_n"))
    repeated = lines.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    candidates = lines.join(materialize(spark, repeated.select("_h", "_n"), "repeated-hashes"),
                            ["_h", "_n"], "left_semi")
    g = candidates.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                       F.min("line_id").alias("first_line_id"))
    return g.where(F.col("occurrences") > 1)


def billing_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploaded file: lines, valid lines and rejects by reason."""
    parsed = classify_billing_lines(read_table(spark, tables, "billing_lines"), keep_line=False)
    return file_quality(parsed)


def file_quality(parsed: DataFrame) -> DataFrame:
    """Per-file line and reject counts of classified billing lines."""
    g = parsed.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"), *reject_counters(),
                                          count_if(F.col("reason").isNull()).alias("valid_lines"))
    return g.select("source_file", "ingested_at", "total_lines", "valid_lines", "malformed_line",
                    "invalid_fields", "invalid_billing_amount")


def anomaly_persistence_per_region(spark: SparkSession, tables: str) -> DataFrame:
    """Months with z-score flags per region and the longest run of consecutive flagged months.

    Only flags from a nonzero deviation count (a one-line group is always
    flagged and says nothing about persistence), and only ``YYYY-MM`` months.
    Runs are found as islands: a month's number minus its rank within the
    region is constant along a run of consecutive months.  The windows run
    over the small table of flagged region-months, one partition per region.
    """
    s = labeled_fitted(spark, tables)
    flagged = (s.where(F.col("is_anomaly") & ~F.col("std_dev_zero") & valid_year_month(F.col("year_month")))
               .select("region", "year_month").distinct())
    month_no = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    by_month = Window.partitionBy("region").orderBy("year_month")
    islands = flagged.withColumn("_island", month_no - F.row_number().over(by_month))
    runs = islands.groupBy("region", "_island").agg(F.count(F.lit(1)).alias("_len"))
    per_region = flagged.groupBy("region").agg(F.count(F.lit(1)).alias("flagged_months"),
                                               F.max("year_month").alias("last_flagged_month"))
    longest = runs.groupBy("region").agg(F.max("_len").alias("longest_run"))
    return per_region.join(longest, "region").select("region", "flagged_months", "longest_run",
                                                      "last_flagged_month")


def baseline_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Valid billing lines per region and month that the stored baseline does not cover.

    These lines are dropped by labeling against the stored baseline; the
    table tells which region-months to refit first.
    """
    from billwatch.plans.billing import stored_baseline
    valid = _valid(spark, tables)
    keys = stored_baseline(spark, tables).select("region", "year_month")
    missing = valid.join(keys, ["region", "year_month"], "left_anti")
    return missing.groupBy("region", "year_month").agg(F.count(F.lit(1)).alias("lines"))


def anomaly_dashboard_totals(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Line, anomaly and amount totals for every mix of region, year, condition and insurer.

    NULL in a dimension means all of it.  Lines are summed to the finest mix
    first, so the other fifteen are built from that small table.
    """
    lines = valid_billing(read_table(spark, tables, "billing_lines"), fields={"condition": 4, "insurer": 8})
    lines = materialize(spark, lines, "dashboard-lines")
    scored = score_rows(lines, materialize(spark, fit_baseline(lines), "fitted-baseline"))
    dimensions = ["region", "year", "condition", "insurer"]
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))  # NaN is above infinity
    finest = scored.withColumn("year", F.substring("year_month", 1, 4)).groupBy(*dimensions).agg(
        F.count("*").alias("lines"), count_if(F.col("is_anomaly")).alias("anomaly_count"),
        F.sum(finite).alias("billed_amount"), F.sum(F.when(F.col("is_anomaly"), finite)).alias("flagged_amount"))
    totals = materialize(spark, finest, "dashboard-finest").cube(*dimensions).agg(
        F.sum("lines").alias("lines"), F.sum("anomaly_count").alias("anomaly_count"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("billed_amount", "flagged_amount")])
    return materialize(spark, totals, "dashboard", path=out)


def condition_outbreak_months(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Months in which a region admits unusually many patients with one condition.

    Re-sent copies of a line count once; they are found by a 128-bit digest of
    the text, so the shuffle does not carry the lines themselves.
    """
    lines = read_table(spark, tables, "billing_lines").select("line_id", F.md5("line").alias("digest"), "line")
    valid = classify_billing_lines(lines, keep_line=False, fields={"condition": 4}).where("reason is null")
    groups = ["region", "condition"]
    once = valid.where(valid_year_month(F.col("year_month"))).select(*groups, "year_month", "digest").distinct()
    months = once.groupBy(*groups, "year_month").agg(F.count("*").alias("admissions"))
    over = Window.partitionBy(*groups)  # a row for each month at most
    rows = months.withColumns({"mean": round_half_away(F.avg("admissions").over(over)),
                               "std_dev": round_half_away(F.stddev_pop("admissions").over(over))})
    rows = rows.withColumn("z_score", z_score(F.col("admissions"), F.col("mean"), F.col("std_dev")))
    return rows.select(*groups, "year_month", "admissions", "mean", "std_dev", "z_score",
                       (F.col("z_score") >= threshold).alias("is_outbreak"))
