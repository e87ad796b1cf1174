"""Named enrichment and admissions queries over a folder of tables.

Tables: ``admissions`` (raw records, the hospital name as entered) and
``health_regions`` (position, region, population).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from billwatch.functions.text import trim_control
from billwatch.operators.aliases import close_names
from billwatch.operators.baseline import fit_baseline
from billwatch.operators.counting import count_flags, count_if
from billwatch.operators.enrich import (
    DEFAULT_SEED,
    UNKNOWN_REGION,
    apportion,
    assign_by_rank,
    attach_regions,
    entities_of,
    name_spellings,
    quota_ranges,
    reassign,
    seeded_rank,
    standardize_name,
)
from billwatch.operators.scoring import score_rows
from billwatch.plans.jobs import write_counters
from billwatch.plans.staging import materialize
from billwatch.session import run_folder
from billwatch.sinks.text import write_counts_text, write_enriched_csv, write_table
from billwatch.sources.tables import read_table, scan_csv


def admissions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "admissions")


def health_regions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "health_regions")


def standardize_hospital_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw hospital spelling, its cleaned name and how many rows carry it."""
    return name_spellings(admissions(spark, tables))


def distinct_clean_hospitals(spark: SparkSession, tables: str) -> DataFrame:
    """Number of hospital entities and of rows without a hospital, in one row.

    One linear plan: rows per raw spelling (the NULL spelling included), then
    per cleaned name, then a single-row total.
    """
    per_raw = admissions(spark, tables).groupBy("hospital").agg(F.count(F.lit(1)).alias("rows"))
    per_clean = per_raw.groupBy(standardize_name(F.col("hospital")).alias("hospital_cleaned")) \
        .agg(F.sum("rows").alias("rows"))
    nulls = F.sum(F.when(F.col("hospital_cleaned").isNull(), F.col("rows")))
    return per_clean.agg(count_if(F.col("hospital_cleaned").isNotNull()).alias("entity_count"),
                         F.coalesce(nulls, F.lit(0)).cast("long").alias("null_hospital_rows"))


def hospital_name_variant_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many raw spellings and rows collapse into each cleaned hospital name."""
    spellings = name_spellings(admissions(spark, tables))
    return spellings.groupBy("hospital_cleaned").agg(F.count(F.lit(1)).alias("raw_variants"),
                                                     F.sum("rows").alias("rows"))


@dataclass
class Assignment:
    spellings: DataFrame     # raw spelling -> cleaned name, rows (materialized)
    entity_count: int
    quotas: DataFrame        # position, region, population, quota
    ranges: DataFrame        # ... lo, hi
    ranked: DataFrame        # hospital_cleaned, rank
    mapping: DataFrame       # hospital_cleaned, region (materialized)


def plan_assignment(spark: SparkSession, table: DataFrame, weights: DataFrame,
                    seed: int = DEFAULT_SEED, folder: str | None = None, earlier: DataFrame | None = None) -> Assignment:
    """Clean the names, count entities, apportion quotas and assign every entity a region.

    With an ``earlier`` mapping, hospitals keep their region as far as the quotas allow.
    """
    folder = folder or run_folder(spark, "assignment")
    spellings = materialize(spark, name_spellings(table), "spellings", path=f"{folder}/spellings")
    entities = entities_of(spellings)
    n = entities.count()
    quotas = apportion(weights, n)
    ranges = quota_ranges(quotas)
    ranked = seeded_rank(entities, seed=seed)
    assigned = assign_by_rank(ranked, ranges) if earlier is None else reassign(entities, earlier, quotas, seed=seed)
    mapping = materialize(spark, assigned, "mapping", path=f"{folder}/mapping")
    return Assignment(spellings, n, quotas, ranges, ranked, mapping)


def apportion_hospital_quotas(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals per region in proportion to population, by largest remainders."""
    n = entities_of(name_spellings(admissions(spark, tables))).count()
    return apportion(health_regions(spark, tables), n).select("position", "region", "population", "quota")


def hospital_quota_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Region quotas as consecutive rank ranges in declaration order."""
    n = entities_of(name_spellings(admissions(spark, tables))).count()
    ranges = quota_ranges(apportion(health_regions(spark, tables), n))
    return ranges.select("position", "region", "quota", "lo", "hi")


def seeded_hospital_order(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hospital entities in a repeatable, seed-driven order (rank 1..n)."""
    return seeded_rank(entities_of(name_spellings(admissions(spark, tables))), seed=seed)


def assign_hospitals_to_regions(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every hospital entity with its one region; each region gets exactly its quota."""
    return plan_assignment(spark, admissions(spark, tables), health_regions(spark, tables), seed).mapping


@dataclass
class EnrichResult:
    table: DataFrame
    unmapped_rows: int
    path: str
    hospitals: DataFrame     # hospital_cleaned, region, rows


def enrich_job(spark: SparkSession, table: DataFrame, weights: DataFrame, out: str,
               seed: int = DEFAULT_SEED, col: str = "hospital", earlier: DataFrame | None = None) -> EnrichResult:
    """Enrich raw records with ``hospital_cleaned`` and ``region`` and write them as CSV.

    Fails before any work when the name column is missing or the input is
    empty.  Hospitals of an ``earlier`` run keep their region as far as the quotas allow.  Writes the enriched table (CSV with a header, all columns) and
    reports the rows left without a region.
    """
    if col not in table.columns:
        raise ValueError(f"input has no {col!r} column")
    if table.isEmpty():
        raise ValueError("input is empty")
    plan = plan_assignment(spark, table, weights, seed, folder=f"{out}/work", earlier=earlier)
    spelling_map = materialize(
        spark, plan.spellings.join(plan.mapping, "hospital_cleaned").select(col, "hospital_cleaned", "region"),
        "spelling-map", path=f"{out}/work/spelling_map")
    enriched = attach_regions(table, spelling_map, col)
    observation = Observation("enrich")
    write_table(enriched.observe(observation, count_if(F.col("region") == UNKNOWN_REGION).alias("unmapped")),
                f"{out}/enriched_table")
    result = spark.read.parquet(f"{out}/enriched_table")
    write_enriched_csv(result, f"{out}/enriched_csv")
    rows = plan.spellings.groupBy("hospital_cleaned").agg(F.sum("rows").alias("rows"))
    return EnrichResult(result, int(observation.get["unmapped"]), f"{out}/enriched_csv", plan.mapping.join(rows, "hospital_cleaned"))


def enrich_admission_regions(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw admissions with cleaned hospital names and one region per hospital."""
    out = run_folder(spark, "enrich")
    return enrich_job(spark, admissions(spark, tables), health_regions(spark, tables), out, seed).table


def enrich_arriving_admissions(spark: SparkSession, tables: str, cutoff: str = "2024-01-01 00:00:00", seed: int = DEFAULT_SEED,
                               weights: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Each hospital's region before and after new admissions arrive; few move, and quotas stay exact.

    Enriches the rows that arrived before ``cutoff`` and then all rows, the latter by new
    ``weights`` if given.  Known hospitals keep their region as far as the new quotas allow.  Writes both
    enriched tables and how many hospitals were added and moved.
    """
    target, table, regions = out or run_folder(spark, "arriving"), admissions(spark, tables), health_regions(spark, tables)
    old = table.where(F.col("ingested_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    if old.isEmpty():
        earlier = spark.createDataFrame([], "hospital_cleaned string, region string")
    else:
        earlier = enrich_job(spark, old, regions, f"{target}/earlier", seed).hospitals.select("hospital_cleaned", "region")
    now = enrich_job(spark, table, regions if weights is None else weights, f"{target}/now", seed, earlier=earlier).hospitals
    result = materialize(spark, now.join(earlier.withColumnRenamed("region", "old_region"), "hospital_cleaned", "left").select(
        "hospital_cleaned", "old_region", "region", "rows"), "hospitals", path=f"{target}/hospitals")
    changes = result.agg(count_if(F.col("old_region").isNull()), count_if(F.col("old_region") != F.col("region"))).first()
    write_counters(spark, {"added": changes[0], "moved": changes[1]}, f"{target}/hospital_counters")
    return result


def enrich_csv(spark: SparkSession, source: str, weights: DataFrame, out: str, seed: int = DEFAULT_SEED) -> EnrichResult:
    """Enrich a CSV file or a folder of them; ``out`` receives the enriched CSV and its work tables.

    All values are carried as text, exactly as they were written.
    """
    raw = materialize(spark, scan_csv(spark, source, required=("hospital",), infer=False), "csv", path=f"{out}/work/input")
    return enrich_job(spark, raw, weights, out, seed)


def hospital_alias_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of cleaned hospital names that are equal but for case, accents, spacing or one edit."""
    names = materialize(spark, name_spellings(admissions(spark, tables)).groupBy("hospital_cleaned").agg(
        F.sum("rows").alias("rows")).withColumnRenamed("hospital_cleaned", "name"), "names")
    return close_names(names)


def unmapped_admissions_count(spark: SparkSession, tables: str) -> DataFrame:
    """Admission rows that enrichment filled with region Unknown (a NULL hospital)."""
    table = admissions(spark, tables)
    folder = run_folder(spark, "unmapped")
    plan = plan_assignment(spark, table, health_regions(spark, tables), folder=folder)
    spelling_map = materialize(
        spark, plan.spellings.join(plan.mapping, "hospital_cleaned").select("hospital", "hospital_cleaned", "region"),
        "spelling-map", path=f"{folder}/spelling_map")
    enriched = attach_regions(table, spelling_map)
    return enriched.agg(count_if(F.col("region") == UNKNOWN_REGION).alias("unmapped_rows"))


def enrich_then_detect_admissions(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Enrich admissions with regions, fit the region-month baseline, label and count."""
    out = run_folder(spark, "enrich-detect")
    enriched = enrich_job(spark, admissions(spark, tables), health_regions(spark, tables), out, seed).table
    date = trim_control(F.col("admission_date"))
    rows = enriched.select(
        "record_id", "region", F.substring(date, 1, 7).alias("year_month"),
        F.col("billing_amount").alias("amount"),
        (F.col("billing_amount").isNotNull() & (F.length(date) >= 7)).alias("_valid"))
    baseline = materialize(spark, fit_baseline(rows.where(F.col("_valid"))), "baseline", path=f"{out}/baseline")
    rejected = rows.where(~F.col("_valid")).count()
    valid = rows.where(F.col("_valid")).drop("_valid")
    labeled = materialize(spark, score_rows(valid, baseline).select(
        "record_id", "region", "year_month", "amount", "z_score", "is_anomaly"), "labeled",
        path=f"{out}/labeled")
    counts = materialize(spark, count_flags(labeled), "counts", path=f"{out}/counts_table")
    write_counts_text(counts, f"{out}/counts")
    spark.createDataFrame([{"rejected_rows": rejected}]).write.mode("overwrite").json(f"{out}/counters")
    return counts


def dedup_admissions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per record_id; re-sent copies are dropped (any copy may be kept).

    The deduplication is partial per input partition, so even a record sent
    many times is collapsed before the shuffle.  Writes the deduplicated
    table, replacing earlier output.
    """
    target = out or run_folder(spark, "dedup-admissions")
    return materialize(spark, admissions(spark, tables).dropDuplicates(["record_id"]), "dedup",
                       path=target)


def late_arriving_admissions(spark: SparkSession, tables: str, late_days: int = 30) -> DataFrame:
    """Per admission month: records, those ingested 30+ days after admission, and the share."""
    # Copies share every value, so only the needed columns are deduplicated.
    table = admissions(spark, tables).select("record_id", "admission_date", "ingested_at") \
        .dropDuplicates(["record_id"])
    date_text = trim_control(F.col("admission_date"))
    day = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    rows = table.select(F.substring(date_text, 1, 7).alias("admission_month"), day.alias("_day"),
                        "ingested_at").where(F.col("_day").isNotNull())
    late = F.col("ingested_at") >= F.date_add("_day", late_days).cast("timestamp_ntz")
    per_month = rows.groupBy("admission_month").agg(F.count(F.lit(1)).alias("records"),
                                                   count_if(late).alias("late_records"))
    return per_month.withColumn("late_share", F.col("late_records") / F.col("records"))


def column_profile_admissions(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of admissions: type, non-NULL count and the table's row count."""
    return column_profile(admissions(spark, tables))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: engine type name, non-NULL count (NaN and '' count) and total rows, in one pass."""
    names = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("_total"),
                       *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(names)])
    types = dict(table.dtypes)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(names)]))
    return counts.select(stack.alias("s"), F.col("_total").alias("total_rows")) \
        .select("s.column_name", "s.data_type", "s.non_null", "total_rows")
