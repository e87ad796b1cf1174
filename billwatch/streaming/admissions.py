"""Streaming admissions jobs: deduplication, daily counts and windowed counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.functions.text import trim_control
from billwatch.operators.enrich import standardize_name
from billwatch.streaming.common import StreamOutputs, file_stream, run

ADMISSIONS_SCHEMA = (
    "record_id BIGINT, patient_name STRING, age INT, gender STRING, blood_type STRING, "
    "medical_condition STRING, admission_date STRING, doctor STRING, hospital STRING, "
    "insurance_provider STRING, billing_amount DOUBLE, room_number INT, admission_type STRING, "
    "discharge_date STRING, medication STRING, test_results STRING, ingested_at TIMESTAMP_NTZ")

DEDUP_COLUMNS = ("record_id", "hospital", "admission_date", "billing_amount", "ingested_at")


def admission_day(date_text):
    """A valid ``YYYY-MM-DD`` calendar date (after trimming), else NULL."""
    t = trim_control(date_text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


FIRST_COPIES_SCHEMA = ("record_id BIGINT, hospital STRING, admission_date STRING, billing_amount DOUBLE, "
                       "ingested_at TIMESTAMP_NTZ, batch INT")


def _first_copies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FIRST_COPIES_SCHEMA).parquet(path)


def _run_first_copies(spark: SparkSession, landing: str, outputs: StreamOutputs, files_per_trigger: int | None,
                      available_now: bool, summary: Callable[[DataFrame], DataFrame] | None = None,
                      schema: str = "") -> str:
    """Write each batch's first copies, and a ``summary`` of them, to folders named after the batch.

    Copies share ``ingested_at``, so a batch is compared only with earlier output
    from its own span of arrival times.  However late a file is, its new records
    pass.  A repeated batch replaces its own folders and nothing else.
    """
    path, sums = outputs.path("dedup"), outputs.path("summary")
    spark.createDataFrame([], FIRST_COPIES_SCHEMA).drop("batch").write.mode("overwrite").parquet(f"{path}/batch=-1")
    if summary:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sums}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        seen = _first_copies(session, path).where(
            (F.col("batch") != batch_id) & F.col("ingested_at").between(F.lit(first), F.lit(last)))
        new = batch.select(*DEDUP_COLUMNS).dropDuplicates(["record_id"]).join(seen.select("record_id"), "record_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if summary:
            written = _first_copies(session, path).where(F.col("batch") == batch_id)
            summary(written).write.mode("overwrite").parquet(f"{sums}/batch={batch_id}")

    rows = file_stream(spark, landing, ADMISSIONS_SCHEMA, files_per_trigger)
    run(rows.writeStream.foreachBatch(write), outputs.checkpoint, available_now)
    return sums if summary else path


def dedup_stream(spark: SparkSession, landing: str, out: str, files_per_trigger: int | None = None,
                 available_now: bool = True) -> DataFrame:
    """Pass each record id on once; re-sent copies are dropped, late new records are not."""
    path = _run_first_copies(spark, landing, StreamOutputs(out), files_per_trigger, available_now)
    return _first_copies(spark, path).select(*DEDUP_COLUMNS)


def daily_count_stream(spark: SparkSession, landing: str, out: str, files_per_trigger: int | None = None,
                       available_now: bool = True) -> DataFrame:
    """Distinct admissions per admission day, late records counted in their own day.

    Each batch adds its own counts, so a batch costs what it brings.
    """
    def by_day(first: DataFrame) -> DataFrame:
        days = first.select(admission_day(F.col("admission_date")).alias("admission_day"))
        return days.where("admission_day is not null").groupBy("admission_day").agg(F.count("*").alias("n"))

    schema = "admission_day DATE, n BIGINT"
    path = _run_first_copies(spark, landing, StreamOutputs(out), files_per_trigger, available_now, by_day, schema)
    return spark.read.schema(schema).parquet(path).groupBy("admission_day").agg(F.sum("n").alias("admissions"))


def windowed_hospital_stream(spark: SparkSession, landing: str, out: str, lateness: str = "30 days",
                             files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Admissions per hospital and admission day, with a lateness limit.

    A record that reaches the landing zone more than ``lateness`` after its
    admission day is dropped, whatever batch it arrives in.  The limit is a rule on
    the record's own two dates.  A watermark would follow the latest admission day,
    so one mistyped future date would close all windows, and the last days would
    never be written.  Each batch adds its own counts, and every window can be read at once.
    """
    def by_window(first: DataFrame) -> DataFrame:
        events = first.select(standardize_name(F.col("hospital")).alias("hospital"), "ingested_at",
                              admission_day(F.col("admission_date")).cast("timestamp").alias("window_start"))
        on_time = F.col("ingested_at").cast("timestamp") <= F.col("window_start") + F.expr(f"INTERVAL {lateness}")
        return events.where(F.col("hospital").isNotNull() & on_time).groupBy("hospital", "window_start").agg(
            F.count("*").alias("n"))

    schema = "hospital STRING, window_start TIMESTAMP, n BIGINT"
    path = _run_first_copies(spark, landing, StreamOutputs(out), files_per_trigger, available_now, by_window, schema)
    return spark.read.schema(schema).parquet(path).groupBy("hospital", "window_start").agg(F.sum("n").alias("admissions")).select(
        "hospital", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 day")).alias("window_end"), "admissions")
