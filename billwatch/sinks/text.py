"""Sinks.  Every writer replaces earlier output at its path (a rerun overwrites).

Spark's file committer writes a ``_SUCCESS`` marker only after all tasks of a
write have been committed, so :func:`is_complete` tells a finished output from
the partial one a stopped run leaves behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.functions.numbers import format_fixed
from billwatch.functions.text import csv_quote


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write typed Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _text_line(*parts: Column) -> Column:
    return F.concat_ws(",", *parts).alias("value")


def baseline_text(baseline: DataFrame) -> DataFrame:
    """Baseline as ``region,year_month,mean,std_dev`` lines, 6 decimals, CSV quoting."""
    return baseline.select(_text_line(csv_quote(F.col("region")), csv_quote(F.col("year_month")),
                                      format_fixed(F.col("mean")), format_fixed(F.col("std_dev"))))


def labeled_text(labeled: DataFrame) -> DataFrame:
    """Labeled rows as ``region,year_month,amount,z_score,flag`` lines."""
    flag = F.when(F.col("is_anomaly"), "true").otherwise("false")
    return labeled.select(_text_line(csv_quote(F.col("region")), csv_quote(F.col("year_month")),
                                     format_fixed(F.col("amount")), format_fixed(F.col("z_score")),
                                     flag))


def write_baseline_text(baseline: DataFrame, path: str, files: int | None = None) -> None:
    """Headerless comma text, one line per group, in key order across all files by name.

    Keys compare by code point.  ``files`` is the number of key ranges written;
    by default Spark chooses it.
    """
    keys = ["region", "year_month"]
    ordered = baseline.repartitionByRange(files, *keys).sortWithinPartitions(*keys) if files else baseline.orderBy(*keys)
    baseline_text(ordered).write.mode("overwrite").text(path)


def write_labeled_text(labeled: DataFrame, path: str) -> None:
    """Headerless comma text; one file per task, as a map-only job writes."""
    labeled_text(labeled).write.mode("overwrite").text(path)


def write_counts_text(counts: DataFrame, path: str, key: str = "region") -> None:
    """``region<TAB>count`` lines in region order."""
    lines = counts.orderBy(key).select(
        F.concat_ws("\t", F.col(key), F.col("anomaly_count").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Rejected lines verbatim (``line_id``, ``line``) in one folder per reason.

    Parquet keeps a line exactly, trailing carriage return included, which a
    text sink would not.
    """
    write_table(rejects.select("line_id", "line", "reason"), path, partition_by=("reason",))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines written by :func:`write_quarantine`; no rows if nothing was rejected."""
    return spark.read.schema("line_id BIGINT, line STRING, reason STRING").parquet(path)


def write_enriched_csv(df: DataFrame, path: str) -> None:
    """All columns as CSV with a header; values are not trimmed, and NULL and empty text are empty fields."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
