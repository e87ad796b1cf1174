"""Table and file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str, spread: int = 0) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Its splits follow the files.  A caller whose few files hold much work can
    ``spread`` the rows over that many partitions, at the cost of a shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.repartition(spread) if spread else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line, the way the billing jobs receive them.

    Returns ``line_id``, ``source_file``, ``line_no`` (1-based within the file,
    in file order) and ``line``.  Only ``\\n`` ends a line, so a carriage
    return stays part of the line, and empty lines are kept.

    Line numbers are computed without gathering a file in one task: each
    input split counts its lines, a running sum over the (few) splits of a
    file gives each split's offset, and a line's number is its split offset
    plus its position in the split.  ``line_id`` packs a file number and the
    line number, so it increases with ``line_no`` within a file.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("source_file", "_block").agg(F.min("_pos").alias("_first"),
                                                      F.count("*").alias("_n"))
    per_file = Window.partitionBy("source_file").orderBy("_block")
    splits = splits.select(
        "source_file", "_block", "_first",
        (F.sum("_n").over(per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"),
        F.dense_rank().over(Window.orderBy("source_file")).alias("_file_no"))
    # One row per input split: broadcast where that is small, else joined by shuffle.
    numbered = raw.join(splits, ["source_file", "_block"])
    line_no = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return numbered.select(
        ((F.col("_file_no").cast("long") * F.lit(1 << 32)) + line_no).alias("line_id"),
        "source_file", line_no.cast("int").alias("line_no"), "line")


def scan_csv(spark: SparkSession, path: str, required: tuple[str, ...] = (), infer: bool = True) -> DataFrame:
    """Read a headered CSV with inferred types, or all as text, so that no value changes its spelling.

    Quoted values may hold line breaks, so a file is read by one task; give large
    inputs as a folder of files.  Raises on a missing or empty file or a missing
    required column, before any other work runs; a row that does not fit
    the header fails the job that reads it.
    """
    df = (spark.read.option("header", True).option("inferSchema", infer).option("escape", '"').option("multiLine", True)
          .option("mode", "FAILFAST").csv(path))
    if not df.columns:
        raise ValueError(f"no columns in {path}: the file is empty")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing} in {path}")
    return df
