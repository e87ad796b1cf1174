"""Materializing intermediate tables in the shared work folder.

Writing a small derived table (a fitted baseline, a per-group history) and
reading it back does two things: it cuts the lineage, so a lost executor
recomputes little, and it gives Spark the table's real size, so the planner
broadcasts it only when it is measured to be under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwatch.session import run_folder


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh run folder) and read it back."""
    target = path or run_folder(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
