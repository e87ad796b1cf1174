"""The same month baseline and z-score rule on other tables: orders per nation, events per type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.functions.dates import timestamp_month
from billwatch.operators.baseline import fit_baseline
from billwatch.operators.counting import count_flags
from billwatch.operators.scoring import DEFAULT_THRESHOLD, score_rows
from billwatch.plans.staging import materialize
from billwatch.sources.tables import read_table


def nation_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders with their customer's nation: nation, year_month, amount (rows with NULLs dropped)."""
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    customer = read_table(spark, tables, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, tables, "nation").select("n_nationkey", "n_name")
    joined = (orders.join(customer, orders.o_custkey == customer.c_custkey)
              .join(nation, F.col("c_nationkey") == nation.n_nationkey))
    rows = joined.select(F.col("o_orderkey"), F.col("n_name").alias("nation"),
                         timestamp_month(F.col("o_orderdate")).alias("year_month"),
                         F.col("o_totalprice").alias("amount"))
    return rows.where(F.col("nation").isNotNull() & F.col("year_month").isNotNull() & F.col("amount").isNotNull())


def nation_month_order_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Orders per nation and month, with mean and population deviation of the totals."""
    return fit_baseline(nation_orders(spark, tables), keys=("nation", "year_month"), with_count=True)


def nation_order_anomalies(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Anomalous order totals per nation, against the nation-month baseline."""
    rows = nation_orders(spark, tables)
    baseline = materialize(spark, fit_baseline(rows, keys=("nation", "year_month")), "nation-baseline")
    scored = score_rows(rows, baseline, keys=("nation", "year_month"), threshold=threshold)
    return count_flags(scored, keys=("nation",))


def event_type_anomalies(spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Anomalous event values per event type, against the type-month baseline."""
    events = read_table(spark, tables, "events")
    rows = events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()) \
        .select("event_type", timestamp_month(F.col("ts")).alias("year_month"), F.col("value").alias("amount"))
    baseline = materialize(spark, fit_baseline(rows, keys=("event_type", "year_month")), "event-baseline")
    scored = score_rows(rows, baseline, keys=("event_type", "year_month"), threshold=threshold)
    return count_flags(scored, keys=("event_type",))
