"""Per-customer time series over the ledger.

Daily and monthly series are plain two-key aggregations, so a customer owning
a large share of the ledger is spread over its days or months. The rolling
90-day series is a range window over the daily series: after the daily
reduction a customer has at most one row per calendar day, so every window
partition is bounded by the ledger's span in days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.sources.schemas import MONEY


def dealt(ledger: DataFrame, *cols: str) -> DataFrame:
    """The rows dealt by ``cols`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark merges small partitions of its own shuffles but not these, so a task that sums or
    sorts them holds no more than its share in memory.
    """
    return ledger.repartition(int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def _flows(amount="amount"):
    a = F.col(amount)
    return [F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast(MONEY).alias("inflow"),
            F.coalesce(-F.sum(F.when(a < 0, a)), F.lit(0)).cast(MONEY).alias("outflow")]


def daily_activity(ledger: DataFrame) -> DataFrame:
    """Rows, inflow and outflow per (customer, booking day) with any rows."""
    return ledger.groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("rows"), *_flows())


def monthly_cash_flows(ledger: DataFrame) -> DataFrame:
    """Rows, inflow, outflow and net per (customer, calendar month)."""
    month = F.trunc("txn_date", "month").alias("month")
    return (ledger.groupBy("customer_id", month)
            .agg(F.count(F.lit(1)).alias("rows"), *_flows(),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("net")))


def rolling_activity(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Trailing ``days``-day row count and net flow at each active day.

    The window covers the day itself and the ``days - 1`` calendar days
    before it; days without rows count as days.
    """
    daily = dealt(ledger, "customer_id", "txn_date").groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"))
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
         .rangeBetween(-(days - 1), 0))
    return dealt(daily, "customer_id").select(
        "customer_id", "txn_date",
        F.sum("n").over(w).cast("bigint").alias(f"rows_{days}d"),
        F.coalesce(F.sum("net").over(w), F.lit(0)).cast(MONEY).alias(f"net_{days}d"))
