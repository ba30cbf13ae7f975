"""How the ledger is dealt to tasks, which bounds the memory that each of them needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callwise.operators.features import distinct_ledger
from callwise.operators.ledger_series import rolling_activity
from callwise.plans import ledger_jobs


def _ledger(spark):
    """Made up for the test: 40 customers with a row every fifth day, each row there twice."""
    first = F.lit(dt.date(2026, 1, 1))
    rows = spark.range(40 * 60).select(
        F.col("id").alias("txn_id"), (F.col("id") % 40).alias("customer_id"),
        F.date_add(first, (F.floor(F.col("id") / 40) * 5).cast("int")).alias("txn_date"),
        F.lit(1).cast("decimal(18,2)").alias("amount"))
    return rows.union(rows)


def test_small_ledger_partitions_are_not_merged(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ledger = distinct_ledger(_ledger(spark))
    assert ledger.count() == 40 * 60
    assert ledger.select(F.spark_partition_id().alias("p")).distinct().count() == parts > 1


def test_scan_of_the_rolling_series_holds_no_rows(spark, capsys):
    rolling_activity(distinct_ledger(_ledger(spark)), 90).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_month_of_a_customer_lies_in_one_of_many_tasks(spark):
    dealt = distinct_ledger(_ledger(spark)).select(
        "customer_id", F.trunc("txn_date", "month").alias("month"), F.spark_partition_id().alias("p")).distinct().collect()
    assert len({r.p for r in dealt}) > 1
    assert len(dealt) == len({(r.customer_id, r.month) for r in dealt})


def test_daily_sums_are_not_merged_into_one_task(spark, tmp_path):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _ledger(spark).write.parquet(f"{tmp_path}/txns.parquet")
    days = ledger_jobs.daily_activity(spark, str(tmp_path))
    assert days.count() == 40 * 60
    assert days.select("rows", F.spark_partition_id().alias("p")).select("p").distinct().count() == parts > 1


def test_days_of_the_rolling_series_are_not_merged_into_one_task(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    series = rolling_activity(distinct_ledger(_ledger(spark)), 90)
    assert series.select("rows_90d", F.spark_partition_id().alias("p")).distinct().select("p").distinct().count() == parts > 1
