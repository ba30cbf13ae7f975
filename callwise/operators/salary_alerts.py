"""Alerts on salaries that stopped arriving.

A salary is lost on the day on which its last payment leaves the recent window, if by then at
least two payments lie in the window before. That day is known as soon as the payment is: an
alert needs no further ledger row to fall due, only the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.config import Windows

DAY_KEYS = ["customer_id", "txn_date"]
#: How two records of one salary day join. Counting a row again changes neither value, so replays need no list of ids seen.
DAY_MERGE = {"first_id": F.min, "last_id": F.max}


def salary_days(ledger: DataFrame, w: Windows) -> DataFrame:
    """(customer_id, txn_date, first_id, last_id): each day with salary rows, and the ends of their ids.

    The ids differ if and only if the day has more than one salary row, however often the ledger repeats one.
    """
    paid = ledger.where((F.col("category") == w.salary_category) & F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
    return paid.groupBy(*DAY_KEYS).agg(F.min("txn_id").alias("first_id"), F.max("txn_id").alias("last_id"))


def salary_lost_alerts(days: DataFrame, w: Windows) -> DataFrame:
    """(customer_id, alert_date, last_salary_date, resumed_date) of all alerts due by ``w.as_of``, from :func:`salary_days`.

    ``resumed_date`` is the next salary day after the alert, null if there is none. A customer has at
    most one row for each calendar day here, so no window grows with the ledger's rows.
    """
    in_order = Window.partitionBy("customer_id").orderBy("txn_date")
    repeated = (F.col("first_id") < F.col("last_id")) | (
        F.datediff("txn_date", F.lag("txn_date").over(in_order)) < w.window_days)
    seen = days.select("customer_id", F.col("txn_date").alias("last_salary_date"), F.lead("txn_date").over(in_order).alias("resumed_date"),
                       F.date_add("txn_date", w.window_days).alias("alert_date"), F.coalesce(repeated, F.lit(False)).alias("_repeated"))
    due = F.col("_repeated") & (F.col("alert_date") <= F.lit(w.as_of))
    silent = F.col("resumed_date").isNull() | (F.col("resumed_date") > F.col("alert_date"))
    return seen.where(due & silent).select("customer_id", "alert_date", "last_salary_date", "resumed_date")


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(customer_id, alert_date, change): alerts ``raised`` or ``withdrawn`` between two results of :func:`salary_lost_alerts`."""
    key = ["customer_id", "alert_date"]
    old, new = before.select(*key, F.lit(True).alias("_old")), after.select(*key, F.lit(True).alias("_new"))
    return (old.join(new, key, "full").where("_old IS NULL OR _new IS NULL")
            .select(*key, F.when(F.col("_new"), "raised").otherwise("withdrawn").alias("change")))
