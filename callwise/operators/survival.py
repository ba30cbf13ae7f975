"""How long customers stay active before they go quiet.

Most customers have not gone quiet yet, and leaving them out would make relationships look
shorter than they are. The Kaplan-Meier estimate counts them for as long as they were seen active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_spans(txns: DataFrame, as_of: dt.date, quiet_days: int) -> DataFrame:
    """(customer_id, days, went_quiet): from each customer's first active day, the days until they went quiet.

    A customer goes quiet on the last active day before ``quiet_days`` or more days without a ledger row,
    also if they came back later. One whose silence is still shorter was last seen active on their latest day.
    Work is on distinct days, so a customer with very many rows brings no more than one for each day.
    """
    days = (txns.where(F.col("customer_id").isNotNull() & (F.col("txn_date") <= F.lit(as_of)))
            .select("customer_id", "txn_date").distinct())
    in_order = Window.partitionBy("customer_id").orderBy("txn_date")
    silence = F.datediff(F.coalesce(F.lead("txn_date").over(in_order), F.lit(as_of)), "txn_date")
    ends = days.withColumn("_silent", silence).groupBy("customer_id").agg(
        F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last"),
        F.min(F.when(F.col("_silent") >= quiet_days, F.col("txn_date"))).alias("_quiet"))
    return ends.select("customer_id", F.datediff(F.coalesce("_quiet", "_last"), "_first").alias("days"),
                       F.col("_quiet").isNotNull().alias("went_quiet"))


def survival_curve(spans: DataFrame, group: str) -> DataFrame:
    """(``group``, days, at_risk, went_quiet, still_active): for each length at which someone went quiet, the estimated share still active after it.

    ``at_risk`` are the customers seen active for at least that long. There are no more rows
    than calendar days for each group, whatever the number of customers.
    """
    counts = spans.groupBy(group, "days").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("went_quiet").alias("went_quiet"))
    later = Window.partitionBy(group).orderBy(F.col("days").desc())
    so_far = Window.partitionBy(group).orderBy("days")
    curve = counts.withColumn("at_risk", F.sum("_ended").over(later)).withColumn(
        "still_active", F.product(1 - F.col("went_quiet") / F.col("at_risk")).over(so_far))
    return curve.where("went_quiet > 0").select(group, "days", "at_risk", "went_quiet", "still_active")
