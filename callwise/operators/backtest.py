"""Backtests of the segmentation and of the attrition rule.

``segments_as_of`` evaluates the segment rules at several as-of dates in one
pass over the ledger: for each date the window counts, inflows and recency are
conditional aggregates restricted to rows already posted by that date, all in
the same ``groupBy('customer_id')``. The ledger is neither copied per date nor
shuffled more than once; the per-date rows are unfolded afterwards from one
row per customer.

``threshold_sweep`` scores a grid of cooling thresholds over the features
computed once: each contactable customer is unfolded over the (small, fixed)
grid and the rules are evaluated per grid point, so the only shuffle carries
one partial count per grid point per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.config import Eligibility, ReasonRule, SegmentThresholds, Windows
from callwise.functions import div_half_up, month_diff, ratio_half_up, utc_date
from callwise.operators.features import distinct_ledger, holdings, is_prior, is_recent, zero_money
from callwise.operators.segments import segment_expr
from callwise.operators.targeting import contactable_expr, top_reason


def month_end_before(day: dt.date, months: int) -> dt.date:
    """The last day of the month ``months`` calendar months before ``day``'s."""
    y, m = divmod(day.year * 12 + day.month - 1 - months + 1, 12)
    return dt.date(y, m + 1, 1) - dt.timedelta(days=1)


def decision_rows_as_of(customers: DataFrame, txns: DataFrame, dates: Sequence[dt.date], windows: Windows,
                        holdings: DataFrame | None = None) -> DataFrame:
    """The decision inputs of every customer at every date they had joined by.

    One row per (as_of_date, customer_id) with tenure_months,
    days_since_last_txn, txn_prior, activity_ratio, inflow_ratio and the
    salary credit counts, each computed from ledger rows posted by that date.
    With ``holdings`` (one row per customer, no history), its columns are
    joined once per customer before the dates are unfolded.
    """
    ledger = (distinct_ledger(txns.select("txn_id", "customer_id", "txn_date", "category", "amount", "posted_at"))
              .withColumn("_posted_day", utc_date("posted_at")))
    amount = F.col("amount")
    salary = F.col("category") == windows.salary_category
    aggs = []
    for i, d in enumerate(dates):
        w = windows.with_as_of(d)
        known = F.col("_posted_day") <= F.lit(d)
        aggs += [F.max(F.when(known, F.col("txn_date"))).alias(f"last_{i}"),
                 F.count_if(known & is_recent(w)).alias(f"recent_{i}"),
                 F.count_if(known & is_prior(w)).alias(f"prior_{i}"),
                 F.sum(F.when(known & is_recent(w) & (amount > 0), amount)).alias(f"in_recent_{i}"),
                 F.sum(F.when(known & is_prior(w) & (amount > 0), amount)).alias(f"in_prior_{i}"),
                 F.count_if(known & salary & is_recent(w)).alias(f"sal_recent_{i}"),
                 F.count_if(known & salary & is_prior(w)).alias(f"sal_prior_{i}")]
    per = ledger.groupBy("customer_id").agg(*aggs)
    base = customers.select("customer_id", "joined_date").join(per, "customer_id", "left")
    kept = ["customer_id"]
    if holdings is not None:
        base = base.join(holdings, "customer_id", "left")
        kept += [c for c in holdings.columns if c != "customer_id"]
    long0 = F.lit(0).cast("bigint")
    states = []
    for i, d in enumerate(dates):
        recent, prior = F.coalesce(F.col(f"recent_{i}"), long0), F.coalesce(F.col(f"prior_{i}"), long0)
        in_recent = F.coalesce(F.col(f"in_recent_{i}"), zero_money())
        in_prior = F.coalesce(F.col(f"in_prior_{i}"), zero_money())
        days = F.coalesce(F.datediff(F.lit(d), F.col(f"last_{i}")).cast("bigint"),
                          F.lit(windows.no_history_days).cast("bigint"))
        states.append(F.when(F.col("joined_date") <= F.lit(d), F.struct(
            F.lit(d).alias("as_of_date"),
            month_diff("joined_date", d).alias("tenure_months"),
            days.alias("days_since_last_txn"),
            prior.alias("txn_prior"),
            ratio_half_up(recent, prior, 3).alias("activity_ratio"),
            ratio_half_up(in_recent, in_prior, 3, unit_scale=2).alias("inflow_ratio"),
            F.coalesce(F.col(f"sal_recent_{i}"), long0).alias("salary_credits_recent"),
            F.coalesce(F.col(f"sal_prior_{i}"), long0).alias("salary_credits_prior"))))
    return base.select(*kept, F.inline(F.filter(F.array(*states), lambda s: s.isNotNull())))


def segments_as_of(customers: DataFrame, txns: DataFrame, dates: Sequence[dt.date],
                   t: SegmentThresholds, windows: Windows) -> DataFrame:
    """(as_of_date, customer_id, segment) for every date and every customer
    joined on or before it, using only ledger rows posted by that date."""
    rows = decision_rows_as_of(customers, txns, dates, windows)
    return rows.select("as_of_date", "customer_id", segment_expr(t).alias("segment"))


def reason_history(customers: DataFrame, accounts: DataFrame, txns: DataFrame, dates: Sequence[dt.date],
                   t: SegmentThresholds, e: Eligibility, rules: Sequence[ReasonRule], windows: Windows) -> DataFrame:
    """Targets and deposits per kept reason at every date: how the call list
    would have looked at each month end. Holdings are the book as stored."""
    held = holdings(accounts)
    defaults = {"product_count": F.lit(0).cast("bigint"), "has_savings": F.lit(False),
                "has_credit_card": F.lit(False), "has_loan": F.lit(False)}
    rows = decision_rows_as_of(customers, txns, dates, windows, held)
    filled = rows.select(*[F.coalesce(F.col(c), defaults.get(c, zero_money())).alias(c)
                           if c in held.columns and c != "customer_id" else F.col(c) for c in rows.columns])
    decided = filled.withColumn("segment", segment_expr(t))
    kept = F.when(contactable_expr(e), top_reason(rules)["reason"])
    return (decided.select("as_of_date", "deposit_balance", kept.alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("as_of_date", "reason")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("deposit_balance").cast("decimal(18,2)").alias("deposits")))


def segment_transitions(history: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Customers per (segment on from_date, segment on to_date)."""
    pair = (history.where(F.col("as_of_date").isin(from_date, to_date))
            .groupBy("customer_id")
            .agg(F.max(F.when(F.col("as_of_date") == F.lit(from_date), F.col("segment"))).alias("from_segment"),
                 F.max(F.when(F.col("as_of_date") == F.lit(to_date), F.col("segment"))).alias("to_segment")))
    return (pair.where(F.col("from_segment").isNotNull() & F.col("to_segment").isNotNull())
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def threshold_sweep(spark: SparkSession, features: DataFrame, t: SegmentThresholds, e: Eligibility,
                    rules: Sequence[ReasonRule], cooling_ratios: Sequence, min_prior_txns: Sequence[int],
                    code: str = "ATTRITION_RISK", label: str = "attriting") -> DataFrame:
    """Targets kept under ``code``, and how many carry the planted ``label``,
    for every (cooling_activity_ratio, min_prior_txns_for_trend) pair."""
    grid = [(r, m) for r in cooling_ratios for m in min_prior_txns]
    grid_col = F.explode(F.array(*[
        F.struct(F.lit(r).cast("decimal(3,2)").alias("g_ratio"), F.lit(m).cast("int").alias("g_prior"))
        for r, m in grid])).alias("g")
    swept = replace(t, cooling_activity_ratio=F.col("g.g_ratio").cast("double"),
                    min_prior_txns_for_trend=F.col("g.g_prior"))
    rows = (features.where(contactable_expr(e)).select("*", grid_col)
            .withColumn("segment", segment_expr(swept))
            .withColumn("_kept", top_reason(rules)["reason"]))
    hit = F.col("_kept") == code
    per = rows.groupBy(F.col("g.g_ratio").alias("cooling_activity_ratio"),
                       F.col("g.g_prior").alias("min_prior_txns_for_trend")).agg(
        F.count_if(hit).alias("targets"), F.count_if(hit & (F.col("true_profile") == label)).alias("_hits"))
    grid_df = spark.createDataFrame(
        [(r, m) for r, m in grid], "cooling_activity_ratio decimal(3,2), min_prior_txns_for_trend int")
    out = grid_df.join(F.broadcast(per), ["cooling_activity_ratio", "min_prior_txns_for_trend"], "left")
    targets = F.coalesce(F.col("targets"), F.lit(0)).cast("bigint")
    return out.select("cooling_activity_ratio", "min_prior_txns_for_trend", targets.alias("targets"),
                      div_half_up(F.coalesce(F.col("_hits"), F.lit(0)) * F.lit(100), targets, 1)
                      .cast("double").alias("pct_attriting"))
