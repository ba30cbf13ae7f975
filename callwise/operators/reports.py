"""Summaries and validation reports over the chain's tables.

All percentages and averages are computed from exact sums and counts and
rounded halves away from zero. Group counts here are small (segments, reasons,
branches, labels), so the shuffles carry partial aggregates only; shares of a
total use a one-row aggregate joined by broadcast, whose size is one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.config import PROFILE_LABELS, Eligibility, ReasonRule
from callwise.functions import branch_key, div_half_up, utc_date, utc_midnight_micros
from callwise.operators.targeting import TOP, contactable_expr, ranked_top, rule_matches, with_top_reason
from callwise.sources.schemas import MONEY


def _pct(part: Column, whole: Column, scale: int = 1) -> Column:
    return div_half_up(part * F.lit(100), whole, scale).cast("double")


def _mean(total: Column, count: Column, scale: int, unit_scale: int = 0) -> Column:
    return div_half_up(total, count, scale, unit_scale).cast("double")


def _millions(total: Column) -> Column:
    return div_half_up(total, F.lit(1_000_000), 2, unit_scale=2).cast("double")


def table_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Raw row count of each named table, nothing filtered."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_summary(features: DataFrame) -> DataFrame:
    """customers, avg_products (2 dp), avg_txn_recent (1 dp), avg_digital_share (3 dp)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("product_count").alias("p"), F.sum("txn_recent").alias("t"),
        F.sum(F.col("digital_share").cast("decimal(4,3)")).alias("d"),
    ).select("customers",
             _mean(F.col("p"), F.col("customers"), 2).alias("avg_products"),
             _mean(F.col("t"), F.col("customers"), 1).alias("avg_txn_recent"),
             _mean(F.col("d"), F.col("customers"), 3, unit_scale=3).alias("avg_digital_share"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, share, deposits, product depth and recency per segment."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("deposit_balance").alias("dep"),
        F.sum("product_count").alias("prod"),
        F.sum("days_since_last_txn").alias("days"))
    total = F.sum("customers").over(Window.partitionBy())  # over at most one row per segment
    return (per.select(
        "segment", "customers",
        _pct(F.col("customers"), total).alias("pct"),
        _mean(F.col("dep"), F.col("customers"), 0, unit_scale=2).alias("avg_deposits"),
        _millions(F.col("dep")).alias("total_deposits_m"),
        _mean(F.col("prod"), F.col("customers"), 2).alias("avg_products"),
        _mean(F.col("days"), F.col("customers"), 0).alias("avg_days_since_txn"))
        .orderBy(F.col("total_deposits_m").desc(), "segment"))


def reason_summary(targets: DataFrame) -> DataFrame:
    """customers, deposits at stake (millions) and average score per reason."""
    per = targets.groupBy("reason").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("deposit_balance").alias("dep"),
        F.sum(F.col("priority_score").cast("decimal(5,1)")).alias("score"))
    return (per.select("reason", "customers", _millions(F.col("dep")).alias("deposits_at_stake_m"),
                       _mean(F.col("score"), F.col("customers"), 1, unit_scale=1).alias("avg_score"))
            .orderBy(F.col("deposits_at_stake_m").desc(), "reason"))


def label_mix(df: DataFrame, key: str, label: str = "true_profile") -> DataFrame:
    """Per ``key``: count and the percentage holding each planted label."""
    aggs = [F.count(F.lit(1)).alias("customers")]
    aggs += [F.count_if(F.col(label) == lab).alias(f"n_{lab}") for lab in PROFILE_LABELS]
    per = df.groupBy(key).agg(*aggs)
    return per.select(key, "customers",
                      *[_pct(F.col(f"n_{lab}"), F.col("customers")).alias(f"pct_{lab}") for lab in PROFILE_LABELS])


def reason_validation(targets: DataFrame) -> DataFrame:
    return label_mix(targets, "reason").orderBy(F.col("customers").desc(), "reason")


def segment_validation(segments: DataFrame) -> DataFrame:
    return label_mix(segments, "segment").orderBy(F.col("customers").desc(), "segment")


def reason_lift(targets: DataFrame, customers: DataFrame) -> DataFrame:
    """Each reason's label mix against the population base rate.

    One row per (reason present, label), zero counts included. lift is the
    unrounded share over the unrounded base rate, 2 dp, NULL at a zero base.
    """
    label_counts = [F.count_if(F.col("true_profile") == lab).alias(f"n_{lab}") for lab in PROFILE_LABELS]
    per = targets.groupBy("reason").agg(F.count(F.lit(1)).alias("targets"), *label_counts)
    base = customers.agg(F.count(F.lit(1)).alias("population"),
                         *[F.count_if(F.col("true_profile") == lab).alias(f"b_{lab}") for lab in PROFILE_LABELS])
    stacked = per.crossJoin(F.broadcast(base)).select(
        "reason", "targets", "population",
        F.explode(F.array(*[F.struct(F.lit(lab).alias("true_profile"), F.col(f"n_{lab}").alias("customers"),
                                     F.col(f"b_{lab}").alias("base")) for lab in PROFILE_LABELS])).alias("x"))
    c, base_n = F.col("x.customers"), F.col("x.base")
    return stacked.select(
        "reason", F.col("x.true_profile").alias("true_profile"), c.alias("customers"),
        _pct(c, F.col("targets")).alias("pct_of_reason"),
        _pct(base_n, F.col("population")).alias("base_pct"),
        F.when(base_n > 0, div_half_up(c * F.col("population"), F.col("targets") * base_n, 2).cast("double"))
        .alias("lift"))


def target_totals(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule]) -> DataFrame:
    """How far the call list narrows the base and the deposits it covers, in one aggregation."""
    targeted = F.col(TOP).isNotNull()

    def deposits(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    totals = with_top_reason(segments, e, rules).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(targeted).alias("targeted"),
        deposits(F.col("deposit_balance")).alias("deposits_total"),
        deposits(F.when(targeted, F.col("deposit_balance"))).alias("deposits_covered"),
        F.count_if(F.col("last_txn_date").isNull()).alias("no_ledger"),
        F.count_if(F.col("product_count") == 0).alias("no_open_account"))
    return totals.select(
        "customers", "targeted", _pct(F.col("targeted"), F.col("customers")).alias("pct_targeted"),
        "deposits_total", "deposits_covered", "no_ledger", "no_open_account")


def reason_overlap(contactable_rows: DataFrame, rules: Sequence[ReasonRule]) -> DataFrame:
    """Customers qualifying for each unordered pair of reasons.

    A customer's matches are at most one per rule, so the pairs per customer
    are bounded by the rule set, not by the data.
    """
    codes = F.array_sort(F.transform(rule_matches(rules), lambda m: m["reason"]))
    m = contactable_rows.select(codes.alias("codes"))
    pairs = m.select(F.explode(F.flatten(F.transform(
        F.col("codes"), lambda a, i: F.transform(
            F.slice(F.col("codes"), i + 2, F.size(F.col("codes"))),
            lambda b: F.struct(a.alias("reason_a"), b.alias("reason_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.reason_a").alias("reason_a"), F.col("p.reason_b").alias("reason_b"))
            .agg(F.count(F.lit(1)).alias("customers")))


def branch_summary(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule]) -> DataFrame:
    """Customers, contactable, targeted and deposits targeted per branch key.

    Contactability and the kept reason are row-local, so one aggregation over
    the segments answers all four columns without joining the lists back.
    """
    top = with_top_reason(segments, e, rules)
    targeted = F.col(TOP).isNotNull()
    return (top.groupBy(branch_key("branch").alias("branch_key"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(contactable_expr(e)).alias("contactable"),
                 F.count_if(targeted).alias("targeted"),
                 F.coalesce(F.sum(F.when(targeted, F.col("deposit_balance"))), F.lit(0)).cast(MONEY)
                 .alias("deposits_targeted")))


def score_histogram(targets: DataFrame) -> DataFrame:
    """Targets per reason in ten-point score buckets (100.0 is its own bucket)."""
    bucket = (F.floor(F.col("priority_score").cast("decimal(5,1)") / 10) * 10).cast("int")
    return targets.groupBy("reason", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("customers"))


def branch_call_lists(targets: DataFrame, n: int = 10) -> DataFrame:
    """Each branch key's ``n`` highest-priority targets, ties by smaller id.

    ``row_number() <= n`` plans as a group limit that trims each branch to n
    rows before the shuffle, so a branch holding most customers ships n rows
    per task.
    """
    w = Window.partitionBy("branch_key").orderBy(F.col("priority_score").desc(), F.col("customer_id").asc())
    return (targets.withColumn("branch_key", branch_key("branch"))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("branch_key", "rank", "customer_id", "reason", "priority_score"))


def balance_top_list(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule], n: int = 500) -> DataFrame:
    """The naive list of the ``n`` largest depositors, marked with the reason
    the target list keeps for them (NULL when they are not on it)."""
    top = with_top_reason(segments, e, rules).select(
        "customer_id", "deposit_balance", "segment", F.col(f"{TOP}.reason").alias("reason"))
    order = [F.col("deposit_balance").desc(), F.col("customer_id").asc()]
    return (ranked_top(top, n, order)
            .select("rank", "customer_id", "deposit_balance", "segment", "reason",
                    F.col("reason").isNotNull().alias("on_target_list"))
            .orderBy("rank"))


def product_mix(accounts: DataFrame) -> DataFrame:
    """Accounts, owners and signed and positive balance totals per (type, status)."""
    bal = F.col("current_balance")
    return accounts.groupBy("account_type", "status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("customer_id").alias("owners"),
        F.coalesce(F.sum(bal), F.lit(0)).cast(MONEY).alias("balance_total"),
        F.coalesce(F.sum(F.when(bal > 0, bal)), F.lit(0)).cast(MONEY).alias("balance_positive"))


def hot_customers(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most ledger rows and their share of it."""
    per = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    total = ledger.agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("rows").desc(), F.col("customer_id").asc()]
    return (ranked_top(per, n, order).crossJoin(F.broadcast(total))
            .select("rank", "customer_id", "rows", (F.col("rows") / F.col("total")).alias("share"))
            .orderBy("rank"))


def late_arrivals(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows, customers and rows a run on the as-of date missed, per lateness."""
    lateness = F.datediff(utc_date("posted_at"), F.col("txn_date")).cast("int")
    cutoff = utc_midnight_micros(as_of + dt.timedelta(days=1))
    missed = (F.col("txn_date") <= F.lit(as_of)) & (F.unix_micros("posted_at") >= F.lit(cutoff))
    return ledger.groupBy(lateness.alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(missed).alias("missed"))
