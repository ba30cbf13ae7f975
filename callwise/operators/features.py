"""Customer feature engineering.

The ledger is reduced to one row per customer in a single pass: every window
count, flow sum, channel share and recency value is a conditional aggregate of
the same ``groupBy('customer_id')``, so the ledger is scanned once and the
aggregation is combined map-side before the shuffle (a customer owning a large
share of the ledger sends one partial row per map task, not its rows).
Holdings come from a second, much smaller aggregation over accounts, and both
are left-joined to the customer master on ``customer_id``.

Each count and inflow exists for the last 90 days (recent) and for the 90 days
before them (prior); dividing one by the other gives the customer's trend.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.config import Windows
from callwise.functions import age_days, month_diff, ratio_half_up
from callwise.sources.schemas import MONEY

def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def distinct_ledger(txns: DataFrame, drop_null_customer: bool = True) -> DataFrame:
    """The ledger with replayed rows (equal ``txn_id``) kept once.

    A replay is an exact copy of its row, so the distinct rows of the
    projected columns (which include ``txn_id``) are the rows by ``txn_id``.
    Copies share their customer and month, so rows are dealt by both before
    they are compared: a busy customer is spread over its months, and later
    sums by customer start from few partial rows. The partitions are as many
    as ``spark.sql.shuffle.partitions`` says and are never merged, because
    a task holds all distinct rows of its partition in memory. Rows with a
    NULL ``customer_id`` are dropped first when asked, so the filter reaches
    the scan.
    """
    if drop_null_customer:
        txns = txns.where(F.col("customer_id").isNotNull())
    parts = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not {"customer_id", "txn_date"} <= set(txns.columns):
        return txns.repartition(parts, "txn_id").distinct()
    dated = txns.withColumn("_month", F.trunc("txn_date", "month"))
    return dated.repartition(parts, "customer_id", "_month").distinct().drop("_month")


# --- window predicates ------------------------------------------------------

def is_recent(w: Windows) -> Column:
    return age_days(w.as_of) < w.window_days


def is_prior(w: Windows) -> Column:
    age = age_days(w.as_of)
    return (age >= w.window_days) & (age < 2 * w.window_days)


def in_year(w: Windows) -> Column:
    return age_days(w.as_of) < w.year_days


def _money_sum(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), zero_money()).cast(MONEY)


# --- aggregate builders (fused by customer_activity) -------------------------

def activity_count_aggs(w: Windows) -> list[Column]:
    return [F.count_if(is_recent(w)).alias("txn_recent"),
            F.count_if(is_prior(w)).alias("txn_prior")]


def cash_flow_aggs(w: Windows) -> list[Column]:
    amount = F.col("amount")
    return [
        _money_sum(is_recent(w) & (amount > 0), amount).alias("inflow_recent"),
        _money_sum(is_prior(w) & (amount > 0), amount).alias("inflow_prior"),
        (-_money_sum(is_recent(w) & (amount < 0), amount)).cast(MONEY).alias("outflow_recent"),
        _money_sum(in_year(w), amount).alias("net_flow_12m"),
    ]


def digital_count_aggs(w: Windows) -> list[Column]:
    return [F.count_if(F.col("channel").isin(*w.digital_channels)).alias("digital_rows"),
            F.count(F.lit(1)).alias("ledger_rows")]


def salary_credit_aggs(w: Windows) -> list[Column]:
    salary = F.col("category") == w.salary_category
    return [F.count_if(salary & is_recent(w)).alias("salary_credits_recent"),
            F.count_if(salary & is_prior(w)).alias("salary_credits_prior")]


def recency_aggs() -> list[Column]:
    return [F.max("txn_date").alias("last_txn_date")]


def digital_share_expr() -> Column:
    """Share of rows in digital channels, 3 dp, halves away from zero."""
    return ratio_half_up(F.col("digital_rows"), F.col("ledger_rows"), 3)


def days_since_expr(w: Windows) -> Column:
    as_of = w.as_of if isinstance(w.as_of, Column) else F.lit(w.as_of)
    days = F.datediff(as_of, F.col("last_txn_date")).cast("bigint")
    return F.coalesce(days, F.lit(w.no_history_days).cast("bigint"))


def trend_ratio_exprs() -> list[Column]:
    """Recent over prior, 3 dp, halves away from zero; NULL on a zero divisor."""
    return [
        ratio_half_up(F.col("txn_recent"), F.col("txn_prior"), 3).alias("activity_ratio"),
        ratio_half_up(F.col("inflow_recent"), F.col("inflow_prior"), 3, unit_scale=2).alias("inflow_ratio"),
    ]


# --- per-source reductions ---------------------------------------------------

def holdings(accounts: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One row per owner (or other ``keys``) of at least one account with status exactly 'open'.

    product_count counts distinct account types (two checking accounts are one
    product); the set per customer is bounded by the product vocabulary, so it
    is aggregated map-side like a sum. deposit_balance adds positive balances
    of any type. NULL balances add 0.
    """
    t = F.col("account_type")
    bal = F.coalesce(F.col("current_balance"), zero_money())
    return (accounts.where(F.col("status") == "open")
            .groupBy(*keys)
            .agg(F.size(F.collect_set("account_type")).cast("bigint").alias("product_count"),
                 F.bool_or(t == "savings").alias("has_savings"),
                 F.bool_or(t == "credit_card").alias("has_credit_card"),
                 F.bool_or(t == "loan").alias("has_loan"),
                 F.sum(F.when(t == "checking", bal).otherwise(zero_money())).cast(MONEY).alias("checking_balance"),
                 F.sum(F.when(t == "savings", bal).otherwise(zero_money())).cast(MONEY).alias("savings_balance"),
                 F.sum(F.when(bal > 0, bal).otherwise(zero_money())).cast(MONEY).alias("deposit_balance")))


def customer_activity(ledger: DataFrame, w: Windows) -> DataFrame:
    """All ledger features of a customer in one aggregation over a deduplicated
    ledger (see :func:`distinct_ledger`)."""
    aggs = (recency_aggs() + activity_count_aggs(w) + cash_flow_aggs(w)
            + digital_count_aggs(w) + salary_credit_aggs(w))
    return ledger.groupBy("customer_id").agg(*aggs)


def customer_days(ledger: DataFrame, w: Windows) -> DataFrame:
    """What the features need of each (customer, booking day) of a deduplicated ledger.

    The values hold for any as-of date, and they add up: the days of new rows can be
    put beside days counted earlier.
    """
    amount = F.col("amount")
    return ledger.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.count_if(F.col("channel").isin(*w.digital_channels)).alias("day_digital"),
        F.count_if(F.col("category") == w.salary_category).alias("day_salary"),
        _money_sum(amount > 0, amount).alias("day_inflow"),
        (-_money_sum(amount < 0, amount)).cast(MONEY).alias("day_outflow"))


def activity_of_days(days: DataFrame, w: Windows) -> DataFrame:
    """The columns of :func:`customer_activity` for ``w.as_of``, from :func:`customer_days`."""
    def rows(value: str, cond: Column | None = None) -> Column:
        counted = F.col(value) if cond is None else F.when(cond, F.col(value))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")

    recent, prior = is_recent(w), is_prior(w)
    return days.groupBy("customer_id").agg(
        *recency_aggs(),
        rows("day_rows", recent).alias("txn_recent"), rows("day_rows", prior).alias("txn_prior"),
        _money_sum(recent, F.col("day_inflow")).alias("inflow_recent"),
        _money_sum(prior, F.col("day_inflow")).alias("inflow_prior"),
        _money_sum(recent, F.col("day_outflow")).alias("outflow_recent"),
        _money_sum(in_year(w), F.col("day_inflow") - F.col("day_outflow")).alias("net_flow_12m"),
        rows("day_digital").alias("digital_rows"), rows("day_rows").alias("ledger_rows"),
        rows("day_salary", recent).alias("salary_credits_recent"),
        rows("day_salary", prior).alias("salary_credits_prior"))


def activity_counts(ledger: DataFrame, w: Windows) -> DataFrame:
    return ledger.groupBy("customer_id").agg(*activity_count_aggs(w))


def cash_flows(ledger: DataFrame, w: Windows) -> DataFrame:
    return ledger.groupBy("customer_id").agg(*cash_flow_aggs(w))


def digital_share(ledger: DataFrame, w: Windows) -> DataFrame:
    return (ledger.groupBy("customer_id").agg(*digital_count_aggs(w))
            .select("customer_id", digital_share_expr().alias("digital_share")))


def salary_credits(ledger: DataFrame, w: Windows) -> DataFrame:
    return ledger.groupBy("customer_id").agg(*salary_credit_aggs(w))


def recency(customers: DataFrame, ledger: DataFrame, w: Windows) -> DataFrame:
    """Latest ledger date and days since it for every customer (9999 if none)."""
    last = ledger.groupBy("customer_id").agg(*recency_aggs())
    return (customers.select("customer_id").join(last, "customer_id", "left")
            .select("customer_id", "last_txn_date", days_since_expr(w).alias("days_since_last_txn")))


def tenure_months(customers: DataFrame, as_of: dt.date) -> DataFrame:
    return customers.select("customer_id", month_diff("joined_date", as_of).alias("tenure_months"))


def trend_ratios(customers: DataFrame, ledger: DataFrame, w: Windows) -> DataFrame:
    """activity_ratio and inflow_ratio for every customer (NULL without history)."""
    agg = ledger.groupBy("customer_id").agg(*activity_count_aggs(w), *cash_flow_aggs(w)[:2])
    return (customers.select("customer_id").join(agg, "customer_id", "left")
            .select("customer_id", *trend_ratio_exprs()))


FEATURE_COLUMNS = [
    "customer_id", "branch", "joined_date", "tenure_months", "product_count", "has_savings",
    "has_credit_card", "has_loan", "checking_balance", "savings_balance", "deposit_balance",
    "last_txn_date", "days_since_last_txn", "txn_recent", "txn_prior", "activity_ratio",
    "inflow_ratio", "inflow_recent", "inflow_prior", "outflow_recent", "net_flow_12m",
    "digital_share", "salary_credits_recent", "salary_credits_prior", "true_profile",
]


def assemble_features(customers: DataFrame, holding_rows: DataFrame, activity_rows: DataFrame,
                      w: Windows, keys: Sequence[str] = ("customer_id",), also: Sequence[str] = ()) -> DataFrame:
    """Join the per-customer reductions to the customer master and fill defaults.

    Exactly one row per customers row: owners and ledger ids missing from
    customers are dropped by the left joins. Without open accounts a customer
    gets 0 and false; without ledger rows, 0 counts and sums, digital_share 0,
    NULL last_txn_date and ratios, and days_since_last_txn 9999.
    The reductions join on ``keys``; columns of ``customers`` named in ``also`` are kept.
    """
    long0 = F.lit(0).cast("bigint")
    base = (customers.select(*also, "customer_id", "branch", "joined_date", "true_profile")
            .join(holding_rows, list(keys), "left")
            .join(activity_rows, list(keys), "left"))
    filled = base.select(
        *also, "customer_id", "branch", "joined_date", "true_profile", "last_txn_date",
        F.coalesce("product_count", long0).alias("product_count"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_savings", "has_credit_card", "has_loan")],
        *[F.coalesce(c, zero_money()).alias(c) for c in ("checking_balance", "savings_balance", "deposit_balance",
                                                        "inflow_recent", "inflow_prior", "outflow_recent",
                                                        "net_flow_12m")],
        *[F.coalesce(c, long0).alias(c) for c in ("txn_recent", "txn_prior", "salary_credits_recent",
                                                   "salary_credits_prior", "digital_rows", "ledger_rows")],
    )
    return filled.select(
        *also, "customer_id", "branch", "joined_date",
        month_diff("joined_date", w.as_of).alias("tenure_months"),
        "product_count", "has_savings", "has_credit_card", "has_loan",
        "checking_balance", "savings_balance", "deposit_balance",
        "last_txn_date", days_since_expr(w).alias("days_since_last_txn"),
        "txn_recent", "txn_prior", *trend_ratio_exprs(),
        "inflow_recent", "inflow_prior", "outflow_recent", "net_flow_12m",
        F.coalesce(digital_share_expr(), F.lit(0.0)).alias("digital_share"),
        "salary_credits_recent", "salary_credits_prior", "true_profile",
    )


def customer_features(customers: DataFrame, accounts: DataFrame, txns: DataFrame, w: Windows) -> DataFrame:
    """One 25-column behavioural feature row per customer as of ``w.as_of``."""
    ledger = distinct_ledger(txns.select("txn_id", "customer_id", "txn_date", "category", "amount", "channel"))
    return assemble_features(customers, holdings(accounts), customer_activity(ledger, w), w)
