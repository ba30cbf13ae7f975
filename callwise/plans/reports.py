"""Report jobs: load checks, summaries of each stage, and label validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators import reports as rep
from callwise.operators.features import distinct_ledger
from callwise.plans.chain import Chain


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of customers, accounts and txns as stored."""
    bank = Chain.load(spark, data_dir).bank
    return rep.table_counts([("customers", bank.customers), ("accounts", bank.accounts), ("txns", bank.txns)])


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the features: customers, products, activity, digital share."""
    return rep.feature_summary(Chain.load(spark, data_dir).features)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, deposits, product depth and recency of each segment."""
    return rep.segment_summary(Chain.load(spark, data_dir).segments)


def reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, deposits at stake and average score per kept reason."""
    return rep.reason_summary(Chain.load(spark, data_dir).targets)


def reason_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planted-label mix of the customers kept under each reason."""
    return rep.reason_validation(Chain.load(spark, data_dir).targets)


def segment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planted-label mix of each segment."""
    return rep.segment_validation(Chain.load(spark, data_dir).segments)


def reason_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reason's label shares against the population base rates."""
    chain = Chain.load(spark, data_dir)
    return rep.reason_lift(chain.targets, chain.bank.customers)


def target_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the target list narrows the base, and deposits covered."""
    chain = Chain.load(spark, data_dir)
    return rep.target_totals(chain.segments, chain.config.eligibility, chain.config.rules)


def reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers qualifying for each pair of reasons at once."""
    chain = Chain.load(spark, data_dir)
    return rep.reason_overlap(chain.contactable, chain.config.rules)


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, contactable, targeted and deposits targeted per home branch."""
    chain = Chain.load(spark, data_dir)
    return rep.branch_summary(chain.segments, chain.config.eligibility, chain.config.rules)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority scores per reason in ten-point buckets."""
    return rep.score_histogram(Chain.load(spark, data_dir).targets)


def branch_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home branch's ten highest-priority targets."""
    return rep.branch_call_lists(Chain.load(spark, data_dir).targets)


def balance_top_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 largest depositors, marked with their target-list reason."""
    chain = Chain.load(spark, data_dir)
    return rep.balance_top_list(chain.segments, chain.config.eligibility, chain.config.rules)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account book by product and status."""
    return rep.product_mix(Chain.load(spark, data_dir).bank.accounts)


def hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the most ledger rows: key skew before per-customer jobs."""
    chain = Chain.load(spark, data_dir)
    return rep.hot_customers(distinct_ledger(chain.bank.txns.select("txn_id", "customer_id")))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late ledger rows are posted, and how many an as-of run missed."""
    chain = Chain.load(spark, data_dir)
    ledger = distinct_ledger(chain.bank.txns.select("txn_id", "customer_id", "txn_date", "posted_at"),
                             drop_null_customer=False)
    return rep.late_arrivals(ledger, chain.config.windows.as_of)


def label_blind_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose targeting changes when the planted label is blanked.

    The chain is run twice, once over customers with their labels and once
    with every label NULL; a full outer join on customer_id lists any customer
    whose presence, reason or score differs. A chain that never reads the
    label returns no rows.
    """
    chain = Chain.load(spark, data_dir)
    a = chain.targets.select("customer_id", F.col("reason").alias("ra"), F.col("priority_score").alias("sa"))
    b = chain.label_blind().targets.select("customer_id", F.col("reason").alias("rb"),
                                           F.col("priority_score").alias("sb"))
    both = a.join(b, "customer_id", "full_outer")
    differs = ~(F.col("ra").eqNullSafe(F.col("rb")) & F.col("sa").eqNullSafe(F.col("sb")))
    return both.where(differs).select("customer_id", F.col("ra").alias("reason_with_label"),
                                      F.col("rb").alias("reason_without_label"))
