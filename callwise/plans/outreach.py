"""Jobs of the outreach chain: features, segments, reasons, scores, lists.

Each job takes a Spark session and the directory holding the input tables
(``customers``, ``accounts``, ``txns``, ``segment_thresholds``,
``run_params``) and returns a DataFrame. Jobs that own a table (features,
segments, target list) write it whole under the shared output folder and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwise.operators import features as feat
from callwise.operators import targeting as tgt
from callwise.plans.chain import Chain
from callwise.sources.storage import TableStore


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.for_dataset(spark, data_dir)


# --- features ----------------------------------------------------------------

def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features table: one behavioural row per customer."""
    chain = Chain.load(spark, data_dir)
    return _store(spark, data_dir).write("customer_features", chain.features)


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count, product flags and balances of each owner of open accounts."""
    return feat.holdings(Chain.load(spark, data_dir).bank.accounts)


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per customer in the recent and prior windows."""
    chain = Chain.load(spark, data_dir)
    return feat.activity_counts(chain.ledger, chain.config.windows)


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and prior inflows, recent outflows and 12-month net flow per customer."""
    chain = Chain.load(spark, data_dir)
    return feat.cash_flows(chain.ledger, chain.config.windows)


def digital_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's ledger rows in digital channels."""
    chain = Chain.load(spark, data_dir)
    return feat.digital_share(chain.ledger, chain.config.windows)


def salary_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows per customer in the recent and prior windows."""
    chain = Chain.load(spark, data_dir)
    return feat.salary_credits(chain.ledger, chain.config.windows)


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ledger date and days since it for every customer."""
    chain = Chain.load(spark, data_dir)
    return feat.recency(chain.bank.customers, chain.ledger, chain.config.windows)


def tenure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months from joining to the as-of date for every customer."""
    chain = Chain.load(spark, data_dir)
    return feat.tenure_months(chain.bank.customers, chain.config.windows.as_of)


def trend_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-over-prior activity and inflow ratios for every customer."""
    chain = Chain.load(spark, data_dir)
    return feat.trend_ratios(chain.bank.customers, chain.ledger, chain.config.windows)


# --- segments and targeting --------------------------------------------------

def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segments table (features plus segment); return id and segment."""
    chain = Chain.load(spark, data_dir)
    return _store(spark, data_dir).write("customer_segments", chain.segments).select("customer_id", "segment")


def contactable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented customers past onboarding with enough on deposit."""
    return Chain.load(spark, data_dir).contactable.select(
        "customer_id", "segment", "tenure_months", "deposit_balance")


def reason_idle_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to offer a savings account."""
    return Chain.load(spark, data_dir).reason("IDLE_CASH")


def reason_attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who may be leaving and hold enough to matter."""
    return Chain.load(spark, data_dir).reason("ATTRITION_RISK")


def reason_reactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to win back: gone quiet, money still here."""
    return Chain.load(spark, data_dir).reason("REACTIVATE")


def reason_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ready for a second product."""
    return Chain.load(spark, data_dir).reason("CROSS_SELL")


def reason_salary_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose employer may now pay into another bank."""
    return Chain.load(spark, data_dir).reason("SALARY_LOST")


def candidate_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each contactable customer qualifies for."""
    chain = Chain.load(spark, data_dir)
    return tgt.candidate_reasons(chain.contactable, chain.config.rules)


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate reason scored by capped value and urgency."""
    chain = Chain.load(spark, data_dir)
    return tgt.priority_scores(chain.contactable, chain.config.rules, chain.config.weights)


def target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the target list: each customer once, under the most urgent reason."""
    chain = Chain.load(spark, data_dir)
    return _store(spark, data_dir).write("target_list", chain.targets)


def call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-priority targets, the list outreach staff work from."""
    chain = Chain.load(spark, data_dir)
    return tgt.call_list(chain.targets, chain.config.call_list_size)
