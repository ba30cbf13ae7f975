"""Ledger jobs: time series, keyed samples, load checks and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators import ledger_series as series
from callwise.operators import quality
from callwise.operators import synth
from callwise.operators.features import distinct_ledger
from callwise.sources.schemas import TXNS_SCHEMA
from callwise.sources.storage import TableStore
from callwise.sources.tables import read_input, read_run_params

SEED = "42"


def _ledger(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return distinct_ledger(read_input(spark, data_dir, "txns").select("txn_id", *cols))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, inflow and outflow per customer and booking day."""
    ledger = _ledger(spark, data_dir, "customer_id", "txn_date", "amount")
    return series.daily_activity(series.dealt(ledger, "customer_id", "txn_date"))


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, inflow, outflow and net per customer and calendar month."""
    return series.monthly_cash_flows(_ledger(spark, data_dir, "customer_id", "txn_date", "amount"))


def rolling_activity_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 90-day row count and net flow at each customer's active days."""
    return series.rolling_activity(_ledger(spark, data_dir, "customer_id", "txn_date", "amount"), 90)


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed tenth of the distinct ledger rows, chosen by a keyed draw on txn_id."""
    ledger = distinct_ledger(read_input(spark, data_dir, "txns").select("txn_id", "customer_id", "txn_date",
                                                                        "amount"), drop_null_customer=False)
    return synth.bernoulli_sample(ledger, "txn_id", SEED, "keep", 0.10)


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the chain's input assumptions, per table and check."""
    return quality.input_checks(read_input(spark, data_dir, "customers"), read_input(spark, data_dir, "accounts"),
                                read_input(spark, data_dir, "txns"), read_run_params(spark, data_dir))


def ingest_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ledger (each valid txn_id once) and its quarantine of
    invalid rows with the first failing test; return the clean ledger.

    One pass: the ledger version is partitioned by ``outcome``, so reading the
    clean ledger opens only its ``outcome=valid`` folder, and the quarantine is every other
    folder, whose name carries the reason (null_customer, null_amount,
    unknown_category). Both become visible together.
    """
    tagged = quality.tag_ledger(read_input(spark, data_dir, "txns"))
    store = TableStore.for_dataset(spark, data_dir)
    written = store.write("txns_ingested", tagged, split_by="outcome")
    return written.where(F.col("outcome") == quality.VALID).select(*TXNS_SCHEMA.names)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the last ingestion quarantined, with their reason."""
    table = TableStore.for_dataset(spark, data_dir).read("txns_ingested")
    return table.where(F.col("outcome") != quality.VALID).withColumnRenamed("outcome", "reason")

