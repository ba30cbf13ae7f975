"""Keyed draws and synthetic data jobs.

The generators take only the size of the customer master from the input
tables (and, for accounts and transactions, the customers and accounts they
extend), so their work grows with the tables they are pointed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.config import AS_OF_DATE
from callwise.operators import synth
from callwise.sources.storage import TableStore
from callwise.sources.tables import read_input, read_run_params

SEED = "42"
# Planted-profile weights of the keyed assignment check.
ASSIGN_WEIGHTS = (("dormant", "0.10"), ("attriting", "0.25"), ("growing", "0.29"), ("stable", "0.36"))


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible uniform draw per customer and a profile picked by weight."""
    return synth.weighted_assign(read_input(spark, data_dir, "customers"), "customer_id", SEED, "profile",
                                 ASSIGN_WEIGHTS)


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer crossed with the 540 days of history before the as-of date."""
    customers = read_input(spark, data_dir, "customers").select("customer_id")
    return synth.day_spine(customers, read_run_params(spark, data_dir)).select(
        "customer_id", F.col("day_offset").cast("int").alias("day_offset"), "day")


def ordered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free account numbers in (customer_id, account_type, account_id) order."""
    accounts = read_input(spark, data_dir, "accounts").select("account_id", "customer_id", "account_type")
    order = [F.col("customer_id"), F.col("account_type"), F.col("account_id")]
    return synth.ordered_ids(accounts, order, "seq").select("account_id", "seq")


def _customer_count(spark: SparkSession, data_dir: str) -> int:
    return read_input(spark, data_dir, "customers").count()


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic customers, as many as the customer master holds."""
    return synth.generate_customers(spark, _customer_count(spark, data_dir), SEED)


def generate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic accounts for the customer master, by each customer's planted profile."""
    return synth.generate_accounts(read_input(spark, data_dir, "customers"), SEED)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """540 days of synthetic checking activity for the customers' checking accounts."""
    customers = read_input(spark, data_dir, "customers")
    accounts = read_input(spark, data_dir, "accounts")
    return synth.generate_transactions(customers, accounts, read_run_params(spark, data_dir), SEED)


def generate_bank_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write customers, accounts and transactions at the size of
    the customer master; return the row count of each written table."""
    store = TableStore.for_dataset(spark, data_dir, namespace="generated")
    customers = store.write("customers", synth.generate_customers(spark, _customer_count(spark, data_dir), SEED))
    accounts = store.write("accounts", synth.generate_accounts(customers, SEED))
    txns = store.write("transactions", synth.generate_transactions(customers, accounts, AS_OF_DATE, SEED))
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, t in (("customers", customers), ("accounts", accounts), ("transactions", txns))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
