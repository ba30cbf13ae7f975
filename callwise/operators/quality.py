"""Input checks and ledger ingestion with a quarantine.

Checks are conditional counts. Orphan checks first reduce the child table to
one row per owner id (a map-side combined count), then anti-join those ids
with the customer master, so a hot customer never skews the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.config import ACCOUNT_STATUSES, ACCOUNT_TYPES, LEDGER_CATEGORIES


def _rows(tbl: str, checks: list[tuple[str, Column]]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(tbl).alias("tbl"), F.lit(name).alias("check"),
                                        value.cast("bigint").alias("violations")) for name, value in checks]))


def _orphan_rows(child: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null customer_id is absent from customers."""
    per_owner = child.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_owner.join(known, "customer_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphans"))


def _key_checks(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("n") - 1)), F.lit(0)).alias("duplicate_key"))


def input_checks(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Violations per (table, check), zeros included."""
    c = _key_checks(customers, "customer_id").select(
        _rows("customers", [("null_key", F.col("null_key")), ("duplicate_key", F.col("duplicate_key"))]))

    a_keys = _key_checks(accounts, "account_id")
    a_vals = accounts.agg(
        F.count_if(F.col("current_balance").isNull()).alias("null_balance"),
        F.count_if(~F.coalesce(F.col("account_type").isin(*ACCOUNT_TYPES), F.lit(False))).alias("unknown_type"),
        F.count_if(~F.coalesce(F.col("status").isin(*ACCOUNT_STATUSES), F.lit(False))).alias("unknown_status"))
    a = (a_keys.crossJoin(a_vals).crossJoin(_orphan_rows(accounts, customers))
         .select(_rows("accounts", [("null_key", F.col("null_key")), ("duplicate_key", F.col("duplicate_key")),
                                    ("orphan_owner", F.col("orphans")), ("null_balance", F.col("null_balance")),
                                    ("unknown_type", F.col("unknown_type")),
                                    ("unknown_status", F.col("unknown_status"))])))

    # Replays are exact copies, so the checked columns tell them apart from other rows. One row
    # per owner then carries all counts to the single join with the customer master.
    checked = txns.select("txn_id", "customer_id", "txn_date", "category", "amount", "posted_at")
    copies = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("_copies"))
    late_cutoff = (F.unix_date("txn_date").cast("bigint") + 2) * F.lit(86_400_000_000)
    per_owner = copies.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_copies") - 1).alias("replayed_rows"),
        F.count_if(~F.coalesce(F.col("category").isin(*LEDGER_CATEGORIES), F.lit(False))).alias("unknown_category"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("txn_date") > F.lit(as_of)).alias("future_dated"),
        F.count_if(F.unix_micros("posted_at") >= late_cutoff).alias("late_posted"))
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    no_owner = F.col("customer_id").isNull()
    counts = {"replayed_rows": F.col("replayed_rows"), "null_customer": F.when(no_owner, F.col("rows")),
              "orphan_customer": F.when(~no_owner & F.col("known").isNull(), F.col("rows")),
              **{n: F.col(n) for n in ("unknown_category", "null_amount", "future_dated", "late_posted")}}
    t = (per_owner.join(known, "customer_id", "left")
         .agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(n) for n, v in counts.items()])
         .select(_rows("txns", [(n, F.col(n)) for n in counts])))
    return c.unionByName(a).unionByName(t).select("col.tbl", "col.check", "col.violations")


def ledger_reject_reason(categories=LEDGER_CATEGORIES) -> Column:
    """The first failing validity test of a ledger row, NULL when valid."""
    return (F.when(F.col("customer_id").isNull(), "null_customer")
            .when(F.col("amount").isNull(), "null_amount")
            .when(~F.coalesce(F.col("category").isin(*categories), F.lit(False)), "unknown_category"))


VALID = "valid"


def tag_ledger(txns: DataFrame) -> DataFrame:
    """Each txn_id once, with ``outcome``: 'valid' or the first failing test."""
    return txns.distinct().withColumn("outcome", F.coalesce(ledger_reject_reason(), F.lit(VALID)))


def split_ledger(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``), each txn_id once."""
    tagged = tag_ledger(txns)
    clean = tagged.where(F.col("outcome") == VALID).drop("outcome")
    quarantine = tagged.where(F.col("outcome") != VALID).withColumnRenamed("outcome", "reason")
    return clean, quarantine
