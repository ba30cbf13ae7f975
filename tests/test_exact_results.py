"""Exact ratios of large sums, branch keys, the repeatable account merge, daily sketches, and
one customer followed through the whole chain by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from callwise.functions import ratio_half_up
from callwise.functions.text import branch_key
from callwise.operators import accounts_feed as feed
from callwise.operators.sketches import active_customers_per_day
from callwise.plans import ledger_jobs, outreach
from tests.conftest import data_dir


def test_ratios_of_large_sums_are_exact(spark):
    rows = [(Decimal(10 ** e * 37 + k * 7919) / 100, Decimal(10 ** e * 29 + k * 104729) / 100)
            for e in (11, 14) for k in range(200)]
    got = (spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
           .select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 3, unit_scale=2).alias("r")).collect())
    for r in got:
        assert r.r == int(Fraction(r.n) / Fraction(r.d) * 1000 + Fraction(1, 2)) / 1000


def test_branch_key_takes_every_white_space(spark):
    names = ["Mill  Brook", " mill brook ", " MILL BROOK", "mill brook\t"]
    keys = spark.createDataFrame([(n,) for n in names], "branch string").select(branch_key().alias("k")).collect()
    assert {r.k for r in keys} == {"mill brook"}


def test_account_merge_ignores_changes_that_it_has_seen(spark):
    accounts = spark.read.parquet(f"{data_dir('sf0.01')}/accounts.parquet")
    updates = spark.read.parquet(f"{data_dir('sf0.01')}/account_updates.parquet").distinct()
    once = feed.merge_changes(accounts, updates)
    expected = sorted(once.collect(), key=str)
    older, newer = updates.where("updated_at < '2026-08-01'"), updates.where("updated_at >= '2026-08-01'")
    for part in (updates, older, newer):
        assert sorted(feed.merge_changes(once, part).collect(), key=str) == expected
    assert sorted(feed.merge_changes(feed.merge_changes(accounts, newer), older).collect(), key=str) == expected
    assert feed.open_book(once).count() == once.where("not deleted").count() < once.count()


def test_daily_sketch_beyond_what_it_holds_exactly(spark):
    day = F.when(F.col("customer_id") < 60_000, F.lit("large")).otherwise(F.lit("small"))
    pairs = spark.range(60_500).select(F.col("id").alias("customer_id")).withColumn("txn_date", day)
    got = {r.txn_date: r.active_customers for r in active_customers_per_day(pairs.union(pairs)).collect()}
    assert got["small"] == 500
    assert got["large"] != 60_000 and abs(got["large"] - 60_000) < 0.03 * 60_000


def _bank(spark, folder: str) -> str:
    """A bank with one customer, made up for the test."""
    d, m = dt.date, Decimal
    customers = [(1, d(2020, 1, 15), 1980, "Harbour", "stable")]
    accounts = [(10, 1, "checking", d(2020, 1, 15), m("9000.00"), "open"), (11, 1, "loan", d(2021, 1, 1), m("-500.00"), "closed")]
    at = dt.datetime(2026, 9, 30, 12)
    ledger = [(1, "salary", "3000.00", d(2026, 9, 1), "online"), (2, "card_purchase", "-40.10", d(2026, 9, 2), "card"),
              (3, "transfer_in", "1000.00", d(2026, 8, 1), "mobile"), (4, "salary", "2500.00", d(2026, 5, 15), "branch"),
              (4, "salary", "2500.00", d(2026, 5, 15), "branch")]  # the last row is a replay
    txns = [(i, 10, 1, day, kind, m(amount), channel, None, at) for i, kind, amount, day, channel in ledger]
    tables = {
        "customers": (customers, "customer_id long, joined_date date, birth_year int, branch string, true_profile string"),
        "accounts": (accounts, "account_id long, customer_id long, account_type string, opened_date date, "
                               "current_balance decimal(18,2), status string"),
        "txns": (txns, "txn_id long, account_id long, customer_id long, txn_date date, category string, "
                       "amount decimal(18,2), channel string, description string, posted_at timestamp"),
        "segment_thresholds": ([(6, 90, m("0.75"), 5, m("1.15"), m("1.25"))],
                               "new_customer_months int, dormant_days int, cooling_activity_ratio decimal(3,2), "
                               "min_prior_txns_for_trend int, growing_activity_ratio decimal(3,2), growing_inflow_ratio decimal(3,2)"),
        "run_params": ([(d(2026, 9, 30),)], "as_of_date date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_one_customer_through_the_chain(spark, tmp_path):
    path = _bank(spark, str(tmp_path / "bank"))
    f = outreach.customer_features(spark, path).first()
    assert (f.product_count, f.deposit_balance, f.days_since_last_txn) == (1, Decimal("9000.00"), 28)
    assert (f.txn_recent, f.txn_prior, f.activity_ratio) == (3, 1, 3.0)
    assert (f.inflow_recent, f.inflow_prior, f.inflow_ratio) == (Decimal("4000.00"), Decimal("2500.00"), 1.6)
    assert (f.outflow_recent, f.net_flow_12m, f.digital_share) == (Decimal("40.10"), Decimal("6459.90"), 0.5)
    assert (f.salary_credits_recent, f.salary_credits_prior) == (1, 1)
    months = {str(r.month)[:7]: (r.inflow, r.outflow) for r in ledger_jobs.monthly_cash_flows(spark, path).collect()}
    assert months["2026-09"] == (Decimal("3000.00"), Decimal("40.10")) and len(months) == 3
    call = outreach.call_list(spark, path).collect()
    assert len(call) == 1 and call[0].customer_id == 1
