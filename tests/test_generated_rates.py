"""Rates of the generated bank by behaviour profile, within four standard errors of what they should be."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from callwise.operators import synth
from callwise.sources.storage import ensure_checkpoint_dir

AS_OF = dt.date(2026, 9, 30)
PROFILES = ("attriting", "dormant", "growing", "stable")
BALANCES = {"growing": (3000, 41000), "attriting": (200, 4200), "dormant": (100, 9100), "stable": (800, 22800)}
CATEGORIES = {"salary": (0.18, 1800, 6000), "transfer_in": (0.10, 100, 2600), "card_purchase": (0.34, -390, -10),
              "bill_pay": (0.18, -640, -40), "atm_withdrawal": (0.15, -320, -20), "fee": (0.05, -35, -3)}
CHANNELS = {"mobile": 0.46, "online": 0.22, "card": 0.16, "atm": 0.10, "branch": 0.06}


@pytest.fixture(scope="module")
def bank(spark):
    ensure_checkpoint_dir(spark)
    customers = spark.range(1, 2401).select(
        F.col("id").alias("customer_id"), F.lit(dt.date(2020, 1, 1)).alias("joined_date"),
        F.element_at(F.array(*map(F.lit, PROFILES)), (F.col("id") % 4 + 1).cast("int")).alias("true_profile")).checkpoint()
    accounts = synth.generate_accounts(customers).checkpoint()
    return customers, accounts, synth.generate_transactions(customers, accounts, AS_OF).checkpoint()


def close(count: int, trials: int, share: float) -> bool:
    return abs(count - trials * share) <= 4 * math.sqrt(trials * share * (1 - share)) + 1


def test_checking_balances_by_profile(bank):
    customers, accounts, _ = bank
    rows = accounts.where("account_type = 'checking'").join(customers, "customer_id").groupBy("true_profile").agg(
        F.min("current_balance"), F.max("current_balance"), F.avg("current_balance"), F.count("*")).collect()
    assert len(rows) == 4
    for profile, low, high, mean, n in rows:
        least, most = BALANCES[profile]
        assert least <= low and high <= most
        assert abs(float(mean) - (least + most) / 2) <= 4 * (most - least) / math.sqrt(12 * n)


def test_rows_a_day_by_profile(bank):
    """Dormant customers stop 130 days before the end, attriting ones thin out, growing ones build up, stable ones stay level."""
    customers, _, txns = bank
    chance = {"dormant": lambda d: 0.002 if d < 130 else 0.22, "attriting": lambda d: 0.32 * (0.25 + d / 540),
              "growing": lambda d: 0.18 * (1.45 - d / 540), "stable": lambda d: 0.26}
    days = F.datediff(F.lit(AS_OF), "txn_date")
    for start, end in ((0, 130), (130, 300), (300, 540)):
        counts = dict(map(tuple, txns.where((days >= start) & (days < end)).join(customers, "customer_id").groupBy("true_profile").count().collect()))
        for profile in PROFILES:
            share = sum(map(chance[profile], range(start, end))) / (end - start)
            assert close(counts[profile], 600 * (end - start), share), (profile, start)


def test_shares_of_categories_and_channels(bank):
    txns = bank[2]
    total = txns.count()
    categories = dict(map(tuple, txns.groupBy("category").count().collect()))
    assert all(close(categories[name], total, share) for name, (share, _, _) in CATEGORIES.items())
    channels = dict(map(tuple, txns.groupBy("channel").count().collect()))
    assert all(close(channels[name], total, share) for name, share in CHANNELS.items())
    for name, (_, low, high) in CATEGORIES.items():
        assert txns.where((F.col("category") == name) & ~F.col("amount").between(low, high)).isEmpty()
