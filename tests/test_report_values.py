"""Every report over a few made-up rows, with its values worked out by hand.

The rows hold rounding ties, a label that no customer has, a customer without ledger rows, and
limits that are just met or just missed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callwise.config import DEFAULT_RULES, Eligibility
from callwise.operators import reports as rep
from callwise.operators import targeting as tgt

SEGMENTS = """customer_id long, branch string, segment string, tenure_months long, product_count long, has_savings boolean,
    checking_balance decimal(18,2), deposit_balance decimal(18,2), days_since_last_txn long, salary_credits_recent long,
    salary_credits_prior long, txn_recent long, digital_share double, true_profile string"""
TARGETS = "customer_id long, branch string, reason string, deposit_balance decimal(18,2), priority_score double, true_profile string"


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def segments(spark):
    m = Decimal
    rows = [
        (1, "East ", "Cooling", 10, 1, False, m(20000), m(20000), 5, 0, 2, 3, 0.333, "attriting"),
        (2, "east", "Dormant", 7, 2, True, m(500), m(75000), 100, 0, 0, 0, 0.5, "dormant"),
        (3, None, "Growing", 6, 1, False, m(100), m("500.00"), 0, 0, 0, 4, 0.2, "stable"),
        (4, "West", "Growing", 6, 3, False, m("499.99"), m("499.99"), 1, 0, 0, 1, 1.0, "stable"),
        (5, "West", "Stable", 24, 1, False, m(15000), m(90000), 59, 1, 1, 1, 0.0, "stable"),
        (6, "West", "New", 5, 1, False, m(50000), m(50000), 1, 0, 0, 1, 0.0, "stable"),
        (7, " WEST", "Growing", 8, 1, True, m(1000), m(1000), 2, 0, 2, 0, 0.467, "stable"),
        (8, "East", "Stable", 90, 1, False, m(2000), m(2000), 9999, 0, 0, 0, 0.0, "stable"),
    ]
    day = F.when(F.col("days_since_last_txn") < 9999, F.lit(dt.date(2026, 9, 1)))
    return spark.createDataFrame(rows, SEGMENTS).withColumn("last_txn_date", day).withColumn("activity_ratio", F.lit(1.0))


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([
        (1, "East", "A", Decimal("1005000.00"), 10.0, "attriting"), (2, " east", "A", Decimal(0), 10.1, "stable"),
        (3, "West", "B", Decimal(5000), 100.0, "dormant"), (5, "West", "B", Decimal(0), 99.9, None),
        (4, None, "B", Decimal(10000), 99.9, "dormant")], TARGETS)


def test_feature_summary(segments):
    # 11 products, 10 recent rows and shares of 2.5 over 8 customers: 1.375, 1.25 and 0.3125, all ties
    assert rows_of(rep.feature_summary(segments)) == [(8, 1.38, 1.3, 0.313)]


def test_segment_summary(segments):
    assert rows_of(rep.segment_summary(segments)) == [
        ("Stable", 2, 25.0, 46000.0, 0.09, 1.0, 5029.0), ("Dormant", 1, 12.5, 75000.0, 0.08, 2.0, 100.0),
        ("New", 1, 12.5, 50000.0, 0.05, 1.0, 1.0), ("Cooling", 1, 12.5, 20000.0, 0.02, 1.0, 5.0),
        ("Growing", 3, 37.5, 667.0, 0.0, 1.67, 1.0)]


def test_segment_validation(segments):
    assert rows_of(rep.segment_validation(segments)) == [
        ("Growing", 3, 0.0, 0.0, 0.0, 100.0), ("Stable", 2, 0.0, 0.0, 0.0, 100.0), ("Cooling", 1, 100.0, 0.0, 0.0, 0.0),
        ("Dormant", 1, 0.0, 100.0, 0.0, 0.0), ("New", 1, 0.0, 0.0, 0.0, 100.0)]


def test_target_totals(segments):
    # customers 1, 2, 3, 5 and 7 are listed; 4 holds a cent too little, 6 joined too lately, 8 matches no rule
    assert rows_of(rep.target_totals(segments, Eligibility(), DEFAULT_RULES)) == [
        (8, 5, 62.5, Decimal("238999.99"), Decimal("186500.00"), 1, 0)]


def test_reason_overlap(segments):
    rows = rep.reason_overlap(tgt.contactable(segments, Eligibility()), DEFAULT_RULES)
    assert sorted(rows_of(rows)) == [("ATTRITION_RISK", "IDLE_CASH", 1), ("ATTRITION_RISK", "SALARY_LOST", 1),
                                     ("CROSS_SELL", "SALARY_LOST", 1), ("IDLE_CASH", "SALARY_LOST", 1)]


def test_branch_summary(segments):
    assert {r[0]: r[1:] for r in rows_of(rep.branch_summary(segments, Eligibility(), DEFAULT_RULES))} == {
        "east": (3, 3, 2, Decimal("95000.00")), "west": (4, 2, 2, Decimal("91000.00")), None: (1, 1, 1, Decimal("500.00"))}


def test_balance_top_list(segments):
    assert rows_of(rep.balance_top_list(segments, Eligibility(), DEFAULT_RULES, n=3)) == [
        (1, 5, Decimal("90000.00"), "Stable", "IDLE_CASH", True), (2, 2, Decimal("75000.00"), "Dormant", "REACTIVATE", True),
        (3, 6, Decimal("50000.00"), "New", None, False)]


def test_reason_summary(targets):
    # 1.005 million, 0.015 million and a mean score of 10.05 are ties
    assert rows_of(rep.reason_summary(targets)) == [("A", 2, 1.01, 10.1), ("B", 3, 0.02, 99.9)]


def test_reason_validation(targets):
    assert rows_of(rep.reason_validation(targets)) == [("B", 3, 0.0, 66.7, 0.0, 0.0), ("A", 2, 50.0, 0.0, 0.0, 50.0)]


def test_reason_lift(segments, targets):
    assert {r[:2]: r[2:] for r in rows_of(rep.reason_lift(targets, segments))} == {
        ("A", "attriting"): (1, 50.0, 12.5, 4.0), ("A", "dormant"): (0, 0.0, 12.5, 0.0),
        ("A", "growing"): (0, 0.0, 0.0, None), ("A", "stable"): (1, 50.0, 75.0, 0.67),
        ("B", "attriting"): (0, 0.0, 12.5, 0.0), ("B", "dormant"): (2, 66.7, 12.5, 5.33),
        ("B", "growing"): (0, 0.0, 0.0, None), ("B", "stable"): (0, 0.0, 75.0, 0.0)}


def test_score_histogram(targets):
    assert sorted(rows_of(rep.score_histogram(targets))) == [("A", 10, 2), ("B", 90, 2), ("B", 100, 1)]


def test_branch_call_lists(targets):
    rows = rows_of(rep.branch_call_lists(targets, n=1))
    assert {r[:3] for r in rows} == {("east", 1, 2), ("west", 1, 3), (None, 1, 4)}
    assert {r[:3] for r in rows_of(rep.branch_call_lists(targets, n=2))} == {r[:3] for r in rows} | {("east", 2, 1), ("west", 2, 5)}


def test_call_list_with_ties_across_its_end(spark):
    rows = spark.range(1, 31).select(
        F.col("id").alias("customer_id"), F.when(F.col("id").isin(7, 30), 99.9).otherwise(100.0).alias("priority_score"),
        *[F.lit(None).cast("string").alias(c) for c in tgt.CALL_LIST_COLUMNS if c not in ("rank", "customer_id", "priority_score")])
    assert [r[:2] for r in rows_of(tgt.call_list(rows.orderBy(F.col("customer_id").desc()), 20))] == [
        (n + 1, i) for n, i in enumerate(i for i in range(1, 22) if i != 7)]


def test_hot_customers(spark):
    ledger = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (4,), (4,)], "customer_id long")
    assert rows_of(rep.hot_customers(ledger, n=3)) == [(1, 3, 3, 0.375), (2, 2, 2, 0.25), (3, 4, 2, 0.25)]
