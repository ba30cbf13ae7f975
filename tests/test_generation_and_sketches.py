"""Generators checked by their distributions and reproducibility; sketches
checked against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from callwise.operators import synth
from callwise.plans import analysis
from tests.conftest import data_dir

N = 20_000


def _within(share: float, target: float, n: int, k: float = 4.0) -> bool:
    return abs(share - target) <= k * math.sqrt(target * (1 - target) / n)


def test_generated_customers(spark):
    c = synth.generate_customers(spark, N, "42")
    rows = c.collect()
    assert len(rows) == N and {r.customer_id for r in rows} == set(range(100001, 100001 + N))
    assert all(dt.date(2015, 1, 1) <= r.joined_date <= dt.date(2015, 1, 1) + dt.timedelta(3800) for r in rows)
    assert all(1955 <= r.birth_year <= 2005 for r in rows)
    for label, target in [("dormant", 0.10), ("attriting", 0.252), ("growing", 0.2916), ("stable", 0.3564)]:
        assert _within(sum(r.true_profile == label for r in rows) / N, target, N)
    for branch, target in [("Downtown", 0.1), ("Riverside", 0.2), ("Airport", 0.2), (None, 0.1)]:
        assert _within(sum(r.branch == branch for r in rows) / N, target, N)
    early = sum((r.joined_date - dt.date(2015, 1, 1)).days < 1900 for r in rows) / N
    assert _within(early, 1900 / 3801, N)
    again = synth.generate_customers(spark, N, "42").repartition(11)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_generated_accounts_and_transactions(spark):
    customers = synth.generate_customers(spark, 2_000, "7")
    accounts = synth.generate_accounts(customers, "7")
    acc = accounts.collect()
    assert sorted(a.account_id for a in acc) == list(range(1, len(acc) + 1))
    order = sorted(acc, key=lambda a: (a.customer_id, a.account_type))
    assert [a.account_id for a in order] == list(range(1, len(acc) + 1))
    by_type = {t: [a for a in acc if a.account_type == t] for t in ("checking", "savings", "credit_card", "loan")}
    assert len(by_type["checking"]) == 2_000
    for t, share in [("savings", 0.38), ("credit_card", 0.31), ("loan", 0.14)]:
        assert _within(len(by_type[t]) / 2_000, share, 2_000)
    assert all(-6000 <= a.current_balance <= 0 for a in by_type["credit_card"])
    assert all(-95000 <= a.current_balance <= -5000 for a in by_type["loan"])
    txns = synth.generate_transactions(customers, accounts, dt.date(2026, 9, 30), "7")
    n = txns.count()
    assert abs(n / 2_000 - 118.6) / 118.6 < 0.03
    ids = txns.agg(F.min("txn_id"), F.max("txn_id"), F.count_distinct("txn_id")).first()
    assert tuple(ids) == (1, n, n)
    first_day = txns.orderBy("txn_id").first()
    assert first_day.txn_date == txns.agg(F.min("txn_date")).first()[0]
    bad = txns.where(((F.col("category") == "salary") & ~F.col("amount").between(1800, 6000))
                     | ((F.col("category") == "fee") & ~F.col("amount").between(-35, -3))).count()
    assert bad == 0


def test_active_customers_against_exact_counts(spark):
    path = data_dir("sf0.01")
    got = {r.txn_date: r.active_customers for r in analysis.approx_active_customers(spark, path).collect()}
    txns = spark.read.parquet(f"{path}/txns.parquet").where("customer_id IS NOT NULL")
    exact = {r.txn_date: r.n for r in txns.groupBy("txn_date").agg(F.count_distinct("customer_id").alias("n"))
             .collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values: list, q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0 if n < 100 else math.floor(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if float(v) == got]
    return any(abs(r - target) <= slack for r in ranks) or (
        ranks and min(ranks) <= target <= max(ranks))


def test_amount_quantiles_against_exact_ranks(spark):
    path = data_dir("odd")
    got = analysis.approx_amount_quantiles(spark, path).collect()
    ledger = spark.read.parquet(f"{path}/txns.parquet").dropDuplicates(["txn_id"]).where("amount IS NOT NULL")
    values = {}
    for r in ledger.select("category", F.abs("amount").alias("a")).collect():
        values.setdefault(r.category, []).append(r.a)
    assert {r.category for r in got} == set(values)
    for r in got:
        assert r.rows == len(values[r.category])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values[r.category], q, v), (r.category, q, v)


def test_deposit_quantiles_against_exact_ranks(spark):
    path = data_dir("sf0.01")
    from callwise.plans.chain import Chain
    seg = Chain.load(spark, path).segments
    values = {}
    for r in seg.select("segment", "deposit_balance").collect():
        values.setdefault(r.segment, []).append(r.deposit_balance)
    for r in analysis.approx_deposit_quantiles(spark, path).collect():
        assert r.customers == len(values[r.segment])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values[r.segment], q, v), (r.segment, q, v)
