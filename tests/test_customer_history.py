"""Holdings over time, changes of activity and the chance of being active, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callwise.operators import accounts_feed as feed
from callwise.operators.activity import activity_change
from callwise.operators.holdings_history import holdings_history, running_totals
from callwise.plans import accounts_jobs, activity_jobs
from callwise.sources.tables import read_input
from tests.conftest import data_dir

NONE = (0, False, False, False, Decimal(0), Decimal(0), Decimal(0))


def held(versions: list, moment: dt.datetime) -> tuple:
    """The holdings of one customer at a moment, from all their account versions."""
    open_now = [v for v in versions if v.op != "delete" and v.status == "open" and (v.valid_from is None or v.valid_from <= moment)
                and dt.datetime.combine(v.opened_date, dt.time()) <= moment and (v.valid_to is None or moment < v.valid_to)]
    kinds = {v.account_type for v in open_now}
    total = lambda keep: sum((v.current_balance or Decimal(0) for v in open_now if keep(v)), Decimal(0))
    return (len(kinds), *(k in kinds for k in ("savings", "credit_card", "loan")), total(lambda v: v.account_type == "checking"),
            total(lambda v: v.account_type == "savings"), total(lambda v: (v.current_balance or 0) > 0))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holdings_at_every_moment(spark, folder, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    accounts, updates = (read_input(spark, data_dir(folder), t) for t in ("accounts", "account_updates"))
    versions = feed.account_versions(accounts, updates)
    naive = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) for c in ("valid_from", "valid_to")]
    parse = lambda text: text and dt.datetime.fromisoformat(text)
    row = lambda r: type(r)(**(r.asDict() | {"valid_from": parse(r.valid_from), "valid_to": parse(r.valid_to)}))
    owned, periods = defaultdict(list), defaultdict(list)
    for r in versions.select("customer_id", "op", "status", "opened_date", "account_type", "current_balance", *naive).collect():
        owned[r.customer_id].append(row(r))
    history = holdings_history(versions)
    for r in history.select("customer_id", *naive, *history.columns[3:]).collect():
        periods[r.customer_id].append(row(r))
    for customer, own in owned.items():
        moments = {m for v in own for m in (v.valid_from, v.valid_to, dt.datetime.combine(v.opened_date, dt.time())) if m}
        expected, before = [], NONE
        for moment in sorted(moments):
            if (now := held(own, moment)) != before:
                expected.append((moment, now))
                before = now
        got = sorted(periods[customer], key=lambda r: r.valid_from)
        values = history.columns[3:]
        assert [(r.valid_from, tuple(r[c] for c in values)) for r in got] == expected
        assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None] * bool(got)


def test_last_holdings_are_the_current_ones(spark):
    folder = data_dir("sf0.01")
    rows = accounts_jobs.holdings_history(spark, folder).where("valid_to IS NULL AND product_count > 0").drop("valid_from", "valid_to")
    from callwise.operators.features import holdings

    accounts, updates = (read_input(spark, folder, t) for t in ("accounts", "account_updates"))
    current = holdings(feed.open_book(feed.merge_changes(accounts, updates.distinct()))).select(rows.columns)
    assert {tuple(r) for r in rows.collect()} == {tuple(r) for r in current.collect()}


def test_running_totals_of_one_busy_key(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4800, 0).otherwise(F.col("id")).alias("key"), F.col("id").alias("at"), F.lit(1).cast("long").alias("n"))
    got = running_totals(rows, "key", "at", ["n"]).where("key = 0").collect()
    assert all(r.n == r.at + 1 for r in got) and len(got) == 4800


def test_activity_change_equals_trying_every_day(spark):
    rng, first, last = random.Random(5), dt.date(2026, 1, 1), dt.date(2026, 2, 19)
    day = lambda n: first + dt.timedelta(n)
    customers = [(i, day(rng.choice([-400, -3, 0, 20, 48, 49]))) for i in range(60)]
    rows = []
    for i, _ in customers[:-2]:
        cut, rates = rng.randrange(50), rng.choice([(3, 0), (0, 1), (1, 4), (1, 1)])
        rows += [(len(rows), i, day(n)) for n in range(-5, 55) for _ in range(rng.randint(0, rates[n >= cut]))]
    rows += rows[:20] + [(10**6, None, day(3)), (10**6 + 1, 999, day(3))]
    got = {r.customer_id: tuple(r)[1:] for r in activity_change(
        spark.createDataFrame(customers, "customer_id long, joined_date date"),
        spark.createDataFrame(rows, "txn_id long, customer_id long, txn_date date"), first, last).collect()}
    fit = lambda n, days: n * math.log(n / days) if n else 0.0
    for i, joined in customers:
        start = max(joined, first)
        own = [d for _, c, d in set(rows) if c == i and start <= d <= last]
        length = (last - start).days + 1
        if not own or length < 2:
            assert i not in got
            continue
        tried = []
        for a in range(1, length):
            n = sum(d < start + dt.timedelta(a) for d in own)
            tried.append((fit(n, a) + fit(len(own) - n, length - a) - fit(len(own), length), a, n / a, (len(own) - n) / (length - a)))
        most = max(tried)[0]
        gain, a, before, after = next(t for t in tried if t[0] >= most - 1e-6)
        assert got[i] == (start + dt.timedelta(a), pytest.approx(before), pytest.approx(after), pytest.approx(gain, abs=1e-6))


def test_chances_fit_what_followed(spark):
    row = activity_jobs.active_chance_quality(spark, data_dir("sf0.1")).first()
    assert row.customers >= 1000 and row.mean_squared_error <= 0.05 and row.ranked_right >= 0.95


def test_every_customer_has_a_chance(spark):
    folder = data_dir("odd")
    rows = activity_jobs.active_chance(spark, folder).collect()
    customers = read_input(spark, folder, "customers").select("customer_id", "joined_date").collect()
    assert sorted((r.as_of_date, r.customer_id) for r in rows) == sorted(
        (d, c.customer_id) for d in (dt.date(2026, 6, 30), dt.date(2026, 9, 30)) for c in customers if c.joined_date <= d)
    assert all(0 <= r.chance <= 1 for r in rows)
