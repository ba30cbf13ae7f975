"""Time until customers go quiet, on made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from callwise.operators.survival import active_spans, survival_curve
from callwise.plans import activity_jobs
from tests.conftest import data_dir

AS_OF = dt.date(2026, 9, 30)


def test_spans(spark):
    ago = lambda *days: [AS_OF - dt.timedelta(d) for d in days]
    ledger = {1: ago(300, 250, 200, 10), 2: ago(300, 210, 120), 3: ago(200, 200, 120, 89), 4: ago(5), 5: ago(400, 90), 6: ago(100, -3), None: ago(1)}
    rows = [(c, d) for c, days in ledger.items() for d in days * 2]
    got = {r[0]: r[1:] for r in map(tuple, active_spans(spark.createDataFrame(rows, "customer_id long, txn_date date"), AS_OF, 90).collect())}
    # 1 went quiet and came back; 2 and 5 were silent for exactly 90 days once; 3 and 4 are not quiet yet
    assert got == {1: (100, True), 2: (0, True), 3: (111, False), 4: (0, False), 5: (0, True), 6: (0, True)}


def test_curve_equals_a_plain_estimate(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 12), rng.random() < 0.4) for _ in range(300)] + [("all", 3, True)] * 4
    got = {(r[0], r[1]): r[2:] for r in map(tuple, survival_curve(spark.createDataFrame(rows, "kind string, days int, went_quiet boolean"), "kind").collect())}
    expected = {}
    for kind in ("a", "b", None, "all"):
        share = 1.0
        for day in range(13):
            at_risk = sum(k == kind and d >= day for k, d, _ in rows)
            quiet = sum(k == kind and d == day and q for k, d, q in rows)
            if quiet:
                share *= 1 - quiet / at_risk
                expected[kind, day] = (at_risk, quiet, pytest.approx(share))
    assert got == expected and got["all", 3] == (4, 4, 0.0)


def test_curves_of_the_bank_fall(spark):
    rows = sorted(map(tuple, activity_jobs.time_until_quiet(spark, data_dir("sf0.01")).collect()))
    assert rows and all(a[4] > b[4] and a[2] > b[2] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
