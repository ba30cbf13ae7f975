"""Salary alerts equal a day-by-day count, fall due by date alone, and are withdrawn by late rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from callwise.config import Windows
from callwise.operators import salary_alerts
from callwise.plans import streams
from callwise.sources.schemas import TXNS_SCHEMA
from callwise.sources.storage import TableStore
from callwise.streaming import ledger_stream as ls
from tests.conftest import data_dir

AS_OF = dt.date(2026, 9, 30)


def alerts_day_by_day(rows, as_of=AS_OF):
    """Alerts by the definition: for every day, count the salary rows of the two windows before it."""
    paid = defaultdict(set)
    for txn_id, customer, day, category in rows:
        if category == "salary" and customer is not None:
            paid[customer].add((txn_id, day))
    found = set()
    for customer, entries in paid.items():
        dates = sorted(d for _, d in entries)
        day, lost_before = dates[0], False
        while day <= as_of:
            ages = [(day - d).days for d in dates]
            lost = sum(90 <= a < 180 for a in ages) >= 2 and not any(0 <= a < 90 for a in ages)
            if lost and not lost_before:
                found.add((customer, day, max(d for d in dates if d < day), min((d for d in dates if d > day), default=None)))
            day, lost_before = day + dt.timedelta(1), lost
    return found


def test_alerts_equal_a_day_by_day_count(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(40)]), AS_OF - dt.timedelta(rng.choice([0, 90, 91, 179, 180, 270, 400, 402, 600, 640, rng.randint(-3, 700)])),
             rng.choice(["salary"] * 8 + ["fee", "SALARY", None])) for i in range(200)]
    rows += rng.sample(rows, 60)  # replays
    ledger = spark.createDataFrame(rows, "txn_id long, customer_id long, txn_date date, category string")
    got = [tuple(r) for r in salary_alerts.salary_lost_alerts(salary_alerts.salary_days(ledger, Windows()), Windows()).collect()]
    assert len(got) == len(set(got)) > 20 and set(got) == alerts_day_by_day(rows)
    assert len({r[0] for r in got}) < len(got) and any(r[3] for r in got)


def test_alerts_fall_due_without_rows_and_are_withdrawn_by_late_ones(spark, tmp_path):
    source, store = str(tmp_path / "ledger"), TableStore(spark, str(tmp_path / "tables"))
    last = dt.date(2026, 6, 1)

    def arrive(*rows):
        values = [(i, None, c, d, "salary", None, None, None, None) for i, c, d in rows]
        spark.createDataFrame(values, TXNS_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def run(day):
        w = Windows().with_as_of(day)
        ls.salary_days(ls.read_ledger_stream(spark, source, 1), w, store, "salary_days", str(tmp_path / "progress"))
        alerts = {(r.customer_id, r.alert_date) for r in streams.publish_salary_alerts(store, w).collect()}
        return alerts, {(r.customer_id, r.change) for r in store.read("salary_alert_changes").collect()}

    due = last + dt.timedelta(90)
    arrive((1, 7, last - dt.timedelta(30)), (2, 7, last), (3, 8, last), (4, 8, last), (5, 9, last))
    arrive((5, 9, last), (2, 7, last))  # replays in a later file: customer 9 still has one salary row
    assert run(due - dt.timedelta(1)) == (set(), set())
    assert run(due) == ({(7, due), (8, due)}, {(7, "raised"), (8, "raised")})
    assert run(due) == ({(7, due), (8, due)}, set())
    arrive((6, 7, last + dt.timedelta(20)))
    assert run(due) == ({(8, due)}, {(7, "withdrawn")})


def test_alerts_of_the_bank(spark):
    for folder in ("odd", "sf0.01"):
        ledger = spark.read.parquet(f"{data_dir(folder)}/txns.parquet").where("category = 'salary'")
        rows = [tuple(r) for r in ledger.select("txn_id", "customer_id", "txn_date", "category").collect()]
        assert {tuple(r) for r in streams.salary_lost_alerts(spark, data_dir(folder)).collect()} == alerts_day_by_day(rows)
