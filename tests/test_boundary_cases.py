"""Hand-built customers on every rule edge: window limits, ratio rounding,
deposit floors, closed accounts, missing ledgers and future-dated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from callwise.config import OutreachConfig
from callwise.plans.chain import Chain
from callwise.sources.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, TXNS_SCHEMA
from callwise.sources.tables import BankTables

AS_OF = dt.date(2026, 9, 30)
OLD = dt.date(2020, 1, 15)

# id: joined, accounts [(type, balance, status)], ledger [(count, kind, amount, days before as-of)],
#     expected segment, kept reason, score
CASES = {
    1: (dt.date(2026, 4, 1), [("checking", "20000", "open")], [(1, "card", "-10", 1)], "New", None, None),
    2: (dt.date(2026, 3, 31), [("checking", "15000", "open")], [(1, "card", "-10", 59)], "Stable", "IDLE_CASH", 34.0),
    3: (OLD, [("checking", "15000", "open")], [(1, "card", "-10", 60)], "Stable", None, None),
    4: (OLD, [("checking", "500", "open")], [(1, "card", "-10", 90)], "Dormant", "REACTIVATE", 28.4),
    5: (OLD, [("checking", "499.99", "open")], [(1, "card", "-10", 90)], "Dormant", None, None),
    6: (OLD, [("checking", "1000", "open")], [], "Dormant", "REACTIVATE", 28.8),
    7: (OLD, [("checking", "1000", "open")], [(1, "salary", "2000", 90), (1, "salary", "2000", 179)],
        "Dormant", "SALARY_LOST", 38.8),
    8: (OLD, [("checking", "1000", "open")],
        [(1, "card", "-10", 89), (1, "salary", "2000", 179), (1, "salary", "2000", 180)], "Stable", None, None),
    9: (OLD, [("checking", "5000", "open")], [(3, "card", "-10", 10), (5, "card", "-10", 100)],
        "Cooling", "ATTRITION_RISK", 44.0),
    10: (OLD, [("checking", "5000", "open")], [(6, "card", "-10", 10), (8, "card", "-10", 100)], "Stable", None, None),
    11: (OLD, [("checking", "5000", "open")], [(1, "card", "-10", 10), (4, "card", "-10", 100)], "Stable", None, None),
    12: (OLD, [("checking", "2000", "open")], [(23, "card", "-10", 10), (20, "card", "-10", 100)],
         "Growing", "CROSS_SELL", 19.6),
    13: (OLD, [("checking", "2000", "open"), ("savings", "9000", "closed")],
         [(1, "transfer_in", "1249.60", 10), (1, "transfer_in", "1000", 100)], "Growing", "CROSS_SELL", 19.6),
    14: (OLD, [("checking", "200000", "open")],
         [(1, "card", "-10", 10), (3, "card", "-10", 100), (1, "salary", "2000", 100), (1, "salary", "2000", 120)],
         "Cooling", "ATTRITION_RISK", 100.0),
    15: (OLD, [("checking", "-300", "open"), ("credit_card", "800", "open"), ("loan", "-9000", "open")], [],
         "Dormant", "REACTIVATE", 28.6),
    16: (OLD, [], [(1, "card", "-10", -5)], "Stable", None, None),
    17: (OLD, [("checking", "20000", "open"), ("savings", "0", "open")], [(2, "card", "-10", 10), (1, "card", "-10", 100)],
         "Growing", None, None),
    18: (OLD, [("checking", "16000", "open")], [(2, "card", "-10", 10), (1, "card", "-10", 100)],
         "Growing", "IDLE_CASH", 34.8),
}

CATEGORY = {"card": "card_purchase", "salary": "salary", "transfer_in": "transfer_in"}


@pytest.fixture(scope="module")
def chain(spark):
    customers, accounts, txns = [], [], []
    acct_id, txn_id = 1, 1
    for cid, (joined, accs, ledger, *_rest) in CASES.items():
        customers.append((cid, joined, 1980, "Downtown", "stable"))
        for kind, bal, status in accs:
            accounts.append((acct_id, cid, kind, joined, Decimal(bal), status))
            acct_id += 1
        for n, kind, amount, days in ledger:
            for _ in range(n):
                day = AS_OF - dt.timedelta(days=days)
                txns.append((txn_id, None, cid, day, CATEGORY[kind], Decimal(amount), "mobile", None,
                             dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)))
                txn_id += 1
    bank = BankTables(spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
                      spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
                      spark.createDataFrame(txns, TXNS_SCHEMA), OutreachConfig())
    return Chain(bank)


def test_segments(chain):
    got = {r.customer_id: r.segment for r in chain.segments.collect()}
    assert got == {cid: case[3] for cid, case in CASES.items()}


def test_kept_reason_and_score(chain):
    got = {r.customer_id: (r.reason, r.priority_score) for r in chain.targets.collect()}
    want = {cid: (case[4], case[5]) for cid, case in CASES.items() if case[4]}
    assert got == want


def test_tenure_and_future_rows(chain):
    f = {r.customer_id: r for r in chain.features.collect()}
    assert f[1].tenure_months == 5 and f[2].tenure_months == 6
    assert f[16].days_since_last_txn == -5 and f[16].txn_recent == 1 and f[16].product_count == 0
    assert f[6].days_since_last_txn == 9999 and f[6].activity_ratio is None and f[6].digital_share == 0.0
    assert f[13].inflow_ratio == 1.25 and f[13].has_savings is False
    assert f[15].deposit_balance == Decimal("800.00")
    assert f[8].salary_credits_prior == 1 and f[8].txn_recent == 1


def test_targets_are_contactable_and_candidates_complete(chain):
    from callwise.operators.targeting import candidate_reasons

    contactable = {r.customer_id for r in chain.contactable.select("customer_id").collect()}
    targets = {r.customer_id for r in chain.targets.select("customer_id").collect()}
    assert targets <= contactable
    cands = {(r.customer_id, r.reason) for r in candidate_reasons(chain.contactable, chain.config.rules).collect()}
    assert {(7, "SALARY_LOST"), (7, "REACTIVATE"), (14, "ATTRITION_RISK"), (14, "SALARY_LOST"),
            (14, "IDLE_CASH"), (18, "IDLE_CASH"), (18, "CROSS_SELL")} <= cands
    assert {c for c, _ in cands} == targets
