"""Uplift estimates, gain curves and the call plan against plain versions, on made-up contacts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from callwise.operators.call_plan import call_plan, calls_each_can_make


def planned(targets: list[tuple], capacity: dict[str, int]) -> set[int]:
    """Takes targets one by one and keeps each if everything kept still fits."""
    kept: list[tuple] = []
    for target in sorted(targets, key=lambda t: (-t[2], t[0])):
        trial = [*kept, target]
        home = [t[1] for t in trial if t[1] is not None]
        if len(trial) <= sum(capacity.values()) and all(home.count(b) <= capacity.get(b, 0) for b in set(home)):
            kept = trial
    return {t[0] for t in kept}


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_taking_turns(spark, seed):
    rng = random.Random(seed)
    capacity = {b: rng.choice([0, 2, 5, 12]) for b in ("east", "north", "west")}
    targets = [(i, rng.choice([None, "east", "east", "north", "west"]), rng.choice([1.0, 2.0, 3.0, 50.5])) for i in range(rng.choice([0, 15, 40]))]
    rows = call_plan(spark.createDataFrame(targets, "customer_id long, branch string, priority_score double"),
                     spark.createDataFrame(list(capacity.items()), "branch_key string, calls long")).collect()
    assert {r.customer_id for r in rows} == planned(targets, capacity) and len(rows) == len({r.customer_id for r in rows})
    callers = [r.calling_branch for r in rows]
    assert all(callers.count(b) <= capacity[b] for b in callers)
    assert all(r.branch in (None, r.calling_branch) for r in rows)


def test_calls_each_branch_can_make(spark):
    customers = spark.createDataFrame([(1, " East "), (2, "east"), (3, "West"), (4, None)], "customer_id long, branch string")
    day = dt.date(2026, 9, 1)
    contacts = spark.createDataFrame([(1, day, True), (1, day, True), (2, day, False), (2, dt.date(2026, 8, 31), True), (4, day, True), (9, day, True),
                                      (2, day, None)], "customer_id long, call_date date, called boolean")
    rows = calls_each_can_make(customers, contacts, day, dt.date(2026, 9, 30)).collect()
    assert {tuple(r) for r in rows} == {("east", 2), ("west", 0)}
