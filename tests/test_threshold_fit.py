"""Fitted thresholds against every other setting, scored contact by contact."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

import pytest

from callwise.config import SegmentThresholds
from callwise.operators.threshold_fit import FITTED, fit_thresholds, threshold_scores

SCHEMA = "tenure_months long, days_since_last_txn long, txn_prior long, activity_ratio double, inflow_ratio double, outcome boolean"


def segment(row, t: SegmentThresholds) -> str:
    months, days, prior, activity, inflow, _ = row
    if months < t.new_customer_months:
        return "New"
    if days >= t.dormant_days:
        return "Dormant"
    if activity is not None and activity < float(t.cooling_activity_ratio) and prior >= t.min_prior_txns_for_trend:
        return "Cooling"
    if (activity is not None and activity >= float(t.growing_activity_ratio)) or (inflow is not None and inflow >= float(t.growing_inflow_ratio)):
        return "Growing"
    return "Stable"


def score(rows, t: SegmentThresholds) -> float:
    mean = sum(r[5] for r in rows) / len(rows)
    groups: dict = {}
    for r in rows:
        groups.setdefault(segment(r, t), []).append(r[5])
    return sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups.values()) / sum((r[5] - mean) ** 2 for r in rows)


def assert_no_single_change_is_better(rows, t: SegmentThresholds):
    best = score(rows, t)
    for f in FITTED:
        values = range(-2, 700, 1) if f.steps == 1 else [Decimal(v) / 100 for v in range(-999, 1000, 1)]
        feature = {"days_since_last_txn": 1, "txn_prior": 2, "activity_ratio": 3, "inflow_ratio": 4}[f.feature]
        held = {r[feature] for r in rows if r[feature] is not None}
        # Only settings beside a value that occurs can change a segment.
        near = {v for v in values if any(abs(float(v) - h) <= (1 if f.steps == 1 else 0.0101) for h in held)} | {values[0], values[-1]}
        for v in near:
            assert score(rows, replace(t, **{f.name: v})) <= best + 1e-6, (f.name, v)


def made_up_contacts(seed: int, count: int = 250) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        days, prior = rng.choice([0, 3, 40, 89, 90, 91, 200, 9999]), rng.choice([0, 1, 4, 5, 6, 30])
        activity, inflow = (rng.choice([None, 0.0, 0.745, 0.749, 0.75, 0.751, 1.0, 1.149, 1.15, 2.5, 9.99, 9.995, 40.0]) for _ in range(2))
        chance = 0.2 + 0.5 * (days < 60) - 0.15 * ((activity or 1) < 1) + 0.1 * (prior > 4)
        rows.append((rng.choice([2, 5, 6, 60]), days, prior, activity, inflow, rng.random() < chance))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_no_single_change_of_a_fitted_threshold_is_better(spark, seed):
    rows, stored = made_up_contacts(seed), SegmentThresholds()
    contacts = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_thresholds(contacts, stored)
    assert threshold_scores(contacts, [stored, fitted]) == pytest.approx([score(rows, stored), score(rows, fitted)])
    assert score(rows, fitted) > score(rows, stored) + 0.01 and fitted.new_customer_months == stored.new_customer_months
    assert_no_single_change_is_better(rows, fitted)


def test_outcomes_that_do_not_vary_leave_the_thresholds(spark):
    for rows in ([], [(*r[:5], True) for r in made_up_contacts(3, 9)]):
        contacts = spark.createDataFrame(rows, SCHEMA)
        assert fit_thresholds(contacts, SegmentThresholds()) == SegmentThresholds()
        assert threshold_scores(contacts, [SegmentThresholds()]) == [None]
