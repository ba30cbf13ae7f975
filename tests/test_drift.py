"""Drift between two runs against the exact distribution functions, on made-up numbers and on the test bank."""

from __future__ import annotations

import random

import pytest

from callwise.operators import drift
from callwise.plans import activity_jobs
from callwise.plans.chain import Chain
from tests.conftest import data_dir


def exact(before: list, after: list) -> float | None:
    b, a = ([v for v in values if v is not None] for values in (before, after))
    return max(abs(sum(x <= v for x in b) / len(b) - sum(x <= v for x in a) / len(a)) for v in {*a, *b}) if a and b else None


def test_drift_from_summaries(spark):
    rng = random.Random(3)
    columns = {
        "same": ([1.0, 2.0, 3.0] * 500, [1.0, 2.0, 3.0] * 500), "apart": ([1.0] * 1500, [2.0] * 1500),
        "counts": ([float(rng.choice([0, 0, 1, 5])) for _ in range(1500)], [float(rng.choice([0, 1, 1, 5])) for _ in range(1500)]),
        "shifted": ([rng.gauss(0, 1) for _ in range(1500)], [rng.gauss(0.5, 1) for _ in range(1500)]),
        "gaps": ([None, 1.0, 4.0] * 500, [None, None, 4.0] * 500), "gone": ([1.0] * 1500, [None] * 1500),
    }
    schema = ", ".join(f"{c} double" for c in columns)
    runs = [drift.summary(spark.createDataFrame(list(zip(*[v[i] for v in columns.values()])), schema)) for i in (0, 1)]
    rows = {r.feature: r for r in drift.drift(*runs).collect()}
    assert set(rows) == set(columns)
    for name, (before, after) in columns.items():
        expected = exact(before, after)
        assert rows[name].drift == (None if expected is None else pytest.approx(expected, abs=0.005))
        for share, mean, values in ((rows[name].null_share_before, rows[name].mean_before, before),
                                    (rows[name].null_share_after, rows[name].mean_after, after)):
            known = [v for v in values if v is not None]
            assert share == pytest.approx(values.count(None) / len(values))
            assert mean == (pytest.approx(sum(known) / len(known)) if known else None)


def test_drift_of_the_bank(spark):
    rows = activity_jobs.feature_drift(spark, data_dir("sf0.01")).collect()
    now = Chain.load(spark, data_dir("sf0.01")).features
    means = now.selectExpr("avg(deposit_balance) deposit_balance", "avg(tenure_months) tenure_months").first()
    found = {r.feature: r for r in rows}
    assert len(found) == 17 and all(0 <= r.drift <= 1 for r in rows)
    assert all(found[c].mean_after == pytest.approx(float(means[c]), rel=1e-6) for c in ("deposit_balance", "tenure_months"))
