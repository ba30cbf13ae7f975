"""Segment thresholds fitted to what customers did when nobody called them.

Thresholds are good if customers of different segments behave differently afterwards. Their score
is the share of the outcomes' variance that the segments explain. The search changes one threshold
at a time. With the others fixed, raising a threshold moves each contact from one segment to another
at one value, so counts by that value give the score of every setting at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.config import SegmentThresholds
from callwise.operators.segments import segment_expr

SEGMENTS = ["New", "Dormant", "Cooling", "Growing", "Stable"]
#: The search ends when no change of one threshold raises the score by more.
LEAST_GAIN = 5e-7


@dataclass(frozen=True)
class Threshold:
    """A threshold to fit, counted in steps of ``1 / steps`` up to ``highest`` and down to its negative."""

    name: str
    feature: str
    steps: int
    highest: int

    def get(self, t: SegmentThresholds) -> int:
        return int(getattr(t, self.name) * self.steps)

    def set(self, t: SegmentThresholds, value: int) -> SegmentThresholds:
        return replace(t, **{self.name: value if self.steps == 1 else Decimal(value) / self.steps})

    def moves_at(self) -> Column:
        """The lowest setting above a contact's own value; one above ``highest`` is out of reach."""
        thousandths = F.round(F.col(self.feature) * 1000).cast("long")  # ratios have three decimals
        above = F.floor(thousandths * self.steps / 1000) + 1 if self.steps > 1 else F.col(self.feature) + 1
        return F.least(F.coalesce(above, F.lit(0)), F.lit(self.highest + 1)).cast("long")


FITTED = (
    Threshold("dormant_days", "days_since_last_txn", 1, 2**31 - 1),
    Threshold("cooling_activity_ratio", "activity_ratio", 100, 999),
    Threshold("min_prior_txns_for_trend", "txn_prior", 1, 2**31 - 1),
    Threshold("growing_activity_ratio", "activity_ratio", 100, 999),
    Threshold("growing_inflow_ratio", "inflow_ratio", 100, 999),
)


def explained(n: np.ndarray, good: np.ndarray) -> np.ndarray | None:
    """Share of the variance of 0/1 outcomes between segments, from counts by segment (last axis); None if outcomes don't vary."""
    rows, total = n.sum(axis=-1), good.sum(axis=-1)
    if np.any(total == 0) or np.any(total == rows):
        return None
    between = np.divide(good.astype(float) ** 2, n, out=np.zeros(n.shape), where=n > 0).sum(axis=-1) - total**2 / rows
    return between / (total - total**2 / rows)


def _best_setting(moves: pd.DataFrame, threshold: Threshold, now: int) -> tuple[float, int]:
    """The highest score that one threshold can reach, and the setting nearest to ``now`` that reaches it.

    ``moves`` counts contacts (n, good) by the setting ``at`` which they move ``source`` -> ``target``.
    """
    at, place = np.unique(moves["at"].to_numpy(), return_inverse=True)
    source, target = (pd.Categorical(moves[c], SEGMENTS).codes for c in ("source", "target"))
    sums = []
    for column in ("n", "good"):
        value = moves[column].to_numpy(np.int64)
        changes = np.zeros((len(at) + 1, len(SEGMENTS)), np.int64)  # row 0: every contact before its move
        np.add.at(changes, (0, source), value)
        np.add.at(changes, (place + 1, source), -value)
        np.add.at(changes, (place + 1, target), value)
        sums.append(changes.cumsum(axis=0))
    first = np.concatenate([[-threshold.highest], at])
    last = np.concatenate([at - 1, [threshold.highest]])
    scores = np.where(first <= threshold.highest, explained(*sums), -1.0)
    best = int(scores.argmax())
    return float(scores[best]), int(np.clip(now, first[best], last[best]))


def fit_thresholds(contacts: DataFrame, start: SegmentThresholds) -> SegmentThresholds:
    """Thresholds from which no change of a single one explains the outcomes of ``contacts`` better.

    ``contacts`` has the features that segments read and a boolean outcome. Each step is one job, whose
    result has a row for each distinct value of a feature at most: days, counts and ratios up to 9.99.
    ``new_customer_months`` stays. Without outcomes of both kinds, ``start`` is returned.
    """
    current, score = start, None
    while True:
        moves = F.array(*[F.struct(
            F.lit(f.name).alias("name"), f.moves_at().alias("at"),
            segment_expr(replace(current, **{f.name: -2**62})).alias("source"),
            segment_expr(replace(current, **{f.name: 2**62})).alias("target")) for f in FITTED])
        counts = (contacts.select("outcome", F.explode(moves).alias("m")).groupBy("m.name", "m.at", "m.source", "m.target")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("outcome").alias("good")).toPandas())
        by_name = dict(list(counts.groupby("name")))
        if not by_name or counts["good"].sum() in (0, counts["n"].sum()):
            return start
        if score is None:
            score = threshold_scores(contacts, [start])[0]
        found = [(*_best_setting(by_name[f.name], f, f.get(current)), f) for f in FITTED]
        best, value, threshold = max(found, key=lambda x: x[0])
        if best - score <= LEAST_GAIN:
            return current
        current, score = threshold.set(current, value), best


def threshold_scores(contacts: DataFrame, settings: list[SegmentThresholds]) -> list[float | None]:
    """The share of the outcomes' variance that each setting's segments explain; None if outcomes don't vary."""
    placed = F.posexplode(F.array(*[segment_expr(t) for t in settings])).alias("setting", "segment")
    rows = (contacts.select("outcome", placed).groupBy("setting", "segment")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("outcome").alias("good")).collect())  # five rows a setting at most
    n, good = np.zeros((2, len(settings), len(SEGMENTS)), np.int64)
    for r in rows:
        n[r["setting"], SEGMENTS.index(r["segment"])], good[r["setting"], SEGMENTS.index(r["segment"])] = r["n"], r["good"]
    scores = explained(n, good)
    return [None] * len(settings) if scores is None else [float(s) for s in scores]
