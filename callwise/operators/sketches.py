"""Approximate statistics with bounded error and mergeable state.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``): the
returned value is always a value of the group, and its rank error is at most
``rows / accuracy``. Partial summaries merge map-side, so a group holding a
third of the rows costs one bounded summary per task.

Distinct active customers per day use a theta sketch, whose per-day state is
bounded and can be stored and merged. It is exact up to the number of keys it
holds, and estimates beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.50, 0.90, 0.99)
ACCURACY = 10_000  # rank error at most rows / 10000, so exact below 10000 rows
THETA_LG_K = 14  # exact up to about 16,000 keys a day; relative standard error under 1% beyond


def quantiles_by(df: DataFrame, key: str, value: str | F.Column, count_name: str,
                 qs: Sequence[float] = QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """Per ``key``: exact row count and approximate quantiles p50, p90, p99."""
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                              F.percentile_approx(v, list(qs), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select(key, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def active_customers_per_day(pairs: DataFrame, date_col: str = "txn_date", key: str = "customer_id") -> DataFrame:
    """Estimated distinct ``key`` per ``date_col``, in one pass over ``pairs``."""
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg({key}, {THETA_LG_K}))")
    return pairs.groupBy(date_col).agg(sketch.cast("double").alias("active_customers"))
