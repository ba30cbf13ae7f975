"""The segment of each customer.

The first rule that holds decides. It reads only the customer's own feature row, so
segmenting needs no shuffle. Ratios enter with their three decimals; a missing one meets no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.config import SegmentThresholds


def _limit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def segment_expr(t: SegmentThresholds) -> Column:
    """The first rule that holds: New, Dormant, Cooling, Growing, else Stable."""
    ratio = F.col("activity_ratio")
    return (F.when(F.col("tenure_months") < t.new_customer_months, "New")
            .when(F.col("days_since_last_txn") >= t.dormant_days, "Dormant")
            .when((ratio < _limit(t.cooling_activity_ratio))
                  & (F.col("txn_prior") >= t.min_prior_txns_for_trend), "Cooling")
            .when((ratio >= _limit(t.growing_activity_ratio))
                  | (F.col("inflow_ratio") >= _limit(t.growing_inflow_ratio)), "Growing")
            .otherwise("Stable"))


def customer_segments(features: DataFrame, t: SegmentThresholds) -> DataFrame:
    """All feature columns plus ``segment``."""
    return features.withColumn("segment", segment_expr(t))
