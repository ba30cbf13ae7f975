"""How far the distributions of the customer features move between runs.

Each run leaves a summary of a few hundred numbers per feature, however many customers there
are. Any two summaries can be compared later, without the rows that they were made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Steps between the quantiles of a summary. Two summaries tell a drift to within 2 / STEPS or better.
STEPS = 400
#: Spark's quantiles are off by at most one rank in this many.
ACCURACY = 20_000


def numeric_features(features: DataFrame) -> list[str]:
    return [f.name for f in features.schema if isinstance(f.dataType, NumericType) and f.name != "customer_id"]


def summary(features: DataFrame) -> DataFrame:
    """One row per numeric column: feature, customers, missing, mean (of the other values) and their quantiles."""
    names = numeric_features(features)
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    sums = features.agg(F.count(F.lit(1)).alias("customers"), *[a for n in names for a in (
        F.count(n).alias(f"{n}_count"), F.sum(n).cast("double").alias(f"{n}_sum"),
        F.percentile_approx(F.col(n).cast("double"), steps, ACCURACY).alias(f"{n}_quantiles"))])
    each = F.inline(F.array(*[F.struct(
        F.lit(n).alias("feature"), F.col("customers"), (F.col("customers") - F.col(f"{n}_count")).alias("missing"),
        (F.col(f"{n}_sum") / F.nullif(F.col(f"{n}_count"), F.lit(0))).alias("mean"), F.col(f"{n}_quantiles").alias("quantiles"))
        for n in names]))
    return sums.select(each)


def _share_up_to(quantiles: Column, value: Column) -> Column:
    """The share of values that are at most ``value``."""
    return F.greatest(F.size(F.filter(quantiles, lambda q: q <= value)) - 1, F.lit(0)) / STEPS


def drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per feature, the shares of missing values, the means, and the largest difference of the two distribution functions.

    The difference is 0 for equal distributions and 1 for ones that don't overlap. What has nothing to count is null.
    """
    pairs = before.alias("b").join(after.alias("a"), "feature", "full")
    b, a = F.col("b.quantiles"), F.col("a.quantiles")
    apart = F.transform(F.array_distinct(F.concat(b, a)), lambda v: F.abs(_share_up_to(b, v) - _share_up_to(a, v)))
    share = lambda run: F.col(f"{run}.missing") / F.nullif(F.col(f"{run}.customers"), F.lit(0))
    return pairs.select("feature", share("b").alias("null_share_before"), share("a").alias("null_share_after"),
                        F.col("b.mean").alias("mean_before"), F.col("a.mean").alias("mean_after"), F.array_max(apart).alias("drift"))
