"""Reproducible synthetic bank data, generated on the cluster.

Every random choice is a keyed draw (see :mod:`callwise.functions.draws`):
a pure function of the seed, a tag naming the choice and the row's key. The
same seed and size give the same tables on any cluster size, partitioning or
task retry. Ids are numbered gap-free in a total order by
:func:`ordered_ids`, which never moves all rows to one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.functions import keyed_uniform, pick_by_weight
from callwise.sources.schemas import MONEY
from callwise.sources.storage import ensure_checkpoint_dir

# Planted behaviour profiles and their population shares.
PROFILE_WEIGHTS = (("dormant", "0.10"), ("attriting", "0.252"), ("growing", "0.2916"), ("stable", "0.3564"))
# Home branches and their shares; the last tenth has no branch recorded.
BRANCH_WEIGHTS = (("Downtown", "0.10"), ("Riverside", "0.20"), ("North Park", "0.20"), ("Airport", "0.20"),
                  ("Online only", "0.20"), (None, "0.10"))
# Checking balance range (dollars) by profile; 'stable' also covers any other label.
CHECKING_BALANCE = {"growing": (3000, 41000), "attriting": (200, 4200), "dormant": (100, 9100),
                    "stable": (800, 22800)}
# Optional products: share of customers holding one, days after joining it is
# opened (0 to the given number), and balance range in dollars.
OPTIONAL_PRODUCTS = (("savings", "0.38", 500, (1000, 71000)),
                     ("credit_card", "0.31", 900, (-6000, 0)),
                     ("loan", "0.14", 1200, (-95000, -5000)))
# Ledger categories: share and signed amount range in dollars.
CATEGORY_AMOUNTS = (("salary", "0.18", (1800, 6000)), ("transfer_in", "0.10", (100, 2600)),
                    ("card_purchase", "0.34", (-390, -10)), ("bill_pay", "0.18", (-640, -40)),
                    ("atm_withdrawal", "0.15", (-320, -20)), ("fee", "0.05", (-35, -3)))
# Channels, drawn independently of the category.
CHANNEL_WEIGHTS = (("mobile", "0.46"), ("online", "0.22"), ("card", "0.16"), ("atm", "0.10"), ("branch", "0.06"))
HISTORY_DAYS = 540
FIRST_JOIN_DATE = dt.date(2015, 1, 1)
JOIN_SPREAD_DAYS = 3800


def weighted_assign(df: DataFrame, key: str, seed: str, tag: str,
                    weights: Sequence[tuple[object, str]]) -> DataFrame:
    """``key``, its uniform draw ``u`` and the category ``assigned`` by cumulative weight."""
    u = keyed_uniform(seed, tag, key)
    return df.select(key, u.alias("u")).withColumn("assigned", pick_by_weight(F.col("u"), weights))


def bernoulli_sample(df: DataFrame, key: str, seed: str, tag: str, probability: float) -> DataFrame:
    """Rows whose keyed draw is below ``probability``: a fixed, reproducible sample."""
    return df.where(keyed_uniform(seed, tag, key) < F.lit(probability))


def day_spine(df: DataFrame, as_of: dt.date, days: int = HISTORY_DAYS) -> DataFrame:
    """One row per input row per day offset 0..days-1 back from ``as_of``."""
    off = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_offset")
    return (df.select("*", off)
            .withColumn("day", F.date_sub(F.lit(as_of), F.col("day_offset"))))


def ordered_ids(df: DataFrame, order: Sequence[Column], id_col: str = "seq") -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in ``order`` (a total order).

    The rows are range-partitioned and sorted by ``order``; each row's position
    inside its partition is frozen with a reliable checkpoint, and a partition's
    first id is the number of rows in the partitions before it. That offset
    table has one row per partition, so broadcasting it is bounded by the
    partition count, not the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_n", "_first", "_offset"))


def _uniform_cents(u: Column, lo: int, hi: int) -> Column:
    """A money amount uniform in [lo, hi] dollars, in whole cents."""
    cents = F.floor(u * F.lit((hi - lo) * 100 + 1))  # 0 .. (hi-lo)*100
    return ((F.lit(lo * 100) + cents) / 100).cast(MONEY)


def _whole(u: Column, spread: int) -> Column:
    """A whole number uniform in 0..spread."""
    return F.floor(u * F.lit(spread + 1)).cast("int")


def generate_customers(spark: SparkSession, n: int, seed: str = "42", first_id: int = 100001) -> DataFrame:
    """``n`` customers with ids from ``first_id``, join dates, birth years,
    branches and planted behaviour profiles."""
    parts = n // 200_000 + 1
    ids = spark.range(first_id, first_id + n, numPartitions=parts).withColumnRenamed("id", "customer_id")
    def u(tag: str) -> Column:
        return keyed_uniform(seed, tag, "customer_id")

    return ids.select(
        "customer_id",
        F.date_add(F.lit(FIRST_JOIN_DATE), _whole(u("joined"), JOIN_SPREAD_DAYS)).alias("joined_date"),
        (F.lit(1955) + _whole(u("born"), 50)).cast("int").alias("birth_year"),
        pick_by_weight(u("branch"), BRANCH_WEIGHTS).cast("string").alias("branch"),
        pick_by_weight(u("profile"), PROFILE_WEIGHTS).alias("true_profile"))


def _checking_balance(u: Column) -> Column:
    p = F.col("true_profile")
    expr = None
    for profile in ("growing", "attriting", "dormant"):
        lo, hi = CHECKING_BALANCE[profile]
        v = _uniform_cents(u, lo, hi)
        expr = F.when(p == profile, v) if expr is None else expr.when(p == profile, v)
    lo, hi = CHECKING_BALANCE["stable"]
    return expr.otherwise(_uniform_cents(u, lo, hi))


def generate_accounts(customers: DataFrame, seed: str = "42") -> DataFrame:
    """A checking account for every customer and three optional products,
    numbered 1..m in (customer_id, account_type) order."""
    def u(tag: str) -> Column:
        return keyed_uniform(seed, tag, "customer_id")

    products = [F.struct(F.lit("checking").alias("account_type"), F.col("joined_date").alias("opened_date"),
                         _checking_balance(u("checking_balance")).alias("current_balance"))]
    for name, share, open_days, (lo, hi) in OPTIONAL_PRODUCTS:
        products.append(F.when(
            u(f"has_{name}") < F.lit(float(Decimal(share))),
            F.struct(F.lit(name).alias("account_type"),
                     F.date_add("joined_date", _whole(u(f"{name}_opened"), open_days)).alias("opened_date"),
                     _uniform_cents(u(f"{name}_balance"), lo, hi).alias("current_balance"))))
    rows = customers.select("customer_id", F.inline(F.filter(F.array(*products), lambda p: p.isNotNull())))
    rows = rows.withColumn("status", F.lit("open"))
    numbered = ordered_ids(rows, [F.col("customer_id"), F.col("account_type")], "account_id")
    return numbered.select("account_id", "customer_id", "account_type", "opened_date", "current_balance", "status")


def daily_chance(profile: Column, d: Column) -> Column:
    """Chance that a checking account has a ledger row ``d`` days before the
    as-of date, by planted profile."""
    return (F.when((profile == "dormant") & (d < 130), F.lit(0.002))
            .when(profile == "dormant", F.lit(0.22))
            .when(profile == "attriting", F.lit(0.32) * (F.lit(0.25) + d / F.lit(540.0)))
            .when(profile == "growing", F.lit(0.18) * (F.lit(1.45) - d / F.lit(540.0)))
            .otherwise(F.lit(0.26)))


def generate_transactions(customers: DataFrame, accounts: DataFrame, as_of: dt.date,
                          seed: str = "42", days: int = HISTORY_DAYS) -> DataFrame:
    """Daily checking activity thinned by each owner's planted profile, with a
    category, signed amount and channel; txn_id is 1..n in (txn_date,
    account_id) order. Accounts are joined to their owner's profile before the
    day expansion, so only one row per account crosses the shuffle."""
    owners = customers.select("customer_id", "true_profile")
    checking = accounts.where(F.col("account_type") == "checking").select("account_id", "customer_id")
    spine = day_spine(checking.join(owners, "customer_id"), as_of, days)
    def u(tag: str) -> Column:
        return keyed_uniform(seed, tag, "account_id", "day_offset")

    kept = spine.where(u("keep") < daily_chance(F.col("true_profile"), F.col("day_offset")))
    kind = u("kind")
    amt_u = u("amount")
    category, amount, bound = None, None, Decimal(0)
    for name, share, (lo, hi) in CATEGORY_AMOUNTS[:-1]:
        bound += Decimal(share)
        cond = kind < F.lit(float(bound))
        v = _uniform_cents(amt_u, lo, hi)
        category = F.when(cond, F.lit(name)) if category is None else category.when(cond, F.lit(name))
        amount = F.when(cond, v) if amount is None else amount.when(cond, v)
    last_name, _, (lo, hi) = CATEGORY_AMOUNTS[-1]
    rows = kept.select(
        "account_id", "customer_id", F.col("day").alias("txn_date"),
        category.otherwise(F.lit(last_name)).alias("category"),
        amount.otherwise(_uniform_cents(amt_u, lo, hi)).alias("amount"),
        pick_by_weight(u("channel"), CHANNEL_WEIGHTS).alias("channel"))
    numbered = ordered_ids(rows, [F.col("txn_date"), F.col("account_id")], "txn_id")
    return numbered.select("txn_id", "account_id", "customer_id", "txn_date", "category", "amount", "channel")
