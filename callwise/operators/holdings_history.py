"""What each customer held at any past moment.

Every account version that is open adds its product and balances to its owner's holdings when
it begins, and takes them away when it ends. Adding up these changes in order of time gives the
holdings after each. One customer may own a large share of all changes, so they are not added
up customer by customer: the changes are dealt to partitions in order, added up in each, and each
partition of a customer starts from the sum of that customer's earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.config import ACCOUNT_TYPES
from callwise.operators.features import zero_money
from callwise.operators.synth import ordered_ids
from callwise.sources.schemas import MONEY
from callwise.sources.storage import ensure_checkpoint_dir

BALANCES = ("checking_balance", "savings_balance", "deposit_balance")


def running_totals(rows: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with each of ``values`` added up over the key's rows so far, in ``order``, which is unique for a key."""
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    carried = dealt.groupBy(key, "_part").agg(*[F.sum(v).alias(v) for v in values]).select(
        key, "_part", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values])
    here = Window.partitionBy(key, "_part").orderBy(order)
    kept = [c for c in rows.columns if c not in values]
    summed = dealt.select(*kept, "_part", *[F.sum(v).over(here).alias(v) for v in values]).join(carried, [key, "_part"])
    return summed.select(*kept, *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).cast(rows.schema[v].dataType).alias(v) for v in values])


def _changes(versions: DataFrame) -> DataFrame:
    """Per customer and moment, by how much the number of open accounts of each type and the balances change."""
    opening = F.timestamp_seconds(F.unix_date("opened_date").cast("bigint") * 86_400)
    balance, kind = F.coalesce("current_balance", zero_money()), F.col("account_type")
    counted = versions.where("op != 'delete' AND status = 'open'").select(
        "customer_id", F.greatest("valid_from", opening).alias("start"), F.col("valid_to").alias("end"),
        *[(kind == t).cast("bigint").alias(t) for t in ACCOUNT_TYPES],
        *[F.when(when, balance).otherwise(zero_money()).alias(name)
          for name, when in zip(BALANCES, (kind == "checking", kind == "savings", balance > 0))])
    counted = counted.where("end IS NULL OR start < end")
    values = [*ACCOUNT_TYPES, *BALANCES]
    starts = counted.select("customer_id", F.col("start").alias("moment"), *values)
    ends = counted.where("end IS NOT NULL").select("customer_id", F.col("end").alias("moment"), *[(-F.col(v)).alias(v) for v in values])
    return starts.unionByName(ends).groupBy("customer_id", "moment").agg(*[
        F.sum(v).cast(MONEY if v in BALANCES else "bigint").alias(v) for v in values])


def _holdings(value: dict[str, Column]) -> Column:
    """Holdings from the number of open accounts of each type and the balances."""
    held = {t: value[t] > 0 for t in ACCOUNT_TYPES}
    products = sum((h.cast("bigint") for h in held.values()), F.lit(0))
    return F.struct(products.cast("bigint").alias("product_count"), *[held[t].alias(f"has_{t}") for t in ACCOUNT_TYPES[1:]],
                    *[value[b].cast(MONEY).alias(b) for b in BALANCES])


def holdings_history(versions: DataFrame) -> DataFrame:
    """One row per customer and longest period with the same holdings.

    ``versions`` are those of ``account_versions``. A version counts from its beginning or its
    opening date (00:00 UTC), whichever is later. valid_from is inclusive, valid_to exclusive and null for the
    last period. The first period starts with the first open account; later ones without any
    have 0 and false. Changes at one moment take effect together.
    """
    values = [*ACCOUNT_TYPES, *BALANCES]
    changes = _changes(versions)
    change = F.struct(*values).alias("change")
    after = running_totals(changes.select("*", change), "customer_id", "moment", values)
    states = after.select(
        "customer_id", F.col("moment").alias("valid_from"), _holdings({v: F.col(v) for v in values}).alias("now"),
        _holdings({v: F.col(v) - F.col(f"change.{v}") for v in values}).alias("before")).where("now != before").drop("before")
    placed = ordered_ids(states, [F.col("customer_id").asc(), F.col("valid_from").asc()], "_seq")
    following = placed.select((F.col("_seq") - 1).alias("_seq"), F.col("customer_id").alias("_next"), F.col("valid_from").alias("_from"))
    return placed.join(following, "_seq", "left").select(
        "customer_id", "valid_from", F.when(F.col("_next") == F.col("customer_id"), F.col("_from")).alias("valid_to"), "now.*")
