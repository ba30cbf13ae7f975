"""The account change feed: current state and version history.

Feed rows are full images of an account (``upsert``) or its removal
(``delete``). The winning change of an account is the one with the latest
``updated_at``, ties going to the larger ``update_id``; a change that arrives
late never overwrites a newer one, and replayed rows (equal ``update_id``)
change nothing. Picking the winner is a ``max`` over a struct ordered by
(updated_at, update_id), which aggregates map-side like any maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.operators.synth import ordered_ids

ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "opened_date", "current_balance", "status"]
IMAGE = ["customer_id", "account_type", "opened_date", "current_balance", "status"]

#: Versions in one block of the account history, the most of one account that one task joins.
HISTORY_BLOCK = 100_000


def distinct_feed(updates: DataFrame) -> DataFrame:
    """Feed rows with replays (equal update_id, equal rows) kept once."""
    return updates.distinct()


def merge_changes(book: DataFrame, updates: DataFrame) -> DataFrame:
    """The account book with the newest change of each account applied.

    ``book`` is either a plain account table or an earlier result of this function. The
    result also holds ``updated_at`` and ``update_id`` of the change that each row stands for,
    and keeps deleted accounts, marked ``deleted``. A change counts only if it is newer than
    that, so any part of a feed can be applied again, in any order, without effect.
    """
    tracked = {"updated_at": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("bigint"), "deleted": F.lit(False)}
    held = book.select("account_id", *IMAGE, *[F.col(c) if c in book.columns else v.alias(c) for c, v in tracked.items()])
    changes = updates.select("account_id", *IMAGE, "updated_at", "update_id", (F.col("op") == "delete").alias("deleted"))
    newest = F.max(F.struct("updated_at", "update_id", "deleted", *IMAGE)).alias("w")  # null, the book as delivered, is oldest
    return (held.unionByName(changes).groupBy("account_id").agg(newest)
            .select("account_id", *[F.col(f"w.{c}").alias(c) for c in [*IMAGE, *tracked]]))


def open_book(merged: DataFrame) -> DataFrame:
    """The accounts that exist after ``merge_changes``."""
    return merged.where(~F.col("deleted")).select(*ACCOUNT_COLUMNS)


def _block(position: str) -> Column:
    return F.floor(F.col(position) / F.lit(HISTORY_BLOCK))


def account_versions(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every account with its validity interval and the account's image then.

    Version 0 is the account-book row (op 'base', no valid_from); each
    distinct feed row follows in (updated_at, update_id) order. valid_to is
    the next version's valid_from; only a last version that is not a delete
    is current.

    A window partitioned by account would put all versions of one account in
    one task, so an account owning a large share of the feed would stall the
    job. Instead every version gets its position in the global order
    (account, source, valid_from, update_id), computed over range partitions
    that split a busy account across tasks. An account's first and last
    positions come from a map-side combined aggregate and are joined per account and
    block of positions, so no task gets more than a block of one account. The next version is
    found by an equi-join on position + 1, which is unique per row.
    """
    base = accounts.select("account_id", F.lit(0).alias("_src"), F.lit("base").alias("op"),
                           F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("bigint").alias("update_id"), *IMAGE)
    feed = distinct_feed(updates).select("account_id", F.lit(1).alias("_src"), "op",
                                         F.col("updated_at").alias("valid_from"), "update_id", *IMAGE)
    order = [F.col(c).asc() for c in ("account_id", "_src", "valid_from", "update_id")]
    versions = ordered_ids(base.unionByName(feed), order, "_seq")
    bounds = versions.groupBy("account_id").agg(F.min("_seq").alias("_first"), F.max("_seq").alias("_last"))
    bounds = bounds.withColumn("_block", F.explode(F.sequence(_block("_first"), _block("_last"))))
    following = versions.select((F.col("_seq") - 1).alias("_seq"), F.col("account_id").alias("_next_account"),
                                F.col("valid_from").alias("_next_from"))
    joined = versions.withColumn("_block", _block("_seq")).join(bounds, ["account_id", "_block"]).join(following, "_seq", "left")
    return joined.select(
        "account_id", (F.col("_seq") - F.col("_first")).cast("int").alias("version"), "op", "valid_from",
        F.when(F.col("_next_account") == F.col("account_id"), F.col("_next_from")).alias("valid_to"),
        *IMAGE, ((F.col("_seq") == F.col("_last")) & (F.col("op") != "delete")).alias("is_current"))


def account_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every account: when it held, its status and its balance."""
    return account_versions(accounts, updates).select(
        "account_id", "version", "op", "valid_from", "valid_to", "status", "current_balance", "is_current")
