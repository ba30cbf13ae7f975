"""Jobs over the account book and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwise.operators import accounts_feed as feed
from callwise.operators.holdings_history import holdings_history as held_over_time
from callwise.plans.chain import Chain
from callwise.sources.storage import TableStore
from callwise.sources.tables import read_input


def _inputs(spark: SparkSession, data_dir: str):
    return read_input(spark, data_dir, "accounts"), feed.distinct_feed(read_input(spark, data_dir, "account_updates"))


def apply_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the account book and return the current accounts.

    The stored table also keeps when each account last changed and which were deleted. A
    later run starts from it, so applying the feed again, or an older part of it, changes nothing.
    """
    accounts, updates = _inputs(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir, "accounts_tracked")
    book = store.read("accounts") if store.exists("accounts") else accounts
    return feed.open_book(store.write("accounts", feed.merge_changes(book, updates)))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every account's version history with validity intervals."""
    accounts, updates = _inputs(spark, data_dir)
    return TableStore.for_dataset(spark, data_dir).write("account_history", feed.account_history(accounts, updates))


def features_on_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over the account book after the change feed is applied."""
    chain = Chain.load(spark, data_dir)
    accounts, updates = _inputs(spark, data_dir)
    merged = Chain(chain.bank.with_accounts(feed.open_book(feed.merge_changes(accounts, updates))))
    return merged.features


def holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer's holdings over time, from all versions of all accounts."""
    accounts, updates = _inputs(spark, data_dir)
    return TableStore.for_dataset(spark, data_dir).write("holdings_history", held_over_time(feed.account_versions(accounts, updates)))
