"""Streaming jobs over the ledger file, run until caught up.

Each job keeps its progress under the shared folder, keyed by the input
directory, so calling it again resumes from where it stopped: rows already
processed are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwise.config import Windows
from callwise.operators import salary_alerts
from callwise.operators.features import activity_of_days
from callwise.sources.schemas import TXNS_SCHEMA
from callwise.sources.storage import BatchFolders, TableStore
from callwise.sources.tables import read_run_params
from callwise.streaming import ledger_stream as ls


def ledger_source(data_dir: str) -> str:
    """The ledger's path as a glob, so a single file and a folder of files both
    work as a stream source."""
    return f"{data_dir.rstrip('/')}/txns.parque[t]"


# Bumped whenever the output layout changes, so that progress kept for an
# older layout is never resumed against the new one.
OUTPUT_LAYOUT = 3


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.for_dataset(spark, data_dir, namespace=f"streams-v{OUTPUT_LAYOUT}")


def stream_txn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into a clean append-only table and a quarantine."""
    store = _store(spark, data_dir)
    clean, quarantine = store.path("txns_clean"), store.path("txns_quarantine")
    ls.ingest(ls.read_ledger_stream(spark, ledger_source(data_dir)), clean, quarantine,
              store.path("_checkpoints/txn_ingest"))
    return BatchFolders(spark, clean).read(schema=TXNS_SCHEMA).drop("batch")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-customer daily activity from the ledger stream."""
    store = _store(spark, data_dir)
    ls.daily_activity(ls.read_ledger_stream(spark, ledger_source(data_dir)), store, "daily_activity",
                      store.path("_checkpoints/daily_activity"))
    return store.read("daily_activity")


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-customer window counts and recency from the ledger stream."""
    store = _store(spark, data_dir)
    w = Windows().with_as_of(read_run_params(spark, data_dir))
    ls.customer_days(ls.read_ledger_stream(spark, ledger_source(data_dir)), w, store, "customer_days",
                     store.path("_checkpoints/customer_days"))
    return store.write("customer_activity", activity_of_days(store.read("customer_days"), w)).select(
        "customer_id", "txn_recent", "txn_prior", "salary_credits_recent", "salary_credits_prior", "last_txn_date")


def publish_salary_alerts(store: TableStore, w: Windows) -> DataFrame:
    """Write the alerts due by ``w.as_of``, and beside them which were raised or withdrawn since the last ones written."""
    earlier = store.read("salary_alerts") if store.exists("salary_alerts") else None
    alerts = store.write("salary_alerts", salary_alerts.salary_lost_alerts(store.read("salary_days"), w))
    store.write("salary_alert_changes", salary_alerts.alert_changes(alerts.limit(0) if earlier is None else earlier, alerts))
    return alerts


def salary_lost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert on the day on which a customer's recurring salary counts as lost.

    Run daily or more often: alerts fall due by date, also when the ledger brings nothing new, and a late
    salary row withdraws the alert that it disproves. The table ``salary_alert_changes`` tells what to send out.
    """
    store = _store(spark, data_dir)
    w = Windows().with_as_of(read_run_params(spark, data_dir))
    ls.salary_days(ls.read_ledger_stream(spark, ledger_source(data_dir)), w, store, "salary_days", store.path("_checkpoints/salary_days"))
    return publish_salary_alerts(store, w)
