"""The ledger read as a stream.

The continuously maintained outputs share one pattern: a file stream of ledger rows and a
``foreachBatch`` sink whose writes are idempotent per micro-batch. Progress lives in a checkpoint
folder, so a query stopped at any point resumes where it left off: a batch that was interrupted is
replayed from the same input and writes a new attempt of its own output beside any partial one
(readers take one committed attempt per batch), so no row is lost or counted twice.

No query keeps state in its executors. Replayed rows are told by ids stored by month of posting
(see ``seen_rows``), and totals are added up on read (see ``keyed_updates``), so memory follows the
batch, not the ledger's history.

* ``ingest``: valid rows appended to a clean ledger, invalid rows to a
  quarantine, each batch written to its own folder (``BatchFolders``).
* ``daily_activity`` and ``customer_days``: each batch logs the sums of its own new rows. The log is
  folded into a new table version when the run has caught up.
* ``salary_days``: values that merge to the same result when a replay counts again, so it needs no ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwise.config import Windows
from callwise.operators import features as feat
from callwise.operators import salary_alerts
from callwise.operators.ledger_series import daily_activity as daily_rows
from callwise.operators.quality import ledger_reject_reason
from callwise.sources.schemas import TXNS_SCHEMA
from callwise.sources.storage import BatchFolders, TableStore
from callwise.streaming.keyed_updates import KeyedUpdates
from callwise.streaming.seen_rows import SeenRows

DAY_KEYS = ["customer_id", "txn_date"]


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ledger rows from Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(TXNS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _run_new_rows(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    """Give ``take`` the rows of each batch whose txn_id no earlier one held, however late a replay arrives."""
    seen = SeenRows(stream.sparkSession, f"{checkpoint.rstrip('/')}_ids")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = seen.new_rows(batch, batch_id).persist()
        take(rows, batch_id)
        seen.add(rows, batch_id)
        rows.unpersist()

    return _run(stream, sink, checkpoint, until_caught_up)


def _run_sums(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], store: TableStore, table: str, checkpoint: str,
              until_caught_up: bool) -> StreamingQuery:
    """Keep the sums that ``reduce`` makes per (customer, booking day) current; once caught up, fold them into a new table version."""
    columns = reduce(stream).schema

    def added(name: str) -> Column:
        return F.sum(name).cast(columns[name].dataType)

    days = KeyedUpdates(store, table, DAY_KEYS, {c: added for c in columns.names if c not in DAY_KEYS})
    query = _run_new_rows(stream, lambda rows, batch_id: days.sink(reduce(rows.where("customer_id IS NOT NULL")), batch_id),
                          checkpoint, until_caught_up)
    if until_caught_up:
        days.fold()
    return query


def ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
           until_caught_up: bool = True) -> StreamingQuery:
    """Append valid distinct rows to ``clean_path`` and invalid ones, with the
    first failing test as ``reason``, to ``quarantine_path``."""
    clean, rejected = (BatchFolders(stream.sparkSession, p) for p in (clean_path, quarantine_path))

    def take(rows: DataFrame, batch_id: int) -> None:
        tagged = rows.withColumn("reason", ledger_reject_reason())
        clean.write(tagged.where(F.col("reason").isNull()).drop("reason"), batch_id)
        rejected.write(tagged.where(F.col("reason").isNotNull()), batch_id)

    return _run_new_rows(stream, take, checkpoint, until_caught_up)


def daily_activity(stream: DataFrame, store: TableStore, table: str, checkpoint: str,
                   until_caught_up: bool = True) -> StreamingQuery:
    """Keep rows, inflow and outflow per (customer, booking day) current; a late
    row updates its own booking day."""
    rows = stream.select("txn_id", "customer_id", "txn_date", "amount", "posted_at")
    return _run_sums(rows, daily_rows, store, table, checkpoint, until_caught_up)


def customer_days(stream: DataFrame, w: Windows, store: TableStore, table: str, checkpoint: str,
                  until_caught_up: bool = True) -> StreamingQuery:
    """Keep current, per (customer, booking day), what features need of the ledger.

    The as-of date is no part of the table: ``features.activity_of_days`` derives the window
    counts of any date from it.
    """
    rows = stream.select("txn_id", "customer_id", "txn_date", "category", "amount", "channel", "posted_at")
    return _run_sums(rows, lambda new: feat.customer_days(new, w), store, table, checkpoint, until_caught_up)


def salary_days(stream: DataFrame, w: Windows, store: TableStore, table: str, checkpoint: str,
                until_caught_up: bool = True) -> StreamingQuery:
    """Keep current on which days each customer's salary came, for ``salary_alerts.salary_lost_alerts``."""
    days = KeyedUpdates(store, table, salary_alerts.DAY_KEYS, salary_alerts.DAY_MERGE)
    rows = stream.where(F.col("category") == w.salary_category).select("txn_id", "customer_id", "txn_date", "category")
    query = _run(rows, lambda batch, batch_id: days.sink(salary_alerts.salary_days(batch, w), batch_id), checkpoint,
                 until_caught_up)
    if until_caught_up:
        days.fold()
    return query
