"""Streams stopped part-way and restarted give the batch results exactly."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from dataclasses import replace
from decimal import Decimal

from callwise.config import Windows
from callwise.operators import features as feat
from callwise.operators import ledger_series, quality
from callwise.operators.features import distinct_ledger
from callwise.sources.schemas import TXNS_SCHEMA
from callwise.sources.storage import BatchFolders, TableStore
from callwise.streaming import ledger_stream as ls
from tests.conftest import data_dir


def _split_ledger(spark, folder: str, parts: int = 6) -> str:
    """The ledger rewritten as several files in posted_at order."""
    out = tempfile.mkdtemp(prefix="ledger-parts-", dir="/tmp")
    txns = spark.read.parquet(f"{data_dir(folder)}/txns.parquet")
    txns.repartitionByRange(parts, "posted_at", "txn_id").sortWithinPartitions("posted_at") \
        .write.mode("overwrite").parquet(f"{out}/txns")
    return f"{out}/txns"


def _stop_after_first_batch(query) -> None:
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 0):
        time.sleep(0.2)
    query.stop()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_and_daily_activity_survive_a_restart(spark):
    source = _split_ledger(spark, "odd")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, root)
    clean, quarantine = f"{root}/clean", f"{root}/quarantine"

    first = ls.ingest(ls.read_ledger_stream(spark, source, 1), clean, quarantine, f"{root}/ck_ingest",
                      until_caught_up=False)
    _stop_after_first_batch(first)
    partial = BatchFolders(spark, clean).read().count()
    ls.ingest(ls.read_ledger_stream(spark, source, 1), clean, quarantine, f"{root}/ck_ingest")
    ls.ingest(ls.read_ledger_stream(spark, source, 1), clean, quarantine, f"{root}/ck_ingest")

    txns = spark.read.parquet(source)
    want_clean, want_quarantine = quality.split_ledger(txns)
    got = BatchFolders(spark, clean).read().drop("batch")
    assert 0 < partial <= got.count()
    assert _rows(got) == _rows(want_clean)
    assert _rows(BatchFolders(spark, quarantine).read().select("txn_id", "reason")) == \
        _rows(want_quarantine.select("txn_id", "reason"))

    q = ls.daily_activity(ls.read_ledger_stream(spark, source, 1), store, "daily", f"{root}/ck_daily",
                          until_caught_up=False)
    _stop_after_first_batch(q)
    ls.daily_activity(ls.read_ledger_stream(spark, source, 1), store, "daily", f"{root}/ck_daily")
    want = ledger_series.daily_activity(distinct_ledger(txns.select("txn_id", "customer_id", "txn_date", "amount")))
    assert _rows(store.read("daily")) == _rows(want)


def test_customer_activity_matches_batch_windows(spark):
    source = _split_ledger(spark, "sf0.01", 4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, root)
    ls.customer_days(ls.read_ledger_stream(spark, source, 1), Windows(), store, "days", f"{root}/ck")
    ledger = distinct_ledger(spark.read.parquet(source).select(
        "txn_id", "customer_id", "txn_date", "category", "amount", "channel"))
    for w in (Windows(), replace(Windows(), as_of=dt.date(2026, 7, 1))):  # one table serves every date
        want = feat.customer_activity(ledger, w)
        assert _rows(feat.activity_of_days(store.read("days"), w).select(*want.columns)) == _rows(want)


def test_old_replays_count_once_without_state(spark, tmp_path):
    """Made-up ledger files: the third repeats a row of the first, posted a year before, and one of the second."""
    source, store = str(tmp_path / "ledger"), TableStore(spark, str(tmp_path / "tables"))
    utc = dt.timezone.utc

    def row(i, day, amount):
        return i, 1, 7, day, "fee", Decimal(amount), None, None, dt.datetime(day.year, day.month, day.day, 12, tzinfo=utc)

    old, new = row(1, dt.date(2025, 9, 1), 5), row(2, dt.date(2026, 9, 1), -3)
    unposted = (*row(4, dt.date(2026, 9, 1), 2)[:8], None)
    for rows in ([old, unposted], [new], [old, new, unposted, row(3, dt.date(2025, 9, 1), 4)]):
        spark.createDataFrame(rows, TXNS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = ls.daily_activity(ls.read_ledger_stream(spark, source, 1), store, "daily", str(tmp_path / "progress"))
        assert not query.lastProgress["stateOperators"]
    assert _rows(store.read("daily")) == [(7, dt.date(2025, 9, 1), 2, Decimal(9), Decimal(0)), (7, dt.date(2026, 9, 1), 2, Decimal(2), Decimal(3))]


def test_update_log_keeps_the_newest_value_per_key(spark):
    from callwise.streaming.keyed_updates import KeyedUpdates

    root = tempfile.mkdtemp(prefix="updates-", dir="/tmp")
    store = TableStore(spark, root)
    table = KeyedUpdates(store, "t", ["k"])
    schema = "k long, v long, note string"
    # Made-up update batches: key 1 changes in every batch, key 3 only once.
    batches = [[(1, 10, "a"), (2, 20, "a")], [(1, 11, "b"), (3, 30, "b")], [(1, 12, "c"), (2, 21, None)]]
    for i, rows in enumerate(batches[:2]):
        table.sink(spark.createDataFrame(rows, schema), i)
    table.sink(spark.createDataFrame(batches[1], schema), 1)  # a replayed batch
    assert _rows(table.current()) == [(1, 11, "b"), (2, 20, "a"), (3, 30, "b")]
    assert _rows(table.fold()) == [(1, 11, "b"), (2, 20, "a"), (3, 30, "b")]
    table.sink(spark.createDataFrame(batches[2], schema), 2)
    want = [(1, 12, "c"), (2, 21, None), (3, 30, "b")]
    assert _rows(table.current()) == want
    # A fold whose marker write was lost merges the later batches again.
    store.write("t", table.current())
    assert _rows(table.current()) == want
    assert _rows(table.fold()) == want
    assert table.fold().columns == ["k", "v", "note"]
