"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import tempfile

from callwise.operators import reports as rep
from callwise.operators import segments as seg
from callwise.operators import targeting as tgt
from callwise.plans import ledger_jobs, reports
from callwise.plans.chain import Chain
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_scan_the_ledger_once_without_python(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    p = plan(chain.features)
    assert p.count("txns.parquet") == 1
    assert "EvalPython" not in p and "PythonUDF" not in p
    # Ledger dedup and the per-customer reduction are hash aggregates, the
    # reduction combined map-side before its shuffle.
    assert "partial_max(txn_date" in p and "SortAggregate" not in p


def test_filters_and_columns_reach_the_scans(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    p = plan(chain.features)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,open)" in p
    assert "ReadSchema: struct<txn_id:bigint,customer_id:bigint,txn_date:date,category:string,amount:decimal(18,2)" in p
    assert "description" not in p and "posted_at" not in p and "birth_year" not in p


def test_checks_and_totals_scan_the_ledger_once(spark):
    folder = data_dir("sf0.01")
    checks, totals = ledger_jobs.input_checks(spark, folder), reports.target_totals(spark, folder)
    assert plan(checks).count("txns.parquet") == plan(totals).count("txns.parquet") == 1
    assert "description" not in plan(checks)
    chain, got = Chain.load(spark, folder), totals.first()
    deposits = [r.deposit_balance for r in chain.targets.select("deposit_balance").collect()]
    assert (got.customers, got.targeted, got.deposits_covered) == (chain.features.count(), len(deposits), sum(deposits))


def test_decisions_add_no_shuffle(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    path = tempfile.mkdtemp(prefix="features-", dir="/tmp")
    chain.features.write.mode("overwrite").parquet(path)
    c = chain.config
    segments = seg.customer_segments(spark.read.parquet(path), c.thresholds)
    p = plan(tgt.target_list(segments, c.eligibility, c.rules, c.weights))
    assert "Exchange" not in p
    assert "Exchange" not in plan(tgt.candidate_reasons(tgt.contactable(segments, c.eligibility), c.rules))


def test_top_lists_are_bounded(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in plan(tgt.call_list(chain.targets, 20))
    p = plan(rep.branch_call_lists(chain.targets))
    first_exchange = p.index("Exchange hashpartitioning(branch_key")
    assert "WindowGroupLimit" in p[first_exchange:] and "Partial" in p[first_exchange:]


def test_label_blind_check_reuses_the_ledger_reduction(spark):
    from callwise.plans import reports

    p = plan(reports.label_blind_check(spark, data_dir("sf0.01")))
    assert "EvalPython" not in p


def test_account_history_has_no_window_per_account(spark):
    from callwise.operators import accounts_feed
    from callwise.sources.tables import read_input

    path = data_dir("sf0.01")
    p = plan(accounts_feed.account_history(read_input(spark, path, "accounts"),
                                           read_input(spark, path, "account_updates")))
    # The only window is over the per-partition offsets (one row per partition).
    assert "windowspecdefinition(account_id" not in p
    assert "partial_min(_seq" in p


def test_stream_update_log_reads_only_unfolded_batches(spark):
    from pyspark.sql import functions as F

    from callwise.sources.storage import TableStore
    from callwise.streaming.keyed_updates import KeyedUpdates

    table = KeyedUpdates(TableStore(spark, tempfile.mkdtemp(prefix="log-", dir="/tmp")), "t", ["k"])
    for b in range(3):
        table.sink(spark.range(5).select(F.col("id").alias("k"), F.lit(b).alias("v")), b)
    table.fold()
    table.sink(spark.range(2).select(F.col("id").alias("k"), F.lit(9).alias("v")), 3)
    p = plan(table.current())
    assert "batch=3" in p and "batch=0" not in p and "batch=2" not in p
