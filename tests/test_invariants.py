"""Properties that hold whatever the data: label blindness, partition
independence, idempotent reruns, run-time rules and learned-profile quality."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from callwise.operators import accounts_feed, synth
from callwise.plans import analysis, pipeline, reports
from callwise.plans.chain import Chain
from callwise.sources.storage import GROUP_MARKER, TableStore
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_labels_never_change_decisions(spark):
    chain = Chain.load(spark, data_dir("odd"))
    # Labels shuffled between customers: made up for the test.
    shuffled = chain.bank.customers.withColumn(
        "true_profile", F.element_at(F.array(*[F.lit(x) for x in ["stable", "dormant", "growing", "attriting"]]),
                                     (F.col("customer_id") % 4 + 1).cast("int")))
    other = Chain(chain.bank.with_customers(shuffled))
    cols = [c for c in chain.targets.columns if c != "true_profile"]
    assert _rows(chain.targets.select(*cols)) == _rows(other.targets.select(*cols))
    assert reports.label_blind_check(spark, data_dir("odd")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    spread = Chain(chain.bank.with_txns(chain.bank.txns.repartition(13))
                   .with_customers(chain.bank.customers.repartition(5)))
    assert _rows(chain.targets) == _rows(spread.targets)


def test_ordered_ids_are_gap_free_and_stable(spark):
    accounts = spark.read.parquet(f"{data_dir('odd')}/accounts.parquet")
    order = [F.col("customer_id"), F.col("account_type"), F.col("account_id")]
    a = synth.ordered_ids(accounts.repartition(7), order)
    b = synth.ordered_ids(accounts.coalesce(1), order)
    seqs = sorted(r.seq for r in a.collect())
    assert seqs == list(range(1, accounts.count() + 1))
    assert _rows(a.select("account_id", "seq")) == _rows(b.select("account_id", "seq"))
    ranked = sorted(accounts.collect(), key=lambda r: (r.customer_id, r.account_type.encode(), r.account_id))
    first = {r.account_id: r.seq for r in a.collect()}
    assert [first[r.account_id] for r in ranked] == list(range(1, len(ranked) + 1))


def test_refresh_twice_changes_nothing(spark):
    path = data_dir("odd")
    first = _rows(pipeline.incremental_feature_refresh(spark, path))
    chain = Chain.load(spark, path)
    store = TableStore.for_dataset(spark, path, namespace="incremental")
    again = pipeline.FeatureRefresher(chain, store).refresh(chain.bank.txns)
    assert _rows(again) == first
    assert _rows(chain.features) == first


def test_outreach_rerun_replaces_tables_whole(spark):
    path = data_dir("odd")
    a = _rows(pipeline.outreach_run(spark, path))
    b = _rows(pipeline.outreach_run(spark, path))
    assert a == b and len(a) == 20
    store = TableStore.for_dataset(spark, path, namespace="outreach")
    assert store.read("target_list").count() == Chain.load(spark, path).targets.count()


def test_run_time_rules(spark):
    rules = [{"code": "BIG_SAVER", "urgency": 0.8, "rationale": "Large savings balance",
              "predicate": "savings_balance >= 50000"},
             {"code": "ALWAYS", "urgency": 0.8, "rationale": "Every contactable customer", "predicate": "true"}]
    spark.conf.set(analysis.RULES_CONF, json.dumps(rules))
    try:
        got = analysis.custom_rule_reasons(spark, data_dir("sf0.01"))
        chain = Chain.load(spark, data_dir("sf0.01"))
        assert got.where("reason = 'ALWAYS'").count() == chain.contactable.count()
        big = chain.contactable.where("savings_balance >= 50000").count()
        assert got.where("reason = 'BIG_SAVER'").count() == big
        # Equal urgency: the rule declared first is kept.
        assert got.where("reason = 'BIG_SAVER' AND NOT kept").count() == 0
    finally:
        spark.conf.unset(analysis.RULES_CONF)


def test_profile_classifier_meets_quality_bars(spark):
    path = data_dir("sf0.01")
    preds = analysis.profile_classifier(spark, path)
    customers = spark.read.parquet(f"{path}/customers.parquet")
    held = preds.join(customers, "customer_id").where("in_holdout")
    n = held.count()
    right = held.where("predicted_profile = true_profile").count()
    dormant = held.where("true_profile = 'dormant'")
    assert right / n >= 0.55
    assert dormant.where("predicted_profile = 'dormant'").count() / dormant.count() >= 0.80
    assert preds.count() == customers.count()
    assert preds.where("in_holdout != (customer_id % 5 = 0)").count() == 0


def test_ingestion_quarantines_each_invalid_row_once(spark):
    from callwise.plans import ledger_jobs

    path = data_dir("odd")
    clean = ledger_jobs.ingest_txns(spark, path)
    q = ledger_jobs.quarantine(spark, path)
    txns = spark.read.parquet(f"{path}/txns.parquet")
    distinct_ids = txns.select("txn_id").distinct().count()
    assert clean.count() + q.count() == distinct_ids
    assert q.select("txn_id").distinct().count() == q.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {
        "null_customer", "null_amount", "unknown_category"}
    bad_first = q.where("reason = 'null_amount' AND customer_id IS NULL").count()
    assert bad_first == 0


def test_account_history_with_one_busy_account(spark, monkeypatch):
    monkeypatch.setattr(accounts_feed, "HISTORY_BLOCK", 7)  # the busy account spans several blocks
    # Made-up account book and change feed: account 1 carries a third of all
    # feed rows, with replays and a delete in the middle; account 3 has no feed.
    base = dt.datetime(2026, 1, 1)
    accounts = spark.createDataFrame(
        [(a, 100 + a, "checking", dt.date(2020, 1, 1), Decimal("10.00"), "open") for a in (1, 2, 3)] +
        [(2 + 10 * k, 200 + k, "savings", dt.date(2021, 1, 1), Decimal("5.00"), "open") for k in range(1, 21)],
        "account_id long, customer_id long, account_type string, opened_date date, "
        "current_balance decimal(18,2), status string")
    feed = []
    uid = 0
    for i in range(60):
        uid += 1
        op = "delete" if i == 30 else "upsert"
        feed.append((uid, 1, op, base + dt.timedelta(hours=i), 101, "checking", dt.date(2020, 1, 1),
                     Decimal(i), "open"))
    for k in range(1, 21):
        for j in range(6):
            uid += 1
            feed.append((uid, 2 + 10 * k, "upsert", base + dt.timedelta(days=j), 200 + k, "savings",
                         dt.date(2021, 1, 1), Decimal(j), "closed" if j == 5 else "open"))
    feed += feed[:7]  # replayed rows
    updates = spark.createDataFrame(
        feed, "update_id long, account_id long, op string, updated_at timestamp, customer_id long, "
              "account_type string, opened_date date, current_balance decimal(18,2), status string")
    got = accounts_feed.account_history(accounts.repartition(3), updates.repartition(5)).collect()

    expected = []
    unique = sorted(set(feed), key=lambda r: (r[1], r[3], r[0]))
    for acc in accounts.collect():
        rows = [(None, "base", None, acc.status, acc.current_balance)]
        rows += [(r[0], r[2], r[3], r[8], r[7]) for r in unique if r[1] == acc.account_id]
        for v, (_, op, start, status, bal) in enumerate(rows):
            nxt = rows[v + 1][2] if v + 1 < len(rows) else None
            current = v == len(rows) - 1 and op != "delete"
            expected.append((acc.account_id, v, op, start, nxt, status, bal, current))
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_refresh_in_steps_with_replays_equals_a_full_build(spark):
    path = data_dir("odd")
    chain = Chain.load(spark, path)
    txns = chain.bank.txns
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    refresher = pipeline.FeatureRefresher(chain, store)
    day = F.dayofmonth("txn_date")
    refresher.build(txns.where(day <= 10))
    refresher.refresh(txns.where((day > 5) & (day <= 20)))  # days 6-10 are replays
    out = refresher.refresh(txns.where(day > 15))
    assert _rows(out) == _rows(chain.features)
    newest = store.committed_versions(refresher.group, marker=GROUP_MARKER)[0]
    added = spark.read.parquet(f"{newest}/{refresher.NEW_IDS}").select("txn_id")
    later = txns.where((day > 20) & F.col("customer_id").isNotNull()).select("txn_id").distinct()
    assert _rows(added) == _rows(later)


def _at(chain: Chain, as_of: dt.date) -> Chain:
    """The same inputs read as of another date."""
    config = replace(chain.config, windows=replace(chain.config.windows, as_of=as_of))
    return Chain(replace(chain.bank, config=config))


def test_refresh_moves_the_as_of_date(spark):
    chain = Chain.load(spark, data_dir("odd"))
    txns = chain.bank.txns
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    early = F.dayofmonth("txn_date") <= 15
    before = _at(chain, dt.date(2026, 7, 31))
    assert _rows(pipeline.FeatureRefresher(before, store).build(txns.where(early))) == \
        _rows(Chain(before.bank.with_txns(txns.where(early))).features)
    assert _rows(pipeline.FeatureRefresher(chain, store).refresh(txns)) == _rows(chain.features)
    assert _rows(pipeline.FeatureRefresher(before, store).refresh(txns.limit(0))) == _rows(before.features)


def test_refresh_writes_only_touched_customers(spark):
    chain = Chain.load(spark, data_dir("sf0.01"))
    txns = chain.bank.txns.where("customer_id IS NOT NULL")
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    refresher = pipeline.FeatureRefresher(chain, store)
    one = txns.agg(F.min("customer_id")).first()[0]
    refresher.build(txns.where(F.col("customer_id") != one))
    assert _rows(refresher.refresh(txns.where(F.col("customer_id") == one))) == _rows(chain.features)
    newest = store.committed_versions(refresher.group, marker=GROUP_MARKER)[0]
    assert [r.customer_id for r in spark.read.parquet(f"{newest}/{refresher.SOME_FEATURES}").collect()] == [one]


def test_rerun_of_one_date_replaces_that_date_of_the_segment_history(spark):
    path = data_dir("odd")
    whole = _rows(analysis.segment_history(spark, path))
    day = dt.date(2026, 3, 31)
    again = _rows(analysis.segment_history(spark, path, [day]))
    assert again == [r for r in whole if r[0] == day]
    assert _rows(analysis.stored_segments(spark, path)) == whole
