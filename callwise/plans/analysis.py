"""Backtests, sweeps, approximate statistics and learned profiles."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.config import ReasonRule
from callwise.operators import backtest, sketches
from callwise.operators import targeting as tgt
from callwise.operators.features import distinct_ledger
from callwise.plans.chain import Chain
from callwise.sources.storage import TableStore, gathered
from callwise.sources.tables import read_input

SEGMENT_HISTORY = "segments_by_date"
RULES_CONF = "spark.callwise.reason_rules"


def _history_dates(as_of: dt.date) -> list[dt.date]:
    """The twelve month ends up to and including the as-of month."""
    return [backtest.month_end_before(as_of, k) for k in range(11, -1, -1)]


def segment_history(spark: SparkSession, data_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Segments at each month end of the last year from rows known by then.

    Each run writes the dates it was asked for, one folder per date. The history holds each
    date as its latest run wrote it (see ``stored_segments``), so rerunning a date replaces
    that date and leaves the rest as it is.
    """
    chain = Chain.load(spark, data_dir)
    dates = dates or _history_dates(chain.config.windows.as_of)
    hist = backtest.segments_as_of(chain.bank.customers, chain.bank.txns, dates, chain.config.thresholds,
                                   chain.config.windows)
    written = TableStore.for_dataset(spark, data_dir).write(
        SEGMENT_HISTORY, gathered(hist.withColumn("day", F.col("as_of_date")), "day"), split_by="day")
    return written.select("as_of_date", "customer_id", "segment")


def stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dates of the segment history written so far."""
    store = TableStore.for_dataset(spark, data_dir)
    days = store.newest_folders(store.committed_versions(SEGMENT_HISTORY), "day")
    if not days:
        raise FileNotFoundError(f"no segment history under {store.root}")
    return spark.read.parquet(*days.values()).select("as_of_date", "customer_id", "segment")


def reason_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets and deposits per kept reason at each month end of the last year,
    from ledger rows posted by then: how stable the call list is."""
    chain = Chain.load(spark, data_dir)
    c = chain.config
    return backtest.reason_history(chain.bank.customers, chain.bank.accounts, chain.bank.txns,
                                   _history_dates(c.windows.as_of), c.thresholds, c.eligibility, c.rules, c.windows)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between segments from the previous quarter end to the as-of date."""
    chain = Chain.load(spark, data_dir)
    to_date = chain.config.windows.as_of
    from_date = backtest.month_end_before(to_date, 3)
    hist = backtest.segments_as_of(chain.bank.customers, chain.bank.txns, [from_date, to_date],
                                   chain.config.thresholds, chain.config.windows)
    return backtest.segment_transitions(hist, from_date, to_date)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition targets and their planted-attriting share over a threshold grid."""
    chain = Chain.load(spark, data_dir)
    c = chain.config
    ratios = [Decimal("0.50") + Decimal("0.05") * i for i in range(10)]
    return backtest.threshold_sweep(spark, chain.features, c.thresholds, c.eligibility, c.rules,
                                    ratios, [3, 5, 8])


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of deposits per segment."""
    return sketches.quantiles_by(Chain.load(spark, data_dir).segments, "segment", "deposit_balance", "customers")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of absolute transaction size per category."""
    ledger = distinct_ledger(read_input(spark, data_dir, "txns").select("txn_id", "category", "amount"),
                             drop_null_customer=False).where(F.col("amount").isNotNull())
    return sketches.quantiles_by(ledger, "category", F.abs("amount"), "rows")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers per booking day."""
    pairs = (read_input(spark, data_dir, "txns").select("txn_date", "customer_id")
             .where(F.col("customer_id").isNotNull()))
    return sketches.active_customers_per_day(pairs)


def rules_from_json(text: str) -> tuple[ReasonRule, ...]:
    """Rules from JSON: a list of {code, urgency, rationale, predicate}."""
    return tuple(ReasonRule(r["code"], Decimal(str(r["urgency"])), r["rationale"], r["predicate"])
                 for r in json.loads(text))


def custom_rule_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason codes from a rule set given at run time.

    The rules come from the ``spark.callwise.reason_rules`` setting (JSON
    list of code, urgency, rationale and a Spark SQL predicate over the
    segmented feature row); without it the standard five rules apply. Every
    matching (customer, reason) is returned with its priority score and
    whether it is the reason the target list would keep.
    """
    chain = Chain.load(spark, data_dir)
    text = spark.conf.get(RULES_CONF, None)
    rules = rules_from_json(text) if text else chain.config.rules
    rows = chain.contactable.select("customer_id", "deposit_balance", tgt.top_reason(rules)["reason"].alias("_kept"),
                                    F.inline(tgt.rule_matches(rules)))
    return rows.select("customer_id", "reason", "urgency", "rationale",
                       tgt.priority_score_expr(F.col("deposit_balance"), F.col("urgency"), chain.config.weights)
                       .alias("priority_score"),
                       (F.col("reason") == F.col("_kept")).alias("kept"))


def profile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the planted profile from the features; write predictions for every
    customer and the holdout metrics; return the predictions."""
    from callwise.operators.learn import profile_classifier as train

    store = TableStore.for_dataset(spark, data_dir, namespace="models")
    features = store.write("model_features", Chain.load(spark, data_dir).features)
    predictions, metrics = train(features)
    store.write("profile_holdout_metrics", metrics)
    return store.write("profile_predictions", predictions)
