"""Jobs on how customers, and their features as a whole, change over time."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions import utc_midnight_micros
from callwise.operators import activity as act
from callwise.operators import drift as moved
from callwise.operators.backtest import month_end_before
from callwise.operators.features import holdings
from callwise.operators.survival import active_spans, survival_curve
from callwise.operators.synth import HISTORY_DAYS
from callwise.plans.chain import Chain
from callwise.sources.storage import TableStore

log = logging.getLogger(__name__)
QUALITY = "as_of_date date, customers long, mean_squared_error double, ranked_right double"


def _chances(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    chain = Chain.load(spark, data_dir)
    as_of = chain.config.windows.as_of
    past = month_end_before(as_of, 3)
    store = TableStore.for_dataset(spark, data_dir)
    chances = store.write("active_chance", act.active_chance(chain.bank.customers, chain.bank.txns, [past, as_of]))
    count, error, ranked = act.chance_quality(chances, chain.bank.txns, past)
    log.info("Chances for %s, judged by what followed: mean squared error %s, ranked right %s, over %d customers", past, error, ranked, count)
    return chances, store.write("active_chance_quality", spark.createDataFrame([(past, count, error, ranked)], QUALITY))


def active_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of using the bank in the next 90 days, as of today and a quarter ago.

    Also writes how well the earlier chances fit what happened since; see :func:`active_chance_quality`.
    """
    return _chances(spark, data_dir)[0].select("as_of_date", "customer_id", "chance")


def active_chance_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the chances of a quarter ago fit what happened since: their squared error and how they rank."""
    return _chances(spark, data_dir)[1]


def activity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each customer's activity changed most in the ledger's history, so that a caller can ask what happened."""
    chain = Chain.load(spark, data_dir)
    as_of = chain.config.windows.as_of
    return act.activity_change(chain.bank.customers, chain.bank.txns, as_of - dt.timedelta(HISTORY_DAYS - 1), as_of)


def _chain_as_of(chain: Chain, as_of: dt.date) -> Chain:
    """The chain as a run on ``as_of`` would have seen it: customers joined and ledger rows posted by then."""
    bank = chain.bank
    posted = F.unix_micros("posted_at") < F.lit(utc_midnight_micros(as_of + dt.timedelta(1)))
    config = replace(bank.config, windows=bank.config.windows.with_as_of(as_of))
    return Chain(bank.with_customers(bank.customers.where(F.col("joined_date") <= F.lit(as_of)))
                 .with_txns(bank.txns.where(posted)).with_config(config))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution has moved since the run a quarter earlier.

    Stores a summary of each run under its date, from which any two runs can be compared.
    """
    chain, store = Chain.load(spark, data_dir), TableStore.for_dataset(spark, data_dir)
    as_of = chain.config.windows.as_of
    runs = [store.write(f"feature_summary_{date:%Y%m%d}", moved.summary(_chain_as_of(chain, date).features))
            for date in (month_end_before(as_of, 3), as_of)]
    return moved.drift(*runs)


def time_until_quiet(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay active before they go quiet, by the number of products they hold.

    The share still active after each number of days tells when to call, and whether further
    products keep customers.
    """
    chain = Chain.load(spark, data_dir)
    config = chain.config
    spans = active_spans(chain.bank.txns, config.windows.as_of, config.thresholds.dormant_days)
    traits = chain.bank.customers.select("customer_id").join(
        holdings(chain.bank.accounts).select("customer_id", "product_count"), "customer_id", "left")
    return survival_curve(spans.join(traits, "customer_id").withColumn("product_count", F.coalesce("product_count", F.lit(0))), "product_count")
