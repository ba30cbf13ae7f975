"""End-to-end runs: the full outreach chain, and incremental feature refresh.

``outreach_run`` materialises each stage once (features, segments, target
list) and builds the next stage from the written table, so every stage's
lineage is cut at a table boundary and no stage is recomputed by a later one.
Each table is written as a new version that becomes visible only when
complete; a rerun, or a run restarted after a failure, replaces every output
whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators import features as feat
from callwise.operators import reports as rep
from callwise.operators import segments as seg
from callwise.operators import targeting as tgt
from callwise.functions import utc_midnight_micros
from callwise.plans.chain import Chain
from callwise.sources.storage import GROUP_MARKER, TableStore, gathered


def run_outreach(chain: Chain, store: TableStore) -> DataFrame:
    """Write features, segments, target list, call list and the five summary
    reports to ``store``; return the call list."""
    c = chain.config
    features = store.write("customer_features", chain.features)
    segments = store.write("customer_segments", seg.customer_segments(features, c.thresholds))
    targets = store.write("target_list", tgt.target_list(segments, c.eligibility, c.rules, c.weights))
    bank = chain.bank
    store.write("table_counts", rep.table_counts(
        [("customers", bank.customers), ("accounts", bank.accounts), ("txns", bank.txns)]))
    store.write("feature_summary", rep.feature_summary(features))
    store.write("segment_summary", rep.segment_summary(segments))
    store.write("reason_summary", rep.reason_summary(targets))
    store.write("reason_validation", rep.reason_validation(targets))
    calls = store.write("call_list", tgt.call_list(targets, c.call_list_size))
    # Session views over the written tables, for analysts working in SQL.
    for name, df in (("customer_features", features), ("customer_segments", segments), ("target_list", targets),
                     ("call_list", calls)):
        df.createOrReplaceTempView(name)
    tgt.contactable(segments, c.eligibility).createOrReplaceTempView("contactable")
    tgt.candidate_reasons(tgt.contactable(segments, c.eligibility), c.rules).createOrReplaceTempView(
        "candidate_reasons")
    return calls.orderBy("rank")


def outreach_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain with the as-of date and thresholds from the
    parameter tables; return the ranked call list."""
    return run_outreach(Chain.load(spark, data_dir), TableStore.for_dataset(spark, data_dir, namespace="outreach"))


# --- incremental refresh -----------------------------------------------------------

class FeatureRefresher:
    """Keeps the features table current as ledger rows arrive or the as-of date moves.

    Three datasets are kept, and a refresh only adds to them:

    * the ids of ledger rows already counted, by booking month. A replay is an exact copy,
      so only the months of the arriving rows can hold its id;
    * per customer and booking day, sums that hold for any as-of date;
    * the features. A refresh writes those of the customers that its rows touch, or of
      everyone if the as-of date has moved. The table is each customer's row as last written.

    The table then equals a full rebuild over every row seen so far, and a repeated refresh changes
    nothing. Each refresh adds files to read; a new ``build`` brings them together again.
    """

    BASE_IDS, NEW_IDS, DAYS = "counted_ids_base", "counted_ids_new", "customer_days"
    ALL_FEATURES, SOME_FEATURES, AS_OF = "features_of_all", "features_of_touched", "as_of"

    def __init__(self, chain: Chain, store: TableStore):
        self.chain, self.store = chain, store
        self.group = "features_refresh"
        self.w = chain.config.windows

    def _ledger(self, txns: DataFrame) -> DataFrame:
        """Distinct rows with a customer; ``month`` numbers the booking month, 0 without one."""
        rows = feat.distinct_ledger(txns.select("txn_id", "customer_id", "txn_date", "category", "amount", "channel"))
        return rows.withColumn("month", F.coalesce(F.year("txn_date") * 12 + F.month("txn_date"), F.lit(0)))

    def _features(self, days: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Features of the customers in ``touched`` (None: all) from all their days."""
        inputs = [self.chain.bank.customers, self.chain.bank.accounts, days]
        if touched is not None:
            inputs = [t.join(touched, "customer_id", "left_semi") for t in inputs]
        customers, accounts, days = inputs
        return feat.assemble_features(customers, feat.holdings(accounts), feat.activity_of_days(days, self.w), self.w)

    def _as_of(self) -> DataFrame:
        return self.store.spark.range(1).select(F.lit(self.w.as_of).alias("as_of"))

    def _versions(self) -> list[str]:
        """Committed versions back to the latest build, newest first."""
        versions = []
        for version in self.store.committed_versions(self.group, marker=GROUP_MARKER):
            versions.append(version)
            if self.store.has_part(version, self.BASE_IDS):
                return versions
        raise FileNotFoundError(f"{self.group} has no committed build under {self.store.root}")

    def _counted_ids(self, versions: list[str], months: list[int], like: DataFrame) -> DataFrame:
        """Ids of the rows counted so far that were booked in ``months``."""
        datasets = [f"{v}/{self.NEW_IDS}" for v in versions[:-1]] + [f"{versions[-1]}/{self.BASE_IDS}"]
        paths = [path for dataset in datasets for month, path in self.store.folders(dataset, "month").items() if int(month) in months]
        schema, spark = like.drop("month").schema, self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The features table: each customer's row as last written."""
        written = []
        for age, version in enumerate(self._versions()):
            whole = self.store.has_part(version, self.ALL_FEATURES)
            rows = self.store.spark.read.schema(self.chain.features.schema).parquet(
                f"{version}/{self.ALL_FEATURES if whole else self.SOME_FEATURES}")
            written.append(rows.withColumn("_age", F.lit(-age)))
            if whole:
                break
        columns = self.chain.features.columns
        if len(written) == 1:
            return written[0].select(*columns)
        newest = F.max_by(F.struct(*columns), "_age").alias("row")
        return reduce(DataFrame.unionByName, written).groupBy("customer_id").agg(newest).select("row.*")

    def build(self, txns: DataFrame) -> DataFrame:
        """Full build from ``txns``; replaces the table and all that is kept for it."""
        ledger = self._ledger(txns)
        self.store.write_group(self.group, {
            self.DAYS: feat.customer_days(ledger, self.w),
            self.ALL_FEATURES: lambda done: self._features(done[self.DAYS]),
            self.AS_OF: self._as_of(),
            self.BASE_IDS: gathered(ledger.select("txn_id", "month"), "month")},
            split_by={self.BASE_IDS: "month"})
        return self.current()

    def refresh(self, txns: DataFrame) -> DataFrame:
        """Apply ledger rows not yet counted; returns the refreshed table.

        All parts are committed as one version, so a refresh stopped part-way leaves the previous
        version in place and running it again counts nothing twice.
        """
        versions, read = self._versions(), self.store.spark.read
        moved = read.parquet(f"{versions[0]}/{self.AS_OF}").first()["as_of"] != self.w.as_of
        arrived = self._ledger(txns)
        ids = arrived.select("txn_id", "month")
        booked = [r["month"] for r in ids.select("month").distinct().collect()]  # no more than calendar months
        # The arriving ids are the small side of both joins.
        counted = self._counted_ids(versions, booked, ids).join(ids, "txn_id", "left_semi").select("txn_id")

        def features(done: dict[str, DataFrame]) -> DataFrame:
            new = done[self.DAYS]
            earlier = read.schema(new.schema).parquet(*[f"{v}/{self.DAYS}" for v in versions])
            return self._features(earlier.unionByName(new), None if moved else new.select("customer_id").distinct())

        self.store.write_group(self.group, {
            self.NEW_IDS: gathered(ids.join(counted, "txn_id", "left_anti"), "month"),
            self.DAYS: lambda done: feat.customer_days(arrived.join(done[self.NEW_IDS], "txn_id", "left_semi"), self.w),
            self.ALL_FEATURES if moved else self.SOME_FEATURES: features,
            self.AS_OF: self._as_of()},
            split_by={self.NEW_IDS: "month"})
        return self.current()


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from rows posted before the as-of day, then refresh
    with every later row; the result equals a full rebuild."""
    chain = Chain.load(spark, data_dir)
    cutoff = utc_midnight_micros(chain.config.windows.as_of)
    txns = chain.bank.txns
    early = F.unix_micros("posted_at") < F.lit(cutoff)
    refresher = FeatureRefresher(chain, TableStore.for_dataset(spark, data_dir, namespace="incremental"))
    refresher.build(txns.where(early))
    return refresher.refresh(txns.where(~early))
