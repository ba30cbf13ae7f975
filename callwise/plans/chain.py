"""The outreach chain as lazy plans over one set of input tables.

``Chain`` builds features, segments, contactable rows and the target list
from the same inputs and configuration, without running anything; jobs pick
the plan they need and Catalyst fuses it into one query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators import features as feat
from callwise.operators import segments as seg
from callwise.operators import targeting as tgt
from callwise.sources.tables import BankTables, load_bank_tables


@dataclass
class Chain:
    bank: BankTables

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Chain":
        return cls(load_bank_tables(spark, data_dir))

    @property
    def config(self):
        return self.bank.config

    @cached_property
    def ledger(self) -> DataFrame:
        """Distinct ledger rows with a customer id, feature columns only."""
        cols = ["txn_id", "customer_id", "txn_date", "category", "amount", "channel"]
        return feat.distinct_ledger(self.bank.txns.select(*cols))

    @cached_property
    def features(self) -> DataFrame:
        w = self.config.windows
        return feat.assemble_features(self.bank.customers, feat.holdings(self.bank.accounts),
                                      feat.customer_activity(self.ledger, w), w)

    @cached_property
    def segments(self) -> DataFrame:
        return seg.customer_segments(self.features, self.config.thresholds)

    @cached_property
    def contactable(self) -> DataFrame:
        return tgt.contactable(self.segments, self.config.eligibility)

    @cached_property
    def targets(self) -> DataFrame:
        c = self.config
        return tgt.target_list(self.segments, c.eligibility, c.rules, c.weights)

    def reason(self, code: str) -> DataFrame:
        rule = next(r for r in self.config.rules if r.code == code)
        return tgt.reason_rows(self.contactable, rule)

    def label_blind(self) -> "Chain":
        """The same chain over customers whose planted label is blanked."""
        blank = self.bank.customers.withColumn("true_profile", F.lit(None).cast("string"))
        return Chain(self.bank.with_customers(blank))
