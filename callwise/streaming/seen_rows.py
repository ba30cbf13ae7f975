"""Ledger rows that a stream has not taken before, without keeping ids in memory.

A replay is an exact copy, so it was posted at the same moment as its original. The ids taken are
stored by month of posting, and a batch looks only into the days on which its own rows were posted:
usually one or two, and further ones for late replays, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions import utc_date
from callwise.sources.storage import gathered, path_exists

IDS = "txn_id long, posted_day int, posted_month string, batch long"


class SeenRows:
    """The ids of the ledger rows that a stream has taken, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def _ids(rows: DataFrame) -> DataFrame:
        day = F.coalesce(F.unix_date(utc_date("posted_at")), F.lit(0))
        return rows.select("txn_id", day.alias("posted_day"), F.date_format(F.date_from_unix_date(day), "yyyy-MM").alias("posted_month"))

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Each txn_id of ``batch`` once, without those of earlier batches. A rerun of a batch gives the same rows."""
        rows = batch.dropDuplicates(["txn_id"])
        posted = self._ids(batch).select("posted_month", "posted_day").distinct().collect()  # calendar days
        months = [f"{self.root}/posted_month={m}" for m in sorted({r["posted_month"] for r in posted})]
        stored = [m for m in months if path_exists(self.spark, m)]
        if not stored:
            return rows
        seen = (self.spark.read.schema(IDS).option("basePath", self.root).parquet(*stored)
                .where((F.col("batch") < batch_id) & F.col("posted_day").isin([r["posted_day"] for r in posted])))
        return rows.join(seen.select("txn_id"), "txn_id", "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the ids of ``rows`` as taken by this batch. Storing them again, after a cut-off run, changes nothing."""
        ids = gathered(self._ids(rows), "posted_month").sortWithinPartitions("posted_month", "posted_day")
        ids.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("posted_month", "batch").parquet(self.root)
