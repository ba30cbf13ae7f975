"""Readers for the bank's input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
directory (a file or a folder of part files). The two parameter tables hold
one row each; they are read to the driver once, as plain values, so that
window limits and thresholds reach the plan as literals Catalyst can fold and
push into the scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from callwise.config import OutreachConfig, SegmentThresholds
from callwise.sources.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _single_row(df: DataFrame, what: str):
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{what} must hold exactly one row, found {len(rows)}")
    return rows[0]


def read_run_params(spark: SparkSession, data_dir: str) -> dt.date:
    """The run's as-of date from the one-row run_params table."""
    return _single_row(read_input(spark, data_dir, "run_params"), "run_params")["as_of_date"]


def read_thresholds(spark: SparkSession, data_dir: str) -> SegmentThresholds:
    """Segment thresholds from the one-row segment_thresholds table."""
    row = _single_row(read_input(spark, data_dir, "segment_thresholds"), "segment_thresholds")
    return SegmentThresholds(**row.asDict())


@dataclass(frozen=True)
class BankTables:
    """The three inputs of the outreach chain, plus the run configuration."""

    customers: DataFrame
    accounts: DataFrame
    txns: DataFrame
    config: OutreachConfig

    def with_accounts(self, accounts: DataFrame) -> "BankTables":
        return replace(self, accounts=accounts)

    def with_customers(self, customers: DataFrame) -> "BankTables":
        return replace(self, customers=customers)

    def with_txns(self, txns: DataFrame) -> "BankTables":
        return replace(self, txns=txns)

    def with_config(self, config: OutreachConfig) -> "BankTables":
        return replace(self, config=config)


def load_bank_tables(spark: SparkSession, data_dir: str, *, params_from_tables: bool = True,
                     config: OutreachConfig | None = None) -> BankTables:
    """Read customers, accounts and txns; take the as-of date and thresholds
    from run_params and segment_thresholds unless ``params_from_tables`` is off."""
    cfg = config or OutreachConfig()
    if params_from_tables:
        # Both one-row tables in one small job.
        both = read_input(spark, data_dir, "run_params").crossJoin(read_input(spark, data_dir, "segment_thresholds"))
        row = _single_row(both, "run_params x segment_thresholds").asDict()
        as_of = row.pop("as_of_date")
        cfg = replace(cfg, windows=cfg.windows.with_as_of(as_of), thresholds=SegmentThresholds(**row))
    return BankTables(
        customers=read_input(spark, data_dir, "customers"),
        accounts=read_input(spark, data_dir, "accounts"),
        txns=read_input(spark, data_dir, "txns"),
        config=cfg,
    )
