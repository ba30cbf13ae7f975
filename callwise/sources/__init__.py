"""Input tables with declared schemas, and table storage for job outputs."""

from callwise.sources.schemas import (
    ACCOUNT_UPDATES_SCHEMA, ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, RUN_PARAMS_SCHEMA,
    SEGMENT_THRESHOLDS_SCHEMA, TXNS_SCHEMA,
)
from callwise.sources.tables import BankTables, load_bank_tables, read_input, read_run_params, read_thresholds

__all__ = [
    "ACCOUNT_UPDATES_SCHEMA", "ACCOUNTS_SCHEMA", "CUSTOMERS_SCHEMA", "RUN_PARAMS_SCHEMA",
    "SEGMENT_THRESHOLDS_SCHEMA", "TXNS_SCHEMA", "BankTables", "load_bank_tables", "read_input",
    "read_run_params", "read_thresholds",
]
