"""Declared schemas of the input tables. Reading with them keeps the types
fixed (money as decimal(18,2), dates as dates) instead of trusting files."""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)
RATIO_LIMIT = DecimalType(3, 2)

CUSTOMERS_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("joined_date", DateType()),
    StructField("birth_year", IntegerType()),
    StructField("branch", StringType()),
    StructField("true_profile", StringType()),
])

ACCOUNTS_SCHEMA = StructType([
    StructField("account_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("account_type", StringType()),
    StructField("opened_date", DateType()),
    StructField("current_balance", MONEY),
    StructField("status", StringType()),
])

TXNS_SCHEMA = StructType([
    StructField("txn_id", LongType()),
    StructField("account_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("txn_date", DateType()),
    StructField("category", StringType()),
    StructField("amount", MONEY),
    StructField("channel", StringType()),
    StructField("description", StringType()),
    StructField("posted_at", TimestampType()),
])

ACCOUNT_UPDATES_SCHEMA = StructType([
    StructField("update_id", LongType()),
    StructField("account_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("account_type", StringType()),
    StructField("opened_date", DateType()),
    StructField("status", StringType()),
    StructField("current_balance", MONEY),
    StructField("op", StringType()),
    StructField("updated_at", TimestampType()),
])

CALL_OUTCOMES_SCHEMA = StructType([
    StructField("contact_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("call_date", DateType()),
    StructField("called", BooleanType()),
    StructField("outcome", BooleanType()),
])

SEGMENT_THRESHOLDS_SCHEMA = StructType([
    StructField("new_customer_months", IntegerType()),
    StructField("dormant_days", IntegerType()),
    StructField("cooling_activity_ratio", RATIO_LIMIT),
    StructField("min_prior_txns_for_trend", IntegerType()),
    StructField("growing_activity_ratio", RATIO_LIMIT),
    StructField("growing_inflow_ratio", RATIO_LIMIT),
])

RUN_PARAMS_SCHEMA = StructType([StructField("as_of_date", DateType())])

INPUT_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "txns": TXNS_SCHEMA,
    "account_updates": ACCOUNT_UPDATES_SCHEMA,
    "call_outcomes": CALL_OUTCOMES_SCHEMA,
    "segment_thresholds": SEGMENT_THRESHOLDS_SCHEMA,
    "run_params": RUN_PARAMS_SCHEMA,
}
