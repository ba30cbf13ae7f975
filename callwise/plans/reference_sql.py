"""Reference SQL for the outreach jobs, written for DuckDB.

Each constant is a self-contained SELECT over the input tables registered as
views under their own names (customers, accounts, txns, account_updates,
segment_thresholds, run_params). They restate what each job returns in plain
SQL, independently of the Spark plans, and the test suite checks the jobs
against them. Jobs whose rules need more than a short query are tested on small
tables with expected rows instead.
"""

from __future__ import annotations


TABLE_COUNTS_SQL = """
SELECT 'customers' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'accounts', CAST(count(*) AS BIGINT) FROM accounts
UNION ALL SELECT 'txns', CAST(count(*) AS BIGINT) FROM txns
"""


PRODUCT_MIX_SQL = """
SELECT account_type, status, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS owners,
       CAST(coalesce(sum(current_balance), 0) AS DECIMAL(18,2)) AS balance_total,
       CAST(coalesce(sum(current_balance) FILTER (WHERE current_balance > 0), 0) AS DECIMAL(18,2)) AS balance_positive
FROM accounts GROUP BY account_type, status
"""


_UTC_DAY = "CAST(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER) AS DATE)"

LATE_ARRIVALS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM txns)
SELECT CAST(date_diff('day', txn_date, {_UTC_DAY.format(c='posted_at')}) AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE txn_date <= DATE '2026-09-30'
                              AND epoch_us(posted_at) >= epoch_us(TIMESTAMP '2026-10-01 00:00:00')) AS BIGINT) AS missed
FROM l GROUP BY 1
"""

LABEL_BLIND_CHECK_SQL = """
SELECT CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS reason_with_label,
       CAST(NULL AS VARCHAR) AS reason_without_label
WHERE false
"""

# --- ledger series -------------------------------------------------------------


def _keyed_u(seed: str, tag: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


WEIGHTED_ASSIGN_SQL = f"""
SELECT customer_id, u,
       CASE WHEN u < 0.10 THEN 'dormant' WHEN u < 0.35 THEN 'attriting'
            WHEN u < 0.64 THEN 'growing' ELSE 'stable' END AS assigned
FROM (SELECT customer_id, {_keyed_u('42', 'profile', 'customer_id')} AS u FROM customers)
"""

BERNOULLI_SAMPLE_SQL = f"""
SELECT txn_id, customer_id, txn_date, amount
FROM (SELECT DISTINCT txn_id, customer_id, txn_date, amount FROM txns)
WHERE {_keyed_u('42', 'keep', 'txn_id')} < 0.10
"""

DAY_SPINE_SQL = """
SELECT c.customer_id, CAST(d.i AS INTEGER) AS day_offset, CAST(p.as_of_date - CAST(d.i AS INTEGER) AS DATE) AS day
FROM customers c CROSS JOIN range(0, 540) d(i) CROSS JOIN run_params p
"""

ORDERED_IDS_SQL = """
SELECT account_id, CAST(row_number() OVER (ORDER BY customer_id, account_type, account_id) AS BIGINT) AS seq
FROM accounts
"""

_CATEGORIES = "('salary', 'transfer_in', 'card_purchase', 'bill_pay', 'atm_withdrawal', 'fee')"

INPUT_CHECKS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM txns)
SELECT 'customers' AS tbl, 'null_key' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers', 'duplicate_key', CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) FROM customers
UNION ALL SELECT 'accounts', 'null_key', CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) FROM accounts
UNION ALL SELECT 'accounts', 'duplicate_key', CAST(count(account_id) - count(DISTINCT account_id) AS BIGINT) FROM accounts
UNION ALL SELECT 'accounts', 'orphan_owner', CAST(count(*) AS BIGINT) FROM accounts a
    WHERE a.customer_id IS NOT NULL AND a.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'accounts', 'null_balance', CAST(count(*) FILTER (WHERE current_balance IS NULL) AS BIGINT) FROM accounts
UNION ALL SELECT 'accounts', 'unknown_type', CAST(count(*) FILTER (WHERE account_type IS NULL
    OR account_type NOT IN ('checking', 'savings', 'credit_card', 'loan')) AS BIGINT) FROM accounts
UNION ALL SELECT 'accounts', 'unknown_status', CAST(count(*) FILTER (WHERE status IS NULL
    OR status NOT IN ('open', 'closed', 'frozen')) AS BIGINT) FROM accounts
UNION ALL SELECT 'txns', 'replayed_rows', CAST(count(txn_id) - count(DISTINCT txn_id) AS BIGINT) FROM txns
UNION ALL SELECT 'txns', 'null_customer', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM l
UNION ALL SELECT 'txns', 'orphan_customer', CAST(count(*) AS BIGINT) FROM l
    WHERE l.customer_id IS NOT NULL AND l.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'txns', 'unknown_category', CAST(count(*) FILTER (WHERE category IS NULL OR category NOT IN {_CATEGORIES}) AS BIGINT) FROM l
UNION ALL SELECT 'txns', 'null_amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM l
UNION ALL SELECT 'txns', 'future_dated', CAST(count(*) FILTER (WHERE txn_date > DATE '2026-09-30') AS BIGINT) FROM l
UNION ALL SELECT 'txns', 'late_posted', CAST(count(*) FILTER (WHERE epoch_us(posted_at)
    >= (date_diff('day', DATE '1970-01-01', txn_date) + 2) * CAST(86400000000 AS BIGINT)) AS BIGINT) FROM l
"""

INGEST_TXNS_SQL = f"""
SELECT DISTINCT txn_id, account_id, customer_id, txn_date, category, amount, channel, description, posted_at
FROM txns WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND category IN {_CATEGORIES}
"""

# --- account change feed ----------------------------------------------------------

_FEED = """
feed AS (SELECT DISTINCT * FROM account_updates),
winner AS (SELECT * FROM feed
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, update_id DESC) = 1),
accounts_current AS (
    SELECT account_id, customer_id, account_type, opened_date, current_balance, status
    FROM winner WHERE op <> 'delete'
    UNION ALL
    SELECT account_id, customer_id, account_type, opened_date, current_balance, status
    FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.account_id = a.account_id))
"""

APPLY_ACCOUNT_UPDATES_SQL = f"WITH {_FEED.strip()}\nSELECT * FROM accounts_current\n"

ACCOUNT_HISTORY_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM account_updates),
versions AS (
    SELECT account_id, 0 AS src, 'base' AS op, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
           CAST(NULL AS BIGINT) AS update_id, status, current_balance FROM accounts
    UNION ALL
    SELECT account_id, 1, op, updated_at, update_id, status, current_balance FROM feed),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY src, valid_from, update_id) - 1 AS version,
           lead(valid_from) OVER (PARTITION BY account_id ORDER BY src, valid_from, update_id) AS valid_to,
           count(*) OVER (PARTITION BY account_id) AS n
    FROM versions)
SELECT account_id, CAST(version AS INTEGER) AS version, op, valid_from, valid_to, status, current_balance,
       (version = n - 1 AND op <> 'delete') AS is_current
FROM numbered
"""


# --- streams, whose final tables equal the batch results ----------------------------

STREAM_TXN_INGEST_SQL = INGEST_TXNS_SQL
