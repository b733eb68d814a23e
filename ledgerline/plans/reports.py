"""Report jobs over the landing table, one function per report.

Each job takes the session and the folder holding the source tables and
returns a lazy DataFrame. The SQL constants state the same results in plain
SQL over tables registered under their names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analytics, limits, quality, sketches, transform
from ledgerline.schema import LANDING_SCHEMA
from ledgerline.session import new_workspace
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table, replace_table

VALID_ROW_SQL = """
    amount IS NOT NULL AND amount > 0
    AND step IS NOT NULL AND step >= 0
    AND type IS NOT NULL AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    AND nameorig IS NOT NULL AND trim(nameorig, ' ') <> ''
    AND namedest IS NOT NULL AND trim(namedest, ' ') <> ''
    AND oldbalanceorg IS NOT NULL AND newbalanceorig IS NOT NULL
    AND oldbalancedest IS NOT NULL AND newbalancedest IS NOT NULL
"""

VALID_TRANSACTIONS_SQL = f"SELECT * FROM txn_landing WHERE {VALID_ROW_SQL}"

SNAPSHOT_ROWS_SQL = f"""
SELECT *,
       newbalanceorig - oldbalanceorg AS balance_change_orig,
       newbalancedest - oldbalancedest AS balance_change_dest,
       CAST(step % 24 AS INTEGER) AS transaction_hour,
       CAST(step // 24 AS BIGINT) AS transaction_day,
       CASE WHEN amount < 1000 THEN 'Small'
            WHEN amount < 10000 THEN 'Medium'
            WHEN amount < 200000 THEN 'Large'
            ELSE 'Massive' END AS amount_category
FROM txn_landing
WHERE {VALID_ROW_SQL}
"""


def over_snapshot(body: str) -> str:
    """SQL ``body`` with the snapshot rows available as ``snapshot``."""
    return f"WITH snapshot AS ({SNAPSHOT_ROWS_SQL})\n{body}"


DAILY_CATEGORY_TOTALS_SQL = over_snapshot(
    "SELECT transaction_day, amount_category, count(*) AS txn_count, sum(amount) AS total_amount "
    "FROM snapshot GROUP BY transaction_day, amount_category"
)

HOURLY_TYPE_VOLUME_SQL = over_snapshot(
    "SELECT transaction_hour, type, count(*) AS txn_count, sum(amount) AS total_amount, "
    "count(*) FILTER (WHERE isfraud = 1) AS fraud_count FROM snapshot GROUP BY transaction_hour, type"
)

FRAUD_RATE_BY_TYPE_SQL = over_snapshot(
    "SELECT type, count(*) AS txn_count, count(*) FILTER (WHERE isfraud = 1) AS fraud_count, "
    "sum(amount) FILTER (WHERE isfraud = 1) AS fraud_amount, "
    "(count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS fraud_rate FROM snapshot GROUP BY type"
)

FRAUD_RATE_BY_CATEGORY_SQL = over_snapshot(
    "SELECT amount_category, count(*) AS txn_count, count(*) FILTER (WHERE isfraud = 1) AS fraud_count, "
    "(count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS fraud_rate "
    "FROM snapshot GROUP BY amount_category"
)

FLAG_CONFUSION_SQL = over_snapshot(
    "SELECT isfraud, isflaggedfraud, count(*) AS txn_count, sum(amount) AS total_amount "
    "FROM snapshot GROUP BY isfraud, isflaggedfraud"
)

ACCOUNT_OUTFLOW_TOTALS_SQL = over_snapshot(
    "SELECT nameorig, count(*) AS txn_count, sum(amount) AS total_amount, min(step) AS first_step, "
    "max(step) AS last_step FROM snapshot GROUP BY nameorig"
)

TOP_DESTINATIONS_SQL = over_snapshot(
    """SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, namedest ASC) AS INTEGER) AS position,
       namedest, txn_count, total_amount
FROM (SELECT namedest, count(*) AS txn_count, sum(amount) AS total_amount FROM snapshot GROUP BY namedest)
ORDER BY position LIMIT 100"""
)

DESTINATION_INFLOW_DAILY_SQL = over_snapshot(
    "SELECT namedest, transaction_day, count(*) AS txn_count, sum(amount) AS total_amount, "
    "sum(balance_change_dest) AS balance_change FROM snapshot GROUP BY namedest, transaction_day"
)

ACCOUNT_DAILY_NET_SQL = over_snapshot(
    """SELECT account, transaction_day, count(*) FILTER (WHERE is_out) AS out_count,
       count(*) FILTER (WHERE NOT is_out) AS in_count, sum(change) AS net_change
FROM (SELECT nameorig AS account, transaction_day, balance_change_orig AS change, true AS is_out FROM snapshot
      UNION ALL
      SELECT namedest, transaction_day, balance_change_dest, false FROM snapshot)
GROUP BY account, transaction_day"""
)

NEW_ACCOUNTS_PER_DAY_SQL = over_snapshot(
    """SELECT transaction_day, count(*) AS new_accounts
FROM (SELECT nameorig, min(transaction_day) AS transaction_day FROM snapshot GROUP BY nameorig)
GROUP BY transaction_day"""
)

STEP_GAPS_SQL = over_snapshot(
    """SELECT CAST(s.step AS INTEGER) AS step
FROM range(0, (SELECT coalesce(max(step) + 1, 0) FROM snapshot)) AS s(step)
WHERE s.step NOT IN (SELECT step FROM snapshot)"""
)

DRAINED_ACCOUNTS_SQL = f"""
SELECT id, step, type, nameorig, namedest, amount, isfraud FROM txn_landing
WHERE {VALID_ROW_SQL} AND type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceorg > 0
  AND amount = oldbalanceorg AND newbalanceorig = 0
"""

BALANCE_MISMATCH_SQL = f"""
SELECT id, type, amount, oldbalanceorg, newbalanceorig, expected_balance,
       newbalanceorig - expected_balance AS difference
FROM (SELECT *, CASE WHEN type = 'CASH_IN' THEN oldbalanceorg + amount
                     ELSE greatest(oldbalanceorg - amount, 0) END AS expected_balance
      FROM txn_landing WHERE {VALID_ROW_SQL})
WHERE newbalanceorig <> expected_balance
"""

TABLE_COUNTS_SQL = f"""
SELECT 'landing' AS table_name, count(*) AS row_count FROM txn_landing
UNION ALL
SELECT 'snapshot', count(*) FROM txn_landing WHERE {VALID_ROW_SQL}
"""

ROWS_BY_BATCH_SQL = "SELECT batch_id, count(*) AS row_count FROM txn_landing GROUP BY batch_id"

LANDING_CONSTRAINT_VIOLATIONS_SQL = """
SELECT id, violations FROM (
  SELECT id, list_filter([
    CASE WHEN step IS NULL THEN 'step' END,
    CASE WHEN type IS NULL OR length(type) > 32 THEN 'type' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN nameorig IS NULL OR length(nameorig) > 64 THEN 'nameorig' END,
    CASE WHEN oldbalanceorg IS NULL THEN 'oldbalanceorg' END,
    CASE WHEN newbalanceorig IS NULL THEN 'newbalanceorig' END,
    CASE WHEN namedest IS NULL OR length(namedest) > 64 THEN 'namedest' END,
    CASE WHEN oldbalancedest IS NULL THEN 'oldbalancedest' END,
    CASE WHEN newbalancedest IS NULL THEN 'newbalancedest' END,
    CASE WHEN isfraud IS NULL THEN 'isfraud' END,
    CASE WHEN isflaggedfraud IS NULL THEN 'isflaggedfraud' END], lambda x: x IS NOT NULL) AS violations
  FROM txn_landing)
WHERE len(violations) > 0
"""

_DATA_COLUMNS_SQL = (
    "step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest, "
    "oldbalancedest, newbalancedest, isfraud, isflaggedfraud"
)

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids
FROM txn_landing GROUP BY {_DATA_COLUMNS_SQL} HAVING count(*) > 1
"""

DEDUP_LANDING_SQL = f"""
SELECT id, {_DATA_COLUMNS_SQL}, batch_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DATA_COLUMNS_SQL} ORDER BY id) AS rn FROM txn_landing)
WHERE rn = 1
"""

REJECTED_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (reasons), reasons FROM (
  SELECT *, list_filter([
    CASE WHEN amount IS NULL THEN 'amount_null' END,
    CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN step IS NULL THEN 'step_null' END,
    CASE WHEN step < 0 THEN 'step_negative' END,
    CASE WHEN type IS NULL THEN 'type_null' END,
    CASE WHEN type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'type_unknown' END,
    CASE WHEN nameorig IS NULL THEN 'nameorig_null' END,
    CASE WHEN trim(nameorig, ' ') = '' THEN 'nameorig_blank' END,
    CASE WHEN namedest IS NULL THEN 'namedest_null' END,
    CASE WHEN trim(namedest, ' ') = '' THEN 'namedest_blank' END,
    CASE WHEN oldbalanceorg IS NULL THEN 'oldbalanceorg_null' END,
    CASE WHEN newbalanceorig IS NULL THEN 'newbalanceorig_null' END,
    CASE WHEN oldbalancedest IS NULL THEN 'oldbalancedest_null' END,
    CASE WHEN newbalancedest IS NULL THEN 'newbalancedest_null' END], lambda x: x IS NOT NULL) AS reasons
  FROM txn_landing)
WHERE len(reasons) > 0
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH r AS ({REJECTED_TRANSACTIONS_SQL}),
names(reason) AS (VALUES ('amount_null'), ('amount_not_positive'), ('step_null'), ('step_negative'),
  ('type_null'), ('type_unknown'), ('nameorig_null'), ('nameorig_blank'), ('namedest_null'),
  ('namedest_blank'), ('oldbalanceorg_null'), ('newbalanceorig_null'), ('oldbalancedest_null'),
  ('newbalancedest_null'))
SELECT n.reason, (SELECT count(*) FROM r WHERE list_contains(r.reasons, n.reason)) AS row_count FROM names n
UNION ALL
SELECT 'valid', (SELECT count(*) FROM txn_landing WHERE {VALID_ROW_SQL})
"""


REJECT_REASONS_BY_BATCH_SQL = f"""
SELECT batch_id, reason, count(*) AS row_count FROM (
  SELECT batch_id, unnest(reasons) AS reason FROM ({REJECTED_TRANSACTIONS_SQL})
  UNION ALL
  SELECT batch_id, 'valid' FROM txn_landing WHERE {VALID_ROW_SQL})
GROUP BY batch_id, reason
"""

TYPE_REPAIR_CANDIDATES_SQL = f"""
SELECT type, upper(trim(type, ' ')) AS repaired_type, count(*) AS row_count, sum(amount) AS total_amount
FROM ({REJECTED_TRANSACTIONS_SQL})
WHERE reasons = ['type_unknown'] AND upper(trim(type, ' ')) IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
GROUP BY type
"""


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.snapshot_rows(catalog.landing(spark, tables_dir))


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that pass every validity rule, all 14 columns unchanged."""
    return transform.valid_rows(catalog.landing(spark, tables_dir))


def quarantine_rejects(landing: DataFrame, quarantine: str) -> DataFrame:
    """Write the rows the transform drops, with their reasons, as a new
    version of the quarantine table; returns the table's rows."""
    replace_table(transform.rejected_rows(landing), quarantine)
    return read_table(landing.sparkSession, quarantine)


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the landing rows the transform drops, with the rules broken."""
    quarantine = f"{new_workspace(spark, 'quarantine')}/txn_rejected"
    return quarantine_rejects(catalog.landing(spark, tables_dir), quarantine)


def publish_deduplicated(landing: DataFrame, target: str) -> DataFrame:
    """Write the landing table without repeated transactions (first copy
    kept) as a new version of ``target``; returns the table's rows."""
    replace_table(quality.dedup_transactions(landing), target)
    return read_table(landing.sparkSession, target, LANDING_SCHEMA)


def dedup_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table with repeated transactions removed, written out."""
    target = f"{new_workspace(spark, 'dedup')}/txn_landing_dedup"
    return publish_deduplicated(catalog.landing(spark, tables_dir), target)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows per broken rule, plus the valid rows."""
    return transform.reject_reason_counts(catalog.landing(spark, tables_dir))


def daily_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows and money per simulated day and amount category."""
    return analytics.daily_category_totals(_snapshot(spark, tables_dir))


def hourly_type_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows, money and fraud cases per hour of day (all days together) and type."""
    return analytics.hourly_type_volume(_snapshot(spark, tables_dir))


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of published rows labelled fraud, and their money, per transaction type."""
    return analytics.fraud_rate_by_type(_snapshot(spark, tables_dir))


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of published rows labelled fraud per amount category."""
    return analytics.fraud_rate_by_category(_snapshot(spark, tables_dir))


def flag_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows and money per pair of fraud label and source-system fraud flag."""
    return analytics.flag_confusion(_snapshot(spark, tables_dir))


def account_outflow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each originating account sends in published rows, with its first and last step."""
    return analytics.account_outflow_totals(_snapshot(spark, tables_dir))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 destination accounts receiving the most money in published rows, numbered."""
    return analytics.top_destinations(_snapshot(spark, tables_dir))


def destination_inflow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money received per destination account and day, including the very large payees."""
    return analytics.destination_inflow_daily(_snapshot(spark, tables_dir))


def account_daily_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net daily balance movement of every account over both the sending and receiving side."""
    return analytics.account_daily_net(_snapshot(spark, tables_dir))


def new_accounts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originating accounts counted on the day of their first published transaction."""
    return analytics.new_accounts_per_day(_snapshot(spark, tables_dir))


def step_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly steps between 0 and the last published step without any published transaction."""
    return analytics.step_gaps(_snapshot(spark, tables_dir))


def drained_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transfers and cash-outs that move the origin's whole positive balance."""
    return quality.drained_accounts(catalog.landing(spark, tables_dir))


def balance_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose origin balance does not move by the amount, with the difference."""
    return quality.balance_mismatch(catalog.landing(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the landing table and rows its snapshot would publish, as the post-load check."""
    return quality.table_counts(catalog.landing(spark, tables_dir))


def rows_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows per load batch, largest first, as the ingest report prints them."""
    return quality.rows_by_batch(catalog.landing(spark, tables_dir))


def landing_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows missing a required value or holding an over-long string, with the columns at fault."""
    return quality.constraint_violations(catalog.landing(spark, tables_dir))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions stored more than once under different ids, with all their ids."""
    return quality.duplicate_groups(catalog.landing(spark, tables_dir))


def approx_distinct_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sending accounts per day (HyperLogLog++, 1% relative error)."""
    return sketches.approx_distinct_senders_daily(_snapshot(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of published amounts per type."""
    return sketches.approx_amount_quantiles(_snapshot(spark, tables_dir))


def heavy_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination accounts receiving at least 1% of published rows: the keys to salt or split."""
    return sketches.heavy_keys(_snapshot(spark, tables_dir), "namedest", 0.01)


def sample_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of valid landing rows, stratified by type."""
    return sketches.stratified_sample(transform.valid_rows(catalog.landing(spark, tables_dir)), 0.01)


def type_repair_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected only for the type's case or padding, by stored type text."""
    return quality.type_repair_candidates(catalog.landing(spark, tables_dir))


def reject_reasons_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows per load batch and broken rule, and each batch's valid rows."""
    return transform.reject_reasons_by_batch(catalog.landing(spark, tables_dir))


def flag_limit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every possible amount limit would have flagged, and how much fraud it would have caught."""
    return limits.flag_limits(transform.snapshot_rows(catalog.landing(spark, tables_dir)))


FLAG_LIMIT_BACKTEST_SQL = over_snapshot(
    """
, limits AS (
  SELECT DISTINCT type, amount AS limit_amount, count(*) OVER above AS flagged_count,
         count(*) FILTER (WHERE isfraud = 1) OVER above AS caught_count,
         coalesce(sum(amount) FILTER (WHERE isfraud = 1) OVER above, 0) AS caught_amount,
         count(*) FILTER (WHERE isfraud = 1) OVER (PARTITION BY type) AS frauds
  FROM snapshot WINDOW above AS (PARTITION BY type ORDER BY amount DESC))
SELECT * EXCLUDE (frauds), caught_count / flagged_count AS hit_rate, caught_count / nullif(frauds, 0) AS recall FROM limits
"""
)
