"""Jobs about accounts in time: features for fraud scoring, quick cash-outs, balances, statements, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import accounts, activity, transform
from ledgerline.plans.reports import VALID_ROW_SQL, over_snapshot
from ledgerline.plans.snapshot import largest_batch
from ledgerline.session import new_workspace
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table, replace_table


def _published(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to a table of a new workspace."""
    target = f"{new_workspace(rows.sparkSession, name)}/{name}"
    replace_table(rows, target)
    return read_table(rows.sparkSession, target)


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what was known about both accounts before each valid transaction."""
    snapshot = transform.snapshot_rows(catalog.landing(spark, tables_dir))
    return _published(accounts.transaction_features(snapshot), "transaction_features")


def transfer_cash_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transfers whose receiver cashes out within a day."""
    return accounts.transfer_cash_outs(transform.valid_rows(catalog.landing(spark, tables_dir)))


def account_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every account's balance as periods."""
    snapshot = transform.snapshot_rows(catalog.landing(spark, tables_dir))
    return _published(accounts.balance_history(snapshot), "account_balance_history")


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every account's statement."""
    snapshot = transform.snapshot_rows(catalog.landing(spark, tables_dir))
    return _published(accounts.account_statements(snapshot), "account_statements")


def rolling_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts of the last 7 and 30 days, from daily summaries to which the largest load was added last."""
    landing = catalog.landing(spark, tables_dir)
    summaries = f"{new_workspace(spark, 'activity')}/daily_senders"
    is_last = F.col("batch_id").eqNullSafe(F.lit(largest_batch(landing)))
    for load in (landing.where(~is_last), landing.where(is_last)):
        activity.add_daily_senders(transform.snapshot_rows(load), summaries)
    return activity.active_accounts(spark, summaries)


TRANSACTION_FEATURES_SQL = over_snapshot(
    """
SELECT id,
       count(*) OVER sent AS sent_count,
       CAST(coalesce(sum(amount) OVER sent, 0) AS DECIMAL(28,2)) AS sent_amount,
       count(*) OVER received AS received_count,
       CAST(coalesce(sum(amount) OVER received, 0) AS DECIMAL(28,2)) AS received_amount,
       step - max(step) OVER (PARTITION BY nameorig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS hours_since_sent,
       count(*) OVER (PARTITION BY nameorig, namedest ORDER BY step
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS known_pair
FROM snapshot
WINDOW sent AS (PARTITION BY nameorig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       received AS (PARTITION BY namedest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""
)

TRANSFER_CASH_OUTS_SQL = f"""
WITH valid AS (SELECT * FROM txn_landing WHERE {VALID_ROW_SQL})
SELECT t.id, t.step, t.nameorig, t.namedest, t.amount, t.isfraud, count(*) AS cash_out_count,
       sum(c.amount) AS cash_out_amount, min(c.step) AS first_cash_out_step
FROM valid t JOIN valid c ON c.nameorig = t.namedest AND c.step BETWEEN t.step AND t.step + 23
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
GROUP BY ALL
"""

ACCOUNT_BALANCE_HISTORY_SQL = over_snapshot(
    """
, readings AS (
  SELECT nameorig AS account, step, id, 0 AS side, newbalanceorig AS balance FROM snapshot
  UNION ALL SELECT namedest, step, id, 1, newbalancedest FROM snapshot),
hourly AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY account, step ORDER BY id DESC, side DESC) = 1),
changes AS (
  SELECT * FROM hourly
  QUALIFY balance IS DISTINCT FROM lag(balance) OVER (PARTITION BY account ORDER BY step))
SELECT account, step AS from_step, lead(step) OVER (PARTITION BY account ORDER BY step) AS to_step, balance
FROM changes
"""
)

ACCOUNT_STATEMENTS_SQL = over_snapshot(
    """
, entries AS (
  SELECT nameorig AS account, id, step, type, amount, 'out' AS side, namedest AS counterparty, balance_change_orig AS change
  FROM snapshot
  UNION ALL SELECT namedest, id, step, type, amount, 'in', nameorig, balance_change_dest FROM snapshot)
SELECT account, row_number() OVER so_far AS entry_no, id, step, type, amount, side, counterparty, change,
       sum(change) OVER so_far AS running_change
FROM entries
WINDOW so_far AS (PARTITION BY account ORDER BY step, id, side DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)
