"""Report queries against SQL statements of their results on the sf0.01 tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from compare import tables

from ledgerline.plans import reports, snapshot

SCALE = tables("sf0.01")

CASES = [
    (reports.valid_transactions, reports.VALID_TRANSACTIONS_SQL),
    (reports.rejected_transactions, reports.REJECTED_TRANSACTIONS_SQL),
    (reports.reject_reason_counts, reports.REJECT_REASON_COUNTS_SQL),
    (reports.daily_category_totals, reports.DAILY_CATEGORY_TOTALS_SQL),
    (reports.hourly_type_volume, reports.HOURLY_TYPE_VOLUME_SQL),
    (reports.fraud_rate_by_type, reports.FRAUD_RATE_BY_TYPE_SQL),
    (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    (reports.flag_confusion, reports.FLAG_CONFUSION_SQL),
    (reports.account_outflow_totals, reports.ACCOUNT_OUTFLOW_TOTALS_SQL),
    (reports.top_destinations, reports.TOP_DESTINATIONS_SQL),
    (reports.destination_inflow_daily, reports.DESTINATION_INFLOW_DAILY_SQL),
    (reports.account_daily_net, reports.ACCOUNT_DAILY_NET_SQL),
    (reports.new_accounts_per_day, reports.NEW_ACCOUNTS_PER_DAY_SQL),
    (reports.step_gaps, reports.STEP_GAPS_SQL),
    (reports.drained_accounts, reports.DRAINED_ACCOUNTS_SQL),
    (reports.balance_mismatch, reports.BALANCE_MISMATCH_SQL),
    (reports.table_counts, reports.TABLE_COUNTS_SQL),
    (reports.rows_by_batch, reports.ROWS_BY_BATCH_SQL),
    (reports.landing_constraint_violations, reports.LANDING_CONSTRAINT_VIOLATIONS_SQL),
    (reports.duplicate_transactions, reports.DUPLICATE_TRANSACTIONS_SQL),
    (reports.dedup_landing, reports.DEDUP_LANDING_SQL),
    (reports.type_repair_candidates, reports.TYPE_REPAIR_CANDIDATES_SQL),
    (reports.reject_reasons_by_batch, reports.REJECT_REASONS_BY_BATCH_SQL),
    (snapshot.full_snapshot, reports.SNAPSHOT_ROWS_SQL),
    (snapshot.reprocess_largest_batch, reports.SNAPSHOT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, job, sql):
    assert_same_rows(job(spark, SCALE), SCALE, sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_snapshot_on_odd_rows(spark, scale):
    assert_same_rows(snapshot.full_snapshot(spark, tables(scale)), tables(scale), reports.SNAPSHOT_ROWS_SQL)
