"""Marks, incremental loads and load replay against SQL statements of their results."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from compare import tables

from ledgerline.plans import incremental as inc

SCALE = tables("sf0.01")

CASES = [
    (inc.mark_current, inc.MARK_CURRENT_SQL),
    (inc.mark_history, inc.MARK_HISTORY_SQL),
    (inc.mark_scan, inc.MARK_SCAN_SQL),
    (inc.mark_advance, inc.MARK_ADVANCE_SQL),
    (inc.incremental_backlog, inc.INCREMENTAL_BACKLOG_SQL),
    (inc.incremental_load, inc.INCREMENTAL_LOAD_SQL),
    (inc.incremental_load_by_id, inc.INCREMENTAL_LOAD_BY_ID_SQL),
    (inc.incremental_initial_load, inc.INCREMENTAL_INITIAL_LOAD_SQL),
    (inc.incremental_replay, inc.INCREMENTAL_REPLAY_SQL),
    (inc.late_rows, inc.LATE_ROWS_SQL),
    (inc.batch_summary, inc.BATCH_SUMMARY_SQL),
    (inc.reconcile_targets, inc.RECONCILE_TARGETS_SQL),
    (inc.late_row_backfill, inc.LATE_ROW_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, job, sql):
    assert_same_rows(job(spark, SCALE), SCALE, sql)
