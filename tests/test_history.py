"""Run-history views against SQL statements of their results, plus hand-built runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same_rows
from compare import tables

from ledgerline.operators import runs
from ledgerline.plans import history
from ledgerline.schema import RUN_EVENT_SCHEMA

SCALE = tables("sf0.01")

CASES = [
    (history.run_state, history.RUN_STATE_SQL),
    (history.run_lookup, history.RUN_LOOKUP_SQL),
    (history.recent_runs, history.RECENT_RUNS_SQL),
    (history.all_runs, history.ALL_RUNS_SQL),
    (history.run_duration_stats, history.RUN_DURATION_STATS_SQL),
    (history.failed_run_errors, history.FAILED_RUN_ERRORS_SQL),
    (history.stuck_runs, history.STUCK_RUNS_SQL),
    (history.runs_per_day, history.RUNS_PER_DAY_SQL),
    (history.run_state_merge, history.RUN_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, job, sql):
    assert_same_rows(job(spark, SCALE), SCALE, sql)


def _t(h, m=0):
    return dt.datetime(2025, 3, 1, h, m)


def _events(spark):
    rows = [
        ("a" * 36, 0, "full", "queued", _t(10), None, None, None, None),
        ("a" * 36, 1, "full", "running", _t(10), None, None, None, None),
        ("a" * 36, 2, "full", "success", _t(10, 5), Decimal("300.00"), 10, 9, None),
        ("b" * 36, 0, "full", "queued", _t(10, 10), None, None, None, None),
        ("b" * 36, 1, "full", "running", _t(10, 10), None, None, None, None),
        ("b" * 36, 2, "full", "failed", _t(10, 11), None, None, None, "boom\nstack"),
        ("c" * 36, 0, "incremental", "queued", _t(10, 19), None, None, None, None),
        ("c" * 36, 1, "incremental", "failed", _t(10, 20), None, None, None, "bad"),
        ("d" * 36, 0, "incremental", "queued", _t(10, 29), None, None, None, None),
        ("d" * 36, 1, "incremental", "running", _t(10, 30), None, None, None, None),
        ("e" * 36, 0, "full", "queued", _t(10, 40), None, None, None, None),
        # a repeated delivery and a clock running backwards
        ("a" * 36, 2, "full", "success", _t(10, 5), Decimal("300.00"), 10, 9, None),
        ("f" * 36, 2, "full", "success", _t(9), Decimal("1.00"), 1, 1, None),
        ("f" * 36, 1, "full", "failed", _t(11), None, None, None, "first try"),
        ("f" * 36, 0, "full", "queued", _t(8), None, None, None, None),
    ]
    return spark.createDataFrame(rows, RUN_EVENT_SCHEMA)


def test_fold_and_orderings(spark):
    state = {r["id"][0]: r for r in runs.run_state(_events(spark)).collect()}
    assert {k: v["status"] for k, v in state.items()} == {
        "a": "success", "b": "failed", "c": "failed", "d": "running", "e": "queued", "f": "success"
    }
    assert state["c"]["started_at"] is None and state["c"]["finished_at"] == _t(10, 20)
    assert state["f"]["error_text"] == "first try" and state["f"]["rows_read"] == 1
    assert state["a"]["duration_sec"] == Decimal("300.00")
    rows = runs.run_state(_events(spark))
    recent = [r["id"][0] for r in runs.recent_runs(rows, 20).orderBy("position").collect()]
    assert recent == ["d", "c", "b", "a", "f", "e"]
    ordered = [r["id"][0] for r in runs.all_runs(rows).orderBy("position").collect()]
    assert ordered[:3] == ["c", "e", "f"] and ordered[3:] == ["d", "b", "a"]
    with pytest.raises(ValueError):
        runs.recent_runs(rows, 0)
    with pytest.raises(ValueError):
        runs.recent_runs(rows, 101)
    assert runs.run_lookup(_events(spark), "z" * 36).count() == 0
    with pytest.raises(ValueError):
        runs.run_lookup(_events(spark), "short")


def test_merge_is_idempotent_and_order_free(spark, workdir):
    events = _events(spark)
    table = history.RunStateTable(spark, f"{workdir}/state", buckets=4)
    late_first = events.where("seq >= 1")
    table.merge_events(late_first)
    table.merge_events(events.where("seq = 0"))
    table.merge_events(events.where("seq = 0"))
    got = sorted(tuple(r) for r in table.current().collect())
    want = sorted(tuple(r) for r in runs.run_state(events).collect())
    assert got == want


def test_reopened_state_keeps_its_bucket_count(spark, workdir):
    history.RunStateTable(spark, f"{workdir}/state", buckets=4).merge_events(_events(spark))
    again = history.RunStateTable(spark, f"{workdir}/state", buckets=7)
    again.merge_events(_events(spark))
    assert again.buckets == 4 and again.current().count() == 6
