"""Tracked runs, run metrics, sketches, sampling and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from compare import tables
from pyspark.sql import functions as F

from ledgerline.operators import quality, runs, transform
from ledgerline.plans import history, incremental, reports, snapshot
from ledgerline.plans.snapshot import RunMetrics
from ledgerline.schema import LANDING_SCHEMA, SNAPSHOT_SCHEMA
from ledgerline.sources.tables import read_table, replace_table

SCALE = tables("sf0.01")


def _landing(spark):
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{SCALE}/txn_landing.parquet")


def _counts(spark):
    landing = _landing(spark)
    return landing.count(), transform.valid_rows(landing).count()


def test_run_metrics_counts(spark):
    row = snapshot.run_metrics(spark, SCALE).first()
    assert (row["rows_read"], row["rows_written"]) == _counts(spark)
    assert row["duration_sec"] >= 0


def test_tracked_full_run(spark):
    row = history.tracked_full_run(spark, SCALE).first()
    assert (row["job_type"], row["status"], row["error_text"]) == ("full", "success", None)
    assert (row["rows_read"], row["rows_written"]) == _counts(spark)
    assert len(row["id"]) == 36 and row["started_at"] <= row["finished_at"]


def test_tracked_incremental_run(spark):
    row = history.tracked_incremental_run(spark, SCALE).first()
    expected = incremental.mark_scan(spark, SCALE)
    assert row["status"] == "success" and row["rows_read"] == expected.count()
    assert row["rows_written"] == transform.valid_rows(expected).count()


def test_tracked_failure_is_recorded_then_raised(spark, workdir):
    log = history.RunLog(spark, f"{workdir}/events")

    def broken() -> RunMetrics:
        raise ValueError("landing table unreadable")

    with pytest.raises(ValueError):
        history.run_tracked(log, "full", broken)
    state = runs.run_state(log.events()).first()
    assert state["status"] == "failed" and "landing table unreadable" in state["error_text"]
    assert state["rows_read"] is None and state["duration_sec"] is None


def test_failed_replace_keeps_previous_version(spark, workdir):
    target = f"{workdir}/t"
    replace_table(spark.range(5), target)
    bad = spark.range(3).select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(PySparkException, match="stop"):
        replace_table(bad, target)
    assert read_table(spark, target).count() == 5


def test_approx_distinct_within_five_percent(spark):
    snap = transform.snapshot_rows(_landing(spark))
    exact = {r[0]: r[1] for r in snap.groupBy("transaction_day").agg(F.countDistinct("nameorig")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_accounts_daily(spark, SCALE).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark):
    snap = transform.snapshot_rows(_landing(spark))
    amounts = {}
    for r in snap.select("type", "amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for row in reports.approx_amount_quantiles(spark, SCALE).collect():
        values = sorted(amounts[row["type"]])
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            low = sum(v < row[col] for v in values)
            high = sum(v <= row[col] for v in values)
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_heavy_destinations_bounds(spark):
    snap = transform.snapshot_rows(_landing(spark))
    n = snap.count()
    exact = {r[0]: r[1] for r in snap.groupBy("namedest").count().collect()}
    got = {r[0]: r[1] for r in reports.heavy_destinations(spark, SCALE).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sample_by_type_bounds(spark):
    valid = transform.valid_rows(_landing(spark))
    sample = reports.sample_by_type(spark, SCALE)
    assert sample.join(valid, sample.columns, "left_anti").count() == 0
    assert sample.select("id").distinct().count() == sample.count()
    sizes = {r[0]: r[1] for r in valid.groupBy("type").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("type").count().collect()}
    for t, n in sizes.items():
        assert abs(kept.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_stay_in_the_jvm(spark):
    scan = incremental.mark_scan(spark, SCALE)
    assert "GreaterThan(step,452)" in _plan(scan)
    snap = transform.snapshot_rows(_landing(spark))
    assert "Exchange" not in _plan(snap)
    for df in (snap, reports.daily_category_totals(spark, SCALE), runs.run_state(history.catalog.run_events(spark, SCALE))):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_compaction_keeps_rows_and_later_appends(spark, workdir):
    log = history.RunLog(spark, f"{workdir}/events")
    for seq, status in enumerate(["queued", "running"]):
        log.record("r" * 36, seq, "full", status)
    log.compact()
    log.record("r" * 36, 2, "full", "success", rows_read=1, rows_written=1)
    state = runs.run_state(log.events()).first()
    assert log.events().count() == 3 and state["status"] == "success"


def test_empty_source_publishes_an_empty_snapshot(spark, workdir):
    empty = spark.createDataFrame([], LANDING_SCHEMA)
    metrics = snapshot.publish_snapshot(empty, f"{workdir}/snap")
    assert (metrics.rows_read, metrics.rows_written) == (0, 0)
    assert read_table(spark, f"{workdir}/snap").count() == 0


def test_duplicate_long_form_matches_groups(spark):
    landing = _landing(spark)
    groups = {r["first_id"]: sorted(r["ids"]) for r in quality.duplicate_groups(landing).collect()}
    members = {}
    for r in quality.duplicate_members(landing).collect():
        members.setdefault(r["first_id"], []).append(r["id"])
    assert groups == {k: sorted(v) for k, v in members.items()}


def test_day_partitioned_snapshot_reads_back_whole(spark, workdir):
    landing = _landing(spark)
    snapshot.publish_snapshot(landing, f"{workdir}/by_day", partition_by=["transaction_day"])
    published = read_table(spark, f"{workdir}/by_day", SNAPSHOT_SCHEMA)
    expected = transform.snapshot_rows(landing)
    assert published.columns == expected.columns
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0
