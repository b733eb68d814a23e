"""Invariants that must hold whatever the data, partitioning or split size."""

from __future__ import annotations

import os

from compare import tables
from pyspark.sql import functions as F

from ledgerline.operators import bounded, loads
from ledgerline.operators import raw as raw_ops
from ledgerline.operators import transform
from ledgerline.operators.marks import MarkStore
from ledgerline.operators.ordinal import with_positions
from ledgerline.plans import incremental, ingest
from ledgerline.schema import LANDING_SCHEMA, SNAPSHOT_COLUMNS

SCALE = tables("sf0.01")


def _landing(spark):
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{SCALE}/txn_landing.parquet")


def test_replay_plus_backfill_is_the_snapshot(spark, workdir):
    landing = _landing(spark)
    store = MarkStore(spark, f"{workdir}/marks")
    target = f"{workdir}/target"
    incremental.publish_replay(landing, target, store)
    first = incremental.backfill_late_rows(landing, target, store)
    again = incremental.backfill_late_rows(landing, target, store)
    assert first.rows_written > 0 and again.rows_written == 0
    published = incremental.read_target(spark, target)
    snapshot = transform.snapshot_rows(landing).select(*SNAPSHOT_COLUMNS)
    assert published.count() == snapshot.count()
    assert published.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(published).count() == 0


def test_positions_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{SCALE}/txn_raw.parquet")
    order = [F.col("source_file"), F.col("line_no")]
    results = []
    for parts in (1, 3, 17):
        numbered = with_positions(raw, order, partitions=parts)
        results.append(sorted((r["position"], r["source_file"], r["line_no"]) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    assert [p for p, _, _ in results[0]] == list(range(1, raw.count() + 1))


def test_ingest_ids_follow_file_order_across_many_splits(spark, workdir):
    root = os.path.join(workdir, "exports")
    expected = []
    for f in range(3):
        path = os.path.join(root, f"day{f}", f"part{f}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write("step,type,amount,nameorig,oldbalanceorg,newbalanceorig,namedest,oldbalancedest,newbalancedest,isfraud,isflaggedfraud\n")
            for i in range(700):
                step = f * 1000 + i
                handle.write(f"{step},PAYMENT,1.00,C{step},0,0,M1,0,0,0,0\n")
                expected.append(step)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        result = ingest.ingest_exports(spark, root, os.path.join(workdir, "landing"), "replace")
        rows = sorted((r["id"], r["step"]) for r in result.loaded.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [i for i, _ in rows] == list(range(1, len(expected) + 1))
    assert [s for _, s in rows] == expected


def test_row_slices_add_up_to_the_whole(spark):
    raw = spark.read.parquet(f"{SCALE}/txn_raw.parquet")
    total = raw.count()
    first = raw_ops.row_slice(raw, 0, total // 2)
    second = raw_ops.row_slice(raw, total // 2, None)
    assert first.count() + second.count() == total
    assert first.unionByName(second).drop("position").exceptAll(raw).count() == 0


def test_results_do_not_depend_on_broadcasting(spark, monkeypatch):
    landing = _landing(spark)
    broadcast = sorted(tuple(r) for r in loads.late_rows(landing).collect())
    raw = spark.read.parquet(f"{SCALE}/txn_raw.parquet")
    positions = sorted(tuple(r) for r in raw_ops.row_slice(raw, 100, 300).collect())
    monkeypatch.setattr(bounded, "BROADCAST_ROW_LIMIT", 0)
    assert sorted(tuple(r) for r in loads.late_rows(landing).collect()) == broadcast
    assert sorted(tuple(r) for r in raw_ops.row_slice(raw, 100, 300).collect()) == positions
