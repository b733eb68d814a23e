"""The incremental scenario: first, empty, late, rejected, crashed and retried runs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from compare import tables

from ledgerline.operators import transform
from ledgerline.operators.marks import MarkStore
from ledgerline.plans import incremental
from ledgerline.schema import LANDING_SCHEMA, STEP_MARK
from ledgerline.sources import catalog

SCALE = tables("sf0.001")


def _row(i, step, amount="10"):
    return (i, step, "PAYMENT", Decimal(amount), "C1", Decimal("50"), Decimal("40"), "M1",
            Decimal("0"), Decimal("10"), 0, 0, "b", None)


def test_scenario(spark, workdir):
    source, target = f"{workdir}/landing", f"{workdir}/target"
    store = MarkStore(spark, f"{workdir}/marks")

    def add(rows):
        spark.createDataFrame(rows, LANDING_SCHEMA).write.mode("append").parquet(source)

    def run(**kwargs):
        landing = spark.read.schema(LANDING_SCHEMA).parquet(source)
        return incremental.run_incremental_load(landing, target, store, "m", "step", **kwargs)

    add([_row(1, 1), _row(2, 1), _row(3, 2)])
    first = run()
    assert (first.rows_read, first.rows_written, first.new_mark) == (3, 3, 2)
    empty = run()
    assert (empty.rows_read, empty.rows_written, store.current("m")) == (0, 0, 2)
    add([_row(4, 2), _row(5, 3)])
    late = run()
    assert (late.rows_read, late.rows_written, late.new_mark) == (1, 1, 3)
    add([_row(6, 4, "0")])
    rejected = run()
    assert (rejected.rows_read, rejected.rows_written, store.current("m")) == (1, 0, 4)
    add([_row(7, 5)])
    with pytest.raises(RuntimeError):
        run(fail_before_save=True)
    assert store.current("m") == 4
    retry = run()
    assert (retry.rows_read, retry.rows_written, retry.new_mark) == (1, 1, 5)
    published = sorted(r["id"] for r in incremental.read_target(spark, target).collect())
    assert published == [1, 2, 3, 5, 7]
    saves = store.saves().orderBy("seq").collect()
    assert [int(r["value"]) for r in saves] == [2, 3, 4, 5] and [r["seq"] for r in saves] == [1, 2, 3, 4]


def _publisher(spark, workdir):
    source, target = f"{workdir}/landing", f"{workdir}/target"
    store = MarkStore(spark, f"{workdir}/marks")

    def add(rows):
        spark.createDataFrame(rows, LANDING_SCHEMA).write.mode("append").parquet(source)

    def landing():
        return spark.read.schema(LANDING_SCHEMA).parquet(source)

    def published():
        return sorted(r["id"] for r in incremental.read_target(spark, target).collect())

    return add, landing, published, target, store


def test_retry_after_another_mark_was_saved(spark, workdir):
    add, landing, published, target, store = _publisher(spark, workdir)
    add([_row(1, 1), _row(2, 2)])
    with pytest.raises(RuntimeError, match="before saving"):
        incremental.run_incremental_load(landing(), target, store, "m", fail_before_save=True)
    store.save("other", 9, store.next_seq(), "txn_landing", "step")
    incremental.run_incremental_load(landing(), target, store, "m")
    assert published() == [1, 2]


def test_stopped_backfill_then_retry_and_load(spark, workdir, monkeypatch):
    add, landing, published, target, store = _publisher(spark, workdir)
    add([_row(1, 5)])
    incremental.run_incremental_load(landing(), target, store, "m")
    add([_row(2, 3)])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "save", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.backfill_late_rows(landing(), target, store, "m")
    assert incremental.backfill_late_rows(landing(), target, store, "m").rows_written == 1
    add([_row(3, 6)])
    incremental.run_incremental_load(landing(), target, store, "m")
    assert published() == [1, 2, 3]


def test_reloaded_landing_table_gets_a_new_mark(spark, workdir):
    landing = catalog.landing(spark, SCALE)
    store = incremental.seeded_store(spark, workdir, catalog.marks(spark, SCALE))
    before = {r["seq"]: r for r in store.saves().collect()}
    # The old mark is above every step, so it would hide the whole table.
    store.save(STEP_MARK, 10_000, max(before) + 1, "txn_landing", "step")
    with_high = {r["seq"]: r for r in store.saves().collect()}
    target = f"{workdir}/reloaded"
    first = incremental.restart_after_reload(landing, target, store)
    again = incremental.restart_after_reload(landing, target, store)
    assert first.rows_read == landing.where("step is not null").count() and again.rows_read == 0
    assert incremental.read_target(spark, target).count() == transform.snapshot_rows(landing).count()
    after = {r["seq"]: r for r in store.saves().collect()}
    assert set(after) == {*with_high, max(with_high) + 1}
    for seq, save in with_high.items():
        retired = save["name"] == STEP_MARK
        want = "retired after the landing table was reloaded" if retired else save["description"]
        assert after[seq]["description"] == want and after[seq]["value"] == save["value"]
    added = after[max(after)]
    assert added["name"] == "txn_step_mark_reloaded" and int(added["value"]) == landing.agg({"step": "max"}).first()[0]
