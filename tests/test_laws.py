"""Laws the published results must obey on the odd tables."""

from __future__ import annotations

from compare import tables
from pyspark.sql import functions as F

from ledgerline.operators import analytics, loads, quality, transform
from ledgerline.schema import DATA_COLUMNS, LANDING_SCHEMA

ODD = tables("odd")


def _landing(spark):
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{ODD}/txn_landing.parquet")


def test_late_read_and_null_step_rows_partition_the_landing_table(spark):
    landing = _landing(spark)
    marks = loads.loads_with_marks(landing)
    keyed = marks.withColumnRenamed("batch_id", "b")
    joined = landing.join(keyed, landing["batch_id"].eqNullSafe(keyed["b"]))
    read = joined.where(F.col("step").isNotNull() & (F.col("mark_before").isNull() | (F.col("step") > F.col("mark_before"))))
    late = loads.late_rows(landing, marks)
    null_step = landing.where(F.col("step").isNull())
    ids = [r["id"] for df in (read, late, null_step) for r in df.select("id").collect()]
    assert sorted(ids) == sorted(r["id"] for r in landing.select("id").collect())


def test_dedup_is_idempotent(spark):
    once = quality.dedup_transactions(_landing(spark))
    twice = quality.dedup_transactions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select(*DATA_COLUMNS).distinct().count() == once.count()


def test_new_accounts_sum_to_distinct_senders(spark):
    snapshot = transform.snapshot_rows(_landing(spark))
    total = analytics.new_accounts_per_day(snapshot).agg(F.sum("new_accounts")).first()[0]
    assert total == snapshot.select("nameorig").distinct().count()


def test_validity_depends_on_the_row_alone(spark):
    landing = _landing(spark)
    whole = {r["id"] for r in transform.valid_rows(landing).collect()}
    halves = {r["id"] for part in (landing.where("id % 2 = 0"), landing.where("id % 2 = 1"))
              for r in transform.valid_rows(part).collect()}
    assert whole == halves
