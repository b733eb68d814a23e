"""Versioned replacement, appends and partition replacement of Parquet tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.session import new_workspace
from ledgerline.sources.tables import (
    append_table,
    clear_partition,
    live_folder,
    read_table,
    replace_partitions,
    replace_table,
    rewrite_table,
)


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_versions_follow_their_sequence(spark, workdir):
    path = f"{workdir}/t"
    for n in range(1, 12):
        replace_table(spark.range(n), path)
    assert read_table(spark, path).count() == 11
    assert os.path.basename(live_folder(spark, path)).startswith("v-000000000011-")


def test_failed_replacement_keeps_previous_rows_and_appends_go_to_the_live_version(spark, workdir):
    path = f"{workdir}/t"
    replace_table(spark.range(3), path)
    with pytest.raises(PySparkException, match="boom"):
        replace_table(spark.range(2).select(F.raise_error(F.lit("boom")).alias("id")), path)
    append_table(spark.range(10, 12), path)
    assert _ids(read_table(spark, path)) == [0, 1, 2, 10, 11]


def test_partition_replacement_is_idempotent(spark, workdir):
    path = f"{workdir}/p"
    rows = spark.range(6).withColumn("part", (F.col("id") % 3).cast("int"))
    replace_partitions(rows, path, ["part"])
    again = rows.where("part = 1").withColumn("id", F.col("id") + 100)
    replace_partitions(again, path, ["part"])
    replace_partitions(again, path, ["part"])
    assert _ids(read_table(spark, path)) == [0, 2, 3, 5, 101, 104]


def test_workspaces_are_unique(spark):
    assert new_workspace(spark, "job") != new_workspace(spark, "job")


def test_rows_appended_during_compaction_survive(spark, workdir):
    path = f"{workdir}/t"
    append_table(spark.range(3), path)

    def change(rows):
        if _ids(read_table(spark, path)) == [0, 1, 2]:
            append_table(spark.range(7, 8), path)
        return rows.withColumn("id", F.col("id") + 10)

    rewrite_table(spark, path, spark.range(1).schema, change)
    assert _ids(read_table(spark, path)) == [10, 11, 12, 17]


def test_unpartitioned_tables_take_no_partitions(spark, workdir):
    path = f"{workdir}/t"
    replace_table(spark.range(3), path)
    with pytest.raises(ValueError, match="not partitioned"):
        append_table(spark.range(2).withColumn("part", F.lit(1)), path, ["part"])
    assert _ids(read_table(spark, path)) == [0, 1, 2]


def test_text_partitions_tell_all_values_apart(spark, workdir):
    path = f"{workdir}/t"
    batches = ["1", "001", "batch-a", "", None, "a/b=c %"]
    rows = spark.createDataFrame(list(enumerate(batches)), "id long, batch_id string")
    replace_table(rows, path, ["batch_id"])
    assert {tuple(r) for r in read_table(spark, path, rows.schema).collect()} == set(enumerate(batches))
    for gone, value in enumerate(batches):
        clear_partition(spark, path, "batch_id", value)
        assert _ids(read_table(spark, path, rows.schema)) == list(range(gone + 1, len(batches)))
