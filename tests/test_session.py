"""Where jobs without explicit targets write, and how."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators.bounded import materialize


def test_workspace_follows_the_settings(spark):
    configured = spark.conf.get(session.WORKSPACE_CONF)
    assert session.workspace_root(spark) == configured.rstrip("/")
    spark.conf.unset(session.WORKSPACE_CONF)
    try:
        root = session.workspace_root(spark)
        assert root.startswith(session.checkpoint_dir(spark).rstrip("/"))
        assert root.endswith("/ledgerline-workspace")
    finally:
        spark.conf.set(session.WORKSPACE_CONF, configured)
    first, second = session.new_workspace(spark, "x"), session.new_workspace(spark, "x")
    assert first != second and first.startswith(configured.rstrip("/"))


def test_stored_tables_pass_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(0, 3000, numPartitions=1).select(F.repeat(F.lit("a made-up text "), 500).alias("text"))
    found = materialize(texts.mapInPandas(sizes, "size long"))
    assert found.agg(F.sum("size"), F.max("size") < 5_000_000).first() == (3000 * 7500, True)
    assert spark.conf.get(key) == before


def test_stored_tables_leave_no_shuffle_files(spark, shuffles_left):
    rows = spark.range(1000).repartition(3, "id")
    stored = materialize(rows)
    assert not shuffles_left()
    assert stored.count() == 1000
