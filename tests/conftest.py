from __future__ import annotations

import time

import pytest
from pyspark.sql import SparkSession

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.ledgerline.workspace", str(tmp_path_factory.mktemp("workspace")))
    yield session


@pytest.fixture
def workdir(tmp_path):
    return str(tmp_path)


@pytest.fixture
def shuffles_left(spark):
    """A function that tells which shuffle files came since the test began and stay."""
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def names():
        files = manager.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = names()

    def left():
        for _ in range(25):
            if names() <= before:
                break
            time.sleep(0.2)  # They are deleted in the background.
        return names() - before

    return left
