"""Shared-folder and workspace handling.

Jobs that publish tables or cut long lineages write into the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session that lacks it gets a private folder, so that
tests and notebooks run without configuration. On a cluster a missing setting
is an error: a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.ledgerline.workspace"
#: For tables that are stored and then read from there: nothing reads their shuffle
#: files again, and Python functions get long texts a few megabytes at a time.
_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-checkpoints-"))
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """Root under which jobs without explicit targets publish their tables."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerline-workspace"


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of one job."""
    return f"{workspace_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Tables made and written inside leave no shuffle files behind and pass texts to Python in small batches."""
    before = {key: spark.conf.get(key) for key in _STORING}
    for key, value in _STORING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
