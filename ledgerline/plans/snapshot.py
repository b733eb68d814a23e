"""Full snapshot publishing and per-batch reprocessing.

A snapshot run reads the landing table once. Row counts before and after
validation are taken with ``observe`` on the write itself, so the run does
not re-scan the source to report them, and the new contents become visible
only when the write commits.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import transform
from ledgerline.operators.changes import row_changes
from ledgerline.schema import SNAPSHOT_SCHEMA
from ledgerline.session import new_workspace
from ledgerline.sources import catalog
from ledgerline.sources.tables import clear_partition, read_table, replace_partitions, replace_table, table_versions

SNAPSHOT_TABLE = "txn_snapshot"


@dataclass(frozen=True)
class RunMetrics:
    """Rows read, rows written and elapsed seconds of one run."""

    rows_read: int
    rows_written: int
    duration_sec: Decimal

    def as_row(self) -> tuple:
        """The metrics as a (rows_read, rows_written, duration_sec) tuple."""
        return (self.rows_read, self.rows_written, self.duration_sec)


def elapsed_since(start: float) -> Decimal:
    """Seconds since ``start`` (a monotonic clock reading), two decimals."""
    return Decimal(str(max(time.monotonic() - start, 0.0))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _observed_count(obs: Observation) -> int:
    values = obs.get
    return int(values.get("rows", 0) or 0)


def publish_snapshot(
    landing: DataFrame, target: str, partition_by: list[str] | None = None
) -> RunMetrics:
    """Validate and enrich ``landing`` and replace ``target`` with the result.

    An empty source publishes an empty snapshot. A failed run leaves the
    previous snapshot readable.
    """
    start = time.monotonic()
    read_obs, written_obs = Observation("rows_read"), Observation("rows_written")
    source = landing.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    published = transform.snapshot_rows(source).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    replace_table(published, target, partition_by)
    return RunMetrics(_observed_count(read_obs), _observed_count(written_obs), elapsed_since(start))


def reprocess_batch(landing: DataFrame, target: str, batch_id: str | None) -> RunMetrics:
    """Recompute one batch's snapshot rows and replace only that batch.

    The target must be partitioned by ``batch_id``. Only the batch's
    partition is rewritten (dynamic partition overwrite), so other batches
    keep their files and a rerun leaves the same table.
    """
    start = time.monotonic()
    selector = F.col("batch_id").isNull() if batch_id is None else F.col("batch_id") == F.lit(batch_id)
    read_obs, written_obs = Observation("batch_read"), Observation("batch_written")
    source = landing.where(selector).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    rows = transform.snapshot_rows(source).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    replace_partitions(rows, target, ["batch_id"])
    written = _observed_count(written_obs)
    if written == 0:
        clear_partition(landing.sparkSession, target, "batch_id", batch_id)
    return RunMetrics(_observed_count(read_obs), written, elapsed_since(start))


def publish_changes(spark: SparkSession, target: str, changes: str) -> None:
    """Write the rows in which a snapshot's newest version differs from the one before to the table ``changes``.

    After the first version, all its rows are changes of kind 'added'.
    """
    versions = table_versions(spark, target)
    if not versions:
        raise ValueError(f"no snapshot has been published to {target}")
    newer = spark.read.schema(SNAPSHOT_SCHEMA).parquet(versions[-1])
    older = spark.read.schema(SNAPSHOT_SCHEMA).parquet(versions[-2]) if len(versions) > 1 else newer.limit(0)
    replace_table(row_changes(older, newer, "id"), changes)


def largest_batch(landing: DataFrame) -> str | None:
    """The non-null batch with the most rows, ties by smallest batch id."""
    top = (
        landing.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("batch_id").asc())
        .limit(1)
        .first()
    )
    return None if top is None else top["batch_id"]


def full_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshot of the landing table and return what was published."""
    target = f"{new_workspace(spark, 'full-snapshot')}/{SNAPSHOT_TABLE}"
    publish_snapshot(catalog.landing(spark, tables_dir), target)
    return read_table(spark, target, SNAPSHOT_SCHEMA)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows written and elapsed seconds of one snapshot run."""
    target = f"{new_workspace(spark, 'snapshot-metrics')}/{SNAPSHOT_TABLE}"
    metrics = publish_snapshot(catalog.landing(spark, tables_dir), target)
    return spark.createDataFrame(
        [metrics.as_row()], "rows_read bigint, rows_written bigint, duration_sec decimal(10,2)"
    )


def reprocess_largest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a batch-partitioned snapshot, then recompute its largest batch.

    Returns the published table afterwards, which equals a fresh snapshot.
    """
    landing = catalog.landing(spark, tables_dir)
    target = f"{new_workspace(spark, 'reprocess')}/{SNAPSHOT_TABLE}"
    publish_snapshot(landing, target, partition_by=["batch_id"])
    reprocess_batch(landing, target, largest_batch(landing))
    return read_table(spark, target, SNAPSHOT_SCHEMA)
