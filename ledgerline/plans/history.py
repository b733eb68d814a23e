"""Run history jobs: the event log, its current-state views and tracked runs.

The history is an append-only table of run events. Current state is a fold
of those events (see ``ledgerline.operators.runs``). For long histories the
fold is kept in a stored state table, bucketed by a hash of the run id:
merging new events rewrites only the buckets they touch (dynamic partition
overwrite), reading only those buckets of the stored state, and never
re-reading old events.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.coerce import plain_timestamp
from ledgerline.operators import loads, runs
from ledgerline.operators.bounded import materialize
from ledgerline.plans.incremental import TARGET_TABLE, run_incremental_load, seeded_store
from ledgerline.plans.snapshot import SNAPSHOT_TABLE, RunMetrics, elapsed_since, publish_snapshot
from ledgerline.schema import RUN_EVENT_SCHEMA, STEP_MARK
from ledgerline.session import new_workspace
from ledgerline.sources import catalog
from ledgerline.sources.tables import append_table, compact_table, read_table, replace_partitions

BUCKET_COLUMN = "bucket"
DEFAULT_BUCKETS = 64
_BUCKET_COUNT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLog:
    """Append-only table of run events at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(
        self,
        run_id: str,
        seq: int,
        job_type: str,
        status: str,
        duration_sec: Decimal | None = None,
        rows_read: int | None = None,
        rows_written: int | None = None,
        error_text: str | None = None,
    ) -> None:
        """Append one event of run ``run_id``."""
        row = (run_id, seq, job_type, status, _utc_now(), duration_sec, rows_read, rows_written, error_text)
        append_table(self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).coalesce(1), self.path)

    def events(self) -> DataFrame:
        """Every recorded event."""
        return read_table(self.spark, self.path, RUN_EVENT_SCHEMA)

    def compact(self, files: int = 1) -> None:
        """Gather the events, one small file each, into ``files`` files."""
        compact_table(self.spark, self.path, RUN_EVENT_SCHEMA, files)


def run_tracked(log: RunLog, job_type: str, work: Callable[[], RunMetrics]) -> str:
    """Run ``work`` as a tracked job; returns the new run id.

    Records ``queued`` before the work starts, then ``running``, then
    ``success`` with the metrics or ``failed`` with the error, which is
    re-raised after it is recorded.
    """
    run_id = str(uuid.uuid4())
    log.record(run_id, 0, job_type, "queued")
    log.record(run_id, 1, job_type, "running")
    try:
        metrics = work()
    except Exception as exc:
        log.record(run_id, 2, job_type, "failed", error_text=f"{type(exc).__name__}: {exc}")
        raise
    log.record(
        run_id,
        2,
        job_type,
        "success",
        duration_sec=metrics.duration_sec,
        rows_read=metrics.rows_read,
        rows_written=metrics.rows_written,
    )
    return run_id


class RunStateTable:
    """Stored per-run partial state, bucketed by a hash of the run id.

    The number of buckets is fixed when the table is first written and kept
    beside it; ``buckets`` given on a later opening has no effect.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path
        kept = read_table(spark, f"{path}-buckets", _BUCKET_COUNT_SCHEMA).agg(F.min("buckets")).first()[0]
        self._known = kept is not None
        self.buckets = kept or buckets

    def _schema(self):
        empty = self.spark.createDataFrame([], RUN_EVENT_SCHEMA)
        return self._bucketed(runs.partial_state(empty)).schema

    def _bucketed(self, state: DataFrame) -> DataFrame:
        return state.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int"))

    def stored(self) -> DataFrame:
        """The stored partial states (with their bucket column)."""
        return read_table(self.spark, self.path, self._schema())

    def merge_state(self, state: DataFrame) -> None:
        """Merge partial states into the table, touching only their buckets.

        Merging the same state twice changes nothing (max/min are
        idempotent), so a retried merge is safe.
        """
        if not self._known:
            count = self.spark.createDataFrame([(self.buckets,)], _BUCKET_COUNT_SCHEMA)
            append_table(count.coalesce(1), f"{self.path}-buckets")
            self._known = True
        incoming = materialize(self._bucketed(state))
        # At most one row per bucket: a bounded broadcast that lets the
        # scan of the stored state skip untouched bucket partitions.
        touched = incoming.select(BUCKET_COLUMN).distinct()
        previous = self.stored().join(F.broadcast(touched), BUCKET_COLUMN, "left_semi")
        # Shuffle by bucket only: the merge aggregation needs no further
        # exchange, and each task writes whole buckets (one file each)
        # instead of every task writing a file into every bucket.
        merged = (
            previous.unionByName(incoming)
            .repartition(self.buckets, BUCKET_COLUMN)
            .groupBy(BUCKET_COLUMN, "id")
            .agg(*runs.merge_aggregates())
        )
        replace_partitions(merged, self.path, [BUCKET_COLUMN])

    def merge_events(self, events: DataFrame) -> None:
        """Fold ``events`` and merge their states into the table."""
        self.merge_state(runs.partial_state(events))

    def current(self) -> DataFrame:
        """The nine run-history columns of every stored run."""
        return runs.current_rows(self.stored())


def _state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_state(catalog.run_events(spark, tables_dir))


def run_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per run from the run event log."""
    return _state_rows(spark, tables_dir)


def first_run_id(spark: SparkSession, tables_dir: str) -> str:
    """The smallest run id in the event log."""
    return catalog.run_events(spark, tables_dir).agg(F.min("id")).first()[0]


def run_lookup(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The current row of one run; defaults to the run with the smallest id."""
    chosen = run_id if run_id is not None else first_run_id(spark, tables_dir)
    return runs.run_lookup(catalog.run_events(spark, tables_dir), chosen)


def recent_runs(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The history page: newest runs first, ``limit`` between 1 and 100."""
    return runs.recent_runs(_state_rows(spark, tables_dir), limit)


def all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run, newest start first with never-started runs first, numbered."""
    return runs.all_runs(_state_rows(spark, tables_dir))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job type: runs by final state, and duration and row totals of successful runs."""
    return runs.duration_stats(_state_rows(spark, tables_dir))


def failed_run_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs grouped by the first line of their error message, with the latest failure."""
    return runs.failed_run_errors(_state_rows(spark, tables_dir))


def stuck_runs(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Queued or running runs silent for over ``minutes`` before the newest event."""
    events = catalog.run_events(spark, tables_dir)
    as_of = events.agg(F.max("event_at")).first()[0]
    if as_of is None:
        return runs.stuck_runs(runs.partial_state(events), _utc_now(), minutes)
    return runs.stuck_runs(runs.partial_state(events), as_of, minutes)


def runs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per calendar day of their first event, job type and final state."""
    return runs.runs_per_day(runs.partial_state(catalog.run_events(spark, tables_dir)))


MERGE_CUT = dt.datetime(2025, 3, 23)


def run_state_merge(spark: SparkSession, tables_dir: str, cut: dt.datetime = MERGE_CUT) -> DataFrame:
    """Build stored state from events before ``cut``, then merge the rest in."""
    events = catalog.run_events(spark, tables_dir)
    table = RunStateTable(spark, f"{new_workspace(spark, 'run-state')}/run_state")
    table.merge_events(events.where(F.col("event_at") < plain_timestamp(cut)))
    table.merge_events(events.where(F.col("event_at") >= plain_timestamp(cut)))
    return table.current()


def tracked_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshot as a tracked job; returns its history row."""
    workspace = new_workspace(spark, "tracked-full")
    log = RunLog(spark, f"{workspace}/run_events")
    landing = catalog.landing(spark, tables_dir)
    run_id = run_tracked(log, "full", lambda: publish_snapshot(landing, f"{workspace}/{SNAPSHOT_TABLE}"))
    return runs.run_lookup(log.events(), run_id)


def tracked_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the step-cursored incremental load as a tracked job; returns its history row."""
    workspace = new_workspace(spark, "tracked-incremental")
    log = RunLog(spark, f"{workspace}/run_events")
    store = seeded_store(spark, workspace, catalog.marks(spark, tables_dir))
    landing = catalog.landing(spark, tables_dir)

    def work() -> RunMetrics:
        start = time.monotonic()
        result = run_incremental_load(landing, f"{workspace}/{TARGET_TABLE}", store, STEP_MARK, "step")
        return RunMetrics(result.rows_read, result.rows_written, elapsed_since(start))

    run_id = run_tracked(log, "incremental", work)
    return runs.run_lookup(log.events(), run_id)


# SQL statements of the results over the run event log registered as ``job_events``.
def run_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other runs each finished run overlapped, in all and of its job type."""
    return runs.run_overlaps(_state_rows(spark, tables_dir))


def load_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each load was first published, by which run, and after how many seconds."""
    return loads.load_freshness(catalog.landing(spark, tables_dir), _state_rows(spark, tables_dir))


RUN_STATE_CTES_SQL = """
e AS (SELECT DISTINCT * FROM job_events),
first_e AS (SELECT id, job_type, event_at FROM e QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
last_e AS (SELECT id, status, event_at FROM e QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
run_e AS (SELECT id, event_at FROM e WHERE status = 'running'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
fin_e AS (SELECT id, event_at FROM e WHERE status IN ('success', 'failed')
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
suc_e AS (SELECT id, duration_sec, rows_read, rows_written FROM e WHERE status = 'success'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
fail_e AS (SELECT id, error_text FROM e WHERE status = 'failed'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
state AS (
  SELECT f.id, f.job_type, l.status, r.event_at AS started_at, fi.event_at AS finished_at,
         s.duration_sec, s.rows_read, s.rows_written, fa.error_text,
         f.event_at AS first_event_at, l.event_at AS last_event_at
  FROM first_e f JOIN last_e l ON l.id = f.id
  LEFT JOIN run_e r ON r.id = f.id LEFT JOIN fin_e fi ON fi.id = f.id
  LEFT JOIN suc_e s ON s.id = f.id LEFT JOIN fail_e fa ON fa.id = f.id)
"""

_STATE_COLUMNS_SQL = "id, job_type, status, started_at, finished_at, duration_sec, rows_read, rows_written, error_text"

RUN_STATE_SQL = f"WITH {RUN_STATE_CTES_SQL} SELECT {_STATE_COLUMNS_SQL} FROM state"

RUN_LOOKUP_SQL = (
    f"WITH {RUN_STATE_CTES_SQL} SELECT {_STATE_COLUMNS_SQL} FROM state "
    "WHERE id = (SELECT min(id) FROM job_events)"
)

RECENT_RUNS_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY coalesce(started_at, finished_at) DESC NULLS LAST, id) AS INTEGER)
       AS position, {_STATE_COLUMNS_SQL}
FROM state ORDER BY position LIMIT 20
"""

ALL_RUNS_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT row_number() OVER (ORDER BY started_at DESC NULLS FIRST, id) AS position, {_STATE_COLUMNS_SQL}
FROM state
"""

RUN_DURATION_STATS_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT job_type, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS success_runs,
       count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       count(*) FILTER (WHERE status = 'running') AS running_runs,
       count(*) FILTER (WHERE status = 'queued') AS queued_runs,
       avg(duration_sec) FILTER (WHERE status = 'success')::DOUBLE AS avg_duration_sec,
       max(duration_sec) FILTER (WHERE status = 'success') AS max_duration_sec,
       coalesce(sum(rows_read) FILTER (WHERE status = 'success'), 0) AS total_rows_read,
       coalesce(sum(rows_written) FILTER (WHERE status = 'success'), 0) AS total_rows_written
FROM state GROUP BY job_type
"""

FAILED_RUN_ERRORS_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT CASE WHEN strpos(error_text, chr(10)) > 0 THEN left(error_text, strpos(error_text, chr(10)) - 1)
            ELSE error_text END AS error_head,
       count(*) AS runs, max(finished_at) AS last_failed_at
FROM state WHERE status = 'failed' GROUP BY 1
"""

STUCK_RUNS_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT {_STATE_COLUMNS_SQL}, last_event_at FROM state
WHERE status IN ('queued', 'running')
  AND last_event_at < (SELECT max(event_at) FROM job_events) - INTERVAL 60 MINUTE
"""

RUNS_PER_DAY_SQL = f"""
WITH {RUN_STATE_CTES_SQL}
SELECT CAST(first_event_at AS DATE) AS run_day, job_type, status, count(*) AS runs
FROM state GROUP BY 1, 2, 3
"""

RUN_OVERLAPS_SQL = f"""
WITH {RUN_STATE_CTES_SQL},
timed AS (SELECT id, job_type, status, started_at, finished_at FROM state WHERE started_at <= finished_at)
SELECT a.*, count(b.id) AS overlapping_runs, count(b.id) FILTER (WHERE b.job_type = a.job_type) AS overlapping_same_type
FROM timed a LEFT JOIN timed b ON a.id <> b.id AND a.started_at < b.finished_at AND b.started_at < a.finished_at
GROUP BY ALL
"""

LOAD_FRESHNESS_SQL = f"""
WITH {RUN_STATE_CTES_SQL},
publishing AS (SELECT id, started_at, finished_at FROM state
               WHERE job_type = 'full' AND status = 'success' AND started_at <= finished_at),
loads AS (SELECT batch_id, max(loaded_at) AS loaded_at FROM txn_landing GROUP BY batch_id)
SELECT batch_id, loaded_at, finished_at AS published_at, id AS run_id,
       CAST((epoch_us(finished_at) - epoch_us(loaded_at)) // 1000000 AS BIGINT) AS wait_sec
FROM loads LEFT JOIN publishing ON started_at >= loaded_at
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY finished_at, id) = 1
"""
