"""Incremental loads cursored on a column of the landing table.

One run:

1. Look up the current mark ``M`` of the named cursor and the store's next
   ``seq`` (scalar lookups in the small mark table).
2. Aggregate the bounded read ``cursor > M`` once to get ``rows_read`` and
   the new mark ``N = max(cursor)``; stop when nothing is read.
3. Publish the valid rows of ``(M, N]`` into the target's partition
   ``increment=<key>`` with dynamic partition overwrite; the key follows from
   the mark's name and its value before the run. Rows arriving while
   the run is in flight wait for the next run.
4. Save ``N`` under ``seq`` only after the write has committed.

A run that stops between 3 and 4 leaves the mark unchanged, so the retry
rewrites the same partition instead of adding a second copy, whatever other
marks were saved meanwhile.
Runs of one mark must not overlap: the protocol assumes a single writer per
mark store, as a scheduler running one job at a time provides.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.validity import is_valid
from ledgerline.operators import loads as load_ops
from ledgerline.operators import transform
from ledgerline.operators.bounded import small_side
from ledgerline.operators.marks import (
    MARK_TYPE,
    MarkStore,
    bounded_read,
    current_marks,
    next_step_mark,
)
from ledgerline.operators.marks import mark_history as mark_history_rows
from ledgerline.plans.reports import SNAPSHOT_ROWS_SQL, VALID_ROW_SQL
from ledgerline.plans.snapshot import elapsed_since
from ledgerline.schema import ID_MARK, RELOADED_STEP_MARK, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, STEP_MARK
from ledgerline.session import new_workspace
from ledgerline.sources import catalog
from ledgerline.sources.tables import clear_partition, read_table, replace_partitions

INCREMENT_COLUMN = "increment"
LANDING_ENTITY = "txn_landing"
TARGET_TABLE = "txn_incremental"


def increment_key(kind: str, mark_name: str, mark_before: Column | int | None) -> Column:
    """Partition key of an increment: the same for a run and its retries, and for no other run.

    A ``load`` is named by the mark's value before it, a ``backfill`` by the
    mark's newest save, as it leaves the value as it is.
    """
    before = mark_before if isinstance(mark_before, Column) else F.lit(mark_before)
    text = F.concat_ws("|", F.lit(kind), F.lit(mark_name), F.coalesce(before.cast("string"), F.lit("none")))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


@dataclass(frozen=True)
class IncrementalResult:
    """Outcome of one incremental run: counts, marks before and after, and
    the increment written (None when nothing was written)."""

    rows_read: int
    rows_written: int
    old_mark: int | None
    new_mark: int | None
    increment: int | None
    duration_sec: Decimal


def run_incremental_load(
    landing: DataFrame,
    target: str,
    store: MarkStore,
    mark_name: str = STEP_MARK,
    cursor: str = "step",
    entity: str = LANDING_ENTITY,
    fail_before_save: bool = False,
) -> IncrementalResult:
    """Publish the valid rows above the mark and advance the mark.

    ``fail_before_save`` stops the run after the write and before the mark
    is saved, the failure a retry must survive.
    """
    start = time.monotonic()
    old, seq = store.lookup(mark_name)
    bounds = bounded_read(landing, cursor, old).agg(
        F.count(F.lit(1)).alias("rows_read"), F.max(cursor).alias("new_mark")
    ).first()
    rows_read, new = int(bounds["rows_read"]), bounds["new_mark"]
    if rows_read == 0:
        return IncrementalResult(0, 0, old, old, None, elapsed_since(start))
    spark = landing.sparkSession
    key = spark.range(1).select(increment_key("load", mark_name, old)).first()[0]
    written_obs = Observation(f"written_{seq}")
    increment = (
        transform.snapshot_rows(bounded_read(landing, cursor, old, int(new)))
        .observe(written_obs, F.count(F.lit(1)).alias("rows"))
        .withColumn(INCREMENT_COLUMN, F.lit(key).cast("bigint"))
    )
    replace_partitions(increment, target, [INCREMENT_COLUMN])
    rows_written = int(written_obs.get.get("rows", 0) or 0)
    if rows_written == 0:
        clear_partition(spark, target, INCREMENT_COLUMN, key)
    if fail_before_save:
        raise RuntimeError("stopped after the append, before saving the mark")
    store.save(mark_name, int(new), seq, entity, cursor)
    return IncrementalResult(rows_read, rows_written, old, int(new), key, elapsed_since(start))


def restart_after_reload(
    landing: DataFrame,
    target: str,
    store: MarkStore,
    old_name: str = STEP_MARK,
    new_name: str = RELOADED_STEP_MARK,
    entity: str = LANDING_ENTITY,
) -> IncrementalResult:
    """Retire a step mark that a reloaded landing table outdates, and publish the table under a new mark.

    ``target`` is a new one: the rows published under the old mark stay where
    they are. Every step is safe to repeat after a stop.
    """
    store.retire(old_name, "retired after the landing table was reloaded")
    return run_incremental_load(landing, target, store, new_name, "step", entity)


TARGET_SCHEMA = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField(INCREMENT_COLUMN, T.LongType())])


def read_target(spark: SparkSession, target: str, with_increment: bool = False) -> DataFrame:
    """Rows published by incremental runs (the increment column dropped)."""
    df = read_table(spark, target, TARGET_SCHEMA)
    return df if with_increment else df.select(*SNAPSHOT_COLUMNS)


def seeded_store(spark: SparkSession, workspace: str, saves: DataFrame | None) -> MarkStore:
    """A writable mark store in ``workspace`` holding ``saves`` (or empty)."""
    store = MarkStore(spark, f"{workspace}/marks")
    if saves is not None:
        store.append(saves.coalesce(1))
    return store


def publish_replay(landing: DataFrame, target: str, store: MarkStore, mark_name: str = STEP_MARK) -> DataFrame:
    """Publish what a step-cursored run after every load would append.

    Returns (run_no, increment) of the runs that read rows.

    All loads are computed in one distributed pass: each run's rows go to
    its own partition (one append per load) and the mark saves of the runs
    that read rows are appended to the store in one write, after the data.
    """
    loads = load_ops.loads_with_marks(landing)
    rows = load_ops.replay_rows(landing, loads)
    saves = load_ops.replay_mark_saves(loads)
    # A run that reads rows moves the mark, so no two of these share a key.
    keys = small_side(
        loads.join(saves.select("load_no"), "load_no", "left_semi").select(
            F.col("load_no").alias("run_no"),
            increment_key("load", mark_name, F.col("mark_before")).alias(INCREMENT_COLUMN),
        )
    )
    replace_partitions(rows.join(keys, "run_no").drop("run_no"), target, [INCREMENT_COLUMN])
    base = store.next_seq() - 1
    # One row per load that read rows: numbering them is a small window.
    ordered = F.row_number().over(Window.orderBy("load_no"))
    store.append(
        saves.select(
            F.lit(mark_name).alias("name"),
            F.lit(LANDING_ENTITY).alias("entity"),
            F.lit("step").alias("expression"),
            F.lit(MARK_TYPE).alias("type"),
            F.col("value").cast("string").alias("value"),
            F.concat(F.lit("after load "), F.col("load_no").cast("string")).alias("description"),
            F.localtimestamp().alias("modified_time"),
            (F.lit(base) + ordered).cast("bigint").alias("seq"),
        )
    )
    return keys


def backfill_late_rows(
    landing: DataFrame,
    target: str,
    store: MarkStore,
    mark_name: str = STEP_MARK,
    entity: str = LANDING_ENTITY,
) -> IncrementalResult:
    """Publish, once, the valid rows at or below the mark that the target lacks.

    Rows above the mark wait for the next incremental run, so only rows with
    ``step <= mark`` are candidates (pushed into the scan); they are
    anti-joined with the ids already published. The rows go to a new
    increment, and a save of the unchanged mark records it, so a retry
    after a stop rewrites the same increment.
    """
    start = time.monotonic()
    mark, seq = store.lookup(mark_name)
    if mark is None:
        return IncrementalResult(0, 0, None, None, None, elapsed_since(start))
    spark = landing.sparkSession
    # A finished backfill saves the mark again, so only retries share a key.
    key = spark.range(1).select(increment_key("backfill", mark_name, store.newest_save(mark_name))).first()[0]
    # Rows of an earlier attempt at this same backfill are written again.
    earlier = read_target(spark, target, with_increment=True).where(F.col(INCREMENT_COLUMN) != F.lit(key))
    published = earlier.select("id")
    written_obs = Observation(f"backfill_{seq}")
    candidates = landing.where(F.col("step") <= F.lit(mark))
    late = (
        transform.snapshot_rows(candidates)
        .join(published, "id", "left_anti")
        .observe(written_obs, F.count(F.lit(1)).alias("rows"))
        .withColumn(INCREMENT_COLUMN, F.lit(key).cast("bigint"))
    )
    replace_partitions(late, target, [INCREMENT_COLUMN])
    rows = int(written_obs.get.get("rows", 0) or 0)
    if rows == 0:
        clear_partition(spark, target, INCREMENT_COLUMN, key)
        return IncrementalResult(0, 0, mark, mark, None, elapsed_since(start))
    store.save(mark_name, mark, seq, entity, "step", description="late-row backfill")
    return IncrementalResult(rows, rows, mark, mark, key, elapsed_since(start))


def late_row_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the step-cursored loads, then publish the valid late rows they skipped.

    Returns the rows of the backfill increment.
    """
    workspace = new_workspace(spark, "late-backfill")
    store = seeded_store(spark, workspace, None)
    target = f"{workspace}/{TARGET_TABLE}"
    landing = catalog.landing(spark, tables_dir)
    publish_replay(landing, target, store)
    result = backfill_late_rows(landing, target, store)
    rows = read_target(spark, target, with_increment=True)
    return rows.where(F.col(INCREMENT_COLUMN) == F.lit(result.increment)).select(*SNAPSHOT_COLUMNS)


def _job(spark: SparkSession, tables_dir: str, mark_name: str, cursor: str, seed: bool) -> DataFrame:
    workspace = new_workspace(spark, f"incremental-{cursor}")
    store = seeded_store(spark, workspace, catalog.marks(spark, tables_dir) if seed else None)
    target = f"{workspace}/{TARGET_TABLE}"
    run_incremental_load(catalog.landing(spark, tables_dir), target, store, mark_name, cursor)
    return read_target(spark, target)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One step-cursored run from the stored mark; returns the appended rows."""
    return _job(spark, tables_dir, STEP_MARK, "step", seed=True)


def incremental_load_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id-cursored run from the stored id mark; late rows are not lost."""
    return _job(spark, tables_dir, ID_MARK, "id", seed=True)


def incremental_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run on a mark never saved: reads every row with a step."""
    return _job(spark, tables_dir, STEP_MARK, "step", seed=False)


def incremental_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the step-cursored job would append after each load, from no mark."""
    workspace = new_workspace(spark, "incremental-replay")
    store = seeded_store(spark, workspace, None)
    target = f"{workspace}/{TARGET_TABLE}"
    runs = publish_replay(catalog.landing(spark, tables_dir), target, store)
    published = read_target(spark, target, with_increment=True).join(runs, INCREMENT_COLUMN)
    return published.select(*SNAPSHOT_COLUMNS, F.col("run_no").cast("int").alias("run_no"))


def mark_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows above the current step mark, all 14 columns, valid or not."""
    store = MarkStore(spark, catalog.table_path(tables_dir, catalog.MARKS))
    return bounded_read(catalog.landing(spark, tables_dir), "step", store.current(STEP_MARK))


def mark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the next step-mark save and append it to a copy of the store."""
    workspace = new_workspace(spark, "mark-advance")
    store = seeded_store(spark, workspace, catalog.marks(spark, tables_dir))
    advance = next_step_mark(catalog.landing(spark, tables_dir), store, STEP_MARK).collect()
    for row in advance:
        store.save(row["name"], int(row["new_value"]), int(row["seq"]), LANDING_ENTITY, "step")
    return spark.createDataFrame(
        [tuple(r) for r in advance], "name string, old_value bigint, new_value bigint, rows_read bigint, seq bigint"
    )


def mark_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mark save after the landing table was reloaded and published under a new step mark."""
    workspace = new_workspace(spark, "mark-reset")
    store = seeded_store(spark, workspace, catalog.marks(spark, tables_dir))
    landing = catalog.landing(spark, tables_dir)
    restart_after_reload(landing, f"{workspace}/{TARGET_TABLE}", store, entity=f"public.{LANDING_ENTITY}")
    return store.saves()


def incremental_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows waiting above the current step mark, valid ones, and the top step."""
    mark = MarkStore(spark, catalog.table_path(tables_dir, catalog.MARKS)).current(STEP_MARK)
    landing = catalog.landing(spark, tables_dir)
    above = F.col("step").isNotNull() & (F.lit(mark).isNull() | (F.col("step") > F.lit(mark)))
    return landing.agg(
        F.lit(mark).cast("bigint").alias("mark_value"),
        F.count_if(above).alias("pending_rows"),
        F.count_if(above & is_valid()).alias("pending_valid"),
        F.max("step").alias("max_step"),
    )


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows a step-cursored load never reads, with the mark that hid them."""
    return load_ops.late_rows(catalog.landing(spark, tables_dir))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing load: size, valid rows, ranges, load time and late rows."""
    return load_ops.batch_summary(catalog.landing(spark, tables_dir))


def reconcile_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, snapshot rows versus step-cursored incremental rows."""
    return load_ops.reconcile_by_day(catalog.landing(spark, tables_dir))


def mark_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every stored mark, from its newest save."""
    return current_marks(catalog.marks(spark, tables_dir))


def mark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mark save with the value before it, repeats and clock anomalies."""
    return mark_history_rows(catalog.marks(spark, tables_dir))


# SQL statements of the results for the jobs above, over tables registered under their names.
# The valid-row predicate and the snapshot rows are shared with the reports.
_STEP_MARK_VALUE_SQL = (
    "(SELECT CAST(arg_max(value, seq) AS BIGINT) FROM cursor_marks WHERE name = 'txn_step_mark')"
)
_ID_MARK_VALUE_SQL = "(SELECT CAST(arg_max(value, seq) AS BIGINT) FROM cursor_marks WHERE name = 'txn_id_mark')"

MARK_CURRENT_SQL = """
SELECT name, arg_max(entity, seq) AS entity, arg_max(expression, seq) AS expression,
       CAST(arg_max(value, seq) AS BIGINT) AS value, arg_max(modified_time, seq) AS modified_time,
       max(seq) AS seq, count(*) AS saves
FROM cursor_marks GROUP BY name
"""

MARK_HISTORY_SQL = """
SELECT seq, name, CAST(value AS BIGINT) AS value,
       lag(CAST(value AS BIGINT)) OVER w AS previous_value,
       coalesce(CAST(value AS BIGINT) = lag(CAST(value AS BIGINT)) OVER w, false) AS repeated,
       coalesce(modified_time < lag(modified_time) OVER w, false) AS clock_back,
       modified_time
FROM cursor_marks WINDOW w AS (PARTITION BY name ORDER BY seq)
"""

MARK_SCAN_SQL = f"SELECT * FROM txn_landing WHERE step IS NOT NULL AND step > {_STEP_MARK_VALUE_SQL}"

INCREMENTAL_LOAD_SQL = f"SELECT * FROM ({SNAPSHOT_ROWS_SQL}) WHERE step > {_STEP_MARK_VALUE_SQL}"

INCREMENTAL_LOAD_BY_ID_SQL = f"SELECT * FROM ({SNAPSHOT_ROWS_SQL}) WHERE id > {_ID_MARK_VALUE_SQL}"

INCREMENTAL_INITIAL_LOAD_SQL = SNAPSHOT_ROWS_SQL

MARK_ADVANCE_SQL = f"""
SELECT 'txn_step_mark' AS name, {_STEP_MARK_VALUE_SQL} AS old_value, CAST(max(step) AS BIGINT) AS new_value,
       count(*) AS rows_read, (SELECT max(seq) + 1 FROM cursor_marks) AS seq
FROM txn_landing WHERE step > {_STEP_MARK_VALUE_SQL}
HAVING count(*) > 0
"""

INCREMENTAL_BACKLOG_SQL = f"""
SELECT {_STEP_MARK_VALUE_SQL} AS mark_value,
       count(*) FILTER (WHERE step > {_STEP_MARK_VALUE_SQL}) AS pending_rows,
       count(*) FILTER (WHERE step > {_STEP_MARK_VALUE_SQL} AND {VALID_ROW_SQL}) AS pending_valid,
       max(step) AS max_step
FROM txn_landing
"""

_LOADS_SQL = """
loads AS (SELECT batch_id, min(id) AS first_id, max(step) AS max_step FROM txn_landing GROUP BY batch_id),
load_marks AS (
  SELECT batch_id, CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS load_no,
         CAST(max(max_step) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS INTEGER) AS mark_before
  FROM loads)
"""

INCREMENTAL_REPLAY_SQL = f"""
WITH {_LOADS_SQL}, snapshot AS ({SNAPSHOT_ROWS_SQL})
SELECT s.*, m.load_no AS run_no
FROM snapshot s JOIN load_marks m ON s.batch_id IS NOT DISTINCT FROM m.batch_id
WHERE m.mark_before IS NULL OR s.step > m.mark_before
"""

LATE_ROWS_SQL = f"""
WITH {_LOADS_SQL}
SELECT t.id, t.batch_id, t.step, m.mark_before, ({VALID_ROW_SQL}) AS is_valid
FROM txn_landing t JOIN load_marks m ON t.batch_id IS NOT DISTINCT FROM m.batch_id
WHERE t.step <= m.mark_before
"""

BATCH_SUMMARY_SQL = f"""
WITH {_LOADS_SQL}
SELECT m.batch_id, m.load_no, count(*) AS row_count, count(*) FILTER (WHERE {VALID_ROW_SQL}) AS valid_count,
       min(t.id) AS min_id, max(t.id) AS max_id, min(t.step) AS min_step, max(t.step) AS max_step,
       max(t.loaded_at) AS loaded_at, count(*) FILTER (WHERE t.step <= m.mark_before) AS late_count
FROM txn_landing t JOIN load_marks m ON t.batch_id IS NOT DISTINCT FROM m.batch_id
GROUP BY m.batch_id, m.load_no
"""

LATE_ROW_BACKFILL_SQL = f"""
WITH {_LOADS_SQL}, snapshot AS ({SNAPSHOT_ROWS_SQL})
SELECT s.* FROM snapshot s JOIN load_marks m ON s.batch_id IS NOT DISTINCT FROM m.batch_id
WHERE s.step <= m.mark_before
"""

RECONCILE_TARGETS_SQL = f"""
WITH {_LOADS_SQL}, snapshot AS ({SNAPSHOT_ROWS_SQL})
SELECT s.transaction_day, count(*) AS snapshot_rows,
       count(*) FILTER (WHERE m.mark_before IS NULL OR s.step > m.mark_before) AS incremental_rows,
       count(*) - count(*) FILTER (WHERE m.mark_before IS NULL OR s.step > m.mark_before) AS missing_rows
FROM snapshot s JOIN load_marks m ON s.batch_id IS NOT DISTINCT FROM m.batch_id
GROUP BY s.transaction_day
"""
