"""Landing loads and what a step-cursored incremental load does with them.

A load is the set of landing rows sharing one ``batch_id`` (a null batch is
one load), ordered by its smallest id. If the incremental job ran after
every load, the mark before load k is the largest non-null step of loads
1..k-1, and the run after load k reads the rows of load k above that mark.
Rows at or below it are *late*: the step cursor never publishes them.

Everything starts from one compact histogram of the landing table per
(batch, step) with counts and id ranges. It has at most batches x hours
rows however many transactions there are, so the load order, the marks and
the per-load summaries are computed on it, and the transaction rows are
scanned once more only where the rows themselves are the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.enrich import transaction_day
from ledgerline.functions.validity import is_valid
from ledgerline.operators.bounded import materialize, small_side
from ledgerline.operators.transform import enrich
from ledgerline.schema import DATA_COLUMNS, SNAPSHOT_COLUMNS


def step_histogram(landing: DataFrame) -> DataFrame:
    """Rows, valid rows, id range and latest load time per (batch, step)."""
    return landing.groupBy("batch_id", "step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("loaded_at").alias("loaded_at"),
    )


def load_marks(histogram: DataFrame) -> DataFrame:
    """One row per load: ``load_no`` by smallest id and ``mark_before``.

    The window runs over one row per load, never over transactions.
    """
    loads = histogram.groupBy("batch_id").agg(
        F.min("min_id").alias("first_id"), F.max("step").alias("max_step")
    )
    order = Window.orderBy("first_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return loads.select(
        "batch_id",
        F.row_number().over(order).cast("int").alias("load_no"),
        F.max("max_step").over(before).cast("int").alias("mark_before"),
        "max_step",
    )


def loads_with_marks(landing: DataFrame) -> DataFrame:
    """Materialized load table (batch_id, load_no, mark_before, max_step)."""
    return small_side(load_marks(step_histogram(landing)))


def _with_load(landing: DataFrame, loads: DataFrame) -> DataFrame:
    # batch_id is compared null-safely: the null batch is one load.
    keyed = loads.withColumnRenamed("batch_id", "load_batch_id")
    return landing.join(keyed, landing["batch_id"].eqNullSafe(keyed["load_batch_id"])).drop("load_batch_id")


def _read_by_run() -> F.Column:
    step, mark = F.col("step"), F.col("mark_before")
    return step.isNotNull() & (mark.isNull() | (step > mark))


def replay_rows(landing: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """What the incremental job would append after each load, with ``run_no``."""
    loads = loads if loads is not None else loads_with_marks(landing)
    rows = _with_load(landing, loads).where(_read_by_run() & is_valid())
    return enrich(rows).select(*SNAPSHOT_COLUMNS, F.col("load_no").alias("run_no"))


def replay_mark_saves(loads: DataFrame) -> DataFrame:
    """Mark value after each run that read rows, with the run's number.

    A run reads rows exactly when its load's largest step is above the mark
    before it; the mark then becomes that step.
    """
    read = loads.where(
        F.col("max_step").isNotNull()
        & (F.col("mark_before").isNull() | (F.col("max_step") > F.col("mark_before")))
    )
    return read.select("load_no", F.col("max_step").cast("bigint").alias("value"))


def late_rows(landing: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Rows at or below the mark of their load: never read by the step cursor."""
    loads = loads if loads is not None else loads_with_marks(landing)
    late = F.col("step").isNotNull() & F.col("mark_before").isNotNull() & (F.col("step") <= F.col("mark_before"))
    return _with_load(landing, loads).where(late).select(
        "id", "batch_id", "step", "mark_before", is_valid().alias("is_valid")
    )


def batch_summary(landing: DataFrame) -> DataFrame:
    """Per load: size, valid rows, id and step ranges, load time, late rows.

    Computed entirely from the (batch, step) histogram, so the landing
    table is scanned once.
    """
    hist = materialize(step_histogram(landing))
    loads = small_side(load_marks(hist))
    joined = hist.join(loads, hist["batch_id"].eqNullSafe(loads["batch_id"])).drop(loads["batch_id"])
    late = F.col("step").isNotNull() & F.col("mark_before").isNotNull() & (F.col("step") <= F.col("mark_before"))
    return joined.groupBy("batch_id", "load_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum("valid_rows").alias("valid_count"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
        F.max("loaded_at").alias("loaded_at"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("bigint").alias("late_count"),
    )


def reconcile_by_day(landing: DataFrame) -> DataFrame:
    """Per snapshot day: rows the snapshot publishes, rows the step-cursored
    runs publish, and the difference (late rows lost by the cursor).

    Like ``batch_summary``, it needs only the (batch, step) histogram.
    """
    hist = materialize(step_histogram(landing))
    valid = _with_load(hist, small_side(load_marks(hist))).where(F.col("valid_rows") > 0)
    published = F.when(_read_by_run(), F.col("valid_rows")).otherwise(F.lit(0))
    totals = valid.groupBy(transaction_day().alias("transaction_day")).agg(
        F.sum("valid_rows").alias("snapshot_rows"), F.sum(published).alias("incremental_rows")
    )
    return totals.withColumn("missing_rows", F.col("snapshot_rows") - F.col("incremental_rows"))


def load_coverage(exported: DataFrame, landing: DataFrame) -> DataFrame:
    """Transactions that the landing table holds more or less often than the export files.

    ``exported`` has typed export lines with their ``source_file``. Lines and
    rows are the same transaction when equal in all data columns. Both sides are
    counted in one aggregation, so neither is joined and repeats combine early.
    """
    lines = exported.select(*DATA_COLUMNS, F.lit(1).alias("exported"), "source_file")
    rows = landing.select(*DATA_COLUMNS, F.lit(0).alias("exported"), F.lit(None).cast("string").alias("source_file"))
    missing = F.col("export_rows") - F.col("landing_rows")
    return (
        lines.unionByName(rows)
        .groupBy(*DATA_COLUMNS)
        .agg(
            F.sum("exported").alias("export_rows"),
            F.sum(1 - F.col("exported")).alias("landing_rows"),
            F.min("source_file").alias("first_file"),
        )
        .where(missing != 0)
        .select(*DATA_COLUMNS, "export_rows", "landing_rows", missing.alias("missing_rows"), "first_file")
    )


def load_freshness(landing: DataFrame, state_rows: DataFrame) -> DataFrame:
    """When each load first became visible in the published snapshot, and how long readers waited.

    A successful full run publishes every load present at its start, so a load
    is visible from the earliest finish among such runs that started at its
    load time or later. Loads without a time or without such a run have nulls.

    Loads and runs are not paired: the earliest finish is a running minimum
    from the latest start back. It is taken within each day, and what later
    days add is looked up in a table of one row per day.
    """
    publishing = state_rows.where("job_type = 'full' and status = 'success' and started_at <= finished_at")
    run = F.struct(F.col("finished_at").alias("published_at"), F.col("id").alias("run_id"))
    loads = landing.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    moments = (
        loads.select("batch_id", F.col("loaded_at").alias("at"), F.lit(True).alias("is_load"))
        .unionByName(publishing.select(F.col("started_at").alias("at"), run.alias("run")), allowMissingColumns=True)
        .withColumn("day", F.to_date("at"))
    )
    same_day = Window.partitionBy("day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.min("run").alias("run")).select("day", F.min("run").over(later_days).alias("later"))
    waited = (F.col("first.published_at") - F.col("at")).cast("interval second").cast("bigint")
    return (
        moments.withColumn("same_day", F.min("run").over(same_day))
        .where("is_load")
        .join(days, "day", "left")
        .withColumn("first", F.least("same_day", "later"))
        .select("batch_id", F.col("at").alias("loaded_at"), "first.published_at", "first.run_id", waited.alias("wait_sec"))
    )
