"""Run history: folding run events into one current row per ETL run.

Events are appended, never updated; ``seq`` orders a run's events (clocks
drift, so never ``event_at``), and exact repeats must count once. Every
field of the current row is "the value of the event with the highest (or
lowest) seq among events of some status", so each is kept as the max (or
min) of a ``struct(seq, value...)``. Those partial states are:

* computed with one hash aggregation, combined map-side, so a run with
  very many events (or repeats) costs one partial row per task;
* idempotent under repeats (max and min are);
* mergeable: the states of two event sets combine with the same max/min,
  which is how stored state is updated incrementally and how the streaming
  fold keeps state across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.coerce import plain_timestamp
from ledgerline.operators.bounded import materialize
from ledgerline.operators.ordinal import with_positions, with_running_totals

PARTIAL_FIELDS = ["first_event", "last_event", "started", "finished", "success", "failed"]
FINISHED_STATUSES = ["success", "failed"]


def _when_status(status: str | list[str], value: Column) -> Column:
    statuses = [status] if isinstance(status, str) else status
    return F.when(F.col("status").isin(statuses), value)


def partial_aggregates() -> list[Column]:
    """Aggregates from run events to the mergeable partial state."""
    seq = F.col("seq")
    return [
        F.min(F.struct(seq, F.col("job_type"), F.col("event_at"))).alias("first_event"),
        F.max(F.struct(seq, F.col("status"), F.col("event_at"))).alias("last_event"),
        F.max(_when_status("running", F.struct(seq, F.col("event_at")))).alias("started"),
        F.max(_when_status(FINISHED_STATUSES, F.struct(seq, F.col("event_at")))).alias("finished"),
        F.max(
            _when_status(
                "success",
                F.struct(seq, F.col("duration_sec"), F.col("rows_read"), F.col("rows_written")),
            )
        ).alias("success"),
        F.max(_when_status("failed", F.struct(seq, F.col("error_text")))).alias("failed"),
    ]


def merge_aggregates() -> list[Column]:
    """Aggregates combining partial states of the same run."""
    return [
        F.min("first_event").alias("first_event"),
        *[F.max(name).alias(name) for name in PARTIAL_FIELDS[1:]],
    ]


def partial_state(events: DataFrame) -> DataFrame:
    """Mergeable per-run state of a set of run events."""
    return events.groupBy("id").agg(*partial_aggregates())


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine partial states (of possibly overlapping event sets)."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy("id").agg(*merge_aggregates())


def current_rows(state: DataFrame, *extra: Column) -> DataFrame:
    """The nine run-history columns (then ``extra``) from a partial state."""
    return state.select(
        "id",
        F.col("first_event.job_type").alias("job_type"),
        F.col("last_event.status").alias("status"),
        F.col("started.event_at").alias("started_at"),
        F.col("finished.event_at").alias("finished_at"),
        F.col("success.duration_sec").alias("duration_sec"),
        F.col("success.rows_read").alias("rows_read"),
        F.col("success.rows_written").alias("rows_written"),
        F.col("failed.error_text").alias("error_text"),
        *extra,
    )


def run_state(events: DataFrame) -> DataFrame:
    """One current row per run, the last event winning per column."""
    return current_rows(partial_state(events))


def check_run_id(run_id: str) -> str:
    """Reject a run id that is not exactly 36 characters."""
    if not isinstance(run_id, str) or len(run_id) != 36:
        raise ValueError("a run id has exactly 36 characters")
    return run_id


def run_lookup(events: DataFrame, run_id: str) -> DataFrame:
    """The current row of one run (case-sensitive id), or no row.

    The id filter is applied to the events, so it reaches the scan and only
    that run's events are folded.
    """
    check_run_id(run_id)
    return run_state(events.where(F.col("id") == F.lit(run_id)))


def _recency() -> Column:
    return F.coalesce(F.col("started_at"), F.col("finished_at"))


def check_page_size(limit: int) -> int:
    """Reject a history page size outside 1..100."""
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    return limit


def recent_runs(state_rows: DataFrame, limit: int = 20) -> DataFrame:
    """Newest runs by start (else finish) time, never-timed runs last.

    A bounded page: the distributed top-k keeps ``limit`` rows per task.
    """
    check_page_size(limit)
    order = [_recency().desc_nulls_last(), F.col("id").asc()]
    top = state_rows.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *state_rows.columns
    )


def all_runs(state_rows: DataFrame) -> DataFrame:
    """Every run newest start first, runs never started first, numbered."""
    order = [F.col("started_at").desc_nulls_first(), F.col("id").asc()]
    numbered = with_positions(state_rows, order)
    return numbered.select(F.col("position").cast("bigint").alias("position"), *state_rows.columns)


def duration_stats(state_rows: DataFrame) -> DataFrame:
    """Per job type: runs by final state, and size and time of successful runs."""
    success = F.col("status") == "success"
    return state_rows.groupBy("job_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(success).alias("success_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.count_if(F.col("status") == "running").alias("running_runs"),
        F.count_if(F.col("status") == "queued").alias("queued_runs"),
        F.avg(F.when(success, F.col("duration_sec").cast("double"))).alias("avg_duration_sec"),
        F.max(F.when(success, F.col("duration_sec"))).alias("max_duration_sec"),
        F.coalesce(F.sum(F.when(success, F.col("rows_read"))), F.lit(0)).cast("bigint").alias("total_rows_read"),
        F.coalesce(F.sum(F.when(success, F.col("rows_written"))), F.lit(0))
        .cast("bigint")
        .alias("total_rows_written"),
    )


def failed_run_errors(state_rows: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their error message."""
    head = F.substring_index(F.col("error_text"), "\n", 1)
    return (
        state_rows.where(F.col("status") == "failed")
        .groupBy(head.alias("error_head"))
        .agg(F.count(F.lit(1)).alias("runs"), F.max("finished_at").alias("last_failed_at"))
    )


def stuck_runs(state: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Runs still queued or running whose last event is older than ``minutes``."""
    cutoff = plain_timestamp(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    flagged = state.where(
        F.col("last_event.status").isin("queued", "running") & (F.col("last_event.event_at") < cutoff)
    )
    return current_rows(flagged, F.col("last_event.event_at").alias("last_event_at"))


def runs_per_day(state: DataFrame) -> DataFrame:
    """Runs per calendar day of their first event, job type and final state."""
    return state.groupBy(
        F.to_date(F.col("first_event.event_at")).alias("run_day"),
        F.col("first_event.job_type").alias("job_type"),
        F.col("last_event.status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("runs"))


def run_overlaps(state_rows: DataFrame) -> DataFrame:
    """For each finished run, how many others ran at the same time, in all and of its job type.

    Runs overlap when each starts strictly before the other finishes. Runs
    without both times, or finishing before they start, are left out.

    No runs are paired. Those overlapping a run are the ones that start before
    it finishes, less those finished by its start, itself aside. Both are read
    off running totals over time. Runs of no length at the very moment of
    another such run are among the second but not the first, and are added back.
    """
    runs = materialize(
        state_rows.where("started_at <= finished_at").select("id", "job_type", "status", "started_at", "finished_at")
    )
    own_type = F.concat_ws(":", F.lit("type"), F.col("job_type"))
    ends = (
        runs.withColumn("instant", (F.col("started_at") == F.col("finished_at")).cast("long"))
        .withColumn("scope", F.explode(F.array(F.lit("all"), own_type)))
        .withColumn("start", F.explode(F.array(F.lit(1), F.lit(0))))
        .withColumn("at", F.when(F.col("start") == 1, F.col("started_at")).otherwise(F.col("finished_at")))
    )
    moments = ends.groupBy("scope", "at").agg(
        F.sum("start").alias("starts"),
        F.sum(1 - F.col("start")).alias("finishes"),
        F.sum(F.col("instant") * F.col("start")).alias("instants"),
    )
    totals = with_running_totals(moments, "scope", "at", ["starts", "finishes"])
    started_before = F.col("total_starts") - F.col("starts")
    share = F.when(
        F.col("start") == 1, F.col("instant") * F.col("instants") - F.col("total_finishes")
    ).otherwise(started_before - (1 - F.col("instant")))
    return ends.join(totals, ["scope", "at"]).groupBy(*runs.columns).agg(
        F.sum(F.when(F.col("scope") == "all", share)).alias("overlapping_runs"),
        F.sum(F.when(F.col("scope") != "all", share)).alias("overlapping_same_type"),
    )
