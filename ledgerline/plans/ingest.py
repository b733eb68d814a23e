"""Ingest headered CSV exports into the typed landing table.

The exports are read recursively as text, headers matched in any letter
case, and the eleven data columns parsed leniently (see
``ledgerline.functions.coerce``). Lines are numbered in (file path, line)
order from the scan's own splits, without sorting or shuffling the lines,
and an ``offset``/``limit`` slice of that order becomes one load batch:

* ``replace``: the landing table is replaced and ids restart at 1;
* ``append``: ids continue from the table's largest id; existing files are
  not touched.

The landing table is partitioned by ``batch_id``, here and in streamed loads
(``ledgerline.streaming.jobs``), so both can load the same table. Loads of one
table must not overlap, as each continues from the largest id it finds.

Every violation (missing columns, a type over 32 or a name over 64
characters, a number too large for its column) fails the load before
anything becomes visible: the header is checked first, and row checks run
inside the write job, which commits nothing when a task fails.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.coerce import plain_timestamp
from ledgerline.operators.bounded import small_side
from ledgerline.operators.ordinal import file_split_columns, with_file_ordinals
from ledgerline.operators.quality import rows_by_batch
from ledgerline.operators.raw import lower_case_columns, slice_bounds, typed_columns
from ledgerline.schema import DATA_COLUMNS, LANDING_COLUMNS, LANDING_SCHEMA
from ledgerline.sources.tables import append_table, read_table, replace_table


@dataclass
class IngestResult:
    """Outcome of one load: its batch, rows loaded, first id, the table's
    total rows, rows per batch, and the loaded rows."""

    batch_id: str
    rows_loaded: int
    first_id: int
    total_rows: int
    rows_by_batch: DataFrame
    loaded: DataFrame


CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "inferSchema": False,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def read_exports(
    spark: SparkSession, path: str | list[str], pattern: str = "*.csv", line_breaks_in_fields: bool = False
) -> DataFrame:
    """All CSV exports under ``path``, every field as text.

    Every file's header is checked against the first file's (letter case
    aside), so a file with columns in another order fails the read instead
    of shifting values into the wrong columns. With ``line_breaks_in_fields``
    quoted fields may hold line breaks; each file is then read by one task, as
    it can't be split at line ends.
    """
    options = {**CSV_OPTIONS, "multiLine": line_breaks_in_fields}
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern, **options).csv(path)


def require_columns(columns: list[str]) -> None:
    """Fail naming every required data column the header lacks."""
    missing = [c for c in DATA_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _number_lines(
    spark: SparkSession, scan: DataFrame, low: int, high: int | None, line_breaks_in_fields: bool
) -> tuple[DataFrame, int]:
    """Lines with their 1-based ``ordinal`` in (path, line) order, and the total.

    Loading everything numbers the whole scan from its splits. A slice
    first counts lines per file (one row per file), keeps the files whose
    lines cross the slice, and numbers only their lines, offset by the
    lines of all earlier files, so the files outside the slice are parsed
    once rather than twice.
    """
    if low == 0 and high is None:
        return with_file_ordinals(scan, "ordinal")
    per_file = scan.select(*file_split_columns()).groupBy("__path").agg(F.count(F.lit(1)).alias("__lines"))
    before = Window.orderBy("__path").rowsBetween(Window.unboundedPreceding, -1)
    starts = small_side(
        per_file.select("__path", "__lines", F.coalesce(F.sum("__lines").over(before), F.lit(0)).alias("__start"))
    )
    total = int(starts.agg(F.sum("__lines")).first()[0] or 0)
    overlap = F.col("__start") + F.col("__lines") > F.lit(low)
    if high is not None:
        overlap = overlap & (F.col("__start") < F.lit(high))
    touched = starts.where(overlap).select("__path", "__start").collect()
    if not touched:
        return scan.limit(0).withColumn("ordinal", F.lit(0).cast("bigint")), total
    first = min(r["__start"] for r in touched)
    subset = read_exports(spark, [r["__path"] for r in touched], "*", line_breaks_in_fields)
    require_columns([c.lower() for c in subset.columns])
    numbered, _ = with_file_ordinals(subset, "ordinal")
    return numbered.withColumn("ordinal", F.col("ordinal") + F.lit(int(first))), total


LOAD_PARTITION = "batch_id"


def largest_id(spark: SparkSession, landing_path: str, apart_from: str | None = None) -> int:
    """The landing table's largest id (0 if it has no rows), leaving out the batch ``apart_from``."""
    rows = read_table(spark, landing_path, LANDING_SCHEMA)
    if apart_from is not None:
        rows = rows.where(~F.col(LOAD_PARTITION).eqNullSafe(F.lit(apart_from)))
    return int(rows.agg(F.max("id")).first()[0] or 0)


def ingest_exports(
    spark: SparkSession,
    exports_path: str,
    landing_path: str,
    mode: str = "replace",
    offset: int = 0,
    limit: int | None = None,
    batch_id: str | None = None,
    loaded_at: dt.datetime | None = None,
    line_breaks_in_fields: bool = False,
) -> IngestResult:
    """Load a slice of the exports as one batch; see the module docstring and ``read_exports``."""
    if mode not in ("replace", "append"):
        raise ValueError("mode is 'replace' or 'append'")
    batch = batch_id or str(uuid.uuid4())
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scan = read_exports(spark, exports_path, line_breaks_in_fields=line_breaks_in_fields)
    if not scan.columns:
        raise ValueError(f"no CSV export found under {exports_path}")
    require_columns([c.lower() for c in scan.columns])

    low, high = slice_bounds(offset, limit)
    numbered, total = _number_lines(spark, scan, low, high, line_breaks_in_fields)
    if total <= low or (high is not None and high <= low):
        raise ValueError(f"no export line in the slice after line {low} of {total}")
    base = largest_id(spark, landing_path) if mode == "append" else 0
    in_slice = F.col("ordinal") > F.lit(low)
    if high is not None:
        in_slice = in_slice & (F.col("ordinal") <= F.lit(high))
    lowered = lower_case_columns(numbered.where(in_slice))
    typed = lowered.select(
        (F.col("ordinal") - F.lit(low) + F.lit(base)).cast("bigint").alias("id"),
        *typed_columns(lowered, check_lengths=True),
        F.lit(batch).alias("batch_id"),
        plain_timestamp(stamp).alias("loaded_at"),
    ).select(*LANDING_COLUMNS)
    rows_loaded = min(total, high) - low if high is not None else total - low
    if mode == "replace":
        replace_table(typed, landing_path, [LOAD_PARTITION])
    else:
        append_table(typed, landing_path, [LOAD_PARTITION])
    landing = read_table(spark, landing_path, LANDING_SCHEMA)
    return IngestResult(
        batch_id=batch,
        rows_loaded=rows_loaded,
        first_id=base + 1,
        total_rows=landing.count(),
        rows_by_batch=rows_by_batch(landing),
        loaded=landing.where(F.col("id") > F.lit(base)),
    )
