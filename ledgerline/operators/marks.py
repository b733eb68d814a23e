"""High-water marks: saved cursor values over a column of the landing table.

The mark store is append-only: every save is a new row with a ``seq`` one
above the store's largest. Only ``seq`` orders saves (clocks drift), and
values are text to be read as integers, never compared as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schema import MARK_SCHEMA
from ledgerline.sources.tables import append_table, compact_table, read_table, rewrite_table

MARK_TYPE = "column_int"


def mark_value() -> F.Column:
    """A save's text value read as an integer."""
    return F.col("value").cast("bigint")


def current_marks(saves: DataFrame) -> DataFrame:
    """Newest save of every mark name, with its value read as an integer."""
    newest = F.max_by(F.struct("entity", "expression", "value", "modified_time", "seq"), "seq")
    return (
        saves.groupBy("name")
        .agg(newest.alias("m"), F.count(F.lit(1)).alias("saves"))
        .select(
            "name",
            "m.entity",
            "m.expression",
            F.col("m.value").cast("bigint").alias("value"),
            "m.modified_time",
            "m.seq",
            "saves",
        )
    )


def mark_history(saves: DataFrame) -> DataFrame:
    """Every save with the previous value of the same name, repeats and clock anomalies."""
    by_name = Window.partitionBy("name").orderBy("seq")
    previous_value = F.lag(mark_value()).over(by_name)
    previous_time = F.lag("modified_time").over(by_name)
    return saves.select(
        "seq",
        "name",
        mark_value().alias("value"),
        previous_value.alias("previous_value"),
        F.coalesce(mark_value() == previous_value, F.lit(False)).alias("repeated"),
        F.coalesce(F.col("modified_time") < previous_time, F.lit(False)).alias("clock_back"),
        "modified_time",
    )


def bounded_read(source: DataFrame, cursor: str, low: int | None, high: int | None = None) -> DataFrame:
    """Rows whose cursor lies in ``(low, high]``; null cursors are never read.

    The bounds are literals, so they reach the Parquet scan as pushed
    filters and row groups outside the range are skipped.
    """
    c = F.col(cursor)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c > F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return source.where(cond)


class MarkStore:
    """Append-only table of mark saves at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def saves(self) -> DataFrame:
        """Every save, in no particular order (``seq`` orders them)."""
        return read_table(self.spark, self.path, MARK_SCHEMA)

    def lookup(self, name: str) -> tuple[int | None, int]:
        """(value of the newest save of ``name`` or None, next seq), in one pass."""
        row = self.saves().agg(
            F.max_by(mark_value(), F.when(F.col("name") == F.lit(name), F.col("seq"))).alias("value"),
            F.max("seq").alias("top"),
        ).first()
        value = None if row is None or row["value"] is None else int(row["value"])
        return value, int((row["top"] if row is not None else None) or 0) + 1

    def current(self, name: str) -> int | None:
        """Value of the newest save of ``name``, or None when never saved."""
        return self.lookup(name)[0]

    def newest_save(self, name: str) -> int:
        """The ``seq`` of the newest save of ``name``; 0 when never saved."""
        return int(self.saves().where(F.col("name") == F.lit(name)).agg(F.max("seq")).first()[0] or 0)

    def next_seq(self) -> int:
        """The ``seq`` the next save takes: one above the store's largest."""
        return self.lookup("")[1]

    def save(
        self,
        name: str,
        value: int,
        seq: int,
        entity: str,
        expression: str,
        description: str = "",
        when: dt.datetime | None = None,
    ) -> None:
        """Append one save of ``name`` with ``value`` under ``seq``."""
        row = (name, entity, expression, MARK_TYPE, str(value), description, when or _utc_now(), seq)
        append_table(self.spark.createDataFrame([row], MARK_SCHEMA).coalesce(1), self.path)

    def append(self, saves: DataFrame) -> None:
        """Append prepared save rows (the mark schema) in one write."""
        append_table(saves.select(*MARK_SCHEMA.fieldNames()), self.path)

    def retire(self, name: str, reason: str) -> None:
        """Describe every save of ``name`` by ``reason``; all saves stay, and doing it again changes nothing."""
        described = F.when(F.col("name") == F.lit(name), F.lit(reason)).otherwise(F.col("description"))
        rewrite_table(self.spark, self.path, MARK_SCHEMA, lambda saves: saves.withColumn("description", described))

    def compact(self, files: int = 1) -> None:
        """Gather the saves, one small file each, into ``files`` files."""
        compact_table(self.spark, self.path, MARK_SCHEMA, files)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def next_step_mark(landing: DataFrame, store: MarkStore, name: str, cursor: str = "step") -> DataFrame:
    """The save the incremental job would add next, or no row.

    ``rows_read`` counts every row above the current mark, valid or not, and
    ``new_value`` is their largest cursor value. The current mark and the
    next ``seq`` are scalar lookups in the small mark table; the landing
    side is one aggregate over the bounded read.
    """
    low, seq = store.lookup(name)
    read = bounded_read(landing, cursor, low).agg(
        F.max(cursor).cast("bigint").alias("new_value"), F.count(F.lit(1)).alias("rows_read")
    )
    return read.where(F.col("rows_read") > 0).select(
        F.lit(name).alias("name"),
        F.lit(low).cast("bigint").alias("old_value"),
        "new_value",
        "rows_read",
        F.lit(seq).cast("bigint").alias("seq"),
    )
