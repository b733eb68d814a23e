"""Dense 1-based positions in a total order, without a single-task window.

A global ``row_number()`` moves every row into one task. Instead:

1. range-partition by the order and sort within partitions, so partition i
   holds a contiguous slice of the order, sorted;
2. tag each row with its partition id and its index inside the partition
   (``monotonically_increasing_id`` minus the partition's base), and
   checkpoint, which fixes both against recomputation;
3. count rows per partition, turn the counts into offsets with a window over
   one row per partition, and broadcast that tiny table back.

Position = offset of the partition + index inside it + 1. Rows that tie on
every order column are interchangeable, so any order among them is correct.
Rows equal in every order column share a partition, so give an order that
tells most rows apart.

File ordinals work the same way from the scan's own splits: rows of one
split arrive in file order, so a row's place in its file is the rows of the
file's earlier splits plus its index inside its split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize, small_side

_PART = "__part"
_INDEX = "__index"


def _partition_index() -> tuple[Column, Column]:
    part = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    return part, index


def with_positions(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` with a dense 1-based ``name`` column following ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, index = _partition_index()
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, part)
        .withColumn(_INDEX, index)
    )
    offsets = _offsets(tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rows")), _PART)
    return (
        tagged.join(offsets, _PART)
        .withColumn(name, F.col("__offset") + F.col(_INDEX) + 1)
        .drop(_PART, _INDEX, "__offset")
    )


def with_running_totals(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """``df``, one row per ``group`` and ``order``, with ``total_<value>``: each value's sum over the group up to the row.

    Works like ``with_positions``: totals inside ranges of the order, plus the
    totals of the group's earlier ranges, so one large group is spread over tasks.
    """
    tagged = materialize(df.repartitionByRange(group, order).withColumn(_PART, F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    bases = small_side(
        tagged.groupBy(group, _PART)
        .agg(*(F.sum(v).alias(v) for v in values))
        .select(group, _PART, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}") for v in values))
    )
    inside = Window.partitionBy(group, _PART).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return tagged.join(bases, [group, _PART]).select(
        *df.columns, *((F.sum(v).over(inside) + F.col(f"__{v}")).alias(f"total_{v}") for v in values)
    )


def _offsets(counts: DataFrame, key: str | list[str], order: list[str] | None = None) -> DataFrame:
    """Start offset of each group: rows of all groups before it.

    The window runs over one row per group (partition or split), never over
    data rows.
    """
    keys = [key] if isinstance(key, str) else key
    before = Window.orderBy(*(order or keys)).rowsBetween(Window.unboundedPreceding, -1)
    return small_side(
        counts.select(*keys, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    )


def file_split_columns() -> list[Column]:
    """The file path and split start of each scanned row, as ``__path`` and
    ``__block``; select them where the scan is defined (a stream, say) when
    the rows are numbered later."""
    return [
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
    ]


def with_file_ordinals(scan: DataFrame, name: str = "ordinal") -> tuple[DataFrame, int]:
    """Number the rows of a file scan 1..N in (file path, line) order; also
    returns N.

    ``scan`` comes straight from a file source, or already carries the
    columns of ``file_split_columns``. Each split is read in file order by
    one task, so an index inside the split is the row's line offset within
    the split. Only one row per split is aggregated and broadcast back; the
    data rows are never shuffled.

    The tagged rows are checkpointed before they are counted: split
    boundaries follow the cluster's size, so a second scan could cut the
    files elsewhere once executors join or leave.
    """
    part, index = _partition_index()
    located = [] if "__path" in scan.columns else file_split_columns()
    tagged = materialize(scan.select("*", *located, part.alias(_PART), index.alias(_INDEX)))
    splits = tagged.groupBy("__path", "__block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min(_INDEX).alias("__first")
    )
    offsets = _split_offsets(splits)
    total = offsets.agg(F.max(F.col("__offset") + F.col("__rows"))).first()[0] or 0
    joined = tagged.join(offsets.drop("__rows"), ["__path", "__block"])
    numbered = joined.withColumn(name, F.col("__offset") + (F.col(_INDEX) - F.col("__first")) + 1).drop(
        "__path", "__block", _PART, _INDEX, "__offset", "__first"
    )
    return numbered, int(total)


def _split_offsets(splits: DataFrame) -> DataFrame:
    before = Window.orderBy("__path", "__block").rowsBetween(Window.unboundedPreceding, -1)
    return small_side(
        splits.select(
            "__path",
            "__block",
            "__first",
            "__rows",
            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
        )
    )
