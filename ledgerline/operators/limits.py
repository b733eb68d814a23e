"""What each possible amount limit would have flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize, small_side

_SUMS = ("flagged", "caught", "caught_money")


def flag_limits(snapshot: DataFrame) -> DataFrame:
    """For every type and distinct amount: what a limit at this amount flags, and how much fraud that catches.

    Rows are first summed per type and amount. These sums are sorted over all
    tasks by range; each range adds up its own rows, and one row per range says
    what lies above it, so a type with most of the amounts is spread over many
    tasks. ``recall`` is null for types without fraud.
    """
    is_fraud = F.col("isfraud") == 1
    amounts = snapshot.groupBy("type", F.col("amount").alias("limit_amount")).agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(is_fraud).alias("caught"),
        F.coalesce(F.sum(F.when(is_fraud, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("caught_money"),
    )
    ranges = materialize(amounts.repartitionByRange("type", "limit_amount").withColumn("range", F.spark_partition_id()))
    sums = ranges.groupBy("type", "range").agg(*(F.sum(c).alias(c) for c in _SUMS))
    higher = Window.partitionBy("type").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    above = small_side(
        sums.select(
            "type", "range",
            *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in _SUMS),
            F.sum("caught").over(Window.partitionBy("type")).alias("frauds"),
        )
    )
    down_to = Window.partitionBy("type", "range").orderBy(F.desc("limit_amount")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged, caught, money = (F.col(f"{c}_above") + F.col(f"{c}_here") for c in _SUMS)
    return (
        ranges.withColumns({f"{c}_here": F.sum(c).over(down_to) for c in _SUMS})
        .join(above, ["type", "range"])
        .select(
            "type", "limit_amount",
            flagged.alias("flagged_count"), caught.alias("caught_count"), money.cast("decimal(28,2)").alias("caught_amount"),
            (caught / flagged).alias("hit_rate"), F.try_divide(caught, F.col("frauds")).alias("recall"),
        )
    )
