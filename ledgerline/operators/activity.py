"""Distinct active accounts of any period, from small stored summaries of each day.

A summary is a HyperLogLog sketch. Sketches of the same day from different
loads merge into what one sketch of all rows would be, in any order, and adding
the same rows again changes nothing; so loads can be added, or retried, without
reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import append_table, read_table, rewrite_table

SUMMARY_SCHEMA = T.StructType([T.StructField("transaction_day", T.LongType()), T.StructField("senders", T.BinaryType())])
#: 2^14 registers: a standard error of 0.8 % in at most some 16 KB a day.
_PRECISION = 14


def add_daily_senders(snapshot: DataFrame, summaries: str) -> None:
    """Add the senders of a load's ``snapshot`` rows to the table ``summaries``: one row for each of its days."""
    days = snapshot.groupBy(F.col("transaction_day").cast("long").alias("transaction_day"))
    append_table(days.agg(F.hll_sketch_agg("nameorig", F.lit(_PRECISION)).alias("senders")), summaries)


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("transaction_day").agg(F.hll_union_agg("senders").alias("senders"))


def merge_daily_senders(spark: SparkSession, summaries: str) -> None:
    """Merge the summaries of many loads into one row per day."""
    rewrite_table(spark, summaries, SUMMARY_SCHEMA, _merged)


def active_accounts(spark: SparkSession, summaries: str, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """(transaction_day, active_<n>d, ...): about how many accounts sent money in the ``n`` days up to each day with rows."""
    days = _merged(read_table(spark, summaries, SUMMARY_SCHEMA))
    until = F.explode(F.sequence("transaction_day", F.col("transaction_day") + max(periods) - 1)).alias("until")
    counted = days.select("transaction_day", "senders", until).groupBy("until").agg(
        F.bool_or(F.col("transaction_day") == F.col("until")).alias("present"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("transaction_day") > F.col("until") - n, F.col("senders"))))
            .cast("double")
            .alias(f"active_{n}d")
            for n in periods
        ),
    )
    return counted.where("present").select(F.col("until").alias("transaction_day"), *(f"active_{n}d" for n in periods))
