"""Reports over published transactions (the snapshot rows).

Each report is one hash aggregation. Spark aggregates partially inside each
map task before the shuffle, so a hot key (one payee receiving a tenth of
all rows) reaches the reducer as one partial row per task, not as its rows.
Sums of money stay decimal and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _money_sum(column: str) -> F.Column:
    return F.sum(column)


def _fraud_count() -> F.Column:
    return F.count_if(F.col("isfraud") == 1).cast("bigint")


def daily_category_totals(snapshot: DataFrame) -> DataFrame:
    """Rows and money per simulated day and amount category."""
    return snapshot.groupBy("transaction_day", "amount_category").agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total_amount")
    )


def hourly_type_volume(snapshot: DataFrame) -> DataFrame:
    """Volume, value and fraud cases per hour of day (all days) and type."""
    return snapshot.groupBy("transaction_hour", "type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _money_sum("amount").alias("total_amount"),
        _fraud_count().alias("fraud_count"),
    )


def fraud_rate_by_type(snapshot: DataFrame) -> DataFrame:
    """Share and money of fraud-labelled rows per transaction type.

    ``fraud_amount`` is null for a type without fraud rows, as a SQL sum
    over no rows is.
    """
    fraud = F.col("isfraud") == 1
    return (
        snapshot.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _fraud_count().alias("fraud_count"),
            F.sum(F.when(fraud, F.col("amount"))).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    )


def fraud_rate_by_category(snapshot: DataFrame) -> DataFrame:
    """Share of fraud-labelled rows per amount category."""
    return (
        snapshot.groupBy("amount_category")
        .agg(F.count(F.lit(1)).alias("txn_count"), _fraud_count().alias("fraud_count"))
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    )


def flag_confusion(snapshot: DataFrame) -> DataFrame:
    """Rows and money per (fraud label, source-system flag) pair."""
    return snapshot.groupBy("isfraud", "isflaggedfraud").agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total_amount")
    )


def account_outflow_totals(snapshot: DataFrame) -> DataFrame:
    """What each originating account sends, with its first and last step."""
    return snapshot.groupBy("nameorig").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _money_sum("amount").alias("total_amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def top_destinations(snapshot: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` destinations receiving the most money, ties by name.

    ``orderBy`` + ``limit`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps its best ``n``, so only
    ``n`` rows per task reach the final merge. Numbering those ``n`` rows
    afterwards is a window over at most ``n`` rows.
    """
    totals = snapshot.groupBy("namedest").agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total_amount")
    )
    top = totals.orderBy(F.col("total_amount").desc(), F.col("namedest").asc()).limit(n)
    order = Window.orderBy(F.col("total_amount").desc(), F.col("namedest").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "namedest", "txn_count", "total_amount"
    )


def destination_inflow_daily(snapshot: DataFrame) -> DataFrame:
    """Money received per destination and day, very large payees included."""
    return snapshot.groupBy("namedest", "transaction_day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _money_sum("amount").alias("total_amount"),
        F.sum("balance_change_dest").alias("balance_change"),
    )


def account_daily_net(snapshot: DataFrame) -> DataFrame:
    """Net daily balance movement per account over both sides of each row.

    Each row yields its sending and its receiving contribution through one
    ``explode``, so the table is scanned once rather than unioned with
    itself.
    """
    sides = F.array(
        F.struct(
            F.col("nameorig").alias("account"),
            F.col("balance_change_orig").alias("change"),
            F.lit(1).alias("is_out"),
        ),
        F.struct(
            F.col("namedest").alias("account"),
            F.col("balance_change_dest").alias("change"),
            F.lit(0).alias("is_out"),
        ),
    )
    flat = snapshot.select("transaction_day", F.explode(sides).alias("side")).select(
        "transaction_day", "side.account", "side.change", "side.is_out"
    )
    return flat.groupBy("account", "transaction_day").agg(
        F.count_if(F.col("is_out") == 1).cast("bigint").alias("out_count"),
        F.count_if(F.col("is_out") == 0).cast("bigint").alias("in_count"),
        F.sum("change").alias("net_change"),
    ).select("account", "transaction_day", "out_count", "in_count", "net_change")


def new_accounts_per_day(snapshot: DataFrame) -> DataFrame:
    """Originating accounts per day of their first valid transaction."""
    first = snapshot.groupBy("nameorig").agg(F.min("transaction_day").alias("transaction_day"))
    return first.groupBy("transaction_day").agg(F.count(F.lit(1)).alias("new_accounts"))


def step_gaps(snapshot: DataFrame) -> DataFrame:
    """Hourly steps from 0 to the last published step with no transaction.

    The candidate steps come from ``spark.range`` (one row per hour of the
    covered period) and the present steps are de-duplicated before the
    anti-join, so neither side carries transaction rows.
    """
    spark = snapshot.sparkSession
    present = snapshot.select("step").distinct()
    last = present.agg(F.max("step")).first()[0]
    if last is None:
        return spark.createDataFrame([], "step int")
    hours = spark.range(0, int(last) + 1).select(F.col("id").cast("int").alias("step"))
    return hours.join(present, "step", "left_anti")
