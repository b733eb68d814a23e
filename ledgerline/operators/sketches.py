"""Approximate and sampled summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both are mergeable aggregate buffers of fixed size, so each task
ships a small sketch instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import TRANSACTION_TYPES


def approx_distinct_senders_daily(snapshot: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct originating accounts per day (HyperLogLog++)."""
    return snapshot.groupBy("transaction_day").agg(
        F.approx_count_distinct("nameorig", relative_sd).cast("double").alias("approx_accounts")
    )


def approx_amount_quantiles(
    snapshot: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate amount percentiles per type; rank error about 1/accuracy."""
    q = F.percentile_approx(F.col("amount").cast("double"), list(quantiles), accuracy)
    names = [f"p{round(x * 100):d}" for x in quantiles]
    return snapshot.groupBy("type").agg(q.alias("q")).select(
        "type", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    These are the keys to salt or split before joining or grouping on
    ``key``. Counts are exact. The row total is one scalar fetched first;
    nothing else reaches the driver.
    """
    total = df.count()
    counts = key_counts(df, key)
    return counts.where(F.col("approx_count") >= F.lit(min_share * total)).select(key, "approx_count")


def stratified_sample(
    df: DataFrame, fraction: float = 0.01, seed: int = 17, strata: list[str] | None = None
) -> DataFrame:
    """Bernoulli sample keeping each row with ``fraction`` within every type."""
    fractions = {t: fraction for t in (strata or TRANSACTION_TYPES)}
    return df.sampleBy("type", fractions, seed)
