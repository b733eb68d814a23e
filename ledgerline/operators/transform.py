"""The publishing transform: validate landing rows and add derived columns.

Every operator here is row-local, so a whole chain compiles to one
Filter + Project inside a single whole-stage-codegen span, with the
comparisons pushed into the Parquet scan. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.enrich import enrichment_columns
from ledgerline.functions.validity import broken_rules, is_valid, rules
from ledgerline.schema import LANDING_COLUMNS, SNAPSHOT_COLUMNS


def valid_rows(landing: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Landing rows that pass every validity rule, unchanged."""
    return landing.where(is_valid(types))


def enrich(valid: DataFrame) -> DataFrame:
    """Add balance changes, hour, day and amount category.

    Apply only to validated rows: a null amount would otherwise be 'Massive'.
    """
    return valid.withColumns(enrichment_columns())


def snapshot_rows(landing: DataFrame, types: list[str] | None = None) -> DataFrame:
    """The rows a snapshot publishes: valid landing rows plus derived columns."""
    return enrich(valid_rows(landing, types)).select(*SNAPSHOT_COLUMNS)


def rejected_rows(landing: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Landing rows the transform drops, each with every rule it breaks."""
    return (
        landing.where(~is_valid(types))
        .select(*LANDING_COLUMNS, broken_rules(types).alias("reasons"))
    )


def reject_reason_counts(landing: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Rows per broken rule (every rule, zero included) plus the valid rows.

    One scan with a global aggregate: each task keeps fifteen counters and
    only those partial counters are merged.
    """
    counters = [F.count_if(broken).alias(name) for name, broken in rules(types)]
    counters.append(F.count_if(is_valid(types)).alias("valid"))
    totals = landing.agg(*counters)
    names = [name for name, _ in rules(types)] + ["valid"]
    return totals.unpivot([], names, "reason", "row_count").select(
        "reason", F.col("row_count").cast("bigint").alias("row_count")
    )


def reject_reasons_by_batch(landing: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Rows per (load batch, broken rule), plus each batch's valid rows.

    Every row yields its broken rule names, or ``'valid'``, through one
    ``explode``; only pairs that occur are listed. The null batch is one
    batch.
    """
    reasons = F.when(is_valid(types), F.array(F.lit("valid"))).otherwise(broken_rules(types))
    return (
        landing.select("batch_id", F.explode(reasons).alias("reason"))
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
