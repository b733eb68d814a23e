"""Data-quality checks and repairs on the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.validity import broken_rules, is_valid
from ledgerline.operators.transform import valid_rows
from ledgerline.schema import DATA_COLUMNS, LANDING_COLUMNS, NAME_MAX_CHARS, TRANSACTION_TYPES, TYPE_MAX_CHARS


def constraint_violations(
    landing: DataFrame, type_max: int = TYPE_MAX_CHARS, name_max: int = NAME_MAX_CHARS
) -> DataFrame:
    """Rows breaking the landing table's declared constraints.

    ``violations`` names each offending column once, in table order: a
    required value is missing, or a string is longer (in characters) than
    its declared limit.
    """
    limits = {"type": type_max, "nameorig": name_max, "namedest": name_max}
    flags = []
    for name in DATA_COLUMNS:
        c = F.col(name)
        broken = c.isNull()
        if name in limits:
            broken = broken | (F.length(c) > F.lit(limits[name]))
        flags.append(F.when(broken, F.lit(name)))
    found = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        landing.select("id", found.alias("violations"))
        .where(F.size("violations") > 0)
    )


def enforce_constraints(
    rows: DataFrame, type_max: int = TYPE_MAX_CHARS, name_max: int = NAME_MAX_CHARS
) -> DataFrame:
    """Typed landing rows, failing the job on a constraint violation.

    A null in a required column or an over-long string raises inside the
    task that meets it, so a write of the result commits nothing. Rows typed
    from text by the ingest parser never hold nulls; this guards rows typed
    elsewhere.
    """
    limits = {"type": type_max, "nameorig": name_max, "namedest": name_max}
    checked = {}
    for name in DATA_COLUMNS:
        c = F.col(name)
        value = F.when(c.isNull(), F.raise_error(F.lit(f"required column {name} is null"))).otherwise(c)
        if name in limits:
            value = F.when(
                F.length(c) > F.lit(limits[name]),
                F.raise_error(F.lit(f"column {name} is longer than {limits[name]} characters")),
            ).otherwise(value)
        checked[name] = value.alias(name)
    return rows.select(*[checked.get(c, F.col(c)) for c in rows.columns])


def duplicate_groups(landing: DataFrame) -> DataFrame:
    """Transactions stored more than once (equal in all eleven data columns).

    Grouping treats nulls as equal and compares text exactly. Only the ids
    leave the map side; rows of groups that turn out single are discarded
    after the partial counts meet.
    """
    grouped = landing.groupBy(*DATA_COLUMNS).agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.collect_list("id").alias("ids"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "first_id", "copies", F.sort_array("ids").alias("ids")
    )


def duplicate_members(landing: DataFrame) -> DataFrame:
    """Long form of ``duplicate_groups``: one (first_id, id) row per copy.

    Group sizes are counted with map-side partial aggregation, and only
    groups with copies are joined back (null-safe on the eleven columns), so
    no group's ids are ever gathered into one row; a very large group is a
    skewed join key that adaptive execution splits.
    """
    groups = (
        landing.groupBy(*DATA_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    on = [landing[c].eqNullSafe(groups[c]) for c in DATA_COLUMNS]
    return landing.join(groups, on).select("first_id", landing["id"].alias("id"))


def dedup_transactions(landing: DataFrame) -> DataFrame:
    """One row per distinct transaction: the first loaded copy, unchanged.

    The eleven data columns are the grouping key, and ``min_by`` picks the
    batch columns of the smallest id, so the whole row is rebuilt from one
    aggregation with map-side combining and no join back.
    """
    kept = landing.groupBy(*DATA_COLUMNS).agg(
        F.min("id").alias("id"),
        F.min_by("batch_id", "id").alias("batch_id"),
        F.min_by("loaded_at", "id").alias("loaded_at"),
    )
    return kept.select(*LANDING_COLUMNS)


def drained_accounts(landing: DataFrame) -> DataFrame:
    """Transfers and cash-outs that move an origin's whole positive balance."""
    drained = (
        F.col("type").isin("TRANSFER", "CASH_OUT")
        & (F.col("oldbalanceorg") > 0)
        & (F.col("amount") == F.col("oldbalanceorg"))
        & (F.col("newbalanceorig") == 0)
    )
    return valid_rows(landing).where(drained).select(
        "id", "step", "type", "nameorig", "namedest", "amount", "isfraud"
    )


def balance_mismatch(landing: DataFrame) -> DataFrame:
    """Valid rows whose origin balance does not move by the amount.

    A cash-in adds the amount; every other type subtracts it, floored at 0.
    """
    old, amount = F.col("oldbalanceorg"), F.col("amount")
    expected = F.when(F.col("type") == "CASH_IN", old + amount).otherwise(
        F.greatest(old - amount, F.lit(0).cast("decimal(19,2)"))
    ).cast("decimal(19,2)")
    return (
        valid_rows(landing)
        .withColumn("expected_balance", expected)
        .where(F.col("newbalanceorig") != F.col("expected_balance"))
        .select(
            "id",
            "type",
            "amount",
            "oldbalanceorg",
            "newbalanceorig",
            "expected_balance",
            (F.col("newbalanceorig") - F.col("expected_balance")).cast("decimal(20,2)").alias("difference"),
        )
    )


def table_counts(landing: DataFrame) -> DataFrame:
    """Landing rows and the rows a snapshot would publish, in one scan."""
    totals = landing.agg(
        F.count(F.lit(1)).alias("landing"), F.count_if(is_valid()).cast("bigint").alias("snapshot")
    )
    return totals.unpivot([], ["landing", "snapshot"], "table_name", "row_count")


def rows_by_batch(landing: DataFrame) -> DataFrame:
    """Rows per load batch (null batch is one group), largest first."""
    return (
        landing.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("batch_id").asc_nulls_first())
    )


def type_repair_candidates(landing: DataFrame) -> DataFrame:
    """Rejected rows whose only fault is the type's letter case or padding.

    Grouped by the type text as stored, with the accepted type it would
    become after trimming spaces and upper-casing; these rows are
    recoverable by fixing the export rather than lost data.
    """
    repaired = F.upper(F.trim(F.col("type")))
    only_type = (F.size("reasons") == 1) & (F.col("reasons")[0] == F.lit("type_unknown"))
    return (
        landing.where(~is_valid())
        .select("type", "amount", broken_rules().alias("reasons"), repaired.alias("repaired_type"))
        .where(only_type & F.col("repaired_type").isin(TRANSACTION_TYPES))
        .groupBy("type", "repaired_type")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("total_amount"))
    )
