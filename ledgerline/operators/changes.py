"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """The rows in which two versions of a table differ, each with its ``change``.

    'added' and 'removed' are rows whose key only one version has; a row with
    other values gives two, 'before' and 'after'. Nulls are equal and text is
    compared exactly. The older version without its 'removed' and 'before' rows,
    plus the 'added' and 'after' ones, is the newer version. Keys must be unique
    and not null in both; both versions need the same columns.
    """
    columns = newer.columns
    before = older.select(F.col(key).alias("at"), F.struct(*columns).alias("old"))
    after = newer.select(F.col(key).alias("at"), F.struct(*columns).alias("new"))
    differing = before.join(after, "at", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    gone = F.when(F.col("new").isNull(), "removed").otherwise("before")
    come = F.when(F.col("old").isNull(), "added").otherwise("after")
    sides = F.array(F.struct(gone.alias("change"), F.col("old").alias("row")), F.struct(come.alias("change"), F.col("new").alias("row")))
    return differing.select(F.explode(sides).alias("side")).where("side.row is not null").select("side.change", "side.row.*")
