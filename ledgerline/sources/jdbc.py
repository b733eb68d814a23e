"""Relational tables over JDBC: parallel range reads and staged replacement.

Reads split the key range into ``partitions`` ranges, one JDBC query per
task, so a large table is not pulled through a single connection; a bounded
incremental read passes its range as a ``WHERE`` clause of the query itself
so the database uses its index. Writes go in parallel batches (one
connection per task, ``batchsize`` rows per INSERT batch).

Replacing a table writes a staging table first and then swaps names in one
transaction on the driver, so a failed load leaves the previous table
readable (on databases with transactional DDL, such as PostgreSQL).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    key: str = "id",
    partitions: int = 8,
    where: str | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` (optionally ``where``-bounded) in key-range partitions."""
    source = f"(SELECT * FROM {table}{' WHERE ' + where if where else ''}) AS src"
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT min({key}) AS lo, max({key}) AS hi FROM {source}", **properties)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=source, fetchsize=str(fetch_size), **properties)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(partitions))
        .load()
    )


def append_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 5000) -> None:
    """Insert ``df`` into ``table`` in parallel batches, creating it if absent."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **properties)
        .mode("append")
        .save()
    )


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def replace_rows(
    df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 5000, exists: bool = True
) -> None:
    """Replace ``table``'s contents with ``df`` through a staging table.

    The staging table is loaded in parallel; only when every task has
    committed are the names swapped, in one transaction. ``exists`` says
    whether there is a current table to retire.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    retired = f"{table}_retired_{uuid.uuid4().hex[:8]}"
    df.write.format("jdbc").options(url=url, dbtable=staging, batchsize=str(batch_size), **properties).mode(
        "errorifexists"
    ).save()
    short = table.split(".")[-1]
    statements = [f"ALTER TABLE {table} RENAME TO {retired.split('.')[-1]}"] if exists else []
    statements.append(f"ALTER TABLE {staging} RENAME TO {short}")
    _execute(df.sparkSession, url, properties, statements)
