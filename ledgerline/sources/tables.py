"""Parquet tables with safe replacement, appends and partition replacement.

A table is a folder. A plain Parquet folder is read as it is. A table that is
*replaced* keeps each full write in its own version folder
(``v-<sequence>-<random>``, the sequence one above any existing version);
Spark writes ``_SUCCESS`` into a folder only when its write job commits, so
readers take the committed version with the highest sequence. A
replacement that fails half-way therefore leaves the previous version
readable, and a replacement never has to delete the data it supersedes.
Old versions stay until an operator archives them.

Appends add files to the live folder. Increments that must be retried safely
go to their own partition and are rewritten with dynamic partition overwrite,
which touches only the partitions present in the written DataFrame.

Text columns that partition a table stay data columns: as folder names null and
'' would be one, and '001' would read back as a number. Each gets a partition
column ``<name>_key`` instead, whose folder tells all values apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _version_number(name: str) -> int:
    return int(name[len(VERSION_PREFIX):].split("-", 1)[0])


def _versions(spark: SparkSession, path: str, committed_only: bool) -> list[str]:
    """Version folder names of the table, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if not committed_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                names.append(name)
    return sorted(names, key=_version_number)


def _committed_versions(spark: SparkSession, path: str) -> list[str]:
    return _versions(spark, path, committed_only=True)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of a replaced table's committed versions, oldest first; earlier ones stay readable."""
    return [f"{path.rstrip('/')}/{name}" for name in _committed_versions(spark, path)]


def live_folder(spark: SparkSession, path: str) -> str:
    """Folder holding the table's current rows: its newest committed version,
    or the table folder itself when it was never replaced."""
    versions = _committed_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else path


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read the current rows of a table.

    With ``schema``, a table that does not exist yet reads as empty, and
    partition columns keep their declared types instead of inferred ones.
    """
    folder = live_folder(spark, path)
    if schema is not None and not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(folder)
    if columns is not None:
        df = df.select(*columns)
    elif schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def _keyed(df: DataFrame, partition_by: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with a key for each text column in ``partition_by``, and the columns to partition by."""
    text = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    keys = {f"{c}_key": F.coalesce(F.concat(F.lit("is-"), F.col(c)), F.lit("none")) for c in text}
    return df.withColumns(keys), [f"{c}_key" if c in text else c for c in partition_by]


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the table's new contents; returns the version folder.

    The rows go to a new version folder and become visible only when the
    write job commits, so a failure leaves the previous contents in place.
    """
    spark = df.sparkSession
    existing = _versions(spark, path, committed_only=False)
    number = (_version_number(existing[-1]) + 1) if existing else 1
    version = f"{VERSION_PREFIX}{number:012d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    df, columns = _keyed(df, partition_by or [])
    writer = df.write.mode("errorifexists")
    if columns:
        writer = writer.partitionBy(*columns)
    writer.parquet(target)
    return target


def _require_partitions(spark: SparkSession, path: str) -> None:
    """Fail if the table has rows outside partitions: readers would no longer find them beside partitions."""
    folder = live_folder(spark, path)
    fs, hpath = _fs(spark, folder)
    if fs.exists(hpath) and any(s.isFile() and s.getPath().getName().endswith(".parquet") for s in fs.listStatus(hpath)):
        raise ValueError(f"the table at {path} is not partitioned; replace it with a partitioned copy first")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df``'s rows to the table, creating it on first use."""
    df, columns = _keyed(df, partition_by or [])
    writer = df.write.mode("append")
    if columns:
        _require_partitions(df.sparkSession, path)
        writer = writer.partitionBy(*columns)
    writer.parquet(live_folder(df.sparkSession, path))


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite exactly the partitions present in ``df``; others stay.

    Rerunning with the same rows leaves the same table, which makes retried
    increments and per-batch recomputation idempotent.
    """
    _require_partitions(df.sparkSession, path)
    df, columns = _keyed(df, partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(live_folder(df.sparkSession, path))
    )


def clear_partition(spark: SparkSession, path: str, column: str, value: object) -> None:
    """Empty the one partition ``column = value`` (null included) of a table partitioned by it.

    Dynamic overwriting touches only partitions that get rows, so a partition
    whose new contents are empty has to be named.
    """
    folder = live_folder(spark, path)
    if not path_exists(spark, folder):
        return
    rows = spark.read.parquet(folder)
    if f"{column}_key" in rows.columns:
        column, value = f"{column}_key", "none" if value is None else f"is-{value}"
    held = rows.where(F.col(column).eqNullSafe(F.lit(value)))
    located = held.select(F.col("_metadata.file_path")).first()
    if located is not None:
        own = unquote(located[0].rsplit("/", 1)[0])
        spark.createDataFrame([], held.drop(column).schema).write.mode("overwrite").parquet(own)


def rewrite_table(
    spark: SparkSession, path: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame], files: int = 1
) -> str:
    """Publish an append-only table's rows, as ``change`` returns them, as a new version of ``files`` files.

    Later appends go to the new version. Files that were appended to the old
    one while it was being rewritten are changed and carried over as well.
    """
    old = live_folder(spark, path)
    rows = read_table(spark, path, schema)
    seen = set(rows.inputFiles())
    version = replace_table(change(rows).coalesce(files), path)
    if path_exists(spark, old):
        missed = sorted(set(spark.read.schema(schema).parquet(old).inputFiles()) - seen)
        if missed:
            change(spark.read.schema(schema).parquet(*missed)).write.mode("append").parquet(version)
    return version


def compact_table(spark: SparkSession, path: str, schema: T.StructType, files: int = 1) -> str:
    """Rewrite an append-only table's current rows into ``files`` files.

    Tables that grow one small append at a time (run events, mark saves)
    gain a file per append; compaction publishes their rows as a new
    version. Earlier files are left in place and are no longer read.
    """
    return rewrite_table(spark, path, schema, lambda rows: rows, files)
