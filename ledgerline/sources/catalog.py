"""Reading the source tables of a deployment by name.

A deployment keeps one Parquet table per name in a folder:
``txn_landing`` (typed landing rows), ``txn_raw`` (export lines as text),
``job_events`` (run history events) and ``cursor_marks`` (saved
high-water marks). Reads are lazy, so filters and column pruning of the
queries built on top reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import LANDING_SCHEMA, MARK_SCHEMA, RUN_EVENT_SCHEMA

LANDING = "txn_landing"
RAW = "txn_raw"
RUN_EVENTS = "job_events"
MARKS = "cursor_marks"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the named table file in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed landing table (``txn_landing``)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, LANDING))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export lines (``txn_raw``), every field as text."""
    return load(spark, tables_dir, RAW)


def run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run history events (``job_events``)."""
    return spark.read.schema(RUN_EVENT_SCHEMA).parquet(table_path(tables_dir, RUN_EVENTS))


def marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved high-water marks (``cursor_marks``)."""
    return spark.read.schema(MARK_SCHEMA).parquet(table_path(tables_dir, MARKS))
