"""Report jobs over the raw export lines (``txn_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.coerce import NUMBER_PATTERN
from ledgerline.operators import raw as raw_ops
from ledgerline.schema import INT_COLUMNS, MONEY_COLUMNS, NA_TOKENS, RAW_DATA_COLUMNS
from ledgerline.sources import catalog


def coerce_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed with the ingest job's lenient rules."""
    return raw_ops.coerce_raw_rows(catalog.raw_lines(spark, tables_dir))


def coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: values defaulted or altered by the lenient parser."""
    return raw_ops.coercion_audit(catalog.raw_lines(spark, tables_dir))


def raw_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines delivered more than once."""
    return raw_ops.duplicate_lines(catalog.raw_lines(spark, tables_dir))


def raw_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, distinct line numbers, last line, defaulted amounts."""
    return raw_ops.file_summary(catalog.raw_lines(spark, tables_dir))


def raw_row_slice(
    spark: SparkSession, tables_dir: str, offset: int = 0, limit: int | None = 100000
) -> DataFrame:
    """Export lines at positions offset+1..offset+limit of (file, line) order."""
    return raw_ops.row_slice(catalog.raw_lines(spark, tables_dir), offset, limit)


# SQL statements of the results: the parsing rules written as DuckDB expressions.
_NUMBER_SQL = NUMBER_PATTERN.strip("^$").replace(r"\.", "[.]")
_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _is_number_sql(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}, ' '), '{_NUMBER_SQL}'), false)"


def typed_column_sql(raw_name: str) -> str:
    """DuckDB expression typing one raw column, aliased to its lower-case name."""
    name, col = raw_name.lower(), f'"{raw_name}"'
    if name in INT_COLUMNS:
        expr = (
            f"CASE WHEN {_is_number_sql(col)} THEN CAST(trunc(CAST(trim({col}, ' ') AS DECIMAL(38,10))) AS INTEGER) "
            "ELSE 0 END"
        )
    elif name in MONEY_COLUMNS:
        expr = f"CASE WHEN {_is_number_sql(col)} THEN CAST(trim({col}, ' ') AS DECIMAL(18,2)) ELSE 0.00 END"
    else:
        expr = f"CASE WHEN {col} IS NULL OR {col} IN ({_NA_SQL}) THEN 'nan' ELSE {col} END"
    return f"{expr} AS {name}"


TYPED_RAW_COLUMNS_SQL = ",\n       ".join(typed_column_sql(c) for c in RAW_DATA_COLUMNS)

COERCE_RAW_ROWS_SQL = f"SELECT source_file, line_no,\n       {TYPED_RAW_COLUMNS_SQL}\nFROM txn_raw"


def _audit_row_sql(raw_name: str) -> str:
    name, col = raw_name.lower(), f'"{raw_name}"'
    if name in INT_COLUMNS:
        defaulted = f"NOT {_is_number_sql(col)}"
        altered = (
            f"{_is_number_sql(col)} AND TRY_CAST(trim({col}, ' ') AS DECIMAL(38,10)) "
            f"<> trunc(TRY_CAST(trim({col}, ' ') AS DECIMAL(38,10)))"
        )
    elif name in MONEY_COLUMNS:
        defaulted = f"NOT {_is_number_sql(col)}"
        altered = (
            f"{_is_number_sql(col)} AND TRY_CAST(trim({col}, ' ') AS DECIMAL(38,10)) "
            f"<> TRY_CAST(trim({col}, ' ') AS DECIMAL(38,2))"
        )
    else:
        defaulted = f"{col} IS NULL OR {col} IN ({_NA_SQL})"
        altered = "false"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {defaulted}) AS defaulted, count(*) FILTER (WHERE {altered}) AS altered "
        "FROM txn_raw"
    )


COERCION_AUDIT_SQL = "\nUNION ALL\n".join(_audit_row_sql(c) for c in RAW_DATA_COLUMNS)

_ALL_RAW_COLUMNS_SQL = ", ".join(["source_file", "line_no", *[f'"{c}"' for c in RAW_DATA_COLUMNS]])

RAW_DUPLICATE_LINES_SQL = f"""
SELECT source_file, line_no, count(*) AS copies FROM txn_raw
GROUP BY {_ALL_RAW_COLUMNS_SQL} HAVING count(*) > 1
"""

RAW_FILE_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS row_count, count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line,
       count(*) FILTER (WHERE NOT {_is_number_sql('amount')}) AS defaulted_amounts
FROM txn_raw GROUP BY source_file
"""

RAW_ROW_SLICE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS position, {_ALL_RAW_COLUMNS_SQL} FROM txn_raw)
WHERE position <= 100000
"""
