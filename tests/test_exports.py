"""Raw export reports and lenient parsing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from compare import assert_same_rows
from compare import tables
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions import coerce
from ledgerline.operators import raw as raw_ops
from ledgerline.plans import exports

SCALE = tables("sf0.01")

CASES = [
    (exports.coerce_raw_rows, exports.COERCE_RAW_ROWS_SQL),
    (exports.coercion_audit, exports.COERCION_AUDIT_SQL),
    (exports.raw_duplicate_lines, exports.RAW_DUPLICATE_LINES_SQL),
    (exports.raw_file_summary, exports.RAW_FILE_SUMMARY_SQL),
    (exports.raw_row_slice, exports.RAW_ROW_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, job, sql):
    assert_same_rows(job(spark, SCALE), SCALE, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[job.__name__ for job, _ in CASES[:4]])
def test_odd_rows_match_sql_statement(spark, job, sql):
    assert_same_rows(job(spark, tables("odd")), tables("odd"), sql)


PARSE_CASES = [
    ("1.9", 1, Decimal("1.90")),
    ("-1.9", -1, Decimal("-1.90")),
    (" 12 ", 12, Decimal("12.00")),
    ("1e3", 1000, Decimal("1000.00")),
    ("abc", 0, Decimal("0.00")),
    ("1d", 0, Decimal("0.00")),
    ("1,000", 0, Decimal("0.00")),
    ("NaN", 0, Decimal("0.00")),
    ("inf", 0, Decimal("0.00")),
    ("\t12", 0, Decimal("0.00")),
    ("", 0, Decimal("0.00")),
    (None, 0, Decimal("0.00")),
    ("0.004", 0, Decimal("0.00")),
    ("0.005", 0, Decimal("0.01")),
    ("-0.005", 0, Decimal("-0.01")),
    ("999.995", 999, Decimal("1000.00")),
    ("12.", 12, Decimal("12.00")),
    (".5", 0, Decimal("0.50")),
]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PARSE_CASES], "t string")
    got = df.select(coerce.parse_int(F.col("t")).alias("i"), coerce.parse_money(F.col("t")).alias("m")).collect()
    assert [(r["i"], r["m"]) for r in got] == [(i, m) for _, i, m in PARSE_CASES]


@pytest.mark.parametrize("text,kind", [("3000000000", "int"), ("1e17", "money"), ("1e400", "money")])
def test_numbers_too_large_fail(spark, text, kind):
    df = spark.createDataFrame([(text,)], "t string")
    parse = coerce.parse_int if kind == "int" else coerce.parse_money
    with pytest.raises(PySparkException):
        df.select(parse(F.col("t"))).collect()


def test_missing_text_becomes_nan(spark):
    df = spark.createDataFrame([(None,), ("",), ("NA",), ("N/A",), ("nan",), (" C1 ",), ("\t",)], "t string")
    got = [r[0] for r in df.select(coerce.parse_text(F.col("t"))).collect()]
    assert got == ["nan", "nan", "nan", "nan", "nan", " C1 ", "\t"]


def test_row_slice_window_and_empty(spark):
    raw = spark.read.parquet(f"{SCALE}/txn_raw.parquet")
    window = raw_ops.row_slice(raw, offset=-5, limit=10)
    assert sorted(r["position"] for r in window.collect()) == list(range(1, 11))
    tail = raw_ops.row_slice(raw, offset=raw.count() - 3, limit=10)
    assert tail.count() == 3
    with pytest.raises(ValueError):
        raw_ops.row_slice(raw, offset=raw.count(), limit=10)
