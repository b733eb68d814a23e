"""Hand-built validity and enrichment cases, one changed field per row."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerline.operators import transform
from ledgerline.operators.quality import enforce_constraints
from ledgerline.schema import LANDING_COLUMNS, LANDING_SCHEMA

BASE = {
    "id": 1, "step": 1, "type": "PAYMENT", "amount": Decimal("100"), "nameorig": "C1",
    "oldbalanceorg": Decimal("500"), "newbalanceorig": Decimal("400"), "namedest": "M1",
    "oldbalancedest": Decimal("0"), "newbalancedest": Decimal("100"), "isfraud": 0,
    "isflaggedfraud": 0, "batch_id": "b1", "loaded_at": None,
}

# (field, value, kept, hour, day, category)
CASES = [
    ("amount", Decimal("0.01"), True, 1, 0, "Small"),
    ("amount", Decimal("999.99"), True, 1, 0, "Small"),
    ("amount", Decimal("1000"), True, 1, 0, "Medium"),
    ("amount", Decimal("9999.99"), True, 1, 0, "Medium"),
    ("amount", Decimal("10000"), True, 1, 0, "Large"),
    ("amount", Decimal("199999.99"), True, 1, 0, "Large"),
    ("amount", Decimal("200000"), True, 1, 0, "Massive"),
    ("amount", Decimal("0"), False, None, None, None),
    ("amount", Decimal("-5"), False, None, None, None),
    ("amount", None, False, None, None, None),
    ("step", 0, True, 0, 0, "Small"),
    ("step", 23, True, 23, 0, "Small"),
    ("step", 24, True, 0, 1, "Small"),
    ("step", -1, False, None, None, None),
    ("step", None, False, None, None, None),
    ("type", "payment", False, None, None, None),
    ("type", "PAYMENT ", False, None, None, None),
    ("type", None, False, None, None, None),
    ("nameorig", "  ", False, None, None, None),
    ("nameorig", None, False, None, None, None),
    ("nameorig", " C1 ", True, 1, 0, "Small"),
    ("nameorig", "\t", True, 1, 0, "Small"),
    ("namedest", "", False, None, None, None),
    ("namedest", None, False, None, None, None),
    ("namedest", "nan", True, 1, 0, "Small"),
    ("oldbalanceorg", Decimal("-1"), True, 1, 0, "Small"),
    ("oldbalanceorg", None, False, None, None, None),
    ("newbalanceorig", None, False, None, None, None),
    ("oldbalancedest", None, False, None, None, None),
    ("newbalancedest", None, False, None, None, None),
]


@pytest.fixture(scope="module")
def landing(spark):
    rows = []
    for i, (field, value, *_rest) in enumerate(CASES):
        row = dict(BASE, id=i + 1)
        row[field] = value
        rows.append(tuple(row[f.name] for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_kept_rows_and_derived_columns(landing):
    got = {r["id"]: r for r in transform.snapshot_rows(landing).collect()}
    for i, (field, value, kept, hour, day, category) in enumerate(CASES):
        row = got.get(i + 1)
        assert (row is not None) == kept, (field, value)
        if kept:
            assert (row["transaction_hour"], row["transaction_day"], row["amount_category"]) == (hour, day, category)
            assert row[field] == value  # names keep their padding
    base = got[1]
    assert base["balance_change_orig"] == Decimal("-100.00") and base["balance_change_dest"] == Decimal("100.00")


def test_rejected_rows_partition_the_input(landing):
    kept = {r["id"] for r in transform.valid_rows(landing).collect()}
    rejected = {r["id"]: r["reasons"] for r in transform.rejected_rows(landing).collect()}
    assert kept.isdisjoint(rejected) and kept | set(rejected) == set(range(1, len(CASES) + 1))
    reasons = {CASES[i - 1][:2]: v for i, v in rejected.items()}
    assert reasons[("amount", None)] == ["amount_null"]
    assert reasons[("amount", Decimal("0"))] == ["amount_not_positive"]
    assert reasons[("type", "payment")] == ["type_unknown"]
    assert reasons[("nameorig", "  ")] == ["nameorig_blank"]
    counts = {r["reason"]: r["row_count"] for r in transform.reject_reason_counts(landing).collect()}
    assert counts["valid"] == len(kept) and counts["step_negative"] == 1 and len(counts) == 15


def test_constraints_fail_on_null_and_long_strings(spark, landing):
    clean = landing.where("id = 1")
    assert enforce_constraints(clean).columns == LANDING_COLUMNS
    assert enforce_constraints(clean).count() == 1
    with pytest.raises(PySparkException):
        enforce_constraints(landing).collect()
    long_type = spark.createDataFrame([tuple(dict(BASE, type="T" * 33)[f.name] for f in LANDING_SCHEMA.fields)], LANDING_SCHEMA)
    with pytest.raises(PySparkException):
        enforce_constraints(long_type).collect()
