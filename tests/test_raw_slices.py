"""Raw slices against a brute-force numbering, including a very large file."""

from __future__ import annotations

import random

import pytest

from ledgerline.operators import raw as raw_ops
from ledgerline.schema import RAW_DATA_COLUMNS

COLUMNS = ["source_file", "line_no", *RAW_DATA_COLUMNS]


def _table(spark):
    rng = random.Random(5)
    rows = []
    files = [("a/small.csv", 30), ("b/hot.csv", 6000), ("c/tail.csv", 40), ("d/last.csv", 25)]
    for name, lines in files:
        for line in range(1, lines + 1):
            copies = 2 if rng.random() < 0.05 else 1  # delivered twice
            for _ in range(copies):
                rows.append((name, line, str(line), "PAYMENT", "1.00", "C1", "0", "0", "M1", "0", "0", "0", "0"))
    rng.shuffle(rows)
    schema = ", ".join(f"`{c}` string" if c not in ("line_no",) else "line_no bigint" for c in COLUMNS)
    return spark.createDataFrame(rows, schema), sorted(rows, key=lambda r: (r[0].encode(), r[1]))


@pytest.mark.parametrize("offset,limit", [(0, 10), (25, 50), (100, 200), (3000, 150), (5990, 100), (6050, 100), (0, None), (6100, 5)])
def test_slices_match_brute_force(spark, offset, limit):
    df, ordered = _table(spark)
    got = sorted((r["position"], r["source_file"], r["line_no"]) for r in raw_ops.row_slice(df, offset, limit).collect())
    end = len(ordered) if limit is None else min(len(ordered), offset + limit)
    want = [(i + 1, ordered[i][0], ordered[i][1]) for i in range(offset, end)]
    assert got == want


def test_slice_past_the_end_fails(spark):
    df, ordered = _table(spark)
    with pytest.raises(ValueError):
        raw_ops.row_slice(df, len(ordered), 10)
