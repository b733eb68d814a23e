"""CSV ingest: slices, dense ids, header and constraint failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions.coerce import parse_int
from ledgerline.operators.ordinal import with_file_ordinals
from ledgerline.plans import ingest
from ledgerline.sources.tables import live_folder

HEADER = "Step,TYPE,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud,extra\n"


def _line(i, name="C1", type_="PAYMENT"):
    return f"{i},{type_},{i}.5,{name},100,90,M1,0,10,0,0,x\n"


def _write(root, relative, lines, header=HEADER):
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(header + "".join(lines))


@pytest.fixture
def exports(workdir):
    root = os.path.join(workdir, "exports")
    _write(root, "b/part2.csv", [_line(i) for i in range(6, 9)])
    _write(root, "a/part1.csv", [_line(i) for i in range(1, 6)] + [_line(5)])
    _write(root, "a/part1.txt", [_line(99)])
    return root


def test_replace_then_append_slices(spark, workdir, exports):
    landing = os.path.join(workdir, "landing")
    stamp = dt.datetime(2025, 1, 1)
    first = ingest.ingest_exports(spark, exports, landing, "replace", offset=0, limit=4, batch_id="b1", loaded_at=stamp)
    assert first.rows_loaded == 4 and first.total_rows == 4
    second = ingest.ingest_exports(spark, exports, landing, "append", offset=4, limit=None, batch_id="b2")
    assert second.rows_loaded == 5 and second.total_rows == 9
    rows = sorted((r["id"], r["step"], r["batch_id"]) for r in second.loaded.collect())
    assert [r[0] for r in rows] == [5, 6, 7, 8, 9]
    assert [r[1] for r in rows] == [5, 5, 6, 7, 8]
    counts = {r["batch_id"]: r["row_count"] for r in second.rows_by_batch.collect()}
    assert counts == {"b1": 4, "b2": 5}
    replaced = ingest.ingest_exports(spark, exports, landing, "replace", batch_id="b3")
    assert replaced.total_rows == 9 and replaced.first_id == 1


def test_empty_slice_fails(spark, workdir, exports):
    with pytest.raises(ValueError):
        ingest.ingest_exports(spark, exports, os.path.join(workdir, "l"), "replace", offset=9, limit=5)


def test_missing_columns_are_all_named(spark, workdir):
    root = os.path.join(workdir, "bad")
    _write(root, "f.csv", ["1,PAYMENT\n"], header="step,type\n")
    with pytest.raises(ValueError) as err:
        ingest.ingest_exports(spark, root, os.path.join(workdir, "l"), "replace")
    assert "amount" in str(err.value) and "isflaggedfraud" in str(err.value)


def test_long_type_fails_and_writes_nothing(spark, workdir):
    root = os.path.join(workdir, "long")
    _write(root, "f.csv", [_line(1), _line(2, type_="T" * 33)])
    landing = os.path.join(workdir, "l")
    with pytest.raises(PySparkException):
        ingest.ingest_exports(spark, root, landing, "replace")
    assert live_folder(spark, landing) == landing


def test_missing_names_become_nan(spark, workdir):
    root = os.path.join(workdir, "na")
    _write(root, "f.csv", [_line(1, name=""), _line(2, name="NA"), _line(3, name=" C9 ")])
    result = ingest.ingest_exports(spark, root, os.path.join(workdir, "l"), "replace")
    names = [r["nameorig"] for r in result.loaded.orderBy("id").collect()]
    assert names == ["nan", "nan", " C9 "]


def test_reordered_header_fails(spark, workdir):
    root = os.path.join(workdir, "reordered")
    _write(root, "a.csv", [_line(1)])
    swapped = HEADER.replace("Step,TYPE", "TYPE,Step")
    _write(root, "b.csv", ["PAYMENT,2,2.5,C1,100,90,M1,0,10,0,0,x\n"], header=swapped)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        ingest.ingest_exports(spark, root, os.path.join(workdir, "l"), "replace")


def test_slice_inside_a_later_file(spark, workdir, exports):
    # lines in path order: a/part1.csv steps 1,2,3,4,5,5 then b/part2.csv steps 6,7,8
    result = ingest.ingest_exports(spark, exports, os.path.join(workdir, "l"), "replace", offset=7, limit=2)
    assert sorted((r["id"], r["step"]) for r in result.loaded.collect()) == [(1, 7), (2, 8)]
    assert result.rows_loaded == 2


def test_paths_with_plus_and_space_are_two_files(spark, workdir):
    root = os.path.join(workdir, "exports")
    _write(root, "a+b.csv", [_line(i) for i in range(1, 4)])
    _write(root, "a b.csv", [_line(i) for i in range(4, 7)])
    result = ingest.ingest_exports(spark, root, os.path.join(workdir, "landing"))
    assert sorted(r["id"] for r in result.loaded.collect()) == [1, 2, 3, 4, 5, 6]


def test_numbering_scans_the_files_once(spark, workdir, exports):
    numbered, total = with_file_ordinals(ingest.read_exports(spark, exports), "ordinal")
    # A second scan could split the files elsewhere, so there must be none.
    assert total == 9 and "FileScan csv" not in numbered._jdf.queryExecution().toString()


def test_load_time_does_not_follow_the_session_zone(spark, workdir, exports):
    stamp = dt.datetime(2025, 1, 1, 12)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        result = ingest.ingest_exports(spark, exports, os.path.join(workdir, "landing"), loaded_at=stamp)
        assert {r["loaded_at"] for r in result.loaded.select("loaded_at").collect()} == {stamp}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_at_the_edge_of_the_parser(spark):
    texts = ["12\n", "1.9999999999999999999", "0e400", "-1.99", "1.5e1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(parse_int(F.col("t"))).collect()] == [0, 1, 0, -1, 15]


def test_line_breaks_inside_quoted_fields(spark, workdir):
    root = os.path.join(workdir, "broken")
    _write(root, "a=%2F/x.csv", [_line(1), _line(2, name='"C\n2"'), _line(3)])
    landing = os.path.join(workdir, "landing")
    loaded = ingest.ingest_exports(spark, root, landing, offset=1, limit=2, line_breaks_in_fields=True).loaded
    assert sorted((r["id"], r["nameorig"]) for r in loaded.collect()) == [(1, "C\n2"), (2, "C1")]
