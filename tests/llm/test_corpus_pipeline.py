"""The stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerline.llm import parity_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t)) for i, t in rows], SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n "), (None, None), (None, _prose(90, 30)), (903, "word")]


def _texts(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base = _prose(1, 100)
    near = base.replace(base.split()[50], "changed")
    # Row 1 comes twice; the id 2 belongs to a copy and to a text of its own.
    rows = [(1, base), (1, base), (2, near), (2, _prose(2, 100)), (None, base), (3, _prose(3, 100)), (3, _prose(3, 100)), *ODD]
    kept = _texts(parity_join.one_of_each_group(_documents(spark, rows)))
    assert sum(text in (base, near) for _, text in kept) == 1
    assert [row for row in kept if row[1] not in (base, near)] == sorted([(2, _prose(2, 100)), (3, _prose(3, 100)), *ODD], key=str)
    assert parity_join.one_of_each_group(_documents(spark, rows).limit(0)).count() == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _prose(500, 20)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_all_stages_but_the_last_keep_clean_documents_and_their_columns(spark, folder):
    good = [(i, _prose(i, 60)) for i in range(1, 60, 2)]
    bad = [(i, _prose(i, 60).replace(" ", "### ")) for i in range(0, 60, 2)]
    leak = (700, f"{_prose(7, 40)} {_prose(500, 20)} {_prose(8, 40)}")
    docs = _documents(spark, [*good, *bad, (701, good[0][1]), leak, *ODD])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
    kept = {row for row in _texts(docs)}
    assert not kept & {*bad, leak}
    assert len({text for _, text in kept} & {text for _, text in good}) == len(good)
    assert sum(text == good[0][1] for _, text in kept) == 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert stage(spark, _documents(spark, []), folder).count() == 0
