"""Suffix sorting and repeated byte ranges against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import repeated_bytes


def test_suffix_order_matches_sorting():
    draw = random.Random(1)
    for _ in range(2000):
        symbols = [0]
        for _ in range(draw.randint(0, 5)):
            symbols += [*draw.choices(range(1, draw.randint(2, 5)), k=draw.randint(0, 12)), 0]
        order = repeated_bytes.suffix_order(symbols)
        assert sorted(order) == list(range(len(symbols)))
        suffixes = [symbols[i : symbols.index(0, i) + 1] for i in order]
        assert suffixes == sorted(suffixes)


def _plain_bounds(rows, length):
    first = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            first.setdefault(raw[i : i + length], doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 2, dtype=int)
        for i in range(len(raw) - length + 1):
            if doc is not None and first[raw[i : i + length]] < doc:
                gone[i + 1 : i + 1 + length] = 1
        out.append(np.flatnonzero(np.diff(gone)).tolist())
    return out


def _texts(draw, count):
    shared = ["".join(draw.choices("ab é", k=draw.randint(10, 300))) for _ in range(6)]
    for _ in range(count):
        parts = []
        for _ in range(draw.randint(0, 5)):
            part = draw.choice(shared)
            a = draw.randint(0, len(part))
            parts += [part[a : a + draw.randint(0, 200)], "".join(draw.choices("abcdefgh \n", k=draw.randint(0, 60)))]
        yield "".join(parts)


def test_ranges_match_brute_force(spark, monkeypatch):
    rows = list(enumerate(_texts(random.Random(2), 120)))
    # Repeated rows, repeated ids, periodic texts, nulls and short texts.
    rows += [*rows[5:9], (3, rows[40][1]), (200, "ab" * 300), (201, "ab" * 40), (202, "a" * 50), (203, "a" * 49), (204, None)]
    rows += [(205, ""), (None, rows[1][1]), (None, None), (-1, rows[7][1] + "x")]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], "doc_id long, text string, doc string, __doc string")
    want = sorted((str(r), b) for r, b in zip(rows, _plain_bounds(rows, 50)))
    for most in (2000, 3):
        monkeypatch.setattr(repeated_bytes, "MOST_CHUNKS", most)
        found = repeated_bytes.repeated_ranges(table).collect()
        assert sorted((str((r["doc_id"], r["text"])), list(r["bounds"])) for r in found) == want
    assert sum(len(b) for _, b in want) > 50


def test_remaining_bytes_and_empty_tables(spark):
    assert repeated_bytes.remaining_bytes("héllo", np.array([1, 3])) == b"hllo"
    assert repeated_bytes.remaining_bytes(None, np.array([], dtype=int)) == b""
    assert repeated_bytes.repeated_ranges(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_chunks_leave_no_shuffle_files(spark, shuffles_left, workdir):
    rows = spark.range(1000).repartition(3, "id")
    stored = repeated_bytes._stored(rows, workdir, "chunks")
    assert not shuffles_left()
    assert stored.count() == 1000
