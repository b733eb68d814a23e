"""Spelling variants against brute force. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import spelling


def _edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def _plain(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if abs(len(w) - len(word)) < 2 and _edits(w, word) == 1]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("part", [4096, 7])
def test_variants_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    draw = random.Random(4)
    counts = {"".join(draw.choices("aàbÿ", k=draw.randint(4, 7))): draw.choice([5, 6, 25, 30, 150, 800]) for _ in range(250)}
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "b" * 3000: 5, "b" * 3001: 50}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    long = {w for w in counts if len(w) > 99}
    want = _plain({w: n for w, n in counts.items() if w not in long})
    want |= {("b" * 3000, "b" * 3001, "b" * 3001, 5, 1, 50), ("b" * 3001, None, "b" * 3001, 50, 1, None)}
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == want


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_TALLY", 2)
    texts = ["Straße STRASSE-éCOLES ÉCOLES", "short straße straße x", None, "", "écolesﬁ écoles"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    found = {r["word"]: r["n"] for r in spelling.word_counts(table).collect()}
    assert found == {"straße": 3, "strasse": 1, "écoles": 3, "Écoles": 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
