"""Phrase counting and scoring against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import phrases


def _plain(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not inside:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_collocations_match_a_plain_count(spark, monkeypatch):
    draw = random.Random(3)
    names = ["New", "york", "of", "the", "états", "Ünis", "a", "𝒳y", "b c"]

    def text():
        return "".join(draw.choice(names) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", "\r", "!"]) for _ in range(draw.randint(0, 40)))

    rows = [(draw.choice(["en", "en", "fr", None, "und"]), text()) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, None), ("de", "the the the the the the the the " * 20), *rows[:20]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, words string")
    for full, most in ((phrases.FULL, 2000), (60, 15)):
        monkeypatch.setattr(phrases, "FULL", full)
        monkeypatch.setattr(phrases, "BURST", full // 10)
        found = sorted(tuple(r) for r in phrases.collocations(table, least=5, most=most).collect())
        assert found == _plain(rows, 5, most)
    assert {r[0] for r in found} == {"en", "fr", "und", "de"}


def test_trie_counts_across_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 10)
    trie, runs, want = phrases.PhraseTrie(), [], Counter()
    draw = np.random.default_rng(1)
    for _ in range(30):
        first, second = draw.integers(0, 5, (2, 200), dtype=np.uint64)
        rest = second * np.uint64(100) + draw.integers(0, 9, 200, dtype=np.uint64)
        want.update(zip(first.tolist(), rest.tolist()))
        trie.add(first, second, rest)
        if trie.entries > 100:
            runs += trie.spill(50)
            assert trie.entries <= 50
    runs += trie.spill()
    found = Counter()
    for run in runs:
        keys = list(zip(run["first"], run["rest"]))
        assert keys == sorted(keys)
        for key, n in zip(keys, run["n"]):
            found[key] += n
    assert found == want and trie.entries == 0 and trie.burst


def test_a_full_trie_takes_little_memory():
    # Words that occur once each take the most.
    words = np.arange(1, phrases.FULL + 1, dtype=np.uint64) << np.uint64(32)
    trie = phrases.PhraseTrie()
    tracemalloc.start()
    try:
        trie.add(words, words, words)
        assert trie.entries == phrases.FULL and tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "once only")], "lang string, text string")).count() == 0
