"""Phrases of words that stand together more often than their parts suggest.

Phrases are counted length by length. Each task counts in a HAT-trie: a shallow trie
over word ids leads to hash containers that map the rest of a phrase to its count.
A container that grows too large bursts: from then on its word's phrases go to
containers one word further down. When the trie is full, its largest subtrees are
spilled as sorted runs, and Spark merges the runs of all tasks by their prefix.

A phrase can only be frequent if both phrases one word shorter are. The frequent
ones of each length therefore go to every task as a bit table of fixed size, which
sifts the next length. A bit may be set for an infrequent phrase as well, which
costs time but changes no count.

A phrase is counted by two 64-bit ids, that of its first word and that of the
phrase after it, so frequent phrases are put back into words by joining each length
with the one before. All scores are computed on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.words import mix, span_hashes, text_blocks
from ledgerline.operators.bounded import driver_columns, materialize

LONGEST = 4
#: Entries after which a container bursts, and after which a task's trie is spilled by half.
#: An entry takes 100 to 500 bytes; what is spilled twice is added up before it is shuffled.
BURST, FULL = 20_000, 200_000
#: Words that a task remembers having spelled.
_TOLD = 1 << 20
SIEVE_BITS = 26
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
#: Stands for the rest of a phrase in the row that holds a language's number of words.
_ALL_WORDS = np.uint64(7)


class PhraseTrie:
    """Counts of phrases: containers by first word, or by the first two where a container burst."""

    def __init__(self) -> None:
        self.containers: dict[int, dict[int, dict[int, int]]] = {}
        self.burst: set[int] = set()
        self.entries = 0

    def add(self, first: np.ndarray, second: np.ndarray, rest: np.ndarray) -> None:
        order = np.lexsort((second, first)) if self.burst else np.argsort(first)
        first, second, rest = first[order], second[order], rest[order]
        deep = np.isin(first, np.array(list(self.burst), dtype=np.uint64))
        branch = np.where(deep, second, np.uint64(0))
        starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (branch[1:] != branch[:-1])][: len(first)])
        rests = rest.tolist()
        ends = [*starts[1:].tolist(), len(rests)]
        for word, below, a, b in zip(first[starts].tolist(), branch[starts].tolist(), starts.tolist(), ends):
            if word not in self.containers:
                self.containers[word] = {}
            if below not in self.containers[word]:
                self.containers[word][below] = {}
            container = self.containers[word][below]
            before = len(container)
            for phrase in rests[a:b]:
                container[phrase] = container.get(phrase, 0) + 1
            self.entries += len(container) - before
            if len(container) > BURST:
                self.burst.add(word)

    def spill(self, most: int = 0) -> Iterator[pd.DataFrame]:
        """Take out whole subtrees, the largest first, until ``most`` entries are left: a sorted run of each few."""
        sizes = {word: sum(map(len, below.values())) for word, below in self.containers.items()}
        held: list[int] = []
        size = 0
        for word in sorted(sizes, key=sizes.__getitem__, reverse=True):
            if self.entries <= most:
                break
            held.append(word)
            size += sizes[word]
            self.entries -= sizes[word]
            if size > BURST:
                yield self._run(held)
                held, size = [], 0
        if held:
            yield self._run(held)

    def _run(self, words: list[int]) -> pd.DataFrame:
        found: list[int] = []
        times: list[int] = []
        sizes = []
        for word in words:
            before = len(found)
            for container in self.containers.pop(word).values():
                found.extend(container)
                times.extend(container.values())
            sizes.append(len(found) - before)
        rests, counts = np.array(found, dtype=np.uint64), np.array(times, dtype=np.int64)
        first = np.repeat(np.array(words, dtype=np.uint64), sizes)
        order = np.lexsort((rests, first))
        return pd.DataFrame({"first": first[order].view(np.int64), "rest": rests[order].view(np.int64), "n": counts[order]})


def _phrase_id(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Id of a phrase from those of its first word and of the phrase after it; 0 stands for none."""
    return np.where(rest == 0, first, mix(first * _STEP + rest))


def _words(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Id, piece number, start and end of every word; ids differ between languages."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_APART[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(offsets, starts, side="right") - 1
    # Texts of a block are set apart by a line feed, which ends a piece as well.
    return mix(span_hashes(data, starts, ends) + languages[text]), np.cumsum(_BREAK[data])[starts], starts, ends


def _phrases(words: np.ndarray, pieces: np.ndarray, sieves: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin that may be frequent, and the id of the phrase after the first word of each."""
    at = np.arange(len(words))
    rest = np.zeros(len(words), dtype=np.uint64)
    ids = words
    for length in range(1, size):
        slot = ids[at] >> np.uint64(64 - SIEVE_BITS)
        at = at[(sieves[length - 1][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        # One word more: the phrase that begins at the next word must be frequent, too.
        there = np.zeros(len(words) + 1, dtype=bool)
        there[at] = True
        at = at[there[at + 1]]
        at = at[pieces[at + 1] == pieces[at]]
        rest = ids[at + 1]
        ids = np.zeros(len(words), dtype=np.uint64)
        ids[at] = _phrase_id(words[at], rest)
    return at, rest


def _counted(texts: DataFrame, sieves: list[np.ndarray], size: int) -> DataFrame:
    """(first, rest, n) of the phrases of ``size`` words; for single words also the number of words by language."""
    shared = texts.sparkSession.sparkContext.broadcast(sieves)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PhraseTrie()
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            seen = 0
            for data, offsets in text_blocks(batch["text"]):
                own = languages[seen : seen + len(offsets) - 1]
                seen += len(own)
                words, pieces, starts, _ = _words(data, offsets, own)
                if size == 1:
                    of = own[np.searchsorted(offsets, starts, side="right") - 1]
                    held.append((of, of, np.full(len(of), _ALL_WORDS)))
                at, rest = _phrases(words, pieces, shared.value, size)
                held.append((words[at], words[at + 1] if size > 1 else words[at], rest))
                if sum(len(part[0]) for part in held) > FULL:
                    trie.add(*map(np.concatenate, zip(*held)))
                    held = []
                if trie.entries > FULL:
                    yield from trie.spill(FULL // 2)
        if held:
            trie.add(*map(np.concatenate, zip(*held)))
        yield from trie.spill()

    return texts.mapInPandas(count, "first long, rest long, n long").groupBy("first", "rest").agg(F.sum("n").alias("n"))


@F.pandas_udf(LongType())
def _ids(first: pd.Series, rest: pd.Series) -> pd.Series:
    return pd.Series(_phrase_id(first.to_numpy().view(np.uint64), rest.to_numpy().view(np.uint64)).view(np.int64))


def _sieve(frequent: DataFrame) -> np.ndarray:
    """A bit for each slot that the id of a frequent phrase falls into: at most a million rows of 64 bits reach the driver."""
    slot = F.shiftrightunsigned("id", 64 - SIEVE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - SIEVE_BITS}) % 64 as int))")
    rows = driver_columns(frequent.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")))
    table = np.zeros(1 << SIEVE_BITS - 6, dtype=np.int64)
    table[rows["at"]] = rows["bits"]
    return table.view(np.uint8)


def _word_texts(texts: DataFrame, sieve: np.ndarray) -> DataFrame:
    """(id, lang, word) of the words that may be frequent."""
    shared = texts.sparkSession.sparkContext.broadcast([sieve])

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        told = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            languages, names = batch["language"].to_numpy().view(np.uint64), batch["lang"].to_numpy()
            seen = 0
            for data, offsets in text_blocks(batch["text"]):
                own, lang = (x[seen : seen + len(offsets) - 1] for x in (languages, names))
                seen += len(own)
                words, _, starts, ends = _words(data, offsets, own)
                ids, at = np.unique(words, return_index=True)
                slot = ids >> np.uint64(64 - SIEVE_BITS)
                common = (shared.value[0][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                fresh = common & ~np.isin(ids, told, assume_unique=True)
                ids, at = ids[fresh], at[fresh]
                told = np.concatenate([told[:0] if len(told) > _TOLD else told, ids])
                raw = data.tobytes().lower()
                spelled = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                text = np.searchsorted(offsets, starts[at], side="right") - 1
                yield pd.DataFrame({"id": ids.view(np.int64), "lang": lang[text], "word": pd.Series(spelled, dtype=object)})

    found = texts.mapInPandas(spell, "id long, lang string, word string")
    return found.groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"))


def collocations(
    documents: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, covered_percent: int = 80, most: int | None = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases of 2 to 4 words.

    Words end at spaces and tabs, phrases never cross ``. , ; : ! ?`` or a line
    break, and A-Z count as a-z. ``a`` is how often the phrase occurs, at least
    ``least`` times, overlaps included; ``n`` is the language's number of words.
    A phrase is cut in two where that gives the least score, 2,000,000 a / (l + r)
    rounded down, with ``l`` and ``r`` the counts of its parts; ties take the first
    such cut. A phrase inside a longer frequent one that occurs at least
    ``covered_percent`` percent as often is left out. Ties of the score go by
    ``a``, then by phrase. A null language counts as ``und``, a null text as
    empty; repeated rows count each. Without ``most``, all phrases are ranked.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).select(
        "*", F.xxhash64("lang").alias("language")
    )
    sieves: list[np.ndarray] = []
    levels = []
    for size in range(1, LONGEST + 1):
        counted = _counted(texts, sieves, size)
        total = F.col("rest") == int(_ALL_WORDS)
        frequent = materialize(counted.where(total | (F.col("n") >= least)) if size == 1 else counted.where(F.col("n") >= least))
        if size == 1:
            sizes = frequent.where(total).select(F.col("first").alias("language"), F.col("n").alias("words_n"))
            frequent = frequent.where(~total)
        frequent = frequent.withColumn("id", _ids("first", "rest"))
        levels.append(frequent)
        if size < LONGEST:
            sieves.append(_sieve(frequent))
    spelled = materialize(levels[0].join(_word_texts(texts, sieves[0]), "id").select("id", "lang", "word", "n"))
    level = spelled.select("id", "lang", F.array("word").alias("words"), "n")
    phrases = level
    for longer in levels[1:]:
        after = level.select(F.col("id").alias("rest"), F.col("words").alias("after"))
        level = (
            longer.join(after, "rest")
            .join(spelled.select(F.col("id").alias("first"), "lang", "word"), "first")
            .select("id", "lang", F.concat(F.array("word"), "after").alias("words"), "n")
        )
        phrases = phrases.unionByName(level)
    phrases = materialize(phrases.select("lang", "words", F.col("n").alias("a"), F.size("words").alias("size")))
    candidates = phrases.where("size > 1")

    def part(name: str) -> DataFrame:
        return phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("a").alias(name))

    cut = (
        candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumn("l_words", F.expr("slice(words, 1, k)"))
        .withColumn("r_words", F.expr("slice(words, k + 1, size)"))
        .join(part("l"), ["lang", "l_words"])
        .join(part("r"), ["lang", "r_words"])
        # Decimals, as the product may pass 64 bits.
        .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (l + r)"))
        .groupBy("lang", "words", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    )
    covered = (
        candidates.where("size > 2")
        .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
        .withColumn("at", F.explode(F.expr("sequence(1, size - length + 1)")))
        .groupBy("lang", F.expr("slice(words, at, length)").alias("words"))
        .agg(F.max("a").alias("longer"))
    )
    kept = cut.join(covered, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    scored = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.join(sizes, F.xxhash64("lang") == F.col("language")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words_n").alias("n"), "score"
    )

