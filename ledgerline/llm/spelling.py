"""Grouping spelling variants: rare words one edit away from a much more frequent one.

Words are compared by blocked Gram matrices. With its letter counts as a vector, a
word is at a squared distance of at most two from any word one edit away: an
inserted or deleted letter changes one count, a replaced one two. One NumPy product
gives the distances of a whole block; the few pairs that are near enough are then
checked letter by letter.

A block holds words of two adjacent lengths. An edit leaves one half of a word as it
was, so words only meet those with the same first or the same last half. Blocks of
many words are split into pairs of parts, each compared by a task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize

LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
#: Words of a block's part.
PART = 4096
#: Words compared with their blocks in one product.
_ROWS = 256
_TALLY = 200_000
#: Letters are a-z and À-ÿ once A-Z are lower-cased.
_LETTER_PLACES = 26 + 64


def word_counts(documents: DataFrame, text_col: str = "text", least_letters: int = 6) -> DataFrame:
    """(word, n) of all words of at least ``least_letters`` letters; A-Z count as a-z, null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.update(RUN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(held) > _TALLY:
                    yield _tallied(held, least_letters)
                    held.clear()
        yield _tallied(held, least_letters)

    return (
        documents.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _tallied(held: Counter, least_letters: int) -> pd.DataFrame:
    rows = [(word, n) for word, n in held.items() if len(word) >= least_letters]
    return pd.DataFrame(rows, columns=["word", "n"])


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one inserted or replaced letter turns ``short`` into ``long``, another word at least as long."""
    same = 0
    for a, b in zip(short, long):
        if a != b:
            break
        same += 1
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _letter_counts(words: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    place = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * _LETTER_PLACES + place, minlength=len(words) * _LETTER_PLACES)
    return counts.reshape(len(words), _LETTER_PLACES).astype(np.float32)


def near_pairs(words: list[str], blocks: np.ndarray, lower: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of words with equal ``blocks``, which are sorted, and squared distances of at most two.

    ``lower`` tells the parts of a block apart: only pairs across parts count where both are there.
    """
    counts = _letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    both = np.bincount(np.unique(blocks, return_inverse=True)[1], lower) if len(words) else np.zeros(0)
    name = np.cumsum(np.r_[False, blocks[1:] != blocks[:-1]]) if len(words) else np.zeros(0, dtype=np.int64)
    split = (both > 0)[name]
    for start in range(0, len(words), _ROWS):
        rows = slice(start, min(start + _ROWS, len(words)))
        end = np.searchsorted(blocks, blocks[rows.stop - 1], side="right")
        distance = squares[rows, None] + squares[None, start:end] - 2 * (counts[rows] @ counts[start:end].T)
        near = (distance <= 2) & (name[rows, None] == name[None, start:end])
        near &= ~split[rows, None] | (lower[rows, None] != lower[None, start:end])
        a, b = np.nonzero(near)
        later = b > a
        yield from zip((a[later] + start).tolist(), (b[later] + start).tolist())


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n_near, near_n, near): for the words of each block the near ones, counted, and the most frequent."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        # The last block of a batch may go on in the next.
        cut = int((batch["block"] != batch["block"].iloc[-1]).sum()) if len(batch) else 0
        if cut:
            yield _best(pd.concat([*held, batch[:cut]]))
            held = []
        held.append(batch[cut:])
    if held:
        yield _best(pd.concat(held))


def _best(rows: pd.DataFrame) -> pd.DataFrame:
    words, counts, sizes, heads = (rows[c].tolist() for c in ("word", "n", "size", "by_head"))
    found: dict[str, tuple[int, int, str]] = {}
    for i, j in near_pairs(words, rows["block"].to_numpy(), rows["lower"].to_numpy()):
        if len(words[i]) > len(words[j]):
            i, j = j, i
        short, long, half = words[i], words[j], sizes[i] // 2
        # Each pair counts in one block: that of the first half, if that is the same, of the shorter word's length.
        if len(short) == sizes[i] and len(long) <= len(short) + 1 and (short[:half] == long[:half]) == heads[i] and one_edit_apart(short, long):
            for own, other in ((i, j), (j, i)):
                times, most, best = found.get(words[own], (0, 0, ""))
                if (-counts[other], words[other]) < (-most, best):
                    most, best = counts[other], words[other]
                found[words[own]] = times + 1, most, best
    return pd.DataFrame([(word, *near) for word, near in found.items()], columns=["word", "n_near", "near_n", "near"])


def spelling_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``vocabulary`` (word, n).

    Words are near when exactly one inserted, deleted or replaced letter sets them
    apart; ``n_near`` counts a word's near ones. Its form is the most frequent of
    them, if that occurs at least ``ratio`` (two or more) times as often; ties take
    the first in code-point order. ``root`` follows forms to the last, and is the
    word itself without one. Words are distinct and consist of a-z and À-ÿ.
    """
    words = materialize(vocabulary.select("word", "n"))
    size = F.length("word")
    halves = words.select(
        "word", "n", F.explode(F.array(size, size - 1)).alias("size")
    ).withColumn("by_head", F.explode(F.array(F.lit(True), F.lit(False))))
    halves = halves.withColumn(
        "half", F.expr("if(by_head, substring(word, 1, size div 2), right(word, size - size div 2))")
    )
    parts = halves.groupBy("size", "by_head", "half").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    placed = (
        halves.join(parts, ["size", "by_head", "half"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    block = F.xxhash64("size", "by_head", "half", F.least("own", "other"), F.greatest("own", "other"))
    near = (
        placed.select(block.alias("block"), "word", "n", "size", "by_head", (F.col("own") < F.col("other")).alias("lower"))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(_compared, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts grow from form to form, so chains are short; each round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
