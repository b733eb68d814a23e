"""Scoring texts with a probabilistic suffix tree.

The model predicts a text's bytes, lower-cased and with one space between words,
followed by an end sign. Its states are contexts of up to ``DEPTH`` bytes. A
context is kept only if it is frequent and if its next-symbol distribution
diverges enough from that of its longest kept suffix. The count that makes it
frequent grows with the square root of the training bytes, and so does the number
of contexts that can reach it: a larger corpus gives a larger tree. Distributions
are smoothed with those of the suffix, and each byte is scored in its longest
kept state.

Beside the model's score stands a word unigram score over the exact counts of
the whole training corpus. Words above a fixed share of the corpus are few at
any size and go to every task; the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import hashed_words, slices, text_blocks
from ledgerline.operators.bounded import driver_columns, materialize

DEPTH = 6
LEAST_SHARE = 1e-5
#: In larger corpora a context needs this many times the square root of the training bytes.
LEAST_PER_ROOT = 0.12
#: Log-likelihood gain, in nats over the training bytes, that a context must bring.
LEAST_GAIN = 10.0
#: Weight of the suffix's distribution, in symbols seen.
SMOOTHING = 2.0
#: Words of at least this share of all tokens go to every task: at most a million.
COMMON_SHARE = 1e-6
END = 10
END_WORD = np.int64(-7)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 11, 12, 13]] = 32


def context_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, gram) for every predicted symbol: ``DEPTH`` bytes of context, then the symbol.

    ``data`` holds texts of which each ends in a line feed. Contexts reach back
    to the text's start, before which there are end signs only.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    symbols = _FOLD[data]
    last = np.zeros(len(data), dtype=bool)
    last[offsets[1:] - 1] = True
    symbols[(symbols == END) & ~last] = 32
    blank = symbols == 32
    # A space stays only between two words of one text.
    before = np.append(True, blank[:-1] | last[:-1])
    keep = ~(blank & before)
    symbols, owner, last = symbols[keep], owner[keep], last[keep]
    trailing = np.append((symbols[:-1] == 32) & last[1:], False)
    symbols, owner, last = symbols[~trailing], owner[~trailing], last[~trailing]
    starts = np.flatnonzero(np.append(True, last[:-1]))
    age = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    gram = symbols.astype(np.int64)
    for back in range(1, DEPTH + 1):
        earlier = np.append(np.full(min(back, len(symbols)), END, np.uint8), symbols[:-back])[: len(symbols)]
        gram |= np.where(age >= back, earlier, END).astype(np.int64) << (8 * back)
    return owner, gram


def distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams, those with the same last bytes side by side, and where each of ``grams`` is among them."""
    kinds, at = np.unique(_last_byte_first(grams), return_inverse=True)
    return kinds.byteswap().view(np.int64), at


def _last_byte_first(grams: np.ndarray) -> np.ndarray:
    return grams.view(np.uint64).byteswap()


@dataclass
class SuffixTree:
    """Kept contexts by depth, with their totals and next-symbol counts."""

    first: np.ndarray
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    symbols: list[np.ndarray]
    counts: list[np.ndarray]
    _lookups: list[tuple[np.ndarray, ...]] = field(default_factory=list, repr=False)

    def _lookup(self, depth: int) -> tuple[np.ndarray, ...]:
        """A depth's contexts, totals, symbols and counts, ordered like ``distinct_grams``: searches in order are several times as fast."""
        for at in range(len(self._lookups), depth):
            contexts, symbols = _last_byte_first(self.contexts[at]), _last_byte_first(self.symbols[at])
            by_context, by_symbol = np.argsort(contexts), np.argsort(symbols)
            self._lookups.append((contexts[by_context], self.totals[at][by_context], symbols[by_symbol], self.counts[at][by_symbol]))
        return self._lookups[depth - 1]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Smoothed probability of each gram's last byte after the bytes before it.

        Each depth looks up runs of grams with the same last bytes once, so this is fastest in the order of ``distinct_grams``.
        """
        chance = self.first[grams & 255]
        changed = grams ^ np.append(~grams[:1], grams[:-1])
        for depth in range(1, len(self.contexts) + 1):
            contexts, totals, symbols, counts = self._lookup(depth)
            if len(contexts):
                mask = (1 << 8 * (depth + 1)) - 1
                runs = np.flatnonzero(changed & mask)
                own, value = grams[runs] & mask, chance[runs]
                context = _last_byte_first(own >> 8)
                at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                known = np.flatnonzero(contexts[at] == context)
                own, at = _last_byte_first(own[known]), at[known]
                seen_at = np.minimum(np.searchsorted(symbols, own), len(symbols) - 1)
                seen = np.where(symbols[seen_at] == own, counts[seen_at], 0)
                value[known] = (seen + SMOOTHING * value[known]) / (totals[at] + SMOOTHING)
                chance = np.repeat(value, np.diff(np.append(runs, len(grams))))
        return chance


def grow_tree(grams: DataFrame) -> SuffixTree:
    """The tree of ``grams`` (gram, n): counts by depth on Spark, then only frequent contexts on the driver."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    first = np.full(256, 1 / 256)
    tree = SuffixTree(first, [], [], [], [])
    if not total:
        return tree
    least = min(LEAST_SHARE * total, LEAST_PER_ROOT * total**0.5)
    for depth in range(DEPTH + 1):
        mask = (1 << 8 * (depth + 1)) - 1
        level = grams.groupBy(F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.sum("n").alias("n"))
        # A context has at most 256 next symbols, and at most total / least contexts are frequent.
        same_context = Window.partitionBy(F.shiftright("gram", 8))
        frequent = level.withColumn("total", F.sum("n").over(same_context)).where(F.col("total") >= least)
        rows = driver_columns(frequent)
        order = np.argsort(rows["gram"])
        keys, counts, totals = (rows[c][order] for c in ("gram", "n", "total"))
        if depth == 0:
            first[:] = 0.5 / total / 256
            first[keys] += counts / total
            first /= first.sum()
            continue
        gain = counts * np.log(counts / totals / tree.probabilities(keys))
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        kept = np.bincount(at, gain, minlength=len(contexts)) >= LEAST_GAIN
        tree.contexts.append(contexts[kept])
        tree.totals.append(np.bincount(at, counts, minlength=len(contexts))[kept])
        tree.symbols.append(keys[kept[at]])
        tree.counts.append(counts[kept[at]])
    return tree


def _counted(texts: DataFrame) -> DataFrame:
    """(is_word, value, n): word and gram counts of each task's texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            words = np.concatenate([*hashed_words(batch["text"]), np.zeros(0, np.uint64)]).view(np.int64)
            yield _tally(True, np.append(words, np.full(len(batch), END_WORD)))
            # Most grams of a block are in the next one too, so a slice's blocks are counted together.
            yield _tally(False, np.concatenate([context_grams(*block)[1] for block in text_blocks(batch["text"])]))

    return texts.mapInPandas(count, "is_word boolean, value long, n long")


def _tally(is_word: bool, values: np.ndarray) -> pd.DataFrame:
    found, n = np.unique(values, return_counts=True)
    return pd.DataFrame({"is_word": np.full(len(found), is_word), "value": found, "n": n})


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The tree and the word counts are learned from the rows where ``held_out`` is
    false. ``n_tokens`` counts words and one end. ``base_score`` is the log10
    probability under add-one smoothed word frequencies, ``score`` that under the
    tree. Null texts count as empty ones: their end alone is scored. Repeated
    rows are learned from and scored each.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    counted = materialize(
        _counted(rows.where(~F.col("held_out")).select("text")).groupBy("is_word", "value").agg(F.sum("n").alias("n"))
    )
    words = counted.where("is_word").select(F.col("value").alias("word"), "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = driver_columns(words.where(F.col("n") >= COMMON_SHARE * tokens))
    order = np.argsort(common["word"])
    tree = grow_tree(counted.where(~F.col("is_word")).select(F.col("value").alias("gram"), "n"))
    shared = documents.sparkSession.sparkContext.broadcast(
        (tree, common["word"][order], common["n"][order])
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, names, counts = shared.value
        for batch in slices(batches):
            scores = [np.zeros(0)]
            for data, offsets in text_blocks(batch["text"]):
                owner, grams = context_grams(data, offsets)
                kinds, at = distinct_grams(grams)
                scores.append(np.bincount(owner, np.log10(tree.probabilities(kinds))[at], minlength=len(offsets) - 1))
            out = {"n_tokens": [], "known": [], "logs": [], "rare": [], "times": []}
            for hashes in hashed_words(batch["text"]):
                own = np.append(hashes.view(np.int64), END_WORD)
                place = np.minimum(np.searchsorted(names, own), max(len(names) - 1, 0))
                found = names[place] == own if len(names) else np.zeros(len(own), dtype=bool)
                rare, times = np.unique(own[~found], return_counts=True)
                out["n_tokens"].append(len(own))
                out["known"].append(int(found.sum()))
                out["logs"].append(float(np.log10(counts[place[found]] + 1.0).sum()))
                out["rare"].append(rare)
                out["times"].append(times)
            lists = {k: pd.Series(out.pop(k), dtype=object) for k in ("rare", "times")}
            yield pd.DataFrame({**{c: batch[c] for c in ("id", "row", "held_out")}, "score": np.concatenate(scores), **out, **lists})

    id_type = documents.select(id_col).schema[0].dataType.simpleString()
    scored = materialize(
        rows.select("id", F.monotonically_increasing_id().alias("row"), "held_out", "text").mapInPandas(
            score,
            f"id {id_type}, row long, held_out boolean, score double, n_tokens long, known long, logs double, "
            "rare array<long>, times array<long>",
        )
    )
    looked_up = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("token"))
        .select("row", F.col("token.rare").alias("word"), F.col("token.times").alias("times"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    zero = F.lit(0)
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias(
            "base_score"
        ),
        "score",
    )
