"""Text quality: logistic regression on hashed word n-grams, learned online.

Features of a text are its distinct words and word pairs, and the shares of its
word shapes and shape pairs. A shape keeps what a word is made of apart from
its letters (punctuation marks, digits, capitals, a repeat of the word before),
so unseen words with familiar junk still count. All are hashed into one index
space; a text's score is the sparse dot product with the learned weights.

The weights come from follow-the-regularised-leader updates (FTRL-Proximal)
over a bounded sample of labelled texts, in one task that holds the sample's
sparse vectors. Scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix, slices, text_blocks, span_hashes, word_bounds
from ledgerline.operators.bounded import materialize

INDEX_BITS = 18
#: Labelled texts used for learning at most, the first in order of a hash of their ids.
MAX_TRAINING_ROWS = 10_000
EPOCHS = 3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_MARK = mix(np.arange(1000, 1256, dtype=np.uint64))
_MARK[_LETTER] = 0
_MARK[48:58] = _MARK[48]


def _running(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    marks, letters, capitals = _running(_MARK[data]), _running(_LETTER[data]), _running(_UPPER[data])
    n_letters = letters[ends] - letters[starts]
    shouted = (n_letters > 1) & (capitals[ends] - capitals[starts] == n_letters)
    repeated = np.zeros(len(words), dtype=bool)
    repeated[1:] = words[1:] == words[:-1]
    return mix(marks[ends] - marks[starts] + shouted.astype(np.uint64) * np.uint64(3) + repeated.astype(np.uint64) * np.uint64(5))


def _pairs(values: np.ndarray) -> np.ndarray:
    return mix(values[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[1:])


def sparse_vectors(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, values) of each text; index 0 is the intercept, all an empty text has."""
    top = np.uint64((1 << INDEX_BITS) - 1)
    for data, offsets in text_blocks(texts):
        starts, ends = word_bounds(data)
        words = span_hashes(data, starts, ends)
        shapes = _shapes(data, starts, ends, words)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                yield np.zeros(1, dtype=np.int32), np.ones(1)
                continue
            own = shapes[a:b].copy()
            own[0] = mix(own[:1])[0] if a and words[a] == words[a - 1] else own[0]
            content = np.unique(np.concatenate([words[a:b], _pairs(words[a:b])]) % top)
            form, counts = np.unique(np.concatenate([own, _pairs(own)]) % top, return_counts=True)
            index = np.concatenate([[0], content + np.uint64(1), form + np.uint64(1)]).astype(np.int32)
            value = np.concatenate([[1.0], np.full(len(content), len(content) ** -0.5), np.sqrt(counts / (b - a))])
            yield index, value


def _probability(index: np.ndarray, value: np.ndarray, weights: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(value @ weights[index], -35, 35))))


def ftrl_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = EPOCHS,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights learned from (indices, values, label) examples in the order given."""
    z, n, w = np.zeros((3, 1 << INDEX_BITS))
    for _ in range(epochs):
        for index, value, label in examples:
            gradient = (_probability(index, value, w) - label) * value
            squared = n[index]
            grown = squared + gradient**2
            pull = z[index] + gradient - (np.sqrt(grown) - np.sqrt(squared)) / alpha * w[index]
            z[index], n[index] = pull, grown
            w[index] = np.where(
                np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(grown)) / alpha + l2)
            )
    return w


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> np.ndarray:
    """Weights from the labelled documents (labels 0 and 1; others and nulls are ignored).

    Without a labelled document all weights are 0 and every score is 0.5.
    """
    order = F.xxhash64("id")
    chosen = materialize(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(order, "label")
        .limit(max_rows)
    )

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            pairs = list(sparse_vectors(batch["text"]))
            yield pd.DataFrame(
                {
                    "rank": batch["rank"],
                    "label": batch["label"],
                    "index": [i.tobytes() for i, _ in pairs],
                    "value": [v.astype(np.float32).tobytes() for _, v in pairs],
                }
            )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [
            (np.frombuffer(i, dtype=np.int32), np.frombuffer(v, dtype=np.float32), y)
            for batch in batches
            for i, v, y in zip(batch["index"], batch["value"], batch["label"])
        ]
        weights = ftrl_weights(examples)
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"at": used, "weight": weights[used]})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = (
        # The sample has at most max_rows rows of two numbers.
        texts.join(F.broadcast(chosen), "id")
        .select(order.alias("rank"), "label", "text")
        .mapInPandas(vectors, "rank long, label int, index binary, value binary")
        .repartition(1)
        .sortWithinPartitions("rank", "label", "index")
        .mapInPandas(learn, "at int, weight double")
        .toPandas()
    )
    weights = np.zeros(1 << INDEX_BITS)
    weights[learned["at"].to_numpy(dtype=np.int64)] = learned["weight"]
    return weights


def scorer(documents: DataFrame, weights: np.ndarray) -> Callable[[str], Column]:
    """A column function of a text column: its score from 0 to 1 (null and empty texts: the intercept's)."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([_probability(i, v, shared.value) for i, v in sparse_vectors(texts)], dtype="float64")

    return score


def keep_good(documents: DataFrame, weights: np.ndarray, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``least``, all columns unchanged."""
    return documents.where(scorer(documents, weights)(F.col(text_col)) >= least)
