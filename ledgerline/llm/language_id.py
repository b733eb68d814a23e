"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product
of its letters' vectors, each rotated by the letter's place; a text's vector is
the sum over its trigrams. A language's prototype is the sum of its texts'
vectors, and a text gets the language whose prototype has the largest cosine.

Vectors are linear in trigram counts, so a block of texts costs one product of
its count matrix with the vectors of its distinct trigrams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_BLOCK_CHARACTERS = 1 << 20


@cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The random signs of one character, the same in every process."""
    return (np.random.default_rng([17, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1).astype(np.int8)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, trigram) of every trigram; other characters than letters count as one space."""
    parts = [(t or "").lower() for t in texts]
    data = np.frombuffer(("\n" + "\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    codes = np.where(_letter_table()[data], data, 0).astype(np.int64)
    keep = np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]
    codes, owner = codes[keep], np.append(0, owner)[keep]
    inside = codes[1:-1] != 0
    return owner[1:-1][inside], (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[inside]


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    made = np.ones((len(trigrams), DIMENSIONS), dtype=np.int8)
    for place in range(3):
        codes, at = np.unique(trigrams >> (21 * place) & 0x1FFFFF, return_inverse=True)
        made *= np.array([np.roll(letter_vector(int(c)), place) for c in codes])[at]
    return made.astype(np.float32)


def bundled(texts: list[str | None], groups: np.ndarray | None = None, n_groups: int = 0) -> np.ndarray:
    """Vectors of the texts, or of groups of texts; a text without letters has a zero vector."""
    owner, trigrams = _trigrams(texts)
    rows = len(texts) if groups is None else n_groups
    if not len(trigrams):
        return np.zeros((rows, DIMENSIONS), dtype=np.float32)
    kinds, at = np.unique(trigrams, return_inverse=True)
    owner = owner if groups is None else groups[owner]
    counts = np.bincount(owner * len(kinds) + at, minlength=rows * len(kinds)).reshape(rows, -1)
    return counts.astype(np.float32) @ _trigram_vectors(kinds)


def _cuts(texts: list[str | None]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > _BLOCK_CHARACTERS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(first, len(texts))


def learn_prototypes(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype of each language in ``lang_col``; rows with a null text or language are left out.

    Each task adds up its texts; what reaches the driver is one vector per language.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, (codes, names) = batch["text"].tolist(), pd.factorize(batch["lang"])
            for cut in _cuts(texts):
                for name, vector in zip(names, bundled(texts[cut], codes[cut], len(names))):
                    total[name] = total.get(name, 0) + vector.astype(np.float64)
        yield pd.DataFrame({"lang": list(total), "vector": list(total.values())}, dtype=object)

    rows = documents.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    added = (
        rows.mapInPandas(sums, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    found = {}
    for lang, part in added.groupby("lang"):
        vector = part.sort_values("at")["value"].to_numpy()
        if vector.any():
            found[str(lang)] = vector / np.linalg.norm(vector)
    return found


def identifier(prototypes: dict[str, np.ndarray]) -> Callable[[str], Column]:
    """A column function from text to (lang, score): the closest prototype and its cosine, 0 at least.

    A null text, one without a letter, or no prototypes at all give ``und`` with
    score 0. Ties go to the first language in alphabetical order.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        values, langs, scores = texts.tolist(), [], []
        for cut in _cuts(values):
            vectors = bundled(values[cut])
            size = np.linalg.norm(vectors, axis=1)
            known = (size > 0) & (len(names) > 0)
            cosine = (vectors @ matrix.T if names else np.zeros((len(size), 1))) / np.where(size > 0, size, 1)[:, None]
            best = cosine.argmax(axis=1)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0).tolist()
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype="float64")})

    return identify
