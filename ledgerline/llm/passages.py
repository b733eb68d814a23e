"""Repeated passages across documents, by paragraph MinHash banding.

Passages are copied into the middle of other text, so line breaks don't bound
them. Of every ``WINDOW`` runs of ``ANCHOR_WORDS`` words in a row, the one with the
least hash is an anchor, so copies of a passage share an anchor in every stretch of
``WINDOW + ANCHOR_WORDS - 1`` words. Anchors that occur in several documents, with
few words between, are extended word by word as far as another document has the
same words. What then has at most ``BRIDGED_WORDS`` changed words between is one
repeated paragraph.

Paragraphs are then clustered: equal ones are one node, the others meet on
MinHash bands, are verified on the exact Jaccard similarity of their word
shingles, and are joined into components. Each is first compared with the most
central one of its bands, mostly the original of edited copies; those of a band
that are still apart are then compared with each other. The first paragraph of a
cluster stays; the others are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.parity_join import coarse_parity, pairs_left_apart, signed, verified_pairs
from ledgerline.llm.words import hashed_words, mix, shingles
from ledgerline.operators.bounded import materialize
from ledgerline.operators.graph import connected_components

ANCHOR_WORDS = 8
WINDOW = 16
BRIDGED_WORDS = 12
SHINGLE_WORDS = 5
#: At a similarity of 0.8, 16 bands of 2 find all but one pair in ten million.
BANDS, BAND_ROWS = 16, 2
#: Of a word's hash, what is kept to compare the words beside anchors.
CODE_BYTES = 6


def text_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of a text's anchors; ties take the first of equals."""
    if len(words) < ANCHOR_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = shingles(words, ANCHOR_WORDS)
    around = np.lib.stride_tricks.sliding_window_view(grams, min(WINDOW, len(grams)))
    at = np.unique(around.argmin(axis=1) + np.arange(len(around)))
    return at, signed(grams[at])


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words, with those joined that have at most ``BRIDGED_WORDS`` words between."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first - out[-1][1] <= BRIDGED_WORDS:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc, first, last, head, tail): spans of each text's repeated anchors, with the anchors at their ends."""
    for batch in batches:
        rows = []
        for doc, own in zip(batch["doc"], batch["anchors"]):
            at = {place["first"]: place["anchor"] for place in own}
            for first, last in joined_spans([(a, a + ANCHOR_WORDS) for a in at]):
                rows.append((doc, first, last, at[first], at[last - ANCHOR_WORDS]))
        yield pd.DataFrame(rows, columns=["doc", "first", "last", "head", "tail"])


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(anchor, side, doc, edge, words): the codes of up to ``WINDOW`` words from each anchor outwards, nearest first."""
    for batch in batches:
        rows = []
        for doc, own, words in zip(batch["doc"], batch["sites"], hashed_words(batch["text"])):
            codes = words.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
            after, before = codes.tobytes(), codes[::-1].tobytes()
            for site in own:
                edge = site["first"] if site["side"] < 0 else site["first"] + ANCHOR_WORDS
                text, at = (before, len(words) - edge) if site["side"] < 0 else (after, edge)
                around = text[at * CODE_BYTES : (at + WINDOW) * CODE_BYTES]
                if around:
                    rows.append((site["anchor"], site["side"], doc, edge, around))
        yield pd.DataFrame(rows, columns=["anchor", "side", "doc", "edge", "words"])


def common_words(one: pd.Series, two: pd.Series) -> np.ndarray:
    """With how many equal words two packed sequences begin; null has none."""
    width = WINDOW * CODE_BYTES
    known = [[words or b"" for words in side] for side in (one, two)]
    codes = [np.frombuffer(b"".join(w.ljust(width, b"\0") for w in side), np.uint8).reshape(-1, WINDOW, CODE_BYTES) for side in known]
    same = np.logical_and.accumulate((codes[0] == codes[1]).all(axis=2), axis=1).sum(axis=1)
    return np.minimum(same, [min(len(a), len(b)) // CODE_BYTES for a, b in zip(*known)]).astype(np.int32)


def shared_surroundings(surroundings: DataFrame) -> DataFrame:
    """(doc, first, last): the words beside each anchor that another document has beside it as well.

    In order of their words, the longest beginning that a row shares with another
    document is one it shares with the nearest row of another document on
    either side. Rows without a common first word share nothing.
    """

    @F.pandas_udf("int")
    def reach(words: pd.Series, lower: pd.Series, higher: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(common_words(words, lower), common_words(words, higher)))

    rows = surroundings
    beside = Window.partitionBy("anchor", "side", F.substring("words", 1, CODE_BYTES))
    for name, by in (("lower", beside.orderBy("words", "doc")), ("higher", beside.orderBy(F.desc("words"), F.desc("doc")))):
        other = F.when(F.lag("doc").over(by) != F.col("doc"), F.lag("words").over(by))
        so_far = by.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn(name, other).withColumn(name, F.last(name, ignorenulls=True).over(so_far))
    found = rows.where("lower is not null or higher is not null").withColumn("reach", reach("words", "lower", "higher"))
    back = F.col("side") < 0
    return found.select(
        "doc",
        F.when(back, F.col("edge") - F.col("reach")).otherwise(F.col("edge")).alias("first"),
        F.when(back, F.col("edge")).otherwise(F.col("edge") + F.col("reach")).alias("last"),
    )


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that more than one document has."""
    return rows.groupBy(key).agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select(key)


_SALTS = mix(np.arange(BANDS * BAND_ROWS, dtype=np.uint64) + np.uint64(99))


def described(words: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A passage's node, which equal shingle sets share, its shingles, MinHash bands and coarse parities."""
    grams = np.unique(shingles(words, SHINGLE_WORDS))
    least = np.array([mix(grams ^ salt).min() for salt in _SALTS]).reshape(BANDS, BAND_ROWS)
    bands = mix(least[:, 0] + mix(least[:, 1] + np.arange(BANDS, dtype=np.uint64)))
    node = np.bitwise_xor.reduce(mix(grams), keepdims=True)
    return int(signed(node)[0]), signed(grams), signed(bands), coarse_parity(grams)


def similar_passages(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join all ``nodes`` (node, grams, bands, parity) connected by similarity."""
    met = nodes.select(F.col("node").alias("doc"), F.explode("bands").alias("key"))
    sizes = met.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(met.join(sizes, "key"))
    central = shared.groupBy("doc").agg(F.sum("members").alias("weight"))
    leaders = shared.join(central, "doc").groupBy("key").agg(F.max_by("doc", F.struct("weight", "doc")).alias("dst"))
    pairs = shared.join(leaders, "key").where("doc != dst").select(F.col("doc").alias("src"), "dst").distinct()
    sets = nodes.select(F.col("node").alias("doc"), "grams")
    links = materialize(verified_pairs(pairs, sets, percent))
    sketches = nodes.select(F.col("node").alias("doc"), F.size("grams").alias("n"), "parity")
    return links.unionByName(verified_pairs(pairs_left_apart(shared, links, sketches, sets, percent), sets, percent))


def repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 30,
    percent: int = 80,
) -> DataFrame:
    """(id, first_word, last_word, n_words, cluster, keep) for every repeated passage.

    A passage has at least ``least_words`` words and recurs in another document,
    but for short changes; shorter ones than an anchor's reach can be missed;
    words are numbered from 0, ``last_word`` is exclusive. ``cluster`` names
    passages whose similarity is at least ``percent`` / 100, directly or through
    others; ``keep`` marks its first by document id and place. Null and blank
    texts, null ids and empty tables give no rows; rows that repeat an id count
    as one document.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where(
        "doc is not null and text is not null"
    )

    def anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [np.array(text_anchors(words)) for words in hashed_words(batch["text"])]
            if made:
                first, anchor = np.concatenate(made, axis=1)
                doc = np.repeat(batch["doc"].to_numpy(), [own.shape[1] for own in made])
                yield pd.DataFrame({"anchor": anchor, "doc": doc, "first": first})

    found = materialize(texts.mapInPandas(anchor_rows, "anchor long, doc long, first int"))
    repeated = found.join(_in_several(found, "anchor"), "anchor", "left_semi").groupBy("doc")
    runs = materialize(
        repeated.agg(F.collect_set(F.struct("first", "anchor")).alias("anchors")).mapInPandas(
            _runs, "doc long, first int, last int, head long, tail long"
        )
    )
    # Only at anchors where some document's span ends must the words beside them be compared.
    heads = runs.select(F.col("head").alias("anchor"), F.lit(-1).alias("side"))
    ends = heads.unionByName(runs.select(F.col("tail").alias("anchor"), F.lit(1).alias("side"))).distinct()
    sites = found.join(ends, "anchor").groupBy("doc").agg(F.collect_set(F.struct("anchor", "side", "first")).alias("sites"))
    surroundings = texts.join(sites, "doc").mapInPandas(
        _surroundings, "anchor long, side int, doc long, edge int, words binary"
    )
    parts = runs.select("doc", "first", "last").unionByName(shared_surroundings(surroundings))
    spans = materialize(parts.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    def paragraph_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, first, last, *described(words[first:last]))
                for doc, own, words in zip(batch["doc"], batch["spans"], hashed_words(batch["text"]))
                for first, last in joined_spans([(part["first"], min(part["last"], len(words))) for part in own])
                if last - first >= least_words
            ]
            yield pd.DataFrame(rows, columns=["doc", "first", "last", "node", "grams", "bands", "parity"])

    paragraphs = materialize(
        texts.join(spans, "doc").mapInPandas(
            paragraph_rows,
            "doc long, first int, last int, node long, grams array<long>, bands array<long>, parity array<long>",
        )
    )
    nodes = materialize(paragraphs.groupBy("node").agg(*(F.first(c).alias(c) for c in ("grams", "bands", "parity"))))
    links = similar_passages(nodes, percent)
    clusters = connected_components(links).select("node", "component")
    placed = paragraphs.join(clusters, "node", "left").select(
        "doc", "first", "last", F.coalesce("component", "node").alias("cluster")
    ).distinct()
    earliest = placed.groupBy("cluster").agg(F.min(F.struct("doc", "first")).alias("earliest"))
    return placed.join(earliest, "cluster").select(
        F.col("doc").alias(id_col),
        F.col("first").alias("first_word"),
        F.col("last").alias("last_word"),
        (F.col("last") - F.col("first")).alias("n_words"),
        "cluster",
        (F.struct("doc", "first") == F.col("earliest")).alias("keep"),
    )
