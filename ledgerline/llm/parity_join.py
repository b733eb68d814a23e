"""Near-duplicate join of word n-gram sets through parity sketches.

The n-grams of a document are XOR-ed into the blocks of a sketch. Each n-gram
that only one of two documents has changes one block, so the number of blocks
in which two sketches differ never exceeds the size of the sets' symmetric
difference. Two sets similar enough to link differ in at most ``d`` n-grams,
where ``d`` follows from their sizes; with ``d + 1`` blocks at least one block
must agree. Documents therefore meet on equal blocks, size band by size band,
and every candidate pair is verified on the exact sets.

Blocks without an n-gram are no meeting point, as all sparse sketches share
them. A set that fills more than ``d`` blocks still meets all it links with, as
one of those must agree. The few sets that fill fewer also meet each other on
their least n-grams: sets that link have the least of their common n-grams
among the first ``n - ceil(n * percent / 100) + 1`` of either.

Documents with equal sets are one node, so copies are never paired. Within a
block value, documents are first compared with one common partner each. Those
still in different components afterwards may merely share a common passage, so
they must meet once more, on their rarest n-grams: sets that link have one in
common, and where the first of these stands in either set's order says how much
more they can share. A second parity sketch, of at least two bits for each
n-gram, then tells which of the pairs may link. Long documents use the first
``MAX_BLOCKS`` of their blocks: of sets that link, each block agrees with a
chance of over a third, so the chance to miss a pair is below 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import hashed_words, mix, shingles, slices
from ledgerline.operators.bounded import driver_columns, materialize
from ledgerline.operators.graph import connected_components

MAX_BLOCKS = 40
#: Blocks beyond the guarantee; with these, few small sets need to meet on single n-grams.
_SPARE_BLOCKS = 8
_BAND_RATIO = 1.5
_LEAST_PARITY_BITS = 256
#: N-grams are counted by their leading bits, to tell common from rare ones.
_COUNT_BITS = 18


def _band_edges(limit: int = 1 << 40) -> np.ndarray:
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * _BAND_RATIO))))
    return np.array(edges, dtype=np.int64)


_EDGES = _band_edges()


def _xor_by(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    out = np.zeros(count, dtype=np.uint64)
    if len(values):
        order = np.argsort(groups, kind="stable")
        ranked = groups[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        out[ranked[first]] = np.bitwise_xor.reduceat(values[order], first)
    return out


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set of sorted n-grams, in each size band where it can have partners."""
    size = len(grams)
    band = int(np.searchsorted(_EDGES, size, side="right")) - 1
    keys = []
    for at in (band, band + 1):
        if at > band and 100 * size < percent * _EDGES[at]:
            continue
        largest = int(_EDGES[at + 1]) - 1
        differing = (100 - percent) * 2 * largest // (100 + percent)
        if differing == 0:
            continue  # only equal sets link, and those are one node already
        blocks = differing + 1 + min(differing + 1, _SPARE_BLOCKS)
        used = min(blocks, MAX_BLOCKS)
        place = mix(grams ^ np.uint64(at + 1)) % np.uint64(blocks)
        inside = place < used
        parity = _xor_by(place[inside].astype(np.int64), grams[inside], used)
        filled = np.flatnonzero(parity)
        keys.append(mix(parity[filled] + mix(filled.astype(np.uint64) + np.uint64((at + 1) << 20))))
        if used == blocks and len(filled) <= differing:
            least = grams[: size + 1 + -percent * size // 100]
            keys.append(mix(least + mix(np.full(1, (at + 1) << 40, dtype=np.uint64))))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            counts, ones, twos, parities, keys = [], [], [], [], []
            for words in hashed_words(batch["text"]):
                grams = np.unique(shingles(words, size))
                counts.append(len(grams))
                ones.append(signed(np.bitwise_xor.reduce(grams, keepdims=True))[0] if len(grams) else 0)
                twos.append(signed(np.sum(mix(grams + np.uint64(7)), keepdims=True, dtype=np.uint64))[0] if len(grams) else 0)
                parities.append(coarse_parity(grams))
                keys.append(signed(block_keys(grams, percent)) if len(grams) else np.zeros(0, dtype=np.int64))
            lists = {"parity": pd.Series(parities, dtype=object), "keys": pd.Series(keys, dtype=object)}
            yield pd.DataFrame({"doc": batch["doc"], "n": counts, "set_a": ones, "set_b": twos, **lists})

    return documents.mapInPandas(
        rows, "doc long, n long, set_a long, set_b long, parity array<long>, keys array<long>"
    )


def _gram_sets(documents: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            sets = [signed(np.unique(shingles(words, size))) for words in hashed_words(batch["text"])]
            yield pd.DataFrame({"doc": batch["doc"], "grams": pd.Series(sets, dtype=object)})

    return documents.mapInPandas(rows, "doc long, grams array<long>")


def _most_differing(percent: int, a: str, b: str) -> F.Column:
    return F.floor((100 - percent) * (F.col(a) + F.col(b)) / (100 + percent))


def verified_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose exact sets are similar enough."""
    left = sets.select(F.col("doc").alias("src"), F.col("grams").alias("src_grams"))
    right = sets.select(F.col("doc").alias("dst"), F.col("grams").alias("dst_grams"))
    shared = F.size(F.array_intersect("src_grams", "dst_grams"))
    either = F.size("src_grams") + F.size("dst_grams") - F.col("shared")
    return (
        pairs.join(left, "src")
        .join(right, "dst")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * either)
        .select("src", "dst")
    )


def coarse_parity(grams: np.ndarray) -> np.ndarray:
    """Parities of a set, packed; their number is a power of two, at least twice the set's size.

    Two sets' parities differ in no more places than the sets in members.
    """
    bits = max(_LEAST_PARITY_BITS, 1 << (2 * len(grams) - 1).bit_length()) if len(grams) else _LEAST_PARITY_BITS
    odd = (np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def parity_distance(one: str, two: str) -> F.Column:
    """In how many places two arrays of parities differ; the longer one is first folded to the length of the other."""
    one_is_longer = F.size(one) > F.size(two)
    longer, shorter = F.when(one_is_longer, F.col(one)).otherwise(F.col(two)), F.when(one_is_longer, F.col(two)).otherwise(F.col(one))

    def folded(i: F.Column) -> F.Column:
        places = F.sequence(i, F.size(longer) - 1, F.size(shorter))
        return F.aggregate(places, F.lit(0).cast("long"), lambda value, j: value.bitwiseXOR(longer[j]))

    same = F.aggregate(F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    other = F.aggregate(
        F.sequence(F.lit(0), F.size(shorter) - 1), F.lit(0), lambda total, i: total + F.bit_count(shorter[i].bitwiseXOR(folded(i)))
    )
    return F.when(F.size(one) == F.size(two), same).otherwise(other)


def _gram_counts(sets: DataFrame) -> np.ndarray:
    """How many n-grams of ``sets`` (doc, grams) begin with each value of their leading bits."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << _COUNT_BITS, dtype=np.int64)
        for batch in batches:
            if len(batch):
                grams = np.concatenate(batch["grams"].tolist())
                counts += np.bincount(_leading_bits(grams.view(np.uint64)), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"at": found, "n": counts[found]})

    rows = driver_columns(sets.select("grams").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")))
    counts = np.zeros(1 << _COUNT_BITS, dtype=np.int64)
    counts[rows["at"]] = rows["n"]
    return counts


def _leading_bits(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def rarest_grams(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams of a set, rare ones first; two sets that link have at least one of theirs in common."""
    order = np.lexsort((grams, counts[_leading_bits(grams)]))
    return grams[order[: len(grams) + 1 + -percent * len(grams) // 100]]


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """(doc, n, rarest): the size and the rarest n-grams of each of ``sets``."""
    shared = sets.sparkSession.sparkContext.broadcast(_gram_counts(sets))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rarest = [signed(rarest_grams(grams.view(np.uint64), shared.value, percent)) for grams in batch["grams"]]
            yield pd.DataFrame({"doc": batch["doc"], "n": batch["grams"].map(len), "rarest": pd.Series(rarest, dtype=object)})

    return sets.select("doc", "grams").mapInPandas(rows, "doc long, n long, rarest array<long>")


def _unsettled(rows: DataFrame) -> DataFrame:
    """The ``rows`` (key, component, ...) whose key occurs in several components."""
    several = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(several.select("key"), "key", "left_semi")


def _room(n: str, before: str, other: str, percent: int) -> F.Column:
    """Whether a set of ``n`` n-grams that shares none of its first ``before`` can link with a set of ``other`` n-grams."""
    return (100 + percent) * (F.col(n) - F.col(before)) >= percent * (F.col(n) + F.col(other))


def meetings_left_apart(shared: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(key, doc, component, n, before): rare n-grams on which documents in different components of ``links`` meet.

    ``n`` is the size of the document's set, ``before`` how many rarer n-grams it has.
    """
    labels = connected_components(links).select(F.col("node").alias("doc"), "component")
    apart = shared.select("key", "doc").join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    members = _unsettled(apart).select("doc", "component").distinct()
    meeting = materialize(
        _unsettled(
            members.join(_rarest(sets, percent), "doc").select("doc", "component", "n", F.posexplode("rarest").alias("before", "key"))
        )
    )
    smallest = meeting.groupBy("key").agg(F.min("n").alias("smallest"))
    return _unsettled(meeting.join(smallest, "key").where(_room("n", "before", "smallest", percent)).drop("smallest"))


def pairs_left_apart(shared: DataFrame, links: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) that ``links`` leave in different components and that may still link.

    ``shared`` (key, doc) says where documents meet, ``sketches`` (doc, n, parity)
    holds the size and coarse parities of their sets, ``sets`` (doc, grams) the sets.
    """
    meetings = materialize(meetings_left_apart(shared, links, sets, percent))
    one, two = (
        meetings.select("key", *(F.col(c).alias(f"{side}_{c}") for c in ("doc", "component", "n", "before"))) for side in "ab"
    )
    pairs = (
        one.join(two, "key")
        .where((F.col("a_component") != F.col("b_component")) & (F.col("a_doc") < F.col("b_doc")))
        .where(_room("a_n", "a_before", "b_n", percent) & _room("b_n", "b_before", "a_n", percent))
        .select(F.col("a_doc").alias("src"), F.col("b_doc").alias("dst"))
        .distinct()
    )
    for side, doc in (("a", "src"), ("b", "dst")):
        sketch = sketches.select(F.col("doc").alias(doc), F.col("n").alias(f"{side}_n"), F.col("parity").alias(f"{side}_parity"))
        pairs = pairs.join(sketch.distinct(), doc)
    return pairs.where(parity_distance("a_parity", "b_parity") <= _most_differing(percent, "a_n", "b_n")).select("src", "dst")


def near_duplicate_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, percent: int = 85
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``documents``.

    Two documents link when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` / 100; ``component_id`` is
    the smallest id reachable over links. A text with fewer words is one
    shingle; a null or blank text has none and links with nothing. Repeated
    rows each keep their row and share a component. A row with a null id gets
    the component of the documents with an equal set, or null without one.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketched = materialize(_sketches(texts, size, percent))
    same_set = ["n", "set_a", "set_b"]
    nodes = materialize(sketched.where("n > 0").groupBy(*same_set).agg(F.min("doc").alias("node")).where("node is not null"))
    kept = sketched.join(nodes.select(F.col("node").alias("doc")).distinct(), "doc", "left_semi")
    postings = kept.select("doc", F.explode("keys").alias("key"))

    met = postings.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    shared = materialize(postings.join(met, "key"))
    partner = (
        shared.where("doc > first")
        .groupBy("doc", "first")
        .agg(F.count(F.lit(1)).alias("blocks"))
        .groupBy(F.col("doc").alias("src"))
        .agg(F.max_by("first", F.struct("blocks", -F.col("first"))).alias("dst"))
    )
    wanted = shared.select("doc").distinct()
    sets = materialize(_gram_sets(texts.join(wanted, "doc", "left_semi"), size))
    links = materialize(verified_pairs(partner, sets, percent))

    rest = pairs_left_apart(shared, links, kept, sets, percent)
    more = verified_pairs(rest, sets, percent)
    final = connected_components(links.unionByName(more)).select("node", "component")
    components = nodes.join(final, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return sketched.join(components, same_set, "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def one_of_each_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, and all rows that have none.

    Rows are told apart by a 64-bit hash of id and text, so ids may repeat or
    be null. Of rows equal in both, one stays. Null and blank texts are in no
    group. All columns are unchanged.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = documents.select(row.alias("row"), F.col(text_col).alias("text"))
    groups = materialize(near_duplicate_components(rows, "row", "text", size, percent).select("row", "component_id"))
    away = groups.where("component_id != row").select(F.col("row").alias("__row"))
    repeated = groups.where("component_id = row").groupBy(F.col("row").alias("__row")).count().where("count > 1").select("__row")
    is_row = row == F.col("__row")
    single = documents.join(away.unionByName(repeated), is_row, "left_anti")
    return single.unionByName(documents.join(repeated, is_row, "left_semi").dropDuplicates([id_col, text_col]))
