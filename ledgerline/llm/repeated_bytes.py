"""Removing byte strings that an earlier document has, found by suffix sorting.

Texts are cut into chunks that depend on their content alone. Every string of
``length`` bytes names an anchor inside itself, about half as long; strings in a
row with the same anchor form one chunk. Equal strings have equal anchors, so only
chunks that share their anchor need comparing, and anchors that a single document
has need none.

Equal chunks are one. Different chunks around the same anchor are suffix-sorted
together; the anchor, which all of them have in the same place, is one symbol. In
the sorted suffixes equal strings are neighbours, and the least document id among
them owns the string.

The suffix sort groups suffixes by their Lyndon prefix in linear time: groups are
processed in descending order, and each moves the suffixes that its members' links
to the previous smaller group point at to new groups. A second pass then emits the
order inside each group from the suffixes that follow, without renaming anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import CASED_CODES, mix, span_hashes, text_blocks
from ledgerline.session import new_workspace, storing

#: Anchors around which more chunks differ are compared string by string, by Spark.
MOST_CHUNKS = 2000
#: Symbols sorted at a time.
_SORTED_AT_ONCE = 1 << 19


def suffix_order(symbols: list[int]) -> list[int]:
    """Start of every suffix of ``symbols``, in order.

    The text is a 0 followed by pieces that end in a 0 each; suffixes are
    compared up to the end of their piece, and 0 occurs nowhere else.
    """
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(i)
    # Groups are numbered as they are made and linked in their order.
    members = [by_symbol[symbol] for symbol in sorted(by_symbol)]
    size = [0, *(len(own) for own in members[1:])]  # the 0s are in order already and stay together
    above = [*range(1, len(members)), -1]
    below = list(range(-1, len(members) - 1))
    group = [0] * len(symbols)
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    smaller = [-1] * len(symbols)

    def part(moved: list[int], old: int) -> None:
        """Put some members of a group into a new one directly above it."""
        new, upper = len(size), above[old]
        size[old] -= len(moved)
        size.append(len(moved))
        members.append(moved)
        above.append(upper)
        below.append(old)
        above[old] = below[upper] = new
        for i in moved:
            group[i] = new

    g = len(members) - 1
    while g > 0:
        links: dict[int, int] = {}
        for i in sorted(i for i in members[g] if group[i] == g):
            link = i - 1
            while smaller[link] >= 0:
                link = smaller[link]
            smaller[i] = link
            links[link] = links.get(link, 0) + 1
        if len(links) == 1:
            if size[group[link]] > 1:
                part([link], group[link])
        else:
            same: dict[tuple[int, int], list[int]] = {}
            for link, times in links.items():
                same.setdefault((times, group[link]), []).append(link)
            for times, old in sorted(same, reverse=True):
                if len(same[times, old]) < size[old]:
                    part(same[times, old], old)
        g = below[g]

    place = [0] * len(size)
    at = len(members[0])
    while g >= 0:
        place[g] = at
        at += size[g]
        g = above[g]
    order = members[0] + [0] * (len(symbols) - len(members[0]))
    done = bytearray(symbol == 0 for symbol in symbols)
    for k in range(len(order)):
        i = order[k] - 1
        while i >= 0 and not done[i]:
            done[i] = 1
            order[place[group[i]]] = i
            place[group[i]] += 1
            i = smaller[i]
    return order


def _anchor_sizes(length: int) -> tuple[int, int, int]:
    """Anchors per string, bytes of an anchor, and of the grams that choose it."""
    gram = 5 + length % 2
    places = (length + 1 - gram) // 2
    return places, places + gram, gram


def text_chunks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end and anchor of each chunk of a block of texts.

    The place of the least gram in a string, modulo the number of places, is
    where its anchor begins.
    """
    places, _, gram = _anchor_sizes(length)
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    value = np.zeros(len(data) - gram + 1, dtype=np.uint64)
    for i in range(gram):
        value = (value << np.uint64(8)) | data[i : len(value) + i]
    half = np.uint64(32)
    least = (mix(value) >> half << half) | np.arange(len(value), dtype=np.uint64)
    width, wanted = 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    anchors = starts + ((least & np.uint64(0xFFFFFFFF)).astype(np.int64) - starts) % places
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(starts)]
    inside = starts + length < offsets[owner + 1]
    starts, anchors, owner = starts[inside], anchors[inside], owner[inside]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])][: len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    return owner[first], starts[first], starts[last] + length, anchors[first]


def _chunk_rows(length: int):
    _, anchor_size, _ = _anchor_sizes(length)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = 0
            docs, versions = batch["doc"].to_numpy(), batch["version"].to_numpy() << 32
            for data, offsets in text_blocks(batch["text"]):
                owner, start, end, anchor = text_chunks(data, offsets, length)
                text = owner + seen
                yield pd.DataFrame(
                    {
                        "anchor": span_hashes(data, anchor, anchor + anchor_size, CASED_CODES).view(np.int64),
                        "content": span_hashes(data, start, end, CASED_CODES).view(np.int64),
                        "doc": docs[text],
                        "place": versions[text] + start - offsets[owner],
                        "shape": ((end - start) << 16 | (anchor - start)).astype(np.int32),
                    }
                )
                seen += len(offsets) - 1

    return rows


def _owned_runs(anchors: np.ndarray, docs: np.ndarray, befores: list[bytes], afters: list[bytes], reach: int):
    """For each piece the strings, from its first on, and the least document that has each.

    Pieces are the bytes before and after an anchor; a string is ``reach`` symbols long.
    """
    _, names = np.unique(anchors, return_inverse=True)
    symbols = [0]
    for name, before, after in zip((names + 257).tolist(), befores, afters):
        symbols.extend(b + 1 for b in before)
        symbols.append(name)
        symbols.extend(b + 1 for b in after)
        symbols.append(0)
    sizes = np.array([len(b) + len(a) + 2 for b, a in zip(befores, afters)])
    owner = np.append(-1, np.repeat(np.arange(len(sizes)), sizes))
    ends = np.cumsum(sizes)
    order = np.array(suffix_order(symbols))
    whole = order[(order > 0) & (order + reach <= np.append(0, ends)[owner[order] + 1])]
    text = np.append(np.array(symbols, dtype=np.int64), np.zeros(reach, dtype=np.int64))
    strings = np.lib.stride_tricks.sliding_window_view(text, reach)
    fresh = np.ones(len(whole), dtype=bool)
    for at in range(1, len(whole), 1 << 16):
        now = whole[at : at + (1 << 16)]
        fresh[at : at + len(now)] = (strings[now] != strings[whole[at - 1 : at - 1 + len(now)]]).any(axis=1)
    first = np.flatnonzero(fresh)
    least = np.repeat(np.minimum.reduceat(docs[owner[whole]], first), np.diff(np.append(first, len(whole))))
    back = np.argsort(whole)
    piece = owner[whole[back]]
    return piece, whole[back] - (ends - sizes + 1)[piece], least[back]


def _sorted_pieces(reach: int):
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            # All chunks of an anchor are compared together; the last one's may go on in the next batch.
            ends = batch["anchor"].to_numpy() != batch["anchor"].iloc[-1] if len(batch) else []
            cut = int(np.sum(ends))
            if cut and held and size > _SORTED_AT_ONCE:
                yield owned(pd.concat([*held, batch[:cut]]))
                held, size, batch = [], 0, batch[cut:]
            held.append(batch)
            size += sum(map(len, batch["before"])) + sum(map(len, batch["after"]))
        if size:
            yield owned(pd.concat(held))

    def owned(rows: pd.DataFrame) -> pd.DataFrame:
        piece, at, least = _owned_runs(
            rows["anchor"].to_numpy(), rows["doc"].to_numpy(), rows["before"].tolist(), rows["after"].tolist(), reach
        )
        new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (least[1:] != least[:-1])])
        size = np.diff(np.append(new, len(piece)))
        return pd.DataFrame(
            {
                "anchor": rows["anchor"].to_numpy()[piece[new]],
                "content": rows["content"].to_numpy()[piece[new]],
                "first": at[new].astype(np.int32),
                "strings": size.astype(np.int32),
                "owner": least[new],
            }
        )

    return sort


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """``rows`` as written to ``folder``; the shuffle files behind them are deleted."""
    spark = rows.sparkSession
    with storing(spark):
        rows.select("*").write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def _version(text_col: str) -> Column:
    """Tells texts that share an id apart."""
    return F.crc32(F.coalesce(F.col(text_col), F.lit(""))) % (1 << 31)


def _shared_chunks(texts: DataFrame, length: int) -> DataFrame:
    """The chunks around anchors of several documents, the least of which is the ``owner``.

    A text has an anchor every few words, so even one that most documents share
    makes up a small part of all rows.
    """
    chunks = texts.mapInPandas(_chunk_rows(length), "anchor long, content long, doc long, place long, shape int")
    around = Window.partitionBy("anchor")
    return (
        chunks.withColumns(
            {
                "owner": F.min("doc").over(around),
                "last": F.max("doc").over(around),
                "differ": F.min("content").over(around) < F.max("content").over(around),
            }
        )
        .where("owner < last")
        .drop("last")
    )


def repeated_ranges(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """(id, text, bounds) for every row: where in its text are the bytes that earlier documents have, too.

    A byte of the UTF-8 text counts when a string of ``length`` bytes around it also
    starts in a document with a smaller id. ``bounds`` lists the start and end of
    each range of such bytes in turn; ranges are sorted and don't touch. Null and
    short texts, and rows with a null id, have none. Repeated rows count as one
    document and get the same ranges each.
    """
    _, anchor_size, _ = _anchor_sizes(length)
    folder = new_workspace(documents.sparkSession, "repeated-bytes")
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), _version(text_col).alias("version"), F.col(text_col).alias("text")
    )
    found = _stored(_shared_chunks(texts, length), folder, "chunks")

    contents = (
        found.where("differ")
        .groupBy("anchor", "content")
        .agg(F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"), F.first("shape").alias("shape"))
    )
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"))
    site = F.struct("anchor", "content", "shape", "contents", (F.col("place") % (1 << 32)).alias("start"))
    sites = (
        contents.join(sizes, "anchor")
        .groupBy("doc", F.shiftright("place", 32).alias("version"))
        .agg(F.collect_list(site).alias("sites"))
    )

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch["doc"], batch["text"], batch["sites"]):
                raw = text.encode("utf-8", "surrogatepass")
                for site in own:
                    start, at = site["start"], site["start"] + (site["shape"] & 0xFFFF)
                    after = raw[at + anchor_size : start + (site["shape"] >> 16)]
                    rows.append((site["anchor"], site["content"], doc, raw[start:at], after, site["contents"]))
            yield pd.DataFrame(rows, columns=["anchor", "content", "doc", "before", "after", "contents"])

    compared = _stored(
        texts.join(sites, ["doc", "version"]).mapInPandas(
            pieces, "anchor long, content long, doc long, before binary, after binary, contents long"
        ),
        folder,
        "pieces",
    )
    reach = length - anchor_size + 1
    few = (
        compared.where(F.col("contents") <= MOST_CHUNKS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_sorted_pieces(reach), "anchor long, content long, first int, strings int, owner long")
    )
    named = compared.where(F.col("contents") > MOST_CHUNKS).withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.length("before") + F.length("after") + 1 - reach))
    ).select(
        "anchor", "content", "doc", "first",
        F.expr("substring(before, first + 1)").alias("left"),
        F.expr(f"substring(after, 1, {reach - 1} - length(before) + first)").alias("right"),
    )
    string = ["anchor", "left", "right"]
    many = named.join(named.groupBy(*string).agg(F.min("doc").alias("owner")), string).select(
        "anchor", "content", "first", F.lit(1).alias("strings"), "owner"
    )

    whole = F.shiftright("shape", 16) - length + 1
    repeated = (
        found.where("not differ")
        .select("doc", "place", F.lit(0).alias("first"), whole.alias("strings"), "owner")
        .unionByName(found.where("differ").drop("owner").join(few.unionByName(many), ["anchor", "content"])
                     .select("doc", "place", "first", "strings", "owner"))
        .where("owner < doc")
    )
    start = F.col("place") % (1 << 32) + F.col("first")
    ranges = (
        repeated.groupBy(F.col("doc").alias("__doc"), F.shiftright("place", 32).alias("__version"))
        .agg(F.collect_list(F.struct(start.alias("first"), (start + F.col("strings") + length - 1).alias("end"))).alias("__ranges"))
    )

    @F.pandas_udf("array<long>")
    def bounds(firsts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else _merged(a, b) for a, b in zip(firsts, ends)], dtype=object)

    joined = documents.select(id_col, text_col).join(
        ranges, (F.col(id_col).cast("long") == F.col("__doc")) & (_version(text_col) == F.col("__version")), "left"
    )
    own = F.coalesce(bounds("__ranges.first", "__ranges.end"), F.array().cast("array<long>"))
    return joined.select(id_col, text_col, own.alias("bounds"))


def _merged(firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bounds of the ranges' union, in turn."""
    order = np.argsort(firsts)
    firsts, reached = firsts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, firsts[1:] > reached[:-1]])
    return np.column_stack([firsts[new], reached[np.append(new[1:], len(firsts)) - 1]]).ravel()


def remaining_bytes(text: str | None, bounds: np.ndarray) -> bytes:
    """The UTF-8 text without the ranges between ``bounds``."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    cuts = [0, *bounds.tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
