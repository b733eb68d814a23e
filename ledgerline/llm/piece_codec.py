"""SentencePiece encoding and decoding in numpy, many words at a time.

A text becomes units: a run of spaces with the word after it, or a line feed.
No piece spans two units, so each distinct unit of a batch is encoded once.
Units of equal length form one matrix and advance together: hashes of their
substrings probe the sorted hashes of the pieces, and a vectorised maximum
picks the best step of every unit at once.

Two searches share that machinery. ``viterbi`` maximises the sum of piece
scores, which is what a unigram model defines. A byte-pair model is defined by
its merges instead, best score first; ``merge`` follows them and gives exactly
that model's ids. Characters without a piece become byte pieces, so decoding
restores every text exactly.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import mix

SPACE = "▁"
#: Stands for a space sign that the text itself holds; no valid text has this code.
_OWN_SIGN = "\udfff"
_BUCKET_BITS = 18
_UNIT = re.compile(" *[^ \n]+| +|\n")
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Longer units (text without spaces) are merged one by one with a heap.
_BATCHED_LENGTH = 48
_BATCH = 4096
#: Distinct units kept between batches of a task.
_REMEMBERED = 50_000


@dataclass
class Pieces:
    """A model's vocabulary: text and score of each piece, and the ids of its 256 byte pieces."""

    texts: list[str]
    scores: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray
    merged: bool

    def __post_init__(self) -> None:
        ids = np.flatnonzero(self.normal)
        keys = np.array([_text_hash(self.texts[i]) for i in ids], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = np.append(keys[order], np.uint64(0)), np.append(ids[order], -1).astype(np.int32)
        buckets = np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
        self.bucket = np.searchsorted(keys[order], buckets[:-1])
        self.fullest = int(np.diff(np.append(self.bucket, len(ids))).max())
        self.worth = np.append(np.where(self.normal, self.scores, -np.inf), -np.inf)  # the last for "no piece", -1
        self.by_text = {self.texts[i]: int(i) for i in ids}
        self.longest = max((len(self.texts[i]) for i in ids), default=1)
        raw = [b"" if not keep else t.replace(SPACE, " ").encode() for t, keep in zip(self.texts, self.normal)]
        for value, i in enumerate(self.byte_ids):
            raw[i] = bytes([value])
        self.raw = raw

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece id of each substring hash, -1 where no piece has it.

        The leading bits of a hash say where to look in the sorted keys.
        """
        at = self.bucket[hashes >> np.uint64(64 - _BUCKET_BITS)]
        found = np.full(hashes.shape, -1, dtype=np.int32)
        for step in range(self.fullest):
            near = np.minimum(at + step, len(self.keys) - 1)
            found = np.where(self.keys[near] == hashes, self.key_ids[near], found)
        return found


def load_pieces(model_file: str, merged: bool = True) -> Pieces:
    """The pieces of a SentencePiece model file; ``merged`` for byte-pair models.

    Pass the result on to tasks: they need not see the file.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
    normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    return Pieces([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]), normal, byte_ids, merged)


def _prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hashes of each row, and the powers that scale them."""
    powers = np.full(codes.shape[1] + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    total = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[:-1], axis=1, out=total[:, 1:])
    return total, powers


def _text_hash(text: str) -> np.uint64:
    codes = np.array([[ord(c) for c in text]], dtype=np.uint64)
    total, powers = _prefix_hashes(codes)
    return mix(total[:, -1:] + np.uint64(len(text)))[0, 0]


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _span_hashes(total: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    rows = np.arange(len(total))[:, None]
    return mix((total[rows, ends] - total[rows, starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _inverse_powers(size: int) -> np.ndarray:
    powers = np.full(size, _INVERSE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _codes(units: list[str]) -> np.ndarray:
    flat = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return flat.reshape(len(units), -1)


def _shown(unit: str) -> str:
    """A unit as pieces write it; a space sign of the text's own is kept apart and spelled in bytes."""
    return (unit.replace(SPACE, _OWN_SIGN) if SPACE in unit else unit).replace(" ", SPACE)


def _bytes_of(pieces: Pieces, character: str) -> list[int]:
    raw = character.replace(_OWN_SIGN, SPACE).encode("utf-8", "surrogatepass")
    return [int(pieces.byte_ids[x]) for x in raw]


def _spelled(pieces: Pieces, unit: str, cuts: list[int]) -> list[int]:
    """Ids of a unit cut at ``cuts``; a character without a piece gives its bytes."""
    ids: list[int] = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        known = pieces.by_text.get(unit[a:b])
        ids.extend(_bytes_of(pieces, unit[a:b]) if known is None else [known])
    return ids


def merge(pieces: Pieces, units: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Equally long units with their ids, by merging the best-scored neighbours of each again and again.

    Units done after the same number of merges come together, a row of ids each.
    """
    total, _ = _prefix_hashes(_codes([_shown(u) for u in units]))
    inverse = _inverse_powers(total.shape[1])
    names = np.array(units, dtype=object)
    cuts = np.tile(np.arange(total.shape[1], dtype=np.int32), (len(units), 1))
    ids = pieces.find(_span_hashes(total, inverse, cuts[:, :-1], cuts[:, 1:]))
    pairs = pieces.find(_span_hashes(total, inverse, cuts[:, :-2], cuts[:, 2:]))
    while len(names):
        rows = np.arange(len(names))
        if pairs.shape[1]:
            best = pieces.worth[pairs].argmax(axis=1)
            joined = pairs[rows, best]
        else:
            best = joined = np.full(len(names), -1)
        ended = joined < 0
        if ended.any():
            whole = ended & (ids >= 0).all(axis=1)
            yield names[whole].tolist(), ids[whole]
            for row in np.flatnonzero(ended & ~whole):
                yield [names[row]], np.array([_spelled(pieces, _shown(names[row]), cuts[row].tolist())])
            on = ~ended
            names, total, cuts, ids, pairs, best, joined = (x[on] for x in (names, total, cuts, ids, pairs, best, joined))
            rows = np.arange(len(names))
        if not len(names):
            break
        ids[rows, best] = joined
        keep = np.ones(cuts.shape, dtype=bool)
        keep[rows, best + 1] = False
        cuts = cuts[keep].reshape(len(names), -1)
        ids = ids[keep[:, :-1]].reshape(len(names), -1)
        keep = np.ones(pairs.shape, dtype=bool)
        keep[rows, best] = False
        pairs = pairs[keep].reshape(len(names), -1)
        # Only the pairs on either side of a merged piece have changed.
        for pair in (best - 1, best):
            there = np.flatnonzero((pair >= 0) & (pair < pairs.shape[1]))
            at = pair[there]
            first, last = cuts[there, at], cuts[there, at + 2]
            span = (total[there, last] - total[there, first]) * inverse[first] + (last - first).astype(np.uint64)
            pairs[there, at] = pieces.find(mix(span))


def merge_long(pieces: Pieces, unit: str) -> list[int]:
    """The same merges for one long unit, found with a heap instead of a pass for each merge."""
    after = list(range(1, len(unit) + 1))
    before = list(range(-1, len(unit) - 1))
    queue: list[tuple[float, int, int]] = []

    def offer(start: int) -> None:
        middle = after[start]
        if middle < len(unit) and after[middle] - start <= pieces.longest:
            known = pieces.by_text.get(unit[start : after[middle]])
            if known is not None:
                heapq.heappush(queue, (-pieces.scores[known], start, after[middle]))

    for start in range(len(unit) - 1):
        offer(start)
    gone = bytearray(len(unit) + 1)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = after[start]
        if gone[start] or middle >= len(unit) or after[middle] != end:
            continue
        gone[middle] = 1
        after[start] = end
        if end < len(unit):
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    cuts = [0]
    while cuts[-1] < len(unit):
        cuts.append(after[cuts[-1]])
    return _spelled(pieces, unit, cuts)


def viterbi(pieces: Pieces, units: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Equally long units with their ids of the largest sum of scores; ties prefer the longer last piece."""
    total, _ = _prefix_hashes(_codes([_shown(u) for u in units]))
    inverse = _inverse_powers(total.shape[1])
    length = total.shape[1] - 1
    unknown = pieces.scores.min() - 10
    best = np.full((len(units), length + 1), -np.inf)
    best[:, 0] = 0
    back = np.zeros((len(units), length + 1), dtype=np.int64)
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - pieces.longest), end)
        spans = np.tile(starts, (len(units), 1))
        found = pieces.find(_span_hashes(total, inverse, spans, np.full_like(spans, end)))
        worth = np.where(found >= 0, pieces.scores[found], -np.inf)
        worth[:, -1] = np.where(found[:, -1] >= 0, worth[:, -1], unknown)
        worth += best[:, starts]
        chosen = worth.argmax(axis=1)
        best[:, end] = worth[np.arange(len(units)), chosen]
        back[:, end] = starts[chosen]
    for row, unit in enumerate(units):
        cuts = [length]
        while cuts[-1]:
            cuts.append(int(back[row, cuts[-1]]))
        yield [unit], np.array([_spelled(pieces, _shown(unit), cuts[::-1])])


def encode_units(pieces: Pieces, units: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Distinct units with their ids: groups of units that have equally many, a row each."""
    groups: dict[int, list[str]] = defaultdict(list)
    for unit in units:
        groups[len(unit)].append(unit)
    search = merge if pieces.merged else viterbi
    for length, same in groups.items():
        if length > _BATCHED_LENGTH and pieces.merged:
            for unit in same:
                yield [unit], np.array([merge_long(pieces, _shown(unit))])
        else:
            for at in range(0, len(same), _BATCH):
                yield from search(pieces, same[at : at + _BATCH])


class TextEncoder:
    """Encodes texts and remembers the units it has met, up to a fixed number."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _learn(self, units: set[str]) -> None:
        fresh = units - self.place.keys()
        if len(self.place) + len(fresh) > _REMEMBERED:
            self._forget()
            fresh = units
        if fresh:
            counts, ids = [self.counts], [self.ids]
            for names, found in encode_units(self.pieces, fresh):
                self.place.update(zip(names, range(len(self.place), len(self.place) + len(names))))
                counts.append(np.full(len(names), found.shape[1]))
                ids.append(found.astype(np.int32).ravel())
            self.counts, self.ids = np.concatenate(counts), np.concatenate(ids)
            self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; null stays null, an empty text has none."""
        split = [_UNIT.findall(" " + t) if t else [] for t in texts]
        units = [u for part in split for u in part]
        self._learn(set(units))
        if not units:
            return [None if t is None else np.zeros(0, dtype=np.int32) for t in texts]
        at = np.fromiter(map(self.place.__getitem__, units), np.int64, len(units))
        counts = self.counts[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[at] - (ends - counts), counts) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.cumsum([0, *map(len, split)])]
        return [None if t is None else ids[a:b] for t, a, b in zip(texts, bounds[:-1], bounds[1:])]


def _blocks(texts: Sequence[str | None], most: int = 1 << 19) -> Iterator[Sequence[str | None]]:
    """Consecutive texts of about ``most`` characters together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size > most:
            yield texts[first:i]
            first, size = i, 0
        size += len(text or "")
    yield texts[first:]


def encoded_blocks(pieces: Pieces, batches: Iterable[pd.Series]) -> Iterator[tuple[Sequence[str | None], list[np.ndarray | None]]]:
    """Texts with their ids, a block at a time, so that no more than one block's ids are held."""
    task = TextEncoder(pieces)
    for texts in batches:
        for block in _blocks(texts.to_numpy()):
            yield block, task.encode(block)


def encoder(spark: SparkSession, pieces: Pieces) -> Callable[[str], Column]:
    """A column function from text to piece ids; null stays null, an empty text has no ids."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, ids in encoded_blocks(shared.value, batches):
            yield pd.Series(ids, dtype=object)

    return encode


def checked_encoder(spark: SparkSession, pieces: Pieces) -> Callable[[str], Column]:
    """A column function from text to its ``piece_ids`` and whether they decode to the very text (``round_trip``).

    A null text has no ids and passes. Doing both at once keeps one Python worker per task busy, not two.
    """
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("piece_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts, ids in encoded_blocks(shared.value, batches):
            same = [decode_ids(shared.value, own) == text for own, text in zip(ids, texts)]
            yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "round_trip": same})

    return encode


def decode_ids(pieces: Pieces, ids: np.ndarray | None) -> str | None:
    """The text of piece ids, without the space put before it for encoding."""
    if ids is None:
        return None
    raw = b"".join([pieces.raw[i] for i in ids])
    return raw[1 if raw[:1] == b" " else 0 :].decode("utf-8", "replace")


def decoder(spark: SparkSession, pieces: Pieces) -> Callable[[str], Column]:
    """A column function from piece ids back to text."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(shared.value, x) for x in ids], dtype=object)

    return decode
