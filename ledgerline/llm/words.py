"""Words of whole texts as 64-bit hashes, computed on whole buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Texts are hashed in blocks of
about a megabyte, so a task holds a small multiple of one block, or of one
text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (an invertible finalizer)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = _byte_codes()
#: Codes that tell upper from lower case.
CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept between calls up to a block's size."""
    known = _POWERS.get(base)
    if known is not None and len(known) >= size:
        return known[:size]
    steps = np.full(max(size, BLOCK_BYTES + 64), base, dtype=np.uint64)
    steps[0] = 1
    made = np.multiply.accumulate(steps)
    if size <= BLOCK_BYTES + 64:
        _POWERS[base] = made
    return made[:size]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of the words in ``data`` (uint8)."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(_SPACE[data], out=inside[1:-1], casting="unsafe")
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of each byte span; equal bytes, by default lower-cased, give equal hashes anywhere."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def slices(batches: Iterable[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in slices of a few megabytes of text, so that what is made of a slice stays small."""
    for batch in batches:
        sizes = np.cumsum([len(text or "") for text in batch[column]]) // (4 * BLOCK_BYTES)
        for _, rows in batch.groupby(sizes, sort=False):
            yield rows.reset_index(drop=True)


def text_blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, text offsets) of consecutive texts; texts are set apart by a line feed."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BLOCK_BYTES:
            yield _joined(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _joined(held)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    return np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8), offsets


def hashed_words(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order (empty for null)."""
    for data, offsets in text_blocks(texts):
        starts, ends = word_bounds(data)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, repeats included; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    value = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(value)
