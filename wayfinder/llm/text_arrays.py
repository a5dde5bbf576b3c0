"""Byte-array views of text columns, for work that numpy does on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = 0x20
#: Bytes of text that are worked on together: small enough for the CPU's caches.
CHUNK_BYTES = 1 << 19

# Odd multipliers of the rolling and mixing hashes.
_POWER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its ``n + 1`` offsets; nulls are empty."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds.astype(np.int64)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``size`` bytes of text together, a longer text alone.

    Yields first row, end row, their bytes and the offsets in these bytes.
    """
    raw, bounds = text_bytes(texts)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(n: int, cache: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling multiplier and of its inverse modulo 2**64."""
    if len(cache.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_POWER), -1, 1 << 64))
        for name, base in (("up", _POWER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
    return cache["up"][:n], cache["down"][:n]


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts, in order, and each text's word offsets.

    ``table`` maps every byte to what it counts as; ``SPACE`` separates words, and so does
    the border between two texts.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = table[data]
    inside = folded != SPACE
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < n)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(n)
    terms = folded.astype(np.uint64)
    terms += np.uint64(1)
    terms *= up
    terms *= inside
    # A word's sum, scaled back to its start, depends on its bytes alone.
    words = mixed(np.add.reduceat(terms, starts) * down[starts])
    return words, np.searchsorted(starts, offsets)
