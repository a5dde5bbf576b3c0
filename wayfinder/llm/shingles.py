"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wayfinder.llm.text_arrays import SPACE, chunks, hashed_words, mixed

WORDS = 4

# Blanks and the controls from tab to carriage return separate words; A-Z count as a-z.
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[9:14] = SPACE
_TABLE[ord("A") : ord("Z") + 1] += 32

_ORDER = [np.uint64(x) for x in (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the distinct shingles of ``size`` consecutive words, in rising order.

    A text with fewer words has one, of all its words; one without words has none.
    """
    for _, _, data, offsets in chunks(texts):
        words, bounds = hashed_words(data, offsets, _TABLE)
        runs = words[: max(0, len(words) - size + 1)] * _ORDER[0]
        for i in range(1, size):
            runs = runs + words[i : i + len(runs)] * _ORDER[i % 4]
        runs = mixed(runs)
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - first >= size:
                yield np.unique(runs[first : end - size + 1])
            elif end > first:
                total = np.full(1, end - first, np.uint64)
                for i in range(first, end):
                    total = (total + words[i]) * _ORDER[0]
                yield mixed(total)
            else:
                yield np.zeros(0, np.uint64)
