"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by a split pattern.  Each pre-token is looked up in two tiers:
a minimal perfect hash finds those that are vocabulary entries as a whole; the others are
merged pair by pair, lowest rank first, from a heap over a linked list of their bytes.

Token ids are kept as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, letters, numbers, other signs (each with one blank before), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a task remembers (twice as many at most), and the longest of them.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 48

# Odd numbers that make an unrelated hash of each displacement.
_STEP, _SPREAD, _MASK = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, (1 << 64) - 1


class Vocabulary:
    """Tokens found through a minimal perfect hash: as many slots as tokens, no collisions.

    Keys fall into small buckets.  Each bucket, largest first, gets the first displacement that
    sends its keys to free slots; a bucket of one key is sent to a free slot directly.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("token ids must run from 0 without gaps")
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("every single byte must be a token")
        self.tokens = sorted(ranks, key=ranks.get)
        self.size = len(ranks)
        #: The id that two tokens join to, by the left one's id times 2**32 plus the right one's.
        self.pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.buckets = self.size // 3 + 1
        hashes = [xxhash.xxh3_64_intdigest(token) for token in self.tokens]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, hashed in enumerate(hashes):
            members[hashed % self.buckets].append(i)
        self.shift = [0] * self.buckets
        self.slots = [-1] * self.size
        taken = np.zeros(self.size, bool)
        free = 0
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group = members[bucket]
            if len(group) > 1:
                shift = self._free_shift([hashes[i] for i in group], taken)
                places = [self._slot(hashes[i], shift) for i in group]
            elif group:
                while taken[free]:
                    free += 1
                shift, places = -free - 1, [free]
            else:
                continue
            self.shift[bucket] = shift
            for i, place in zip(group, places):
                self.slots[place] = i
                taken[place] = True

    def _free_shift(self, hashes: list[int], taken: np.ndarray, tried: int = 256) -> int:
        """The first displacement that sends the keys to different free slots."""
        keys = np.array(hashes, np.uint64)
        start = 1
        while True:
            shifts = np.arange(start, start + tried, dtype=np.uint64)
            spread = (keys ^ (shifts[:, None] * np.uint64(_STEP))) * np.uint64(_SPREAD)
            places = np.sort((spread >> np.uint64(32)) % np.uint64(self.size), axis=1)
            fits = ~taken[places].any(axis=1) & (places[:, 1:] != places[:, :-1]).all(axis=1)
            if fits.any():
                return int(shifts[fits.argmax()])
            start, tried = start + tried, min(4 * tried, 1 << 16)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file: on each line a base64 token and its id."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _slot(self, hashed: int, shift: int) -> int:
        return (((hashed ^ (shift * _STEP & _MASK)) * _SPREAD & _MASK) >> 32) % self.size

    def find(self, token: bytes) -> int:
        """The token's id, or -1."""
        hashed = xxhash.xxh3_64_intdigest(token)
        shift = self.shift[hashed % self.buckets]
        found = self.slots[-shift - 1 if shift < 0 else self._slot(hashed, shift)]
        return found if self.tokens[found] == token else -1


@cache
def _basic_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for texts within the basic plane, in the faster ``re`` module.

    ``re`` has no classes for letters and numbers, so they are written out as ranges.
    """
    plane = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)

    def ranges(kind: str) -> str:
        return "".join(f"\\u{ord(r[0]):04x}-\\u{ord(r[-1]):04x}" for r in regex.findall(f"{kind}+", plane))

    letter, number, white = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{white}{letter}{number}]+"
        f"|[{white}]+(?![^{white}])|[{white}]+"
    )


class Encoder(dict):
    """Packed ids of each pre-token, looked up when first asked for.

    Pre-tokens asked for lately stay: when the table is full it becomes the older one, and
    what is found there moves back.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.vocabulary = vocabulary
        self.split, self.split_basic = regex.compile(SPLIT_PATTERN), _basic_pattern()
        self.single = [vocabulary.find(bytes([b])) for b in range(256)]

    def encode(self, text: str) -> bytes:
        basic = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        split = self.split_basic if basic else self.split
        return b"".join(map(self.__getitem__, split.findall(text)))

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            raw = piece.encode()
            whole = self.vocabulary.find(raw)
            ids = [whole] if whole >= 0 else self.merge(raw)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, raw: bytes) -> list[int]:
        """Join neighbours, the lowest id first and the leftmost among equals, until none joins."""
        joined, end = self.vocabulary.pairs.get, len(raw)
        ids = [self.single[b] for b in raw]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # What each place and the next one join to, or -1.
        due = [joined(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]
        due.append(-1)
        heap = [found << 32 | i for i, found in enumerate(due) if found >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            found, i = top >> 32, top & 0xFFFFFFFF
            if due[i] != found:
                continue  # one of the two was joined with another neighbour meanwhile
            j, h = after[i], before[i]
            ids[i], ids[j], due[i], due[j] = found, -1, -1, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                due[i] = new = joined(found << 32 | ids[k], -1)
                if new >= 0:
                    heappush(heap, new << 32 | i)
            if h >= 0:
                due[h] = new = joined(ids[h] << 32 | found, -1)
                if new >= 0:
                    heappush(heap, new << 32 | h)
        return [i for i in ids if i >= 0]


class Codec:
    """Spark columns that encode and decode with one vocabulary.

    The vocabulary is sent to every executor; its size is that of the rank file.
    A null text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(Vocabulary.from_file(path))

    def encode(self, text: Column) -> Column:
        """The packed token ids of a text column; empty for null."""
        shared = self._shared

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value)
            for texts in batches:
                yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

        return encoded(text)

    def decode(self, token_ids: Column) -> Column:
        """The UTF-8 bytes that packed token ids stand for; empty for null."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = shared.value.tokens.__getitem__
            for packed in batches:
                ids = (np.frombuffer(p.as_py() or b"", "<u4").tolist() for p in packed)
                yield pa.array([b"".join(map(token, i)) for i in ids], pa.binary())

        return decoded(token_ids)

    def round_trip(self, text: Column) -> Column:
        """``token_ids`` of a text column and the bytes ``decoded`` from them again.

        Both happen in one task, which needs half the memory of :meth:`encode` and :meth:`decode`.
        """
        shared = self._shared

        @F.arrow_udf("token_ids binary, decoded binary")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, token = Encoder(shared.value), shared.value.tokens.__getitem__
            for texts in batches:
                packed = [encoder.encode(t.as_py() or "") for t in texts]
                back = [b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in packed]
                yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(back, pa.binary())], ["token_ids", "decoded"])

        return coded(text)
