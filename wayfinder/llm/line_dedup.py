"""Drop lines that many documents share, keeping each in one of them.

Most lines occur once, so only those that may be repeated are worth moving.  Each partition
marks its lines in two Bloom filters, one for lines seen once and one for lines seen again, and
the filters of all partitions are merged: a bit that two of them have in the first belongs in
the second.  Only lines that the second filter knows are then sent around, as digests; their
documents are counted exactly, and only texts that really lose a line move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.session import materialize

#: Bits that a line sets in a filter.
PROBES = 2
#: Sizes of a filter in bits.  Beyond the upper bound, which keeps its broadcast at 64 MB, the
#: filter fills up: more single lines are suspected and move, and the result stays the same.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 29
#: Filters are merged in slices of this many bits.
SLICE = 1 << 22

_DIGEST = np.dtype([("a", "<u8"), ("b", "<u8")])


def _keys(text: bytes, least_length: int) -> Iterator[tuple[int, bytes]]:
    """Number and digest of each long line, without the ASCII blanks at its ends and with A-Z in lower case."""
    for i, line in enumerate(text.lower().split(b"\n")):
        line = line.strip()
        if len(line) >= least_length and (line.isascii() or len(line.decode()) >= least_length):
            yield i, hashlib.md5(line, usedforsecurity=False).digest()


def _lines_of(texts: pa.Array, least_length: int) -> tuple[list[bytes], list[int]]:
    """The different long lines of each text, one text after the other, and their offsets."""
    found, offsets = [], [0]
    for value in texts:
        found += {digest for _, digest in _keys(value.as_py(), least_length)}
        offsets.append(len(found))
    return found, offsets


def _slots(lines: np.ndarray, bits: int) -> np.ndarray:
    """The bits that each line sets; one row per probe."""
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (lines["a"] + steps * lines["b"]) & np.uint64(bits - 1)


def _seen_twice(texts: DataFrame, least_length: int) -> tuple[Broadcast, int]:
    """The filter of lines that more than one of the ``text`` bytes may hold, and its size."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About eight to sixteen bits a line, as long lines of prose run to a hundred bytes.
    bits = min(max(1 << (size // 8).bit_length(), LEAST_BITS), MOST_BITS)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(b"".join(_lines_of(b.column(0), least_length)[0]), _DIGEST) for b in batches]
        lines = np.concatenate([np.zeros(0, _DIGEST), *parts])
        _, first, times = np.unique(lines["a"], return_index=True, return_counts=True)
        once = np.unique(_slots(lines[first], bits))
        again = np.unique(_slots(lines[first[times > 1]], bits))
        for at in range(0, bits, SLICE):
            both = [x[np.searchsorted(x, at) : np.searchsorted(x, at + SLICE)] - np.uint64(at) for x in (once, again)]
            if len(both[0]):
                yield pa.RecordBatch.from_pydict(
                    {"slice": pa.array([at // SLICE], pa.int32())}
                    | {n: pa.array([x.astype("<u4").tobytes()], pa.binary()) for n, x in zip(("once", "again"), both)}
                )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, first, more in zip(*(c.to_pylist() for c in batch.columns)):
                seen = once.setdefault(at, np.zeros(SLICE, bool))
                repeated = again.setdefault(at, np.zeros(SLICE, bool))
                first = np.frombuffer(first, "<u4")
                repeated[first[seen[first]]] = True
                repeated[np.frombuffer(more, "<u4")] = True
                seen[first] = True
        for at, repeated in again.items():
            packed = np.packbits(repeated, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([packed])], ["slice", "bits"])

    local = texts.mapInArrow(marked, "slice int, once binary, again binary")
    # One row per slice reaches the driver, 64 MB at most in all.
    slices = local.repartition("slice").mapInArrow(merged, "slice int, bits binary").collect()
    table = np.zeros(max(bits, SLICE) // 8, np.uint8)
    for at, packed in slices:
        table[at * SLICE // 8 : (at + 1) * SLICE // 8] = np.frombuffer(packed, np.uint8)
    return spark.sparkContext.broadcast(table), bits


def _suspects(text: Column, least_length: int, table: Broadcast, bits: int) -> Column:
    """Digests of the lines that another text may hold too."""

    @F.arrow_udf("array<binary>")
    def suspected(texts: pa.Array) -> pa.Array:
        found, offsets = _lines_of(texts, least_length)
        slots = _slots(np.frombuffer(b"".join(found), _DIGEST), bits)
        known = (table.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
        kept = np.concatenate([[0], np.cumsum(known)])[offsets]
        return pa.ListArray.from_arrays(
            pa.array(kept, pa.int32()), pa.array([found[i] for i in np.flatnonzero(known)], pa.binary())
        )

    return suspected(text)


def _without(text: Column, lines: Column, least_length: int) -> Column:
    """A text without the lines of given digests, and the number of those."""

    @F.arrow_udf("text string, n_dropped long")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for value, gone in zip(texts, dropped):
            raw, gone = value.as_py(), set(gone.as_py())
            out = {i for i, digest in _keys(raw, least_length) if digest in gone}
            kept.append(b"\n".join(line for i, line in enumerate(raw.split(b"\n")) if i not in out).decode())
            counts.append(len(out))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])

    return cut(text, lines)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_docs: int = 5, least_length: int = 40
) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``, which replace columns of these names.

    Lines count as equal if they differ only in the ASCII blanks at their ends and in the case
    of A-Z.  A line of at least ``least_length`` code points that at least ``least_docs`` rows
    hold stays only in the row with the largest ``key``.  A missing or empty text is one empty
    line.  A missing key comes before all others, and rows that share the largest key all keep
    the line.  Other lines stay as they are, also those that a single text repeats.
    """
    spark = docs.sparkSession
    plain = F.coalesce(F.col(text), F.lit(""))
    table, bits = _seen_twice(docs.select(plain.cast("binary").alias("text")), least_length)
    suspects = _suspects(plain.cast("binary"), least_length, table, bits)
    held = materialize(docs.select(F.col(key).alias("id"), F.explode(suspects).alias("line")))
    table.unpersist()

    repeated = held.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    # Written down, so that a join with a very common line can be split over tasks.
    repeated = materialize(repeated.where(F.col("docs") >= least_docs))
    losing = held.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
    losing = materialize(losing.groupBy("id").agg(F.collect_set("line").alias("gone")))

    added = ["n_lines", "n_dropped", "kept_text"]
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(
        F.struct(*own).alias("doc"), F.col(key).alias("id"), plain.alias("plain"),
        (F.length(plain) - F.length(F.translate(plain, "\n", "")) + 1).cast("long").alias("n_lines"),
    )
    moves = _may_be_in(F.col("id"), losing)
    stay = rows.where(~moves).select("doc.*", "n_lines", F.lit(0).cast("long").alias("n_dropped"), F.col("plain").alias("kept_text"))
    moved = rows.where(moves).join(losing.withColumnRenamed("id", "loser"), F.col("id").eqNullSafe(F.col("loser")), "left")
    cut = _without(F.col("plain").cast("binary"), F.coalesce("gone", F.array().cast("array<binary>")), least_length)
    moved = moved.withColumn("cut", cut)
    return stay.union(moved.select("doc.*", "n_lines", "cut.n_dropped", "cut.text"))


def _may_be_in(key: Column, rows: DataFrame) -> Column:
    """Whether ``rows`` may have an ``id`` equal to ``key``: false only if it has none."""
    size = rows.count()
    slots = min(max(1 << (8 * size).bit_length(), LEAST_BITS), MOST_BITS)
    slot = F.pmod(F.xxhash64("id"), F.lit(slots))
    marks = (
        rows.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    )
    table = np.zeros(slots // 64, np.int64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def marked(found: pa.Array) -> pa.Array:
        found = found.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[found >> 6] >> (found & 63) & 1 == 1)

    return marked(F.pmod(F.xxhash64(key), F.lit(slots)))
