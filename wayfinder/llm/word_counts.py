"""Words of texts as bytes, and in how many texts given words occur."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fold() -> bytes:
    table = bytearray(b" " * 256)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return bytes(table)


_FOLD = _fold()


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (A-Z in lower case), digits and characters beyond ASCII."""
    return text.encode().translate(_FOLD).split() if text else []


def count_texts_with(docs: DataFrame, text: str, wanted: set[bytes]) -> DataFrame:
    """For each wanted ``word``, the number ``n`` of texts in which it occurs; 0 is left out.

    The words go to every executor, so callers bound how many they ask for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(wanted))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(shared.value.intersection(words(value.as_py())))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())}
        )

    counts = docs.select(text).mapInArrow(counted, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def texts_with(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """The counts of ``count_texts_with`` by word."""
    return {bytes(word): n for word, n in count_texts_with(docs, text, wanted).collect()}
