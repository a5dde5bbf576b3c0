"""Passages of benchmark items inside documents.

A window is 13 consecutive words of an item; an item of fewer words is one window.  Its words
are ordered by rarity in the documents, and the rarest one is the only join key it needs: a
text that contains the window contains that word, at a known distance from the window's ends.
Each place where the key occurs is checked against the item word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.llm.word_counts import texts_with, words

WINDOW = 13
#: Bytes of item texts that are sent to every executor at once; more items take more passes.
BLOCK_BYTES = 16 << 20

_OCCURRENCE = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("occurrences", pa.list_(_OCCURRENCE))])
_OCCURRENCES_SQL = "array<struct<item_id: string, start: long, end: long>>"
_FOUND_SQL = f"n_words long, occurrences {_OCCURRENCES_SQL}"


class WindowIndex:
    """The windows of some items by their rarest word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], texts: dict[bytes, int], window: int = WINDOW):
        self.items = items
        self.window = window
        keys: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for number, (_, item) in enumerate(items):
            size = min(window, len(item))
            for start in range(len(item) - size + 1) if item else ():
                at = min(range(start, start + size), key=lambda i: (texts.get(item[i], 0), item[i]))
                keys[item[at]].add((number, at))
        self.keys = {word: sorted(places) for word, places in keys.items()}
        self.wanted = frozenset(self.keys)

    def occurrences(self, text: list[bytes]) -> list[tuple[str, int, int]]:
        """Stretches of the text (item id, first word, end) in which each word is in a window."""
        if self.wanted.isdisjoint(text):
            return []
        found, ends = set(), {}
        for place, word in enumerate(text):
            for number, at in self.keys.get(word, ()):
                name, item = self.items[number]
                least = min(self.window, len(item))
                if len(text) < least or ends.get((number, place - at), 0) > place:
                    continue  # too short, or within the latest stretch of this alignment
                # The window has to fit between the text's ends around this place.
                low = high = 0
                while low < min(at, place) and text[place - low - 1] == item[at - low - 1]:
                    low += 1
                most = min(len(item) - at, len(text) - place)
                while high < most and text[place + high] == item[at + high]:
                    high += 1
                if low + high >= least:
                    found.add((name, place - low, place + high))
                    ends[number, place - at] = place + high
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))


def _finder(index: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(_FOUND_SQL)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            rows = []
            for value in values:
                text = words(value.as_py())
                hits = [dict(zip(("item_id", "start", "end"), x)) for x in index.value.occurrences(text)]
                rows.append({"n_words": len(text), "occurrences": hits})
            yield pa.array(rows, _FOUND)

    return found


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words`` and ``occurrences`` (item id, first word, end) to the documents.

    Columns of these names are replaced.  A null or empty text has no words; items without an
    id or without words never occur.  Items of one id are reported as one.
    """
    spark = docs.sparkSession
    known = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")
    )
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        listed = [(row["id"], words(row["text"])) for row in part.collect()]
        texts = texts_with(docs, text, {word for _, item in listed for word in item})
        index = spark.sparkContext.broadcast(WindowIndex(listed, texts, window))

        found = _finder(index)
        earlier = F.col("occurrences") if block else F.array().cast(_OCCURRENCES_SQL)
        docs = docs.withColumn("occurrences", F.struct(found(F.col(text)).alias("now"), earlier.alias("earlier")))
        docs = docs.withColumns(
            {"n_words": F.col("occurrences.now.n_words"),
             "occurrences": F.concat("occurrences.earlier", "occurrences.now.occurrences")}
        )
        if block < blocks - 1:
            docs = docs.checkpoint()  # one index at a time in the executors' memory
    return docs


def words_covered(occurrences: Column) -> Column:
    """The number of words inside any of the occurrences."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    in_order = F.array_sort(F.transform(occurrences, lambda o: F.struct(o["start"], o["end"])))
    return F.aggregate(
        in_order,
        start,
        lambda seen, o: F.struct(
            F.greatest(seen["end"], o["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0).cast("long"), o["end"] - F.greatest(seen["end"], o["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie inside benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
