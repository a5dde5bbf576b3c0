"""Language of texts from n-gram filters that answer for all languages at once.

Learning keeps, for each language, the n-grams that make up a noticeable share of its text.
They go into one Bloom filter whose slots hold a bit for each language, so a lookup returns
every language that has the n-gram.  A text's n-grams vote for all their languages; the votes
are corrected for the filter's false positives, and the largest share decides.

N-grams are four bytes of UTF-8 text with A-Z in lower case, everything that is not a letter
as a blank, and several blanks as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm.distinct_texts import distinct_texts
from wayfinder.llm.text_arrays import SPACE, chunks, mixed

UNKNOWN = "und"
#: Labelled texts that each language is learned from, about.
SAMPLE_PER_LANGUAGE = 4_000
#: An n-gram is kept for a language if it makes up this share of it: 50,000 of them at most.
LEAST_SHARE = 2e-5
SLOTS = 1 << 20
PROBES = 2


def _letters() -> np.ndarray:
    table = np.full(256, SPACE, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalpha():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


_TABLE = _letters()


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of several texts as 32-bit numbers, and each text's offsets in them."""
    # A blank before each text and three after the last keep n-grams within one text's words.
    rows = np.arange(len(offsets) - 1)
    spaced = np.full(len(data) + len(rows) + 3, SPACE, np.uint8)
    lengths = np.diff(offsets)
    spaced[np.arange(len(data)) + np.repeat(rows + 1, lengths)] = _TABLE[data]
    blank = spaced == SPACE
    kept = ~blank
    kept[0] = True
    kept[1:] |= ~blank[:-1]
    starts = offsets[:-1] + rows
    kept[starts] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    text = spaced[kept].astype(np.uint32)
    bounds = places[np.append(starts, len(data) + len(rows))]
    text = np.concatenate([text, np.full(3, SPACE, np.uint32)])
    grams = text[:-3] | text[1:-2] << np.uint32(8) | text[2:-1] << np.uint32(16) | text[3:] << np.uint32(24)
    return grams[: bounds[-1]], bounds


def _slots(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    spread = mixed(grams.astype(np.uint64))
    for probe in range(PROBES):
        yield ((spread >> np.uint64(32 * probe)) & np.uint64(slots - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``table`` has a row for each slot and a bit for each language, 64 to a column."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray  # of a false positive, for each language

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slots: int = SLOTS) -> LanguageFilter:
        languages = sorted(grams)
        table = np.zeros((slots, len(languages) // 64 + 1), np.uint64)
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1 << (i % 64))
            for places in _slots(grams[language], slots):
                table[places, i // 64] |= bit
            filled[i] = np.count_nonzero(table[:, i // 64] & bit) / slots
        return cls(languages, table, filled**PROBES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has."""
        grams, bounds = ngrams(data, offsets)
        rows = len(bounds) - 1
        shares = np.zeros((rows, len(self.languages)))
        totals = np.maximum(np.diff(bounds), 1)
        first, second = _slots(grams, len(self.table))
        for column in range(self.table.shape[1]):
            found = self.table[first, column] & self.table[second, column]
            for i in range(64 * column, min(64 * column + 64, len(self.languages))):
                hits = (found >> np.uint64(i % 64)) & np.uint64(1)
                votes = np.add.reduceat(np.append(hits, np.uint64(0)), bounds[:-1]) if rows else hits
                chance = self.chance[i]
                shares[:, i] = (votes / totals - chance) / (1 - chance)
        return np.clip(shares, 0, 1)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang",
          sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """Learn from the rows that have a text and a language.

    Copies count once.  A language with more than ``sample`` distinct texts gives about that
    many, chosen by a hash of the text.  Without any labelled row the filter knows no language.
    """
    known = distinct_texts(docs.where(F.col(lang).isNotNull()), text, lang).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    # Each row stands for more than ``sample`` texts, so this side stays small and texts don't move.
    large = known.groupBy("lang").count().where(F.col("count") > sample)
    chosen = known.join(F.broadcast(large), "lang", "left").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.coalesce("count", F.lit(0)) < F.lit(1_000_000 * sample)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"lang": batch.column("lang"), "text": batch.column("text")})
            for name in table.column("lang").unique().to_pylist():
                own = table.filter(pa.compute.equal(table.column("lang"), name)).column("text")
                for _, _, data, offsets in chunks(own.combine_chunks(), 1 << 20):
                    values, counts = np.unique(ngrams(data, offsets)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [name] * len(values), "gram": values.astype(np.int64), "n": counts}
                    )

    grams = (
        chosen.select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    grams = grams.persist()
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    found: dict[str, list[int]] = {}
    for row in common.select("lang", "gram").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["gram"])
    grams.unpersist()
    return LanguageFilter.build({name: np.array(g, np.uint32) for name, g in found.items()})


def predict(spark: SparkSession, text: Column, languages: LanguageFilter) -> Column:
    """A struct of the language (``und`` for texts that are null or have no letter, or if no
    language is known) and its share of the text's n-grams, from 0 to 1.

    Equal shares go to the language that sorts first.
    """
    shared = spark.sparkContext.broadcast(languages)

    @F.arrow_udf("lang string, share double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for texts in batches:
            best, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for first, end, data, offsets in chunks(texts) if known.languages else ():
                shares = known.shares(data, offsets)
                best[first:end] = shares.argmax(axis=1)
                share[first:end] = shares.max(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(share)], ["lang", "share"]
            )

    # A letter of any script; shares alone can't tell signs from letters outside ASCII.
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predicted(text)
    return F.when(has_letter, found).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("share"))
    )
