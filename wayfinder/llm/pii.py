"""Personal data: direct identifiers, and terms that give a protected person away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.  Each
of their values is a protected entity.  A term near it may reveal it: with ``p`` the share of
texts, the term's disclosure of the entity is the pointwise mutual information of both,
``log p(entity, term) / (p(entity) p(term))``, as a part of the information ``-log p(entity)``
that the entity holds.  It is 1 for a term that never occurs without the entity.  Terms above a
first threshold are generalised wherever they occur, above a second one removed.

Copies of one text are no evidence: all counts are of distinct texts, and an entity and a term
have to occur together in several surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm.distinct_texts import distinct_texts
from wayfinder.llm.spans import SPANS_SQL, Span, spans_array
from wayfinder.llm.word_counts import count_texts_with, words

KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "term", "name"

#: Words on each side of an entity that may reveal it.
REACH = 5
#: Different surroundings in which an entity and a term have to occur together.
LEAST_SUPPORT = 3
GENERALISE_FROM, REMOVE_FROM = 0.75, 0.9
#: Candidate terms that are counted and looked for in one pass; more take more passes.
BLOCK_TERMS = 500_000

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _local_length(text: str, free: int, at: int) -> int:
    """Length of the run of local-part characters that ends at ``at``, from ``free`` at most."""
    size = 64
    while True:
        low = max(free, at - size)
        length = _LOCAL_END.match(text[low:at][::-1]).end()
        if length < at - low or low == free:
            return length
        size *= 4


def _emails(text: str) -> Iterator[Span]:
    """From each @ backwards and forwards, so that long words are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        found = _DOMAIN.match(text, at)
        if found:
            local = _local_length(text, free, at)
            if local:
                free = found.end()
                yield "email", at - local, free
        at = text.find("@", max(free, at + 1))


def _addresses(text: str) -> Iterator[Span]:
    for chain in _NUMBERS.finditer(text):
        start, parts = chain.start(), chain.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", found.start(), found.end()


def _phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found.group()) <= 15:
            yield "phone", found.start(), found.end()


def identifiers(text: str) -> list[Span]:
    """Direct identifiers by start, then kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [*_addresses(text), *_cards(text)]
        if "+" in text:
            found += _phones(text)
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return found


def _next_words(text: str, at: int, step: int) -> list[bytes]:
    """The nearest whole words after ``at``, or before it if ``step`` is -1, however long they are."""
    room = 40 * REACH
    while True:
        end = min(max(at + step * room, 0), len(text))
        found = words(text[min(at, end) : max(at, end)])
        if end in (0, len(text)):
            return found[:REACH] if step > 0 else found[-REACH:]
        # A word that goes on beyond the window is not known as a whole.
        if _TERM.fullmatch(text, end - 1, end + 1):
            found = found[:-1] if step > 0 else found[1:]
        if len(found) >= REACH:
            return found[:REACH] if step > 0 else found[-REACH:]
        room *= 4


def surroundings(text: str, span: Span) -> list[bytes]:
    """The terms next to an entity; signs and numbers are none."""
    return [w for w in _next_words(text, span[1], -1) + _next_words(text, span[2], 1) if not w.isdigit()]


def revealing_terms(docs: DataFrame, text: str = "text", least_support: int = LEAST_SUPPORT,
                    generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM,
                    block_terms: int = BLOCK_TERMS) -> Iterator[dict[bytes, str]]:
    """Terms that disclose an entity, with what becomes of them, in blocks of bounded size."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"entity": [], "first": [], "place": [], "new": [], "again": []}
            for value in batch.column(0):
                value = value.as_py()
                met: dict[str, set[bytes]] = {}
                for kind, start, end in identifiers(value):
                    terms = surroundings(value, (kind, start, end))
                    entity = f"{kind}:{value[start:end].lower()}"
                    rows["entity"].append(entity)
                    rows["first"].append(entity not in met)
                    rows["place"].append(b" ".join(terms))
                    # A text counts once for an entity and a term, however often they meet in it.
                    earlier = met.setdefault(entity, set())
                    rows["new"].append(sorted(set(terms) - earlier))
                    rows["again"].append(sorted(earlier.intersection(terms)))
                    earlier.update(terms)
            types = (pa.string(), pa.bool_(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows.values(), types)], list(rows))

    docs = distinct_texts(docs, text)
    places = (
        docs.mapInArrow(near, "entity string, first boolean, place binary, new array<binary>, again array<binary>")
        .groupBy("entity", "first", "place", "new", "again").agg(F.count("*").alias("n")).persist()
    )
    entities = places.groupBy("entity").agg(
        F.count_distinct("place").alias("places"), F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("texts")
    ).where(F.col("places") >= least_support)
    counted = F.concat(
        F.transform("new", lambda term: F.struct(term.alias("term"), F.col("n").alias("n"))),
        F.transform("again", lambda term: F.struct(term.alias("term"), F.lit(0).cast("long").alias("n"))),
    )
    together = (
        places.join(entities, "entity")
        .select("entity", "texts", F.xxhash64("place").alias("place"), F.explode(counted).alias("near"))
        .groupBy("entity", "near.term")
        .agg(F.count_distinct("place").alias("places"), F.sum("near.n").alias("both"), F.first("texts").alias("texts"))
        .where(F.col("places") >= least_support).persist()
    )
    terms = together.select("term").distinct()
    blocks = -(-terms.count() // block_terms)
    total = docs.count() if blocks else 0
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("term"), F.lit(blocks)) == block
        counts = count_texts_with(docs, text, {bytes(row["term"]) for row in terms.where(in_block).collect()})
        pairs = together.where(in_block & (F.col("texts") < total)).join(counts.withColumnRenamed("word", "term"), "term")
        shared = F.log(F.col("both") * total / (F.col("texts") * F.greatest("n", "both")))
        # What counts is the entity that a term reveals most.
        most = pairs.groupBy("term").agg(F.max(shared / F.log(total / F.col("texts"))).alias("disclosure"))
        found = {
            bytes(row["term"]): REMOVED if row["disclosure"] >= remove_from else GENERALISED
            for row in most.where(F.col("disclosure") >= generalise_from).collect()
        }
        if found:
            yield found
    together.unpersist()
    places.unpersist()


def _spans(spark: SparkSession, text: Column, terms: dict[bytes, str]) -> Column:
    """Identifiers and, outside of them, the given terms, by start."""
    shared = spark.sparkContext.broadcast(terms)

    @F.arrow_udf(SPANS_SQL)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = shared.value
        for values in batches:
            rows = []
            for value in values:
                value = value.as_py() or ""
                spans = identifiers(value)
                if terms and not terms.keys().isdisjoint(words(value)):
                    inside = {i for _, start, end in spans for i in range(start, end)}
                    for word in _TERM.finditer(value):
                        kind = terms.get(words(word.group())[0])
                        if kind and word.start() not in inside:
                            spans.append((kind, word.start(), word.end()))
                    spans.sort(key=lambda s: s[1])
                rows.append(spans)
            yield spans_array(rows)

    return found(text)


def find_personal_data(docs: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """Add ``spans`` (kind, first code point, end) to the documents, replacing such a column.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, ``term`` for what is to be generalised
    and ``name`` for what is to be removed.  A null or empty text has no spans.
    """
    spark, done = docs.sparkSession, False
    source = docs.select(text)
    for terms in revealing_terms(source, text, **thresholds):
        now = _spans(spark, F.col(text), terms)
        if done:
            # Further terms join the spans that are there; one block at a time is in memory.
            docs = docs.checkpoint()
            new = F.filter(now, lambda s: s["kind"].isin(GENERALISED, REMOVED))
            now = F.array_sort(
                F.concat("spans", new),
                lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0),
            )
        docs, done = docs.withColumn("spans", now), True
    return docs if done else docs.withColumn("spans", _spans(spark, F.col(text), {}))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with its spans masked: removed terms vanish, everything else becomes its kind.

    Texts without spans stay as they are; of spans that overlap the first is masked as a whole.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = texts.to_pylist()
            for i, spans in enumerate(found):
                if rows[i] is None or not len(spans):
                    continue
                parts, end = [], 0
                for span in spans.as_py():
                    if span["end"] > end:
                        parts += [rows[i][end : max(end, span["start"])]]
                        if span["start"] >= end and span["kind"] != REMOVED:
                            parts.append(f"[{span['kind']}]")
                        end = span["end"]
                rows[i] = "".join(parts) + rows[i][end:]
            yield pa.array(rows, pa.string())

    return masked(text, spans)
