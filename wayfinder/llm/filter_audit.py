"""How filters overlap: what each removes in every order in which they could run.

A document's outcome is the set of filters that it fails, so a table of outcome counts replaces
the documents.  The filters applied so far are a state, a subset of all; applying one more is an
edge to the next state, and removes the documents that fail it and passed everything before.
Each order is a path from the empty state to the full one.  Counting the paths that reach a
state and those that leave it gives the number of orders through every edge, and with it a
filter's removals summed over all orders (its Shapley value times their number); the steps of
a single order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: With more filters than this, the orders alone would be more than a reader can use.
MOST_FILTERS = 7

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def _measured(texts: pa.Array) -> pa.Array:
    rows = []
    for value in texts:
        raw = value.as_py()
        words = raw.split()  # bytes split at exactly the blanks \x20 and \x09-\x0D
        size = len(raw)
        rows.append((
            len(words),
            len(set(words)),
            len(raw.translate(None, _CONTINUED)),
            size - len(raw.translate(None, _CAPITALS)),
            size - len(raw.translate(None, _SYMBOLS)),
        ))
    names = ["n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols"]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def text_measures(text: Column) -> Column:
    """Words, distinct words (case matters), code points, capitals A-Z and characters of
    ``#$%&*|`` in a text.  Words are runs without ASCII blanks; a missing text counts as empty."""
    measured = F.arrow_udf(_measured, "n_words long, n_distinct long, n_chars long, n_capitals long, n_symbols long")
    return measured(F.coalesce(text, F.lit("")).cast("binary"))


def as_bits(failures: list[Column]) -> Column:
    """Conditions as one number: bit i is set where condition i holds."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0])


def copies_fail(rows: DataFrame, key: str, text_digest: str, bit: int) -> DataFrame:
    """Counts of ``rows`` by all their other columns, with ``bit`` set in ``failed`` for copies.

    Of the rows with one text, the one with the smallest ``key`` is the original (a missing key
    comes first; of rows that repeat a key, one is) and all others are copies.  All rows are
    first counted as copies, then the originals are taken out and counted as such, so no group
    of equal texts ever meets in one task.  ``rows`` is read twice.
    """
    others = [c for c in rows.columns if c not in (key, text_digest)]
    original = rows.groupBy(text_digest).agg(F.min(F.struct(key, *others)).alias("row")).select("row.*")
    as_copy = F.col("failed").bitwiseOR(F.lit(bit)).alias("failed")
    kept = [c for c in others if c != "failed"]
    signed = (
        rows.select(*kept, as_copy, F.lit(1).alias("n"))
        .union(original.select(*kept, as_copy, F.lit(-1)))
        .union(original.select(*kept, "failed", F.lit(1)))
    )
    return signed.groupBy(*kept, "failed").agg(F.sum("n").alias("n")).where("n > 0")


def _edges(count: int) -> list[tuple[int, int, int]]:
    """State, added filter, and the number of orders through that edge."""
    states = range(1 << count)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for f in range(count):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(states):
        for f in range(count):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return [
        (state, f, reaching[state] * leaving[state | 1 << f])
        for state in states for f in range(count) if not state >> f & 1
    ]


def _rows_sql(rows: list[tuple], names: list[str]) -> Column:
    """Tuples of numbers and texts as an array of structs."""
    columns = [F.lit(list(values)).alias(name) for name, values in zip(names, zip(*rows))]
    return F.arrays_zip(*columns)


def audit_orders(outcomes: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """What every step of every order of ``filters`` removes, per part.

    ``outcomes`` has ``part``, ``failed`` (bit i: fails the i-th filter), ``n`` documents and,
    for each name in ``marks``, a boolean.  ``filters`` names each filter by a letter.  Returns
    per part, ``filter_order`` and ``step`` (from 1): ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but were removed before), ``unique_fails`` (fail no other
    filter), ``<mark>_lost`` (removed ones with that mark; null counts as false) and ``shapley``
    (the filter's removals summed over all orders).  Steps that remove nothing are listed too;
    an empty table gives no rows.
    """
    count = len(filters)
    if not 1 <= count <= MOST_FILTERS or len(set(filters)) != count:
        raise ValueError(f"filters must be 1 to {MOST_FILTERS} different letters")
    edges = _edges(count)
    number = {(state, f): i for i, (state, f, _) in enumerate(edges)}
    lost = [f"{m}_lost" for m in marks]

    totals = outcomes.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(c) for m, c in zip(marks, lost)]
    )
    listed = [(i, state, 1 << f, ways) for i, (state, f, ways) in enumerate(edges)]
    each = totals.select("*", F.inline(_rows_sql(listed, ["edge", "state", "bit", "ways"])))
    reached = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    summed = each.groupBy("part", "edge", "bit", "ways").agg(
        F.sum(F.when(reached & ~fails, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(reached & fails, F.col("n")).otherwise(0)).alias("removed"),
        *[F.sum(F.when(reached & fails, F.col(c)).otherwise(0)).alias(c) for c in lost],
    )
    # One entry per edge, whatever the number of documents.
    parts = summed.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("edge", "kept", "removed", *lost))).alias("edges"),
        *[F.sum(F.when(F.col("bit") == 1 << f, F.col("ways") * F.col("removed")).otherwise(0)).alias(f"s{f}")
          for f in range(count)],
    )
    steps = []
    for order in permutations(range(count)):
        state = 0
        for step, f in enumerate(order, 1):
            others = (1 << count) - 1 - (1 << f)
            steps.append(("".join(filters[i] for i in order), step, f, number[state, f], number[0, f], number[others, f]))
            state |= 1 << f
    names = ["filter_order", "step", "f", "here", "alone", "last"]
    walked = parts.select(
        "part", "edges", F.array(*[f"s{f}" for f in range(count)]).alias("shapley"), F.inline(_rows_sql(steps, names))
    )
    here = F.col("edges")[F.col("here")]
    removed = here["removed"]
    return walked.select(
        "part",
        "filter_order",
        F.col("step").cast("int").alias("step"),
        here["kept"].alias("kept"),
        removed.alias("removed"),
        (F.col("edges")[F.col("alone")]["removed"] - removed).alias("redundant"),
        F.col("edges")[F.col("last")]["removed"].alias("unique_fails"),
        *[here[c].alias(c) for c in lost],
        F.col("shapley")[F.col("f")].alias("shapley"),
    )
