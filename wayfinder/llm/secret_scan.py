"""Credentials in texts: known forms, and strings that look like credentials.

Assignments to secret-sounding names, access keys and long hexadecimal strings are found by
their form.  Their values are labelled examples from which one probabilistic automaton for each
kind is inferred: the prefix tree of the examples is folded, merging states whose outgoing
symbol frequencies could come from the same distribution.  Every other credential-like string
is scored by how much likelier the best automaton makes it than one of ordinary long strings.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from heapq import nsmallest

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm.spans import SPANS_SQL, Span, spans_array

KINDS = ("assign", "access", "hex")
LIKELY = "format"

#: Distinct examples of each kind, and of ordinary strings, that the automata are inferred from.
SAMPLE = 1_000
#: Bits by which a string must be likelier as a credential, for each of its characters.
LEAST_BITS = 0.5

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{32,}")
_CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{20,}")
_DIGIT = re.compile("[0-9]")


def known_forms(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of the credentials of known form, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def other_strings(text: str, known: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Other runs of 20 or more credential characters."""
    for m in _CANDIDATE.finditer(text):
        if all(m.end() <= start or m.start() >= end for _, start, end, _ in known):
            yield m.start(), m.end(), m[0]


#: Characters are read as one of these classes, and are equally likely within their class.
_CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "+/=", "_.-")
_CLASS_OF = {c: i for i, members in enumerate(_CLASSES) for c in members}
_END = len(_CLASSES)


class Automaton:
    """A probabilistic automaton inferred from examples by merging compatible states."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._next: list[dict[int, int]] = [{}]
        self._count: list[list[int]] = [[0] * (_END + 1)]
        for example in examples:
            state = 0
            for symbol in [*(_CLASS_OF[c] for c in example), _END]:
                self._count[state][symbol] += 1
                if symbol != _END:
                    if symbol not in self._next[state]:
                        self._next[state][symbol] = len(self._next)
                        self._next.append({})
                        self._count.append([0] * (_END + 1))
                    state = self._next[state][symbol]
        self._infer()
        self._bits = [self._costs(counts) for counts in self._count]

    def _infer(self) -> None:
        """Take states breadth first: merge each into a kept state that fits, or keep it."""
        kept, open_edges = [0], deque((0, symbol) for symbol in sorted(self._next[0]))
        while open_edges:
            parent, symbol = open_edges.popleft()
            state = self._next[parent].get(symbol)
            if state is None or state in kept:
                continue
            for other in kept:
                if self._compatible(other, state):
                    self._next[parent][symbol] = other
                    self._fold(other, state)
                    open_edges.extend((k, s) for k in kept for s in sorted(self._next[k]) if self._next[k][s] not in kept)
                    break
            else:
                kept.append(state)
                open_edges.extend((state, s) for s in sorted(self._next[state]))

    def _compatible(self, a: int, b: int) -> bool:
        """Do both states, and what follows them, differ by no more than chance (Hoeffding)?"""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self._count[a]), sum(self._count[b])
            if not n or not m:
                continue
            bound = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x / n - y / m) > bound for x, y in zip(self._count[a], self._count[b])):
                return False
            pairs += [(self._next[a][s], t) for s, t in self._next[b].items() if s in self._next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self._count[a] = [x + y for x, y in zip(self._count[a], self._count[b])]
            for symbol, below in self._next[b].items():
                if symbol in self._next[a]:
                    pairs.append((self._next[a][symbol], below))
                else:
                    self._next[a][symbol] = below

    @staticmethod
    def _costs(counts: list[int]) -> list[float]:
        total = sum(counts) + 0.1 * len(counts)
        sizes = [*map(len, _CLASSES), 1]
        return [-math.log2((n + 0.1) / total / size) for n, size in zip(counts, sizes)]

    def bits(self, text: str) -> float:
        """What the text costs, in bits a character; its length is not judged."""
        state, total = 0, 0.0
        for c in text:
            symbol = _CLASS_OF[c]
            total += self._bits[state][symbol]
            state = self._next[state].get(symbol, 0)
        return total / len(text)


class Formats:
    """Automata of credential kinds against one of ordinary strings."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.kinds = {kind: Automaton(examples) for kind, examples in sorted(credentials.items())}
        self.ordinary = Automaton(ordinary)

    def likelihood(self, text: str) -> float:
        """Bits a character by which the best credential format beats an ordinary string."""
        best = min((a.bits(text) for a in self.kinds.values()), default=math.inf)
        return self.ordinary.bits(text) - best


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Formats:
    """Infer the automata from credentials of known form and from other strings in the texts.

    All texts are searched.  Of each kind the ``sample`` distinct values with the smallest
    hashes are learned from, so every task hands on no more than that.
    """

    def smallest(values: set[tuple[int, str]]) -> set[tuple[int, str]]:
        return set(nsmallest(sample, values))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[tuple[int, str]]] = {kind: set() for kind in ("", *KINDS)}
        for batch in batches:
            for value in batch.column(0):
                value = value.as_py() or ""
                known = known_forms(value)
                for kind, _, _, found in known:
                    kept[kind].add((xxhash.xxh3_64_intdigest(found) >> 1, found[:200]))
                for _, _, found in other_strings(value, known):
                    kept[""].add((xxhash.xxh3_64_intdigest(found) >> 1, found[:200]))
            kept = {kind: smallest(values) for kind, values in kept.items()}
        rows = [(kind, *value) for kind, values in kept.items() for value in values]
        columns = zip(*rows) if rows else ((), (), ())
        types = (pa.string(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "hash", "value"])

    values = docs.select(text).mapInArrow(labelled, "kind string, hash long, value string").persist()
    chosen = {}
    for kind in ("", *KINDS):
        own = values.where(F.col("kind") == kind).select("hash", "value").distinct()
        chosen[kind] = [row["value"] for row in own.orderBy("hash", "value").limit(sample).collect()]
    values.unpersist()
    return Formats({kind: chosen[kind] for kind in KINDS if chosen[kind]}, chosen[""])


def secret_spans(spark: SparkSession, text: Column, formats: Formats, least_bits: float = LEAST_BITS) -> Column:
    """Spans of a text column by start: ``assign``, ``access`` and ``hex`` by their form, and
    ``format`` for other strings that the automata take for credentials.

    A null or empty text has none.
    """
    shared = spark.sparkContext.broadcast(formats)

    @F.arrow_udf(SPANS_SQL)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            rows: list[list[Span]] = []
            for value in values:
                value = value.as_py() or ""
                known = known_forms(value)
                spans = [x[:3] for x in known]
                # A string without any digit is a word.
                others = other_strings(value, known) if _DIGIT.search(value) else ()
                more = [(LIKELY, start, end) for start, end, string in others
                        if _DIGIT.search(string) and shared.value.likelihood(string) >= least_bits]
                rows.append(sorted(spans + more, key=lambda s: s[1]) if more else spans)
            yield spans_array(rows)

    return found(text)
