"""Spans of texts: kind, first code point and end."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS_SQL = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


def spans_array(rows: list[list[Span]]) -> pa.Array:
    """Lists of spans as an Arrow column."""
    flat = [span for row in rows for span in row]
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    columns = [pa.array([s[i] for s in flat], t.type) for i, t in enumerate(SPAN)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, [f.name for f in SPAN]))


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
