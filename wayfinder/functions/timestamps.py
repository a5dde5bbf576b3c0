"""Parsing of the text time columns of the raw exports.

The exports write times in a handful of shapes.  All of them are local
wall-clock times; a trailing UTC offset, when present, is dropped and the
written time is kept as it is (never shifted into another zone).  The
result type is ``timestamp_ntz`` so no session time zone can move it.

Accepted shapes, after trimming blanks:

* ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS``,
  an optional fraction of 1 to 6 digits and an optional offset ``+HH:MM``
  or ``-HH:MM``;
* ``MM/DD/YYYY``, optionally followed by `` HH:MM``.

A date alone means midnight.  Null, empty text and ``N/A`` mean "missing";
any other text, or an impossible calendar date, is a failed parse.

Everything here is a plain Column expression, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing time.
MISSING_TEXTS = ("", "N/A")

# Accepted shapes.  They end in \z, the very end of the text (Java's $ would
# also accept a trailing line break).
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?([+-]\d{2}:\d{2})?)?\z"
)
US_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}))?\z"
OFFSET_PATTERN = r"[+-]\d{2}:\d{2}\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the value is null, empty or ``N/A`` after trimming."""
    t = F.trim(_as_column(c))
    return t.isNull() | t.isin(*MISSING_TEXTS)


def local_timestamp(c: Column | str) -> Column:
    """Parse a text time into a wall-clock ``timestamp_ntz``; null when missing or invalid.

    The text is first checked against the accepted shapes; an ISO text is
    then cast to ``timestamp_ntz`` (which keeps the written time and ignores
    an offset), and a ``MM/DD/YYYY`` text is assembled from its fixed
    positions.  Impossible dates give null.
    """
    t = F.trim(_as_column(c))
    iso = t.try_cast("timestamp_ntz")
    long_us = F.length(t) > 10
    us = F.try_make_timestamp_ntz(
        F.substring(t, 7, 4).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.when(long_us, F.substring(t, 12, 2).cast("int")).otherwise(F.lit(0)),
        F.when(long_us, F.substring(t, 15, 2).cast("int")).otherwise(F.lit(0)),
        F.lit(0).cast("decimal(8,6)"),
    )
    return (
        F.when(t.rlike(ISO_PATTERN), iso)
        .when(t.rlike(US_PATTERN), us)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def failed_parse(c: Column | str) -> Column:
    """True when the text is present (not null, empty or ``N/A``) but does not parse."""
    return ~is_missing_text(c) & local_timestamp(c).isNull()


def has_offset(c: Column | str) -> Column:
    """True when the trimmed text is an ISO time ending in a ``+HH:MM`` or ``-HH:MM`` offset."""
    t = F.trim(_as_column(c))
    return t.rlike(ISO_PATTERN) & t.rlike(OFFSET_PATTERN)


# The same parsing rule for DuckDB, used by the SQL statements that state
# what the queries return.  ``{c}`` is replaced by the column expression.
DUCKDB_LOCAL_TIMESTAMP = """(CASE
  WHEN regexp_full_match(trim({c}), '(\\d{{4}})-(\\d{{2}})-(\\d{{2}})(?:[ T](\\d{{2}}):(\\d{{2}}):(\\d{{2}})(\\.\\d{{1,6}})?([+-]\\d{{2}}:\\d{{2}})?)?')
  THEN try_cast(
    regexp_extract(trim({c}), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' ||
    coalesce(nullif(regexp_extract(trim({c}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)', 1), ''), '00:00:00')
    AS TIMESTAMP)
  WHEN regexp_full_match(trim({c}), '(\\d{{2}})/(\\d{{2}})/(\\d{{4}})(?: (\\d{{2}}):(\\d{{2}}))?')
  THEN try_strptime(
    regexp_extract(trim({c}), '^(\\d{{2}}/\\d{{2}}/\\d{{4}})', 1) || ' ' ||
    coalesce(nullif(regexp_extract(trim({c}), '^\\d{{2}}/\\d{{2}}/\\d{{4}} (\\d{{2}}:\\d{{2}})', 1), ''), '00:00'),
    '%m/%d/%Y %H:%M')
  ELSE NULL END)"""


def duckdb_local_timestamp(expr: str) -> str:
    """DuckDB SQL text of :func:`local_timestamp` applied to ``expr``."""
    return DUCKDB_LOCAL_TIMESTAMP.format(c=expr)
