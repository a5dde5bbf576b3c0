"""Each distinct text once, without moving the texts that have no copy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits by which texts that may have a copy are known; more repeated texts than these only move more.
SLOTS = 1 << 24


def distinct_texts(docs: DataFrame, text: str = "text", *others: str) -> DataFrame:
    """The distinct rows of a text column, and of ``others`` beside it, that have a text.

    Hashes tell which rows may be repeated, and only those are shuffled.
    """
    rows = docs.where(F.col(text).isNotNull()).select(text, *others)
    key = F.xxhash64(text, *others)
    repeated = rows.groupBy(key.alias("key")).count().where("count > 1")
    marks = (
        repeated.select(F.pmod("key", F.lit(SLOTS)).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    if not marks.num_rows:
        return rows
    table = np.zeros(SLOTS // 64, np.int64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slots in batches:
            slots = slots.to_numpy(zero_copy_only=False)
            yield pa.array(shared.value[slots >> 6] >> (slots & 63) & 1 == 1)

    may_repeat = marked(F.pmod(key, F.lit(SLOTS)))
    return rows.where(~may_repeat).union(rows.where(may_repeat).distinct())
