"""Groups of vectors with nearly the same direction.

Two vectors of one label link when their cosine is at least 0.93.  The vectors of a label are dealt
into parts, and every pair of parts is a task's tile.  There are about as many parts as the square
root of the vectors asks for, so tiles and the copies sent to them both grow slowly.

A tile multiplies its vectors in single precision, whose error is bounded; pairs too close to the
limit for that are decided by their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.llm.components import components
from wayfinder.session import materialize

LEAST_COSINE = 0.93
#: A label of this many vectors is one part; one of four times as many has two, and so on.
PART = 20_000
#: Vectors on each side that are multiplied at once.
BLOCK = 2048
#: Pairs whose cosines are computed in double precision at once.
PAIRS = 50_000


def _tiles(nodes: DataFrame, part: int) -> DataFrame:
    """A row for each vector and tile that it belongs to.

    A tile is ``label``, ``size`` and two parts, ``first`` and ``second``; ``own`` is the vector's part.
    """
    keys = ["label", "size"]
    nodes = nodes.withColumn("size", F.size("vector"))
    # Only labels of more than one part are listed, so the list is short however many labels there are.
    parts = nodes.groupBy(*keys).agg(F.ceil(F.sqrt(F.count("*") / part)).cast("int").alias("parts")).where("parts > 1")
    placed = nodes.join(F.broadcast(parts), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *keys, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "node", "copies", "vector"
    )


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest one that it is joined with."""
    root = np.arange(count)
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare(least_cosine: float):
    def compared(tile: pa.Table) -> pa.Table:
        size = tile.column("size")[0].as_py()
        nodes = tile.column("node").to_numpy()
        copies = tile.column("copies").to_numpy()
        vectors = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        lengths, units = np.empty(len(nodes)), np.empty(vectors.shape, np.float32)
        for at in range(0, len(nodes), PAIRS):
            exact = vectors[at : at + PAIRS].astype(float)
            lengths[at : at + PAIRS] = np.linalg.norm(exact, axis=1)
            units[at : at + PAIRS] = exact / lengths[at : at + PAIRS, None]
        own = tile.column("own").to_numpy()
        low = np.flatnonzero(own == tile.column("first")[0].as_py())
        high = np.flatnonzero(own == tile.column("second")[0].as_py())
        same = np.array_equal(low, high)
        # What rounding the vectors and their products to single precision can change, at most.
        error = (size + 8) * 2.0**-23
        links = np.zeros(len(nodes), np.int64)
        root = np.arange(len(nodes))
        for i in range(0, len(low), BLOCK):
            some = low[i : i + BLOCK]
            for j in range(i if same else 0, len(high), BLOCK):
                others = high[j : j + BLOCK]
                cosine = units[some] @ units[others].T
                a, b = np.nonzero(cosine >= least_cosine - error)
                if not len(a):
                    continue
                near = cosine[a, b]
                a, b = some[a], others[b]
                linked = a < b if same else np.ones(len(a), bool)
                close = np.flatnonzero(linked & (near <= least_cosine + error))
                for at in range(0, len(close), PAIRS):
                    pairs = close[at : at + PAIRS]
                    left, right = (vectors[x[pairs]].astype(float) / lengths[x[pairs], None] for x in (a, b))
                    linked[pairs] = np.einsum("ij,ij->i", left, right) >= least_cosine
                a, b = a[linked], b[linked]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                apart = root[a] != root[b]
                if apart.any():
                    root = _roots(len(nodes), root[a[apart]], root[b[apart]])[root]
        found = links > 0
        return pa.table({"node": nodes[found], "links": links[found], "root": nodes[root[found]]})

    return compared


def group_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                  least_cosine: float = LEAST_COSINE, part: int = PART) -> DataFrame:
    """For each row: ``key``, ``n_links`` (other rows that it links with) and ``component_id``,
    the smallest key that it reaches over links, itself included.

    Rows link only within one label.  Rows without a label, and vectors that are null, zero, or
    have a component that is null or not finite link with nothing.  Equal vectors are compared
    as one and counted with their number.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    # Null for vectors that hold a null, which a hash would skip.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull() & (square > 0) & (square < float("inf")), F.xxhash64("label", "vector")))
    distinct = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.count("*").alias("copies"), F.min("key").alias("key"),
    )
    nodes = materialize(distinct)
    found = materialize(
        _tiles(nodes, part).groupBy("label", "size", "first", "second")
        .applyInArrow(_compare(least_cosine), "node long, links long, root long")
    )
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = groups.join(nodes.select("node", "key"), "node")
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    grouped = named.join(names, "component").select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "key", "copies").join(links, "node", "left").join(grouped, "node", "left").select(
        "node",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
    )
    return rows.join(known, "node", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
    )
