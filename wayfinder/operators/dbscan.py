"""Density clustering (DBSCAN) as Spark joins, aggregations and bounded blocks of points.

Semantics: a point's neighbourhood is every point within Euclidean distance
``eps``, itself included, identical points counted separately.  A point with
at least ``min_samples`` neighbours is a core point.  Clusters are the
connected groups of core points linked within ``eps``, numbered 0, 1, ... in
ascending order of their smallest core id.  A non-core point within ``eps``
of a core point is a border point and takes the lowest adjacent cluster
number; every other point is noise (-1).

A point may have a large share of all points as neighbours, so neighbours are
never listed:

1. Identical points are collapsed into one weighted point.
2. The space is divided into regions of about equally many points.  A point
   goes to its own region and, for each other region within ``eps`` of it, to
   the pair of the two.  Each pair of regions is compared in one task, which
   holds no more than two regions.
3. There, trees of boxes count the neighbours; only boxes on the rim of a
   neighbourhood are compared point by point.
4. Core points fall into cells of side ``eps / sqrt(d)``, whose points are
   always connected.  The same pairs of regions tell which cells belong
   together, and which cells a non-core point is near to.
5. Connected components of the cells are found by iterated min-label
   propagation with pointer jumping; the small label table is checkpointed
   each round so its plan does not grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfinder.operators.cells import summarise
from wayfinder.operators.near_points import Tree, count_near, join_near, list_near
from wayfinder.session import materialize


#: Pairs of regions are dealt to no more partitions than this, unless the session asks for more.
MOST_PARTITIONS = 1000


@dataclass(frozen=True)
class DBSCANParams:
    """``eps`` and ``min_samples`` define the clusters; the rest only tune the work.

    ``cell_target`` is how many distinct points a region holds, about.
    """

    eps: float = 0.5
    min_samples: int = 5
    max_rounds: int = 200
    cell_target: int = 100_000


def _x(i: int) -> str:
    return f"x{i}"


def _divisions(points: DataFrame, columns: list[str], regions: int) -> tuple[np.ndarray, np.ndarray]:
    """How to halve the points again and again: the axis and the value of each cut.

    The halves of cut i are cut by 2i + 1 and 2i + 2.  They follow a summary of all points, so
    they hold about equally many; which points are in a half never depends on chance.
    """
    cells = summarise(points, columns, most=max(1024, 32 * regions))[0, 0]
    axes, values = np.zeros(regions - 1, int), np.full(regions - 1, np.inf)
    parts = [np.arange(len(cells.n))]
    for cut in range(regions - 1):
        rows = parts[cut]
        mean, n = cells.mean[rows], cells.n[rows]
        if len(rows) > 1:
            axes[cut] = np.ptp(mean, axis=0).argmax()
            along = mean[:, axes[cut]]
            order = along.argsort()
            middle = min(int(np.searchsorted(n[order].cumsum(), n.sum() / 2)), len(rows) - 2)
            values[cut] = (along[order[middle]] + along[order[middle + 1]]) / 2
            parts += [rows[along <= values[cut]], rows[along > values[cut]]]
        else:
            parts += [rows, rows[:0]]
    return axes, values


def _with_regions(points: DataFrame, columns: list[str], target: int) -> DataFrame:
    """``points`` with the number of their ``region``."""
    depth = max(0, math.ceil(math.log2(max(points.count(), 1) / target)))
    if not depth:
        return points.withColumn("region", F.lit(0))
    axes, values = _divisions(points, columns, 1 << depth)

    @F.arrow_udf("int")
    def region(*coordinates: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in coordinates])
        at = np.zeros(len(x), int)
        for _ in range(depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), axes[at]] > values[at])
        return pa.array(at - len(axes), pa.int32())

    return points.withColumn("region", region(*columns))


def _by_pairs_of_regions(points: DataFrame, columns: list[str], eps: float, compare: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """``compare(one, other)`` for the points of each two regions near each other.

    ``other`` is null for a region and itself.  A point is left out where it is farther than
    ``eps`` from the whole other region.
    """
    boxes = points.groupBy(F.col("region").alias("other")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    )
    square = F.lit(0.0)
    for c in columns:
        off = F.greatest(F.lit(0.0), F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"))
        square = square + off * off
    # There are few regions, and each is one row here.
    boxes = materialize(boxes)
    near = points.join(F.broadcast(boxes), square <= eps * eps).select(
        F.least("region", "other").alias("first"), F.greatest("region", "other").alias("second"),
        *[c for c in points.columns],
    )

    def compared(pair: pa.Table) -> pa.Table:
        first, second = pair.column("first")[0].as_py(), pair.column("second")[0].as_py()
        if first == second:
            return compare(pair, None)
        own = pair.column("region").to_numpy() == first
        return compare(pair.filter(pa.array(own)), pair.filter(pa.array(~own)))

    # A pair is much work for few bytes, so small partitions must not be put together, and
    # there are about as many as pairs: a task with several dense ones would hold up the rest.
    pairs = math.comb(boxes.count() + 1, 2)
    partitions = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(pairs, MOST_PARTITIONS))
    return near.repartition(partitions, "first", "second").groupBy("first", "second").applyInArrow(compared, schema)


def _neighbour_counts(points: DataFrame, columns: list[str], eps: float) -> DataFrame:
    """Per distinct point: the number of points (weights) within eps, itself included."""

    def counted(one: pa.Table, other: pa.Table | None) -> pa.Table:
        sides = [side for side in (one, other) if side is not None]
        ids, counts = [s.column("pid").to_numpy() for s in sides], [np.zeros(s.num_rows, np.int64) for s in sides]
        if all(s.num_rows for s in sides):
            trees = [Tree(_coordinates(s, columns)) for s in sides]
            weights = [s.column("w").to_numpy() for s in sides]
            counts = count_near(trees[0], weights[0], trees[-1], weights[-1], eps * eps)[: len(sides)]
        n = np.concatenate(counts)
        return pa.table({"pid": np.concatenate(ids)[n > 0], "n": n[n > 0]})

    counts = _by_pairs_of_regions(points.select("pid", "w", *columns, "region"), columns, eps, counted, "pid long, n long")
    return counts.groupBy("pid").agg(F.sum("n").alias("neighbours"))


def _coordinates(rows: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in columns])


def _links(points: DataFrame, columns: list[str], eps: float) -> DataFrame:
    """What belongs together, as ``a`` and ``b``: core cells (``core``), or a non-core point and a cell.

    ``points`` have the ``vid`` of their cell if they are core points, else null.
    """

    def linked(one: pa.Table, other: pa.Table | None) -> pa.Table:
        sides = []
        for side in (one, one if other is None else other):
            core = pc.is_valid(side.column("vid"))
            sides.append((side.filter(core), side.filter(pc.invert(core))))
        (core, rest), (other_core, other_rest) = sides
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), True)]
        trees = [Tree(_coordinates(t, columns)) if t.num_rows else None for t in (core, other_core)]
        if all(trees):
            cells, group = np.unique(np.concatenate([t.column("vid").to_numpy() for t in (core, other_core)]), return_inverse=True)
            root = join_near(trees[0], group[: core.num_rows], trees[1], group[core.num_rows :], np.arange(len(cells)), eps * eps)
            joined = root != np.arange(len(cells))
            found.append((cells[joined], cells[root[joined]], True))
        for points, cores, tree in ((rest, other_core, trees[1]), (other_rest, core, trees[0])):
            if points.num_rows and tree:
                i, j = list_near(Tree(_coordinates(points, columns)), tree, eps * eps)
                pairs = np.column_stack([points.column("pid").to_numpy()[i], cores.column("vid").to_numpy()[j]])
                found.append((*np.unique(pairs, axis=0).T, False))
        return pa.table({
            "a": np.concatenate([a for a, _, _ in found]), "b": np.concatenate([b for _, b, _ in found]),
            "core": np.concatenate([np.full(len(a), core) for a, _, core in found]),
        })

    return _by_pairs_of_regions(points.select("pid", "vid", *columns, "region"), columns, eps, linked, "a long, b long, core boolean")


def _components(vertices: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Smallest vertex id of each vertex's connected component.

    ``vertices`` has ``v``; ``edges`` has ``src, dst`` in both directions.
    Each round takes the smallest label among a vertex and its neighbours,
    then jumps once through the label (a label is itself a vertex id).
    """
    labels = vertices.select("v", F.col("v").alias("label"))
    for _ in range(max_rounds):
        spread = (
            edges.join(labels, edges["src"] == labels["v"])
            .select(F.col("dst").alias("v"), "label")
            .unionByName(labels)
            .groupBy("v")
            .agg(F.min("label").alias("label"))
        )
        hop = spread.select(F.col("v").alias("hv"), F.col("label").alias("hl"))
        jumped = spread.join(hop, spread["label"] == hop["hv"], "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("hl"), F.col("label"))).alias("label")
        )
        jumped = materialize(jumped)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "v")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"density clusters were still growing together after {max_rounds} rounds")


@dataclass(frozen=True)
class DBSCANResult:
    labels: DataFrame  # user_id, cluster_id
    core: DataFrame  # user_id, component, neighbours (core points only)


def dbscan(
    points: DataFrame,
    columns: list[str],
    params: DBSCANParams = DBSCANParams(),
    id_col: str = "user_id",
) -> DBSCANResult:
    """Cluster ``points`` by density on ``columns``."""
    keys = [_x(i) for i in range(len(columns))]
    points = points.select(
        F.col(id_col).alias("user_id"), *[F.col(c).cast("double").alias(k) for c, k in zip(columns, keys)]
    )
    distinct = materialize(
        points.na.drop(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("w"), F.min("user_id").cast("long").alias("pid"))
    )
    distinct = materialize(_with_regions(distinct, keys, params.cell_target))
    counts = _neighbour_counts(distinct, keys, params.eps)
    side = params.eps / math.sqrt(len(keys))
    flagged = materialize(
        distinct.join(counts, "pid").withColumn(
            "cell",
            F.when(F.col("neighbours") >= params.min_samples, F.struct(*[F.floor(F.col(k) / F.lit(side)).alias(k) for k in keys])),
        )
    )

    # A core cell is named by its smallest core id.
    cells = materialize(flagged.where("cell is not null").groupBy("cell").agg(F.min("pid").alias("vid")))
    flagged = materialize(flagged.join(cells, "cell", "left").drop("cell"))
    links = materialize(_links(flagged, keys, params.eps))
    joined = links.where("core").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    edges = materialize(joined.unionByName(joined.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    components = _components(cells.select(F.col("vid").alias("v")), edges, params.max_rounds).select(
        F.col("v").alias("vid"), F.col("label").alias("comp")
    )

    # Border points: non-core points within eps of a core point.
    border = links.where("not core").select(F.col("a").alias("pid"), F.col("b").alias("vid")).join(components, "vid")
    border = border.groupBy("pid").agg(F.min("comp").alias("border"))
    # Number clusters by their smallest core id (one row per cluster).
    numbering = components.select("comp").distinct().withColumn(
        "cluster_id", (F.row_number().over(Window.orderBy("comp")) - 1).cast("int")
    )
    found = flagged.join(components, "vid", "left").join(border, "pid", "left")
    found = found.select(*keys, "neighbours", F.col("comp").alias("component"), F.coalesce("comp", "border").alias("comp"))
    found = materialize(points.join(found.join(numbering, "comp", "left"), keys))
    return DBSCANResult(
        labels=found.select("user_id", F.coalesce("cluster_id", F.lit(-1)).cast("int").alias("cluster_id")),
        core=found.where("component is not null").select("user_id", "component", "neighbours"),
    )
