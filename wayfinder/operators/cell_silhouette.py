"""The silhouette of large labellings, from mean distances to cells instead of to all points.

Every account is scored.  Its mean distance to a cluster is taken from the cluster's cells: the
distance to a cell's mean, widened by how far the cell's points scatter across the line of
sight.  That is exact for cells of equal points and off by the third power of a cell's size
otherwise, so the score stays within 0.002 of the exact one while the work grows with the number
of accounts, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.operators.cells import Cells, summarise

#: Cells per cluster.
DEFAULT_CELLS = 512
#: Distances that are worked out at once; they stay in a core's cache.
BLOCK = 1 << 14


def mean_distances(x: np.ndarray, cells: Cells) -> np.ndarray:
    """The summed distance of each row of ``x`` to all points of ``cells``."""
    total = np.zeros(len(x))
    covariance = cells.scatter / cells.n[:, None, None]
    size = np.trace(covariance, axis1=1, axis2=2)
    means = np.ascontiguousarray(cells.mean.T)
    # Both halves of the matrix at once.
    weights = np.ascontiguousarray(np.moveaxis(covariance + np.tril(covariance, -1), 0, -1))
    step = max(1, BLOCK // max(len(cells.n), 1))
    for at in range(0, len(x), step):
        off = [x[at : at + step, i, None] - mean for i, mean in enumerate(means)]
        square = sum(o * o for o in off)
        if size.any():
            along = np.zeros_like(square)
            for i, a in enumerate(off):
                part = a * weights[i, i]
                for j, b in enumerate(off[:i]):
                    part += b * weights[i, j]
                part *= a
                along += part
            apart = square > 0
            np.divide(along, square, out=along, where=apart)
            if not apart.all():
                along = np.where(apart, along, size / x.shape[1])
            np.subtract(size, along, out=along)
            square += np.maximum(along, 0, out=along)
        total[at : at + step] = np.sqrt(square, out=square) @ cells.n
    return total


def _scores(x: np.ndarray, own: np.ndarray, clusters: dict[int, Cells]) -> np.ndarray:
    """The silhouette of each point, given its label and the cells of all clusters.

    The mean distance to a cluster is never less than the distance to its mean, so clusters
    whose mean is farther than the nearest one found so far are left out.
    """
    order = sorted(clusters)
    sizes = np.array([clusters[c].n.sum() for c in order])
    centres = [clusters[c].n @ clusters[c].mean / size for c, size in zip(order, sizes)]
    at = np.searchsorted(order, own)
    rows = np.arange(len(x))
    least = np.column_stack([np.sqrt(((x - centre) ** 2).sum(axis=1)) for centre in centres])
    least[rows, at] = np.inf
    nearest = least.argsort(axis=1)
    inside, outside = np.zeros(len(x)), np.full(len(x), np.inf)
    for i, c in enumerate(order):
        inside[at == i] = mean_distances(x[at == i], clusters[c]) / max(sizes[i] - 1, 1)
    for other in nearest.T[:-1]:
        closer = least[rows, other] < outside
        for i in np.unique(other[closer]):
            some = closer & (other == i)
            outside[some] = np.minimum(outside[some], mean_distances(x[some], clusters[order[i]]) / sizes[i])
    larger = np.maximum(inside, outside)
    scored = (sizes[at] > 1) & (larger > 0)
    return np.where(scored, (outside - inside) / np.where(scored, larger, 1), 0.0)


def silhouettes(points: DataFrame, columns: list[str], labels: list[str], cells: int = DEFAULT_CELLS) -> DataFrame:
    """One row per label column: ``labels``, ``silhouette``, ``n_points``, ``n_clusters``, ``smallest_cluster``.

    Every label counts as a cluster, noise (-1) included; ``n_clusters`` and ``smallest_cluster``
    leave noise out.  The silhouette is null with fewer than two such clusters.  Rows with a null
    coordinate or label are left out.
    """
    spark = points.sparkSession
    found = summarise(points, columns, labels, cells)
    slots = [{label: c for (slot, label), c in found.items() if slot == i} for i in range(len(labels))]
    scored = [i for i, clusters in enumerate(slots) if sum(c != -1 for c in clusters) > 1]
    shared = spark.sparkContext.broadcast(slots)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(labels))
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            x = np.column_stack(values[: len(columns)])
            for i in scored:
                total[i] += _scores(x, values[len(columns) + i], shared.value[i]).sum()
        yield pa.RecordBatch.from_pydict({"slot": pa.array(scored, pa.int32()), "total": pa.array(total[scored], pa.float64())})

    totals = {}
    if scored:
        sums = points.select(*columns, *labels).na.drop().mapInArrow(score, "slot int, total double")
        totals = dict(sums.groupBy("slot").agg(F.sum("total")).collect())
    shared.unpersist()
    rows = []
    for i, (name, clusters) in enumerate(zip(labels, slots)):
        sizes = {label: int(c.n.sum()) for label, c in clusters.items()}
        real = [n for label, n in sizes.items() if label != -1]
        n = sum(sizes.values())
        rows.append((name, float(totals[i] / n) if i in totals else None, n, len(real), min(real, default=None)))
    return spark.createDataFrame(
        rows, "labels string, silhouette double, n_points long, n_clusters long, smallest_cluster long"
    )
