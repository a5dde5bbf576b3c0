"""K-means for several numbers of clusters at once, to choose how many segments to work with.

A small weighted summary of all accounts stands in for them while the starting centres are
sought: every number of clusters gets its restarts there, in memory and at no cost to the
cluster.  The best start of each is then refined on all accounts, for all numbers of clusters in
the same scans, until every account is nearest to the mean of its own cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.operators.cells import Cells, summarise
from wayfinder.operators.kmeans import KMeansFit

SUMMARY_CELLS = 4096
BLOCK = 1 << 16


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (the lowest on a tie) and the squared distance to it."""
    square = sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))
    label = square.argmin(axis=1)
    return label, square[np.arange(len(x)), label]


def _sums(x: np.ndarray, n: np.ndarray, label: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    weights = np.bincount(label, n, k)
    return weights, np.column_stack([np.bincount(label, n * x[:, i], k) for i in range(x.shape[1])])


def _start(cells: Cells, k: int, restarts: int, random: np.random.Generator, steps: int = 100) -> np.ndarray | None:
    """The best of several weighted k-means runs over the cells; null if none uses all clusters."""
    x, n = cells.mean, cells.n
    best, lowest = None, np.inf
    for _ in range(restarts):
        centres = x[random.choice(len(n), 1, p=n / n.sum())]
        while len(centres) < k:
            weight = n * _nearest(x, centres)[1]
            if not weight.sum() > 0:
                return None  # fewer distinct points than clusters
            centres = np.vstack([centres, x[random.choice(len(n), p=weight / weight.sum())]])
        for _ in range(steps):
            label, square = _nearest(x, centres)
            weights, sums = _sums(x, n, label, k)
            moved = np.where(weights[:, None] > 0, sums / np.maximum(weights, 1)[:, None], centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
        inertia = float(n @ square)
        if inertia < lowest and (weights > 0).all():
            best, lowest = centres, inertia
    return best


def fit_each(
    points: DataFrame, columns: list[str], ks: list[int], restarts: int = 10, seed: int = 42, max_iter: int = 1000
) -> dict[int, KMeansFit]:
    """A k-means fit for every k of ``ks`` that does not exceed the number of distinct points.

    ``points`` is scanned once per step, so the caller materializes it.  Rows with a null
    coordinate are left out; an empty table has no fits.
    """
    cells = summarise(points, columns, most=SUMMARY_CELLS).get((0, 0))
    if cells is None:
        return {}
    random = np.random.default_rng(seed)
    found = {k: _start(cells, k, restarts, random) for k in ks if k <= len(cells.n)}
    centres = {k: c for k, c in found.items() if c is not None}
    scale = float(np.trace(cells.scatter.sum(axis=0)) + (cells.n @ (cells.mean - cells.n @ cells.mean / cells.n.sum()) ** 2).sum())
    rows, d, spark = points.select(*columns).na.drop(), len(columns), points.sparkSession
    fits: dict[int, KMeansFit] = {}
    for step in range(max_iter):
        if not centres:
            return fits
        shared = spark.sparkContext.broadcast(centres)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {k: np.zeros((k, d + 2)) for k in shared.value}
            for batch in batches:
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                for at in range(0, len(x), BLOCK):
                    part = x[at : at + BLOCK]
                    for k, c in shared.value.items():
                        label, square = _nearest(part, c)
                        weights, sums = _sums(part, np.ones(len(part)), label, k)
                        totals[k] += np.column_stack([weights, np.bincount(label, square, k), sums])
            flat = [(k, j, row.tolist()) for k, total in totals.items() for j, row in enumerate(total)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*flat)], ["k", "j", "sums"])

        parts = rows.mapInArrow(summed, "k long, j long, sums array<double>")
        sums = parts.groupBy("k", "j").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(d + 2)]).collect()
        shared.unpersist()
        totals = {(k, j): np.array(values) for k, j, *values in sums}
        for k, old in list(centres.items()):
            now = np.array([totals[k, j] for j in range(k)])
            new = np.where(now[:, :1] > 0, now[:, 2:] / np.maximum(now[:, :1], 1), old)
            if ((new - old) ** 2).sum() <= 1e-20 * scale / max(cells.n.sum(), 1):
                fits[k] = KMeansFit(tuple(columns), tuple(map(tuple, old.tolist())), float(now[:, 1].sum()), step + 1)
                del centres[k]
            else:
                centres[k] = new
    raise RuntimeError(f"k-means centres still moved after {max_iter} iterations; raise max_iter")


def label_each(points: DataFrame, fits: dict[int, KMeansFit], prefix: str = "cluster_") -> DataFrame:
    """``points`` with a label column ``<prefix><k>`` for every fit."""
    for k, fit in sorted(fits.items()):
        points = fit.label(points, f"{prefix}{k}")
    return points
