"""A small weighted summary of many points: cells with counts, means and scatter.

Points are divided where they vary most, so dense and wide regions get more cells and outliers
their own.  Summaries of partitions are divided again in the same way, which merges them, so one
pass over the data and a small shuffle are enough and no task holds more than a part's cells.
How many cells there are depends on the accuracy wanted, not on the number of points.  Points
that coincide share a cell without scatter, so a table of few distinct points is kept exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Points that a task collects before it reduces them to cells.
BUFFER = 200_000
_SCHEMA = "slot int, label int, n double, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Cells:
    """``n`` points around each ``mean``; ``scatter`` sums their squared deviations (d x d)."""

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> Cells:
        rows, d = points.shape
        return cls(np.ones(rows), points, np.zeros((rows, d, d)))

    @classmethod
    def joined(cls, parts: list[Cells]) -> Cells:
        return cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("n", "mean", "scatter")))

    def reduced(self, most: int) -> Cells:
        """At most ``most`` cells for the same points."""
        number = 0
        heap: list[tuple] = []
        done: list[tuple] = []

        def add(rows: np.ndarray) -> None:
            nonlocal number
            n, mean = self.n[rows], self.mean[rows]
            low, high = mean.min(axis=0), mean.max(axis=0)
            total = n.sum()
            # Equal points keep their exact place.
            middle = np.where(low == high, low, np.clip(n @ mean / total, low, high))
            off = mean - middle
            between = (n[:, None] * off).T @ off
            cell = (total, middle, self.scatter[rows].sum(axis=0) + between)
            spread = np.diagonal(between)
            axis = int(np.argmax(spread))
            left = mean[:, axis] <= middle[axis]
            if spread[axis] > 0 and not left.all():
                heapq.heappush(heap, (-float(spread.sum()), number, rows, left, cell))
                number += 1
            else:
                done.append(cell)

        if len(self.n):
            add(np.arange(len(self.n)))
        while heap and len(heap) + len(done) < most:
            _, _, rows, left, _ = heapq.heappop(heap)
            add(rows[left])
            add(rows[~left])
        cells = done + [entry[-1] for entry in heap]
        if not cells:
            return self
        return Cells(*(np.array(x) for x in zip(*cells)))

    def batch(self, slot: int, label: int) -> pa.RecordBatch:
        flat = self.scatter.reshape(len(self.n), -1)
        return pa.RecordBatch.from_arrays(
            [pa.array([slot] * len(self.n), pa.int32()), pa.array([label] * len(self.n), pa.int32()), pa.array(self.n),
             pa.array(self.mean.tolist(), pa.list_(pa.float64())), pa.array(flat.tolist(), pa.list_(pa.float64()))],
            ["slot", "label", "n", "mean", "scatter"],
        )


Found = dict[tuple[int, int], Cells]


def _read(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], Cells]]:
    """The cells of each slot and label in a batch of summary rows."""
    slot, label, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
    if not len(n):
        return
    mean = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1)
    scatter = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(n), mean.shape[1], -1)
    for key in sorted(set(zip(slot.tolist(), label.tolist()))):
        own = (slot == key[0]) & (label == key[1])
        yield key, Cells(n[own], mean[own], scatter[own])


class _Merger:
    """Collects cells per slot and label, and reduces them whenever they grow many."""

    def __init__(self, most: int) -> None:
        self.most, self.held, self.sizes = most, {}, {}

    def add(self, key: tuple[int, int], cells: Cells) -> None:
        self.held.setdefault(key, []).append(cells)
        self.sizes[key] = self.sizes.get(key, 0) + len(cells.n)
        if self.sizes[key] > BUFFER:
            self.held[key] = [Cells.joined(self.held[key]).reduced(self.most)]
            self.sizes[key] = len(self.held[key][0].n)

    def cells(self) -> Found:
        return {key: Cells.joined(parts).reduced(self.most) for key, parts in self.held.items()}


def summarise(points: DataFrame, columns: list[str], labels: list[str] | None = None, most: int = 1024) -> Found:
    """Cells of ``points`` by (slot, label): at most ``most`` for every label of each label column.

    ``labels`` names integer columns; slot i holds the labels of the i-th.  Without any, all
    points are in slot 0 under label 0.  Rows with a null among the columns used are left out.
    """
    names = labels or []
    rows = points.select(*columns, *names).na.drop()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _Merger(most)
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(columns))])
            for slot in range(max(len(names), 1)):
                if not names:
                    merger.add((0, 0), Cells.of_points(x))
                    continue
                label = batch.column(len(columns) + slot).to_numpy(zero_copy_only=False)
                for value in np.unique(label).tolist():
                    merger.add((slot, value), Cells.of_points(x[label == value]))
        for (slot, label), cells in merger.cells().items():
            yield cells.batch(slot, label)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _Merger(most)
        for batch in batches:
            for key, cells in _read(batch):
                merger.add(key, cells)
        for (slot, label), cells in merger.cells().items():
            yield cells.batch(slot, label)

    # Merging in two steps bounds what a task and what the driver merge.
    groups = max(1, math.isqrt(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    merged = rows.mapInArrow(local, _SCHEMA).repartition(groups).mapInArrow(merge, _SCHEMA)
    last = _Merger(most)
    for batch in merged.toArrow().to_batches():
        for key, cells in _read(batch):
            last.add(key, cells)
    return last.cells()
