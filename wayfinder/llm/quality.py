"""Quality scores of texts from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.  Ridge regression on
them needs only sums over the labelled rows: every partition adds up its own normal equations,
one set for each fold.  The folds choose the penalty, and scores of rows by weights that did not
see them are calibrated to probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm.text_arrays import chunks, hashed_words

FEATURES = 256
FOLDS = 4
PENALTIES = (1e-4, 1e-3, 1e-2, 1e-1)  # for each labelled row
#: Scores are calibrated on a grid of this many steps between -1 and 2.
STEPS = 3_000


def _byte_classes() -> np.ndarray:
    """A row for each counted class of bytes."""
    c = np.arange(256)
    signs = (c > 0x20) & (c < 0x7F) & ~np.isin(c, [*range(48, 58), *range(65, 91), *range(97, 123)])
    marks = np.isin(c, [ord(x) for x in ".,;:'()-"])
    return np.stack([
        c == 0x0A, c == 0x20, (c >= 48) & (c < 58), (c >= 65) & (c < 91), (c >= 97) & (c < 123),
        c >= 0x80, signs & marks, signs & ~marks,
    ])


_CLASSES = _byte_classes()
_WORDS = np.where(_CLASSES[2:6].any(axis=0), np.arange(256), 0x20).astype(np.uint8)
N_STATISTICS = len(_CLASSES) + 6


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text: its size, shares of byte classes, and how its words repeat."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    texts = np.repeat(np.arange(rows), sizes)
    kinds = np.bincount(texts * 256 + data, minlength=rows * 256).reshape(rows, 256)
    words, bounds = hashed_words(data, offsets, _WORDS)
    counts = np.diff(bounds)
    own = np.repeat(np.arange(rows), counts)
    order = np.lexsort((words, own))
    first = np.ones(len(words), bool)
    first[1:] = (words[order][1:] != words[order][:-1]) | (own[order][1:] != own[order][:-1])
    distinct = np.bincount(own[order][first], minlength=rows)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (own[1:] == own[:-1])
    repeated = np.bincount(own[again], minlength=rows)
    size, count = np.maximum(sizes, 1), np.maximum(counts, 1)
    shares = kinds @ _CLASSES.T / size[:, None]
    present = kinds.astype(bool).sum(axis=1)
    return np.column_stack([
        np.sqrt(shares), np.log1p(sizes), np.log1p(counts), sizes / count / 10, distinct / count,
        np.sqrt(repeated / count), present / 50,
    ])


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as an array; those of an empty text for null."""

    @F.arrow_udf("array<double>")
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [statistics(data, offsets) for _, _, data, offsets in chunks(texts)]
            values = np.concatenate(parts) if parts else np.zeros((0, N_STATISTICS))
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1) * N_STATISTICS, values.ravel())

    return computed(text)


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), N_STATISTICS)


def _summed(rows: DataFrame, add: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all partitions of the vector that each partition adds up to."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": [add(batches).tobytes()]})

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    parts = rows.mapInArrow(first, "part binary")
    # Few partitions' sums reach the driver, however many there are.
    total = np.zeros(size)
    for row in parts.repartition(8).mapInArrow(again, "part binary").toLocalIterator():
        total += np.frombuffer(row["part"])
    return total


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray  # of all rows, then of all but each fold
    steps: np.ndarray | None = None  # the probability at each step of the grid

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return self.steps[_step(self.features(stats) @ self.weights[0])]


def _step(scores: np.ndarray) -> np.ndarray:
    return np.clip((scores + 1) / 3 * STEPS, 0, STEPS - 1).astype(np.int64)


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rising sequence of shares nearest to ``positive / total``; gaps are interpolated."""
    blocks: list[list[float]] = []
    for place in np.flatnonzero(total):
        blocks.append([positive[place], total[place], place, place])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, n, _, end = blocks.pop()
            blocks[-1][0] += good
            blocks[-1][1] += n
            blocks[-1][3] = end
    places = [p for block in blocks for p in block[2:]]
    shares = [block[0] / block[1] for block in blocks for _ in range(2)]
    return np.interp(np.arange(len(total)), places, shares)


def fit(labelled: DataFrame, features: int = FEATURES, seed: int = 7) -> QualityModel | None:
    """Fit on rows of ``stats`` (an array), ``label`` (0 to 1) and ``fold`` (0 to 3).

    Without any row there is no model.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 + 2 * N_STATISTICS)
        for batch in batches:
            x = _matrix(batch.column("stats"))
            total += np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])
        return total

    sums = _summed(labelled, moments, 1 + 2 * N_STATISTICS)
    rows = sums[0]
    if not rows:
        return None
    mean = sums[1 : 1 + N_STATISTICS] / rows
    scale = np.sqrt(np.maximum(sums[1 + N_STATISTICS :] / rows - mean**2, 1e-6))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(N_STATISTICS, features)) / np.sqrt(N_STATISTICS)
    size = features + 1
    model = QualityModel(mean, scale, directions, random.uniform(0, 2 * np.pi, features), np.zeros((1, size)))

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FOLDS, size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([model.features(_matrix(batch.column("stats"))), batch.column("label")])
            fold = np.asarray(batch.column("fold"))
            for k in range(FOLDS):
                total[k] += x[fold == k].T @ x[fold == k]
        return total.ravel()

    folds = _summed(labelled, equations, FOLDS * (size + 1) ** 2).reshape(FOLDS, size + 1, size + 1)

    def solved(sums: np.ndarray, penalty: float) -> np.ndarray:
        ridge = penalty * max(sums[size - 1, size - 1], 1) * np.eye(size)
        ridge[-1, -1] = 1e-9  # the constant is free
        return np.linalg.solve(sums[:size, :size] + ridge, sums[:size, size])

    def error(penalty: float) -> float:
        total = 0.0
        for k in range(FOLDS):
            w = np.append(solved(folds.sum(axis=0) - folds[k], penalty), -1)
            total += w @ folds[k] @ w
        return total

    best = min(PENALTIES, key=error)
    everything = folds.sum(axis=0)
    model.weights = np.stack([solved(everything, best), *(solved(everything - f, best) for f in folds)])

    def graded(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, STEPS))
        for batch in batches:
            unseen = model.weights[np.asarray(batch.column("fold")) + 1]
            step = _step((model.features(_matrix(batch.column("stats"))) * unseen).sum(axis=1))
            total[0] += np.bincount(step, np.asarray(batch.column("label")), STEPS)
            total[1] += np.bincount(step, minlength=STEPS)
        return total.ravel()

    model.steps = isotonic(*_summed(labelled, graded, 2 * STEPS).reshape(2, STEPS))
    return model


def score(spark: SparkSession, stats: Column, model: QualityModel | None) -> Column:
    """The probability that a text with these statistics is good; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array(shared.value.probability(_matrix(values)))

    return scored(stats)
