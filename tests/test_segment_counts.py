"""Scores and clusterings from cell summaries against work on all pairs and all points."""

from __future__ import annotations

import numpy as np
import pytest

from wayfinder.operators import cell_silhouette
from wayfinder.operators.cell_silhouette import silhouettes
from wayfinder.operators.cells import Cells
from wayfinder.operators.segment_counts import fit_each
from wayfinder.plans import segment_jobs


def exact_silhouette(x, labels):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    scores = []
    for i, own in enumerate(labels):
        means = {c: distance[i, labels == c].sum() / max((labels == c).sum() - (c == own), 1) for c in set(labels.tolist())}
        a, b = means.pop(own), min(means.values())
        scores.append((b - a) / max(a, b) if (labels == own).sum() > 1 and max(a, b) > 0 else 0.0)
    return float(np.mean(scores))


def lowest_inertia(x, k, runs=10):
    """The best of several well-seeded k-means runs."""
    random, best = np.random.default_rng(1), np.inf
    for _ in range(runs):
        centres = x[random.choice(len(x), 1)]
        while len(centres) < k:
            nearest = ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, x[random.choice(len(x), p=nearest / nearest.sum())]])
        for _ in range(200):
            square = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
            label = square.argmin(axis=1)
            centres = np.array([x[label == j].mean(axis=0) if (label == j).any() else centres[j] for j in range(k)])
        best = min(best, square.min(axis=1).sum())
    return best


def frame(spark, x, **labels):
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [(i, *map(float, row), *(int(v[i]) for v in labels.values())) for i, row in enumerate(x)]
    schema = ", ".join(["user_id long", *[f"{n} double" for n in names], *[f"{n} int" for n in labels]])
    return spark.createDataFrame(rows, schema).repartition(5), names


@pytest.mark.parametrize("d", [1, 2, 7])
def test_silhouettes_from_cells(spark, d):
    random = np.random.default_rng(d)
    x = np.vstack([random.normal(size=(700, d)), 0.1 * random.normal(size=(300, d)) + 1, 5 * random.standard_t(2, size=(200, d))])
    x = np.vstack([x, np.repeat(x[:2], 150, axis=0), [[40.0] * d]])
    near = np.repeat([0, 1, -1, 0, 1, 2], [700, 300, 200, 150, 150, 1])
    spread = random.integers(0, 4, len(x))
    one = np.where(near == -1, -1, 0)
    points, names = frame(spark, x, near=near, spread=spread, one=one)
    found = {r["labels"]: r for r in silhouettes(points, names, ["near", "spread", "one"], cells=128).collect()}
    assert found["near"]["silhouette"] == pytest.approx(exact_silhouette(x, near), abs=0.002)
    assert found["spread"]["silhouette"] == pytest.approx(exact_silhouette(x, spread), abs=0.002)
    assert tuple(found["near"])[2:] == (len(x), 3, 1)
    assert found["one"]["silhouette"] is None and found["one"]["n_clusters"] == 1


def test_few_distinct_points_are_exact_and_empty_tables_have_no_score(spark):
    x = np.repeat(np.array([[0.1, 0.7], [0.3, 0.2], [9.1, 9.3]]), [40, 1, 30], axis=0)
    points, names = frame(spark, x, label=np.repeat([0, 0, 1], [40, 1, 30]))
    row = silhouettes(points, names, ["label"]).first()
    assert row["silhouette"] == pytest.approx(exact_silhouette(x, np.repeat([0, 0, 1], [40, 1, 30])), abs=1e-12)
    assert sorted(fit_each(points, names, [2, 3, 4, 5])) == [2, 3]
    assert silhouettes(points.limit(0), names, ["label"]).first()["silhouette"] is None
    assert fit_each(points.limit(0), names, [2]) == {}


def test_comparison_of_accounts(spark, medium_dir, scratch):
    rows = segment_jobs.compare_segment_counts(spark, medium_dir, scratch).collect()
    labels = spark.read.parquet(f"{scratch}/labels").toPandas()
    x = labels[["pc1", "pc2"]].to_numpy()
    assert [r["k"] for r in rows] == list(range(2, 9))
    for row in rows:
        own = labels[f"cluster_{row['k']}"].to_numpy()
        means = np.array([x[own == j].mean(axis=0) for j in range(row["k"])])
        square = ((x[:, None] - means[None]) ** 2).sum(axis=2)
        kept = square[np.arange(len(x)), own]
        assert (np.sqrt(kept) <= np.sqrt(square.min(axis=1)) + 1e-9).all()
        assert row["inertia"] == pytest.approx(kept.sum(), rel=1e-9)
        assert row["inertia"] <= 1.05 * lowest_inertia(x, row["k"])
        assert row["silhouette"] == pytest.approx(exact_silhouette(x, own), abs=0.002)
        assert (row["n_points"], row["smallest_cluster"]) == (len(x), np.bincount(own).min())


def test_scores_leave_out_far_clusters(monkeypatch):
    random = np.random.default_rng(4)
    labels = np.repeat(np.arange(6), 50)
    x = random.normal(size=(300, 2)) + 20.0 * labels[:, None]
    measured, distances = [], cell_silhouette.mean_distances
    monkeypatch.setattr(cell_silhouette, "mean_distances", lambda x, cells: measured.append(len(x)) or distances(x, cells))
    scores = cell_silhouette._scores(x, labels, {c: Cells.of_points(x[labels == c]) for c in range(6)})
    assert scores.mean() == pytest.approx(exact_silhouette(x, labels))
    assert sum(measured) <= 3 * len(x)
