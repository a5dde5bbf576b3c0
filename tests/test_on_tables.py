"""Clustering on the real cohort's coordinates against numpy versions of the same rules."""

from __future__ import annotations

import numpy as np

from tests.test_models import brute_dbscan
from wayfinder.operators.dbscan import DBSCANParams, dbscan
from wayfinder.operators.kmeans import kmeans_labels
from wayfinder.operators.segmentation import SegmentationModel
from wayfinder.plans.segment_jobs import features_of


def _space(spark, folder, use_pca=True):
    model = SegmentationModel(use_pca=use_pca)
    space, names, _, _ = model.space(features_of(spark, folder))
    rows = space.orderBy("user_id").collect()
    ids = np.array([r["user_id"] for r in rows])
    x = np.array([[r[c] for c in names] for r in rows])
    return space, names, ids, x


def _numpy_kmeans(x, k, seed):
    rng = np.random.default_rng(seed)
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1).min(1)
        centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    centres = np.array(centres)
    for _ in range(300):
        labels = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres, rtol=0, atol=0):
            break
        centres = new
    return ((x - centres[labels]) ** 2).sum()


def test_dbscan_on_cohort_coordinates_matches_brute_force(spark, odd_dir):
    space, names, ids, x = _space(spark, odd_dir)
    got = {r["user_id"]: r["cluster_id"] for r in dbscan(space, names, DBSCANParams()).labels.collect()}
    expected = brute_dbscan(x, 0.5, 5)
    # brute_dbscan numbers points by row order, which is user_id order here.
    assert [got[i] for i in ids] == expected


def test_kmeans_on_cohort_coordinates_is_a_good_fixed_point(spark, odd_dir):
    space, names, ids, x = _space(spark, odd_dir)
    labelled, fit = kmeans_labels(space, names, k=3)
    got = dict((r["user_id"], r["cluster_id"]) for r in labelled.collect())
    labels = np.array([got[i] for i in ids])
    assert sorted(set(labels.tolist())) == [0, 1, 2]
    means = np.array([x[labels == j].mean(0) for j in range(3)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d2[np.arange(len(x)), labels]
    assert (own <= d2.min(1) + 1e-9).all()
    inertia = own.sum()
    best = min(_numpy_kmeans(x, 3, seed) for seed in range(10))
    assert inertia <= best * 1.01
