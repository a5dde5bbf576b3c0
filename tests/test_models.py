"""Model operators against hand-computed cases and small brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfinder.operators.dbscan import DBSCANParams, dbscan
from wayfinder.operators.features import winsorize
from wayfinder.operators.kmeans import kmeans_labels
from wayfinder.operators.quantiles import approx_quantiles, exact_quantiles
from wayfinder.operators.reports import cluster_profile
from wayfinder.operators.scaling import fit_pca, standardize
from wayfinder.operators.silhouette import silhouette, silhouette_sampled


def points_frame(spark, coords, labels=None):
    rows = []
    for i, c in enumerate(coords):
        row = [i + 1, *[float(v) for v in c]]
        if labels is not None:
            row.append(int(labels[i]))
        rows.append(tuple(row))
    cols = ["user_id"] + [f"x{j}" for j in range(len(coords[0]))]
    schema = "user_id long, " + ", ".join(f"x{j} double" for j in range(len(coords[0])))
    if labels is not None:
        cols.append("cluster_id")
        schema += ", cluster_id int"
    return spark.createDataFrame(rows, schema), cols[1 : 1 + len(coords[0])]


def brute_dbscan(x: np.ndarray, eps: float, min_samples: int) -> list[int]:
    """DBSCAN by the definition, on all pairs; ids are 1..n in row order."""
    n = len(x)
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = dist <= eps
    core = near.sum(1) >= min_samples
    comp = [-1] * n
    for i in range(n):
        if core[i] and comp[i] == -1:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] == -1:
                        comp[k] = i
                        stack.append(k)
    firsts = sorted({comp[i] for i in range(n) if core[i]})
    number = {c: t for t, c in enumerate(firsts)}
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(number[comp[i]])
        else:
            adjacent = [number[comp[k]] for k in np.nonzero(near[i] & core)[0]]
            labels.append(min(adjacent) if adjacent else -1)
    return labels


def brute_silhouette(x: np.ndarray, labels: list[int]) -> float:
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    labels = np.array(labels)
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_dbscan_line_case(spark):
    coords = [[0.0], [0.125], [0.25], [0.375], [0.5], [1.0], [5.0]]
    df, cols = points_frame(spark, coords)
    got = {r["user_id"]: r["cluster_id"] for r in dbscan(df, cols).labels.collect()}
    assert [got[i] for i in range(1, 8)] == [0, 0, 0, 0, 0, 0, -1]
    core = {r["user_id"]: r["neighbours"] for r in dbscan(df, cols).core.collect()}
    assert sorted(core) == [1, 2, 3, 4, 5]
    assert core[5] == 6


@pytest.mark.parametrize("dims,seed", [(2, 1), (2, 2), (3, 3), (7, 4)])
def test_dbscan_matches_brute_force(spark, dims, seed):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(loc=rng.uniform(-3, 3, dims), scale=0.3, size=(40, dims)) for _ in range(3)]
    x = np.vstack(blobs + [rng.uniform(-6, 6, size=(20, dims))])
    x = np.vstack([x, x[:5]])  # repeated points count separately
    x = np.round(x, 3)
    df, cols = points_frame(spark, x.tolist())
    got = {r["user_id"]: r["cluster_id"] for r in dbscan(df, cols, DBSCANParams(0.5, 5)).labels.collect()}
    expected = brute_dbscan(x, 0.5, 5)
    assert [got[i + 1] for i in range(len(x))] == expected


def test_kmeans_small_case(spark):
    df, cols = points_frame(spark, [[0.0], [1.0], [4.0], [5.0]])
    labelled, fit = kmeans_labels(df, cols, k=2)
    got = [r["cluster_id"] for r in labelled.orderBy("user_id").collect()]
    assert got == [0, 0, 1, 1]
    assert sorted(c[0] for c in fit.centres) == [0.5, 4.5]
    assert math.isclose(fit.inertia, 1.0)


def test_kmeans_labels_are_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.6, size=(60, 2)) for c in ([0, 0], [3, 3], [0, 4])])
    df, cols = points_frame(spark, x.tolist())
    labelled, fit = kmeans_labels(df, cols, k=3, restarts=4)
    labels = np.array([r["cluster_id"] for r in labelled.orderBy("user_id").collect()])
    assert sorted(set(labels.tolist())) == [0, 1, 2]
    means = np.array([x[labels == j].mean(0) for j in range(3)])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).all()
    # Clusters are numbered by their smallest id.
    firsts = [int(np.nonzero(labels == j)[0].min()) for j in range(3)]
    assert firsts == sorted(firsts)


def test_silhouette_small_case(spark):
    df, cols = points_frame(spark, [[0.0], [1.0], [4.0], [5.0]], [0, 0, 1, 1])
    row = silhouette(df, cols).first()
    assert math.isclose(row["silhouette"], 0.746032, abs_tol=1e-6)
    assert row["n_points"] == 4 and row["n_clusters"] == 2


def test_silhouette_undefined_with_one_cluster(spark):
    df, cols = points_frame(spark, [[0.0], [1.0], [9.0]], [0, 0, -1])
    assert silhouette(df, cols).first()["silhouette"] is None


def test_silhouette_matches_brute_force_in_blocks(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 2))
    labels = (x[:, 0] > 0).astype(int) - (x[:, 1] > 1.5).astype(int) * 2
    df, cols = points_frame(spark, x.tolist(), labels.tolist())
    got = silhouette(df, cols, block_size=32).first()["silhouette"]
    assert math.isclose(got, brute_silhouette(x, labels.tolist()), abs_tol=1e-9)
    sampled = silhouette_sampled(df, cols, sample_size=150, block_size=32).first()
    assert math.isclose(sampled["silhouette"], got, abs_tol=1e-9)
    assert sampled["sample_size"] == 150


def test_principal_components_on_a_line(spark):
    df, cols = points_frame(spark, [[-1.0, -1.0], [0.0, 0.0], [1.0, 1.0]])
    fit = fit_pca(df, cols, 2)
    projected = fit.transform(df, ["a", "b"], ["user_id"]).orderBy("user_id").collect()
    assert [round(r["a"], 6) for r in projected] == [-1.414214, 0.0, 1.414214]
    ratios = fit.variance_ratios()
    assert math.isclose(ratios[0], 1.0) and abs(ratios[1]) < 1e-12


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 4))
    df, cols = points_frame(spark, x.tolist())
    fit = fit_pca(df, cols, 2)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(np.cov(centred.T))
    order = np.argsort(values)[::-1]
    for i in range(2):
        v = vectors[:, order[i]]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        assert np.allclose(fit.components[i], v, atol=1e-9)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "user_id long, a double, b double")
    rows = standardize(df, ["a", "b"]).orderBy("user_id").collect()
    assert [round(r["z_a"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["z_b"] for r in rows] == [0.0, 0.0, 0.0]


def test_exact_quantiles_and_capping(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, 10.0), (3, 20.0), (4, 30.0), (5, 1000.0), (6, None)], "user_id long, v double"
    )
    bounds = exact_quantiles(df, ["v"], [0.01, 0.99])
    assert math.isclose(bounds[("v", 0.01)], 0.4)
    assert math.isclose(bounds[("v", 0.99)], 961.2)
    capped = winsorize(df, bounds, ["v"]).orderBy("user_id").collect()
    assert [None if r["v"] is None else round(r["v"], 6) for r in capped] == [
        0.4, 10.0, 20.0, 30.0, 961.2, None
    ]


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([np.zeros(400), rng.lognormal(size=1600)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, ["v"], [0.01, 0.5, 0.99], accuracy=100)
    for q in (0.01, 0.5, 0.99):
        assert math.isclose(got[("v", q)], float(np.quantile(values, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(12)
    values = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = approx_quantiles(df, ["v"], [0.01, 0.99])
    n = len(values)
    for q in (0.01, 0.99):
        v = got[("v", q)]
        assert (values < v).sum() <= (q + 0.001) * n
        assert (values <= v).sum() >= (q - 0.001) * n


def test_cluster_profile_scaling(spark):
    stats = spark.createDataFrame(
        [(0, 10.0, 7.0), (1, 20.0, 7.0), (2, 40.0, 7.0)], "cluster_id int, a double, b double"
    )
    rows = cluster_profile(stats, ["a", "b"]).orderBy("cluster_id").collect()
    assert [round(r["a"], 6) for r in rows] == [0.0, 0.333333, 1.0]
    assert [r["b"] for r in rows] == [0.5, 0.5, 0.5]


def test_kmeans_counts_every_point(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(90, 3))
    df, cols = points_frame(spark, x.tolist())
    labelled, _ = kmeans_labels(df, cols, k=4, restarts=3)
    assert labelled.count() == 90
    assert labelled.where(F.col("cluster_id").isNull()).count() == 0


def test_dbscan_labels_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(21)
    x = np.round(np.vstack([rng.normal(0, 0.4, size=(80, 2)), rng.normal(3, 0.4, size=(80, 2))]), 3)
    df, cols = points_frame(spark, x.tolist())
    one = {r["user_id"]: r["cluster_id"] for r in dbscan(df.coalesce(1), cols).labels.collect()}
    many = {r["user_id"]: r["cluster_id"] for r in dbscan(df.repartition(7), cols).labels.collect()}
    assert one == many


@pytest.mark.parametrize("dims", [1, 2, 3])
def test_dbscan_with_refined_cells_matches_brute_force(spark, dims):
    rng = np.random.default_rng(30 + dims)
    x = np.round(np.vstack([rng.normal(0, 0.3, size=(120, dims)), rng.uniform(-3, 3, size=(30, dims))]), 3)
    df, cols = points_frame(spark, x.tolist())
    params = DBSCANParams(0.5, 5, cell_target=8)
    got = {r["user_id"]: r["cluster_id"] for r in dbscan(df, cols, params).labels.collect()}
    assert [got[i + 1] for i in range(len(x))] == brute_dbscan(x, 0.5, 5)
