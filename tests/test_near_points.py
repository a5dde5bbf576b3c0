"""Neighbours counted and joined box by box equal those of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wayfinder.operators.dbscan import DBSCANParams, _by_pairs_of_regions, dbscan
from wayfinder.operators.near_points import Tree, count_near, join_near, least_joined, list_near


@pytest.mark.parametrize("dims", [1, 2, 7])
def test_boxes_find_what_all_pairs_find(dims):
    random = np.random.default_rng(dims)
    x, y = np.round(random.normal(size=(900, dims)), 2), np.round(random.normal(0.3, size=(333, dims)), 2)
    x_weight, y_weight = random.integers(1, 5, 900), random.integers(1, 5, 333)
    near = sum((x[:, None, d] - y[None, :, d]) ** 2 for d in range(dims)) <= 0.25
    a, b = Tree(x), Tree(y)
    of_x, of_y = count_near(a, x_weight, b, y_weight, 0.25)
    assert (of_x == near @ y_weight).all() and (of_y == x_weight @ near).all()
    i, j = list_near(a, b, 0.25)
    assert len(i) == near.sum() and near[i, j].all()
    i, j = np.nonzero(near)
    groups = np.arange(1233)
    assert (join_near(a, groups[:900], b, groups[900:], groups, 0.25) == least_joined(1233, i, j + 900)).all()


@pytest.mark.parametrize("dims", [2, 7])
def test_neighbours_in_other_regions_count(spark, dims):
    x = np.random.default_rng(7).normal(scale=0.8 / dims, size=(300, dims))
    names = [f"c{i}" for i in range(dims)]
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], ["user_id", *names])
    counts = (((x[:, None] - x[None]) ** 2).sum(axis=2) <= 0.25).sum(axis=1)
    found = dbscan(points, names, DBSCANParams(0.5, 5, cell_target=40)).core.collect()
    assert {r["user_id"]: r["neighbours"] for r in found} == {i: n for i, n in enumerate(counts) if n >= 5}


def test_pairs_of_regions_spread_over_as_many_partitions(spark):
    points = spark.range(120).selectExpr("id AS pid", "id % 12 / 100.0D AS x", "int(id % 12) AS region")
    compared = _by_pairs_of_regions(points, ["x"], 0.5, lambda one, other: one.select(["pid"]), "pid long")
    # All 12 regions are near each other and themselves; the session asks for 8 partitions.
    assert compared.rdd.getNumPartitions() == 78
