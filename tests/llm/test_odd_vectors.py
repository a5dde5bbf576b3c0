"""Vectors that link with nothing."""

from __future__ import annotations

import numpy as np

from wayfinder.llm.embedding_dedup import _tiles, group_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_vectors_with_missing_components_link_with_nothing(spark):
    rows = [(1, [1.0, 0.5], 0), (2, [1.0, None, 0.5], 0), (3, [2.0, 1.0], 0), (4, [1.0, None, 0.5], 0), (5, None, 0),
            (6, [1.0, 0.5], None), (7, [0.0, 0.0], 0), (8, [float("nan"), 1.0], 0)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in group_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (1, 1), 3: (1, 1)} | {i: (0, i) for i in (2, 4, 5, 6, 7, 8)}


def test_empty_table(spark):
    assert group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_vector_goes_to_few_tiles(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=16).tolist(), 0, 1) for i in range(900)]
    nodes = spark.createDataFrame(rows, "node long, vector array<float>, label int, copies long")
    assert [r["count"] for r in _tiles(nodes, part=100).groupBy("node").count().collect()] == [3] * 900
