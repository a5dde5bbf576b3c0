"""Text in CSV exports, and streaming tables that are folders of files."""

from __future__ import annotations

import pytest

from wayfinder.operators import dbscan as D


def test_clusters_that_still_grow_are_an_error(spark):
    chain = [(i, 0.4 * i) for i in range(40)]
    points = spark.createDataFrame(chain, "user_id long, x double")
    with pytest.raises(RuntimeError, match="still growing"):
        D.dbscan(points, ["x"], D.DBSCANParams(eps=0.5, min_samples=2, max_rounds=1))
