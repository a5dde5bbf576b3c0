"""Euclidean silhouette of a labelling, exact or from a sample of points.

For point i, a = mean distance to the other points of its cluster and b =
the smallest mean distance to the points of another cluster; s = (b - a) /
max(a, b), or 0 when its cluster has one point.  Every label, noise (-1)
included, is treated as a cluster; the score is null unless at least two
labels other than -1 exist.

The score needs the distance of each scored point to every point, so the
work is split into blocks: scored points are hashed into a few blocks, all
points into a few blocks, and each pair of blocks becomes one group.  A point
is sent once to each block of the other side, so there are only as many as
keep the cluster busy and a block within a task's memory.  Inside a group,
numpy computes a small part of the distance matrix at a time and reduces it
to per-(point, cluster) distance sums; a second aggregation adds the sums
over blocks.  Group size never follows a cluster or a key, so a very large
cluster cannot land in one task.  The sampled score picks ``m`` points by a repeatable hash of the
id and costs m x n distances instead of n x n.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 2048
DEFAULT_SAMPLE_SIZE = 10_000


#: Blocks on each side, unless they would hold more than ``LARGEST_BLOCK`` points.
BLOCKS = 8
LARGEST_BLOCK = 500_000
#: Scored points whose distances to a part of a block are held at once.
ROWS = 64


def _blocks(points: int, block_size: int) -> int:
    return max(1, min(BLOCKS, math.ceil(points / block_size)), math.ceil(points / LARGEST_BLOCK))


def _block_sums(columns: list[str], block_size: int):
    def reduce_block(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        a = left[columns].to_numpy(dtype=float)
        outs = []
        for lab, others in right.groupby("label"):
            b = others[columns].to_numpy(dtype=float)
            sums = np.zeros(len(a))
            for i in range(0, len(a), ROWS):
                for j in range(0, len(b), block_size):
                    dist = 0.0
                    for x, y in zip(a[i : i + ROWS].T, b[j : j + block_size].T):
                        diff = x[:, None] - y[None, :]
                        diff *= diff
                        dist = diff + dist
                    sums[i : i + ROWS] += np.sqrt(dist, out=dist).sum(axis=1)
            outs.append(left[["user_id", "label"]].assign(other=lab, dist_sum=sums, cnt=len(b)))
        if not outs:
            return left[["user_id", "label"]].head(0).assign(other=0, dist_sum=0.0, cnt=0)
        return pd.concat(outs, ignore_index=True)

    return reduce_block


def _scores(points: DataFrame, scored: DataFrame, columns: list[str], block_size: int):
    """Per scored point: its silhouette value s."""
    n = points.count()
    m = scored.count()
    nb_right, nb_left = _blocks(n, block_size), _blocks(m, block_size)
    keep = ["user_id", "label", *columns]
    left = scored.select(
        *keep,
        F.pmod(F.xxhash64("user_id", F.lit(1)), F.lit(nb_left)).alias("bl"),
    ).select(*keep, "bl", F.explode(F.sequence(F.lit(0), F.lit(nb_right - 1))).alias("br"))
    right = points.select(
        *keep,
        F.pmod(F.xxhash64("user_id", F.lit(2)), F.lit(nb_right)).alias("br"),
    ).select(*keep, "br", F.explode(F.sequence(F.lit(0), F.lit(nb_left - 1))).alias("bl"))
    both = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    # A group is much work for few bytes, so small partitions must not be put together.
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = both.repartition(partitions, "bl", "br").groupBy("bl", "br").applyInPandas(
        _block_sums(columns, block_size),
        "user_id long, label int, other int, dist_sum double, cnt long",
    )
    per_cluster = sums.groupBy("user_id", "label", "other").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("cnt").alias("cnt")
    )
    own = F.col("other") == F.col("label")
    per_point = per_cluster.groupBy("user_id", "label").agg(
        F.max(F.when(own, F.col("cnt"))).alias("own_n"),
        F.max(F.when(own, F.col("dist_sum"))).alias("own_sum"),
        F.min(F.when(~own, F.col("dist_sum") / F.col("cnt"))).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_n") - F.lit(1))
    s = (
        F.when(F.col("own_n") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return per_point.select("user_id", s.alias("s")), n, m


def _labels_defined(points: DataFrame) -> int:
    return points.where(F.col("label") != -1).select("label").distinct().count()


def silhouette(
    labelled: DataFrame,
    columns: list[str],
    label_col: str = "cluster_id",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """One row: silhouette, n_points, n_clusters (labels other than -1)."""
    spark = labelled.sparkSession
    points = labelled.select("user_id", F.col(label_col).cast("int").alias("label"), *columns)
    n_clusters = _labels_defined(points)
    n_points = points.count()
    if n_clusters < 2:
        return spark.createDataFrame(
            [(None, n_points, n_clusters)], "silhouette double, n_points long, n_clusters long"
        )
    scores, _, _ = _scores(points, points, columns, block_size)
    value = scores.agg(F.avg("s")).first()[0]
    return spark.createDataFrame(
        [(value, n_points, n_clusters)], "silhouette double, n_points long, n_clusters long"
    )


def sample_points(points: DataFrame, size: int, seed: int = 7) -> DataFrame:
    """The ``size`` points with the smallest seeded hash of their id (all when fewer)."""
    ranked = points.withColumn("_h", F.xxhash64("user_id", F.lit(seed)))
    return ranked.orderBy("_h", "user_id").limit(size).drop("_h")


def silhouette_sampled(
    labelled: DataFrame,
    columns: list[str],
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    label_col: str = "cluster_id",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """One row: silhouette estimated on a hash-chosen sample, sample_size, n_points."""
    spark = labelled.sparkSession
    points = labelled.select("user_id", F.col(label_col).cast("int").alias("label"), *columns)
    n_points = points.count()
    m = min(n_points, sample_size)
    if _labels_defined(points) < 2:
        return spark.createDataFrame(
            [(None, m, n_points)], "silhouette double, sample_size long, n_points long"
        )
    scored = points if m == n_points else sample_points(points, m)
    scores, _, _ = _scores(points, scored, columns, block_size)
    value = scores.agg(F.avg("s")).first()[0]
    return spark.createDataFrame(
        [(value, m, n_points)], "silhouette double, sample_size long, n_points long"
    )
