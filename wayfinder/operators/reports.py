"""Segment reports: cluster means, relative profiles, perks and personas.

Every report starts from the segments table (one row per account with a
``cluster_id``) and first reduces it to one row per cluster with a
partially aggregated ``groupBy``; a heavy cluster is pre-reduced on the map
side.  Comparisons *across* clusters (min-max scaling, z-scores, picking
the best perk or persona) then run on that per-cluster table, whose size is
the number of clusters, through windows over it.  Per-account outputs get
their cluster's answer from a broadcast of the per-cluster table, which is
bounded by the number of clusters, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfinder.schemas import MODEL_FEATURES

# Perks and the feature that signals each one, in the order used for ties.
PERKS = [
    ("avg_clicks", "Exclusive Discounts"),
    ("nights", "1 Night Free"),
    ("avg_hotel_price", "Free Hotel Meal"),
    ("checked_bags", "Free Checked Bag"),
    ("avg_flight_fare", "No Cancellation Fees"),
]

# Metrics of the relative cluster profile.
PROFILE_METRICS = ["avg_clicks", "avg_flight_fare", "avg_hotel_price", "nights", "checked_bags"]

NOISE = -1

# Cumulative probabilities P(K <= k) of a Poisson(1) variable, until no double is left below 1.
_POISSON1_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(19)])

# Accounts whose weights for all resamples are drawn at a time.
_BLOCK = 1_000


def _whole(name: str) -> Window:
    """A window over the whole per-cluster table (one row per cluster)."""
    return Window.partitionBy(F.lit(name))


def cluster_stats(segments: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Mean of each column per cluster, noise included, ordered by cluster_id."""
    return (
        segments.groupBy(F.col("cluster_id").cast("int").alias("cluster_id"))
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
        .orderBy("cluster_id")
    )


def _min_max_scaled(c: str) -> Column:
    lo = F.min(c).over(_whole("profile"))
    hi = F.max(c).over(_whole("profile"))
    return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.5)).alias(c)


def cluster_profile(stats: DataFrame, metrics: list[str] = PROFILE_METRICS) -> DataFrame:
    """Min-max scale each metric's cluster means across clusters; 0.5 when constant."""
    return stats.select("cluster_id", *[_min_max_scaled(c) for c in metrics]).orderBy(
        "cluster_id"
    )


def perk_metrics(segments: DataFrame) -> DataFrame:
    """Mean of each perk's metric per cluster: cluster_id, perk, metric, mean_value."""
    means = segments.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m, _ in PERKS]
    )
    stacked = means.select(
        "cluster_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.lit(p).alias("perk"),
                             F.col(m).alias("mean_value"))
                    for m, p in PERKS
                ]
            )
        ),
    )
    return stacked.select("cluster_id", "perk", "metric", "mean_value")


def _poisson_weights(ids: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """A Poisson(1) weight for each id and resample, the same wherever and whenever it is drawn."""
    x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = x + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    for factor in (0x94D049BB133111EB, 0xD6E8FEB86659FD93):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(32))) >> np.uint64(11)) / 2.0**53
    return np.searchsorted(_POISSON1_CDF, uniform, side="right").astype(float)


def _resampled_sums(accounts: DataFrame, metrics: list[str], resamples: int, seed: int) -> DataFrame:
    """Per cluster and resample ``b``: the weights' sum and the weighted sum of each metric.

    Each task adds up its own accounts, so only one row per cluster and resample leaves it.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch.column("user_id").fill_null(0).to_numpy()
            clusters = batch.column("cluster_id").to_numpy()
            values = [np.nan_to_num(batch.column(m).to_numpy(zero_copy_only=False)) for m in metrics]
            x = np.column_stack([np.ones(len(ids)), *values])
            for start in range(0, len(ids), _BLOCK):
                part = slice(start, start + _BLOCK)
                weights = _poisson_weights(ids[part], resamples, seed)
                for cluster in np.unique(clusters[part]).tolist():
                    own = clusters[part] == cluster
                    totals[cluster] = totals.get(cluster, 0) + weights[own].T @ x[part][own]
        for cluster, total in totals.items():
            columns = {"cluster_id": np.full(resamples, cluster, np.int32), "b": np.arange(resamples, dtype=np.int32)}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(["wsum", *metrics], total.T.copy())))

    schema = "cluster_id int, b int, wsum double, " + ", ".join(f"{m} double" for m in metrics)
    return accounts.mapInArrow(summed, schema).groupBy("cluster_id", "b").agg(*[F.sum(c).alias(c) for c in ["wsum", *metrics]])


def perk_metric_ci(
    segments: DataFrame,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 2024,
) -> DataFrame:
    """Bootstrap confidence interval of each cluster's perk metric mean.

    Resampling uses Poisson(1) weights, the distributed form of drawing n
    rows with replacement: every row gets, per resample, a weight drawn
    from a hash of its id, the resample number and the seed.  One weight is
    shared by the five metrics of a row.  Each task adds up the weighted
    values of its own rows per (cluster, resample); the interval bounds are exact percentiles over the
    ``resamples`` means of each cluster.  A resample whose weights are all
    zero is skipped.  A one-row or constant cluster gives a zero-width
    interval at its mean.
    """
    alpha = (1.0 - level) / 2.0
    base = segments.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("cluster_id").cast("int").alias("cluster_id"),
        *[F.col(m).cast("double").alias(m) for m, _ in PERKS],
    )
    means = _resampled_sums(base, [m for m, _ in PERKS], resamples, seed).where(F.col("wsum") > 0)
    means = means.select(
        "cluster_id", *[(F.col(m) / F.col("wsum")).alias(m) for m, _ in PERKS]
    )
    bounds = means.groupBy("cluster_id").agg(
        *[F.percentile(F.col(m), F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias(m)
          for m, _ in PERKS]
    )
    exact = segments.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m, _ in PERKS],
        *[(F.min(m) == F.max(m)).alias(f"flat_{m}") for m, _ in PERKS],
    )
    joined = exact.join(bounds, "cluster_id", "left")
    rows = []
    for m, p in PERKS:
        mean = F.col(f"mean_{m}")
        flat = F.col(f"flat_{m}") | F.col(m).isNull()
        lower = F.when(flat, mean).otherwise(F.least(F.col(m)[0], mean))
        upper = F.when(flat, mean).otherwise(F.greatest(F.col(m)[1], mean))
        rows.append(
            F.struct(
                F.lit(p).alias("perk"), F.lit(m).alias("metric"), mean.alias("mean_value"),
                lower.alias("lower"), upper.alias("upper"),
            )
        )
    return joined.select("cluster_id", F.inline(F.array(*rows)))


def _zscored(c: str, window: Window) -> Column:
    mean = F.avg(c).over(window)
    sd = F.stddev_pop(c).over(window)
    return F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0))


def assign_personas(segments: DataFrame) -> DataFrame:
    """Persona of each cluster from its z-scored behaviour across clusters.

    efficiency = (z total_flights - z avg_clicks) / 2, browser = (z avg_clicks
    + z flight_discount) / 2, flexibility = z cancellation_rate; the highest
    score names the persona (ties in that order).  Noise gets nulls.
    """
    stats = segments.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        *[
            F.avg(F.col(c).cast("double")).alias(c)
            for c in ["total_flights", "avg_clicks", "flight_discount", "cancellation_rate"]
        ]
    )
    real = stats.where(F.col("cluster_id") != NOISE)
    w = _whole("persona")
    scored = real.select(
        "cluster_id",
        ((_zscored("total_flights", w) - _zscored("avg_clicks", w)) / 2).alias("efficiency_score"),
        ((_zscored("avg_clicks", w) + _zscored("flight_discount", w)) / 2).alias("browser_score"),
        _zscored("cancellation_rate", w).alias("flexibility_score"),
    )
    e, b, f = F.col("efficiency_score"), F.col("browser_score"), F.col("flexibility_score")
    persona = F.when((e >= b) & (e >= f), F.lit("efficiency")).when(b >= f, F.lit("browser"))
    scored = scored.withColumn("persona", persona.otherwise(F.lit("flexibility")))
    noise = stats.where(F.col("cluster_id") == NOISE).select(
        "cluster_id",
        F.lit(None).cast("double").alias("efficiency_score"),
        F.lit(None).cast("double").alias("browser_score"),
        F.lit(None).cast("double").alias("flexibility_score"),
        F.lit(None).cast("string").alias("persona"),
    )
    return scored.unionByName(noise)


def cluster_perks(segments: DataFrame) -> DataFrame:
    """Per cluster (noise excluded): the perk whose metric stands out most."""
    means = segments.where(F.col("cluster_id") != NOISE).groupBy(
        F.col("cluster_id").cast("int").alias("cluster_id")
    ).agg(*[F.avg(F.col(m).cast("double")).alias(m) for m, _ in PERKS])
    w = _whole("perk")
    scored = means.select("cluster_id", *[_zscored(m, w).alias(f"z_{m}") for m, _ in PERKS])
    best = F.greatest(*[F.col(f"z_{m}") for m, _ in PERKS])
    choice = None
    for m, p in PERKS:
        cond = F.col(f"z_{m}") == best
        choice = F.when(cond, F.lit(p)) if choice is None else choice.when(cond, F.lit(p))
    return scored.select("cluster_id", choice.alias("perk"))


def recommend_perks(segments: DataFrame) -> DataFrame:
    """Each account's recommended perk: its cluster's standout perk; null for noise."""
    perks = cluster_perks(segments)
    return segments.select("user_id", F.col("cluster_id").cast("int").alias("cluster_id")).join(
        F.broadcast(perks), "cluster_id", "left"
    ).select("user_id", "cluster_id", "perk")


def enrich_segments(segments: DataFrame) -> DataFrame:
    """user_id, cluster_id, persona and perk of every account."""
    personas = assign_personas(segments).select("cluster_id", "persona")
    perks = cluster_perks(segments)
    per_cluster = personas.join(perks, "cluster_id", "left")
    return segments.select("user_id", F.col("cluster_id").cast("int").alias("cluster_id")).join(
        F.broadcast(per_cluster), "cluster_id", "left"
    ).select("user_id", "cluster_id", "persona", "perk")


def report_rows(segments: DataFrame) -> DataFrame:
    """Per cluster and perk metric: perk name, mean_value and relative profile_value."""
    metrics = perk_metrics(segments)
    profile = cluster_profile(cluster_stats(segments, PROFILE_METRICS))
    stacked = profile.select(
        "cluster_id",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("profile_value"))
                  for m in PROFILE_METRICS]
            )
        ),
    )
    return metrics.join(stacked, ["cluster_id", "metric"]).select(
        "cluster_id", "metric", "perk", "mean_value", "profile_value"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: accounts, share of all accounts, persona, perk and the perk-metric means.

    The business view of a segmentation: how large each segment is, what
    kind of traveller it holds, which perk to offer it, and the means behind
    that choice.  One row per cluster_id (noise, if any, with null persona
    and perk).
    """
    sizes = segments.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("accounts"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m, _ in PERKS],
    )
    total = F.sum("accounts").over(_whole("summary"))
    personas = assign_personas(segments).select("cluster_id", "persona")
    perks = cluster_perks(segments)
    return (
        sizes.withColumn("share", F.col("accounts") / total)
        .join(personas, "cluster_id", "left")
        .join(perks, "cluster_id", "left")
        .select("cluster_id", "accounts", "share", "persona", "perk", *[m for m, _ in PERKS])
        .orderBy("cluster_id")
    )
