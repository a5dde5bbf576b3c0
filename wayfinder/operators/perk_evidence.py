"""Is a perk's metric higher in a segment than outside it, or is that chance?

The rank-sum test compares every account of a segment with every one outside it without forming
a pair: what counts is how many accounts have a lower value.  Those counts are running totals
within ranges of values, to which the totals of all lower ranges are added, so that no task sees
all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfinder.operators.reports import PERKS
from wayfinder.session import materialize


def _ranked(values: DataFrame) -> DataFrame:
    """Add ``below``, the number of accounts with a lower value of the same metric."""
    ranges = materialize(
        values.repartitionByRange("metric", "value").withColumn("range", F.spark_partition_id())
    )
    lower_ranges = Window.partitionBy("metric").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower_values = Window.partitionBy("metric", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("metric", "range").agg(F.sum("ties").alias("total")).select(
        "metric", "range", F.coalesce(F.sum("total").over(lower_ranges), F.lit(0)).alias("before")
    )
    within = F.coalesce(F.sum("ties").over(lower_values), F.lit(0))
    return ranges.withColumn("within", within).join(totals, ["metric", "range"]).withColumn(
        "below", F.col("before") + F.col("within")
    )


def compare_perks(segments: DataFrame) -> DataFrame:
    """Per ``cluster_id`` and ``perk``: ``superiority``, the share of all pairs of an account inside
    and one outside in which the inside one has the higher ``metric`` (equal values count half),
    and its ``z_score`` under chance, corrected for ties.

    Both are null when there is no account outside, the score also when all values are equal.
    """
    metrics = F.array(*[
        F.struct(F.lit(perk).alias("perk"), F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"))
        for metric, perk in PERKS
    ])
    values = (
        segments.select(F.col("cluster_id").cast("int").alias("cluster_id"), F.inline(metrics))
        .groupBy("perk", "metric", "value", "cluster_id").agg(F.count("*").alias("accounts"))
        .groupBy("perk", "metric", "value")
        .agg(F.sum("accounts").alias("ties"), F.collect_list(F.struct("cluster_id", "accounts")).alias("clusters"))
    )
    ranked = materialize(_ranked(values))
    t = F.col("ties").cast("double")
    overall = ranked.groupBy("metric").agg(
        F.sum("ties").alias("n"), F.sum(t * t * t - t).alias("tied"), F.count("*").alias("levels")
    )
    ranks = (
        ranked.select("perk", "metric", (F.col("below") + (t + 1) / 2).alias("rank"), F.inline("clusters"))
        .groupBy("cluster_id", "perk", "metric")
        .agg(F.sum("accounts").alias("accounts"), F.sum(F.col("accounts") * F.col("rank")).alias("rank_sum"))
        .join(overall, "metric").withColumn("others", F.col("n") - F.col("accounts"))
    )
    a, b, n = (F.col(c).cast("double") for c in ("accounts", "others", "n"))
    superiority = F.when(b > 0, (F.col("rank_sum") - a * (a + 1) / 2) / (a * b))
    deviation = F.sqrt(a * b / 12 * (n + 1 - F.col("tied") / (n * (n - 1))))
    return ranks.withColumn("superiority", superiority).select(
        "cluster_id", "perk", "metric", "accounts", "others", "superiority",
        F.when((b > 0) & (F.col("levels") > 1), (F.col("superiority") - 0.5) * a * b / deviation).alias("z_score"),
    )
