"""Exact and approximate column quantiles for outlier capping.

The capping bounds are the linearly interpolated quantiles of each column:
with the n non-null values sorted as v0..v(n-1) and h = q(n-1), the bound
is v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).

Spark's exact ``percentile`` keeps every distinct value of a column in one
final aggregation buffer, which does not hold for very large tables.  The
exact method here is distributed instead:

1. one pass computes ``percentile_approx`` a little below and a little
   above each target probability (a bracket that provably holds the target
   ranks, since the sketch's rank error is at most n / accuracy);
2. a second pass ranks only the values inside each bracket (about
   6n / accuracy of them, grouped by value, ranked with a window partitioned
   by column and probability), with all values below the bracket counted as
   one group in front;
3. the two order statistics around h are picked and interpolated.

Only a handful of numbers reach the driver.  Should a bracket miss its
ranks (it cannot with the sketch's guarantee, but ties and rounding are
checked anyway) that column falls back to Spark's exact ``percentile``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def _key(ci: int, pi: int, n_probs: int) -> int:
    return ci * n_probs + pi


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of ``columns`` at ``probs``, computed on the cluster."""
    n_probs = len(probs)
    margin = 3.0 / accuracy
    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    first = df.agg(
        *[F.count(c).alias(f"n{ci}") for ci, c in enumerate(columns)],
        *[
            F.percentile_approx(F.col(c).cast("double"), bracket_probs, accuracy).alias(f"b{ci}")
            for ci, c in enumerate(columns)
        ],
    ).first()

    plan = {}
    for ci, c in enumerate(columns):
        n = first[f"n{ci}"]
        brackets = first[f"b{ci}"]
        for pi, p in enumerate(probs):
            if n == 0 or brackets is None:
                plan[_key(ci, pi, n_probs)] = None
                continue
            h = p * (n - 1)
            k0 = int(math.floor(h))
            k1 = min(k0 + 1, n - 1)
            lo, hi = brackets[2 * pi], brackets[2 * pi + 1]
            plan[_key(ci, pi, n_probs)] = (c, p, n, h, k0, k1, lo, hi)

    active = {k: v for k, v in plan.items() if v is not None}
    results: dict[tuple[str, float], float | None] = {
        (columns[k // n_probs], probs[k % n_probs]): None for k in plan
    }
    if not active:
        return results

    # One pass ranks each bracket's values, grouped by value.  Values below a
    # bracket enter as a single -inf group, so the running count of a group is
    # its global rank; values above the bracket are not needed.
    below_marker = float("-inf")
    entries = F.array(
        *[
            F.when(
                F.col(c).cast("double") < F.lit(lo),
                F.struct(F.lit(k).alias("key"), F.lit(below_marker).alias("v")),
            ).when(
                F.col(c).cast("double") <= F.lit(hi),
                F.struct(F.lit(k).alias("key"), F.col(c).cast("double").alias("v")),
            )
            for k, (c, _p, _n, _h, _k0, _k1, lo, hi) in active.items()
        ]
    )
    counted = (
        df.select(F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.key", "e.v")
        .groupBy("key", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    window = Window.partitionBy("key").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("stop", F.sum("cnt").over(window))
    ranked = ranked.withColumn("start", F.col("stop") - F.col("cnt"))
    targets = F.create_map(
        *[x for k, t in active.items() for x in (F.lit(k), F.array(F.lit(t[4]), F.lit(t[5])))]
    )
    picks = (
        ranked.withColumn("target", F.explode(targets[F.col("key")]))
        .where((F.col("start") <= F.col("target")) & (F.col("target") < F.col("stop")))
        .select("key", "target", "v")
        .collect()
    )
    # A pick inside the -inf group means the bracket missed its rank.
    found = {
        (row["key"], row["target"]): row["v"] for row in picks if row["v"] != below_marker
    }

    fallback_columns = set()
    for k, (c, p, _n, h, k0, k1, _lo, _hi) in active.items():
        v0, v1 = found.get((k, k0)), found.get((k, k1))
        if v0 is None or v1 is None:
            fallback_columns.add(c)
            continue
        results[(c, p)] = v0 + (h - k0) * (v1 - v0)

    if fallback_columns:
        exact = df.agg(
            *[
                F.percentile(F.col(c).cast("double"), F.array(*[F.lit(p) for p in probs])).alias(c)
                for c in sorted(fallback_columns)
            ]
        ).first()
        for c in fallback_columns:
            values = exact[c]
            for pi, p in enumerate(probs):
                results[(c, p)] = None if values is None else values[pi]
    return results


def approx_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """Quantile estimates with a rank error of at most n / accuracy, in one pass."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
            for c in columns
        ]
    ).first()
    out = {}
    for c in columns:
        values = row[c]
        for pi, p in enumerate(probs):
            out[(c, p)] = None if values is None else values[pi]
    return out


def bounds_frame(
    spark: SparkSession,
    bounds: dict[tuple[str, float], float | None],
    columns: list[str],
    lower: float,
    upper: float,
) -> DataFrame:
    """The bounds as a small table: column_name, lower, upper."""
    rows = [(c, bounds.get((c, lower)), bounds.get((c, upper))) for c in columns]
    return spark.createDataFrame(rows, "column_name string, lower double, upper double")


def quantile_bounds(
    df: DataFrame,
    columns: list[str],
    lower: float = 0.01,
    upper: float = 0.99,
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Capping bounds of ``columns`` as a table (column_name, lower, upper)."""
    compute = exact_quantiles if exact else approx_quantiles
    bounds = compute(df, columns, [lower, upper], accuracy)
    return bounds_frame(df.sparkSession, bounds, columns, lower, upper)
