"""K-means with several restarts, all advanced together on the cluster.

MLlib's KMeans fits one model per call, and each fit runs many small jobs;
ten restarts cost ten sequential fits.  Here every restart lives in the same
scan instead: each Lloyd iteration is one aggregation that assigns every
point to its nearest centre *for every still-running restart*, explodes the
assignments into ``(restart, cluster)`` rows and sums coordinates per
group.  Partial aggregation collapses those rows on the map side, so the
shuffle carries ``restarts x k`` rows per partition whatever the data size.
Centres (``restarts x k x d`` numbers) travel back into the next iteration as
literals, so the plan does not grow with the iterations.

Starting centres follow k-means++ for all restarts at once: the first centre
is the point with the smallest seeded hash, each further one is drawn with
probability proportional to its squared distance from the chosen ones, by
the exponential-race trick (the minimum of ``-ln(u) / D^2`` over points) in
one aggregation per centre.  Everything is a function of the point ids and
the seed, so the result does not depend on how the data is partitioned.

The best restart (lowest inertia, all k clusters used) wins.  Clusters are
then numbered in ascending order of their smallest id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SCALE = float(2**63)


@dataclass(frozen=True)
class KMeansFit:
    """The chosen centres, in final cluster order, and their inertia."""

    columns: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    inertia: float
    iterations: int

    def label(self, df: DataFrame, name: str = "cluster_id",
              mapping: dict[int, int] | None = None) -> DataFrame:
        """``df`` with the index of the nearest centre (lowest index on a tie) as ``name``."""
        return _with_nearest(df, self.columns, self.centres, name, mapping)

    def renumbered(self, mapping: dict[int, int]) -> KMeansFit:
        """The same centres in the order of their new numbers; unused ones come last."""
        order = sorted(range(len(self.centres)), key=lambda j: (mapping.get(j, len(self.centres)), j))
        return replace(self, centres=tuple(self.centres[j] for j in order))


def _double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    if math.isnan(v) or math.isinf(v):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{float(v)!r}D"


def _distance_sql(columns, centre) -> str:
    """Squared Euclidean distance to ``centre`` as SQL text.

    Expressions are written as SQL text so that a whole expression crosses
    to the JVM in one call; built from Column objects they cost one call per
    operator, which dominates an iteration on small data.
    """
    return " + ".join(
        f"(`{c}` - {_double(v)}) * (`{c}` - {_double(v)})" for c, v in zip(columns, centre)
    )


def _distance_sq(columns, centre) -> Column:
    return F.expr(_distance_sql(columns, centre))


def _pick_nearest_sql(dist_cols: list[str]) -> tuple[str, str]:
    """SQL of (index of the smallest distance column, smallest distance); lowest index wins."""
    if len(dist_cols) == 1:
        return "0", f"`{dist_cols[0]}`"
    best = "least(" + ", ".join(f"`{c}`" for c in dist_cols) + ")"
    cases = " ".join(f"WHEN `{c}` = {best} THEN {j}" for j, c in enumerate(dist_cols))
    return f"CASE {cases} END", best


def _pick_nearest(dist_cols: list[str]) -> tuple[Column, Column]:
    nearest, best = _pick_nearest_sql(dist_cols)
    return F.expr(nearest), F.expr(best)


def _with_nearest(df: DataFrame, columns, centres, name: str,
                  mapping: dict[int, int] | None = None) -> DataFrame:
    """Add the nearest-centre index; distances are computed once, as their own columns."""
    tmp = [f"_d{j}" for j in range(len(centres))]
    with_d = df.select("*", *[_distance_sq(columns, c).alias(t) for t, c in zip(tmp, centres)])
    nearest, _ = _pick_nearest(tmp)
    if mapping is not None:
        nearest = relabel(nearest, mapping)
    return with_d.select(*[F.col(c) for c in df.columns], nearest.cast("int").alias(name))


def _uniform(id_col: str, seed: int, *salt: int) -> Column:
    """A repeatable uniform number in (0, 1) from the id, the seed and a salt."""
    h = F.xxhash64(F.col(id_col), F.lit(seed), *[F.lit(s) for s in salt])
    return (F.abs(h.cast("double")) + F.lit(1.0)) / F.lit(_HASH_SCALE + 2.0)


def _seed_centres(points, columns, id_col, k, restarts, seed):
    coords = F.struct(*[F.col(c).alias(c) for c in columns])
    first = points.agg(
        *[
            F.min_by(coords, F.xxhash64(F.col(id_col), F.lit(seed), F.lit(r), F.lit(0))).alias(
                f"r{r}"
            )
            for r in range(restarts)
        ]
    ).first()
    chosen = {r: [tuple(first[f"r{r}"])] for r in range(restarts)}
    for j in range(1, k):
        picks = []
        for r in range(restarts):
            d2 = F.least(*[_distance_sq(columns, c) for c in chosen[r]]) if len(chosen[r]) > 1 \
                else _distance_sq(columns, chosen[r][0])
            key = F.when(d2 > 0, -F.log(_uniform(id_col, seed, r, j)) / d2)
            picks.append(F.min_by(coords, key).alias(f"r{r}"))
        row = points.agg(*picks).first()
        for r in range(restarts):
            pick = row[f"r{r}"]
            # Fewer distinct points than k: repeat the last centre.
            chosen[r].append(tuple(pick) if pick is not None else chosen[r][-1])
    return chosen


def _assignments(points: DataFrame, columns: list[str], centres: dict[int, list[tuple]],
                 restarts: int) -> DataFrame:
    """Per point and restart: (r, nearest centre j, squared distance d2), plus the coordinates.

    Distances are first computed as columns of their own, then referenced by
    the minimum and the arg-min, so each is evaluated once per row.
    """
    k = len(centres[0])
    coords = [f"`{c}`" for c in columns]
    dist = [
        f"{_distance_sql(columns, centres[r][j])} AS `_d{r}_{j}`"
        for r in range(restarts)
        for j in range(k)
    ]
    with_d = points.selectExpr(*coords, *dist)
    entries = []
    for r in range(restarts):
        nearest, best = _pick_nearest_sql([f"_d{r}_{j}" for j in range(k)])
        entries.append(f"named_struct('r', {r}, 'j', {nearest}, 'd2', {best})")
    return with_d.selectExpr(*coords, f"inline(array({', '.join(entries)}))")


def _lloyd(points, columns, centres, restarts, running, max_iter, tolerance):
    """Lloyd iterations for the restarts in ``running`` until each moves less than its tolerance.

    Returns per restart the number of iterations done.  ``centres`` is
    updated in place.  Restarts outside ``running`` keep their centres.
    """
    d = len(columns)
    k = len(centres[0])
    done = {r: r not in running for r in range(restarts)}
    iterations = {r: 0 for r in range(restarts)}
    active = sorted(running)
    for _ in range(max_iter):
        if all(done.values()):
            break
        current = {i: centres[r] for i, r in enumerate(active)}
        rows = (
            _assignments(points, columns, current, len(active))
            .groupBy("r", "j")
            .agg(
                F.count(F.lit(1)).alias("n"),
                *[F.sum(c).alias(f"x{i}") for i, c in enumerate(columns)],
            )
            .collect()
        )
        groups: dict[int, dict[int, object]] = {i: {} for i in range(len(active))}
        for row in rows:
            groups[row["r"]][row["j"]] = row
        for i, r in enumerate(active):
            if done[r]:
                continue
            moved = 0.0
            new_centres = []
            for j in range(k):
                g = groups[i].get(j)
                if g is None or g["n"] == 0:
                    new_centres.append(centres[r][j])
                    continue
                c = tuple(g[f"x{t}"] / g["n"] for t in range(d))
                moved += sum((a - b) ** 2 for a, b in zip(c, centres[r][j]))
                new_centres.append(c)
            centres[r] = new_centres
            iterations[r] += 1
            if moved <= tolerance:
                done[r] = True
        # Converged restarts drop out of the next iteration's expressions.
        active = [r for r in active if not done[r]] or active
    return iterations


def _inertia(points, columns, centres, restarts):
    """Per restart: (sum of squared distances to the nearest centre, clusters used)."""
    rows = (
        _assignments(points, columns, centres, restarts)
        .groupBy("r", "j")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("d2").alias("d2"))
        .collect()
    )
    inertia = {r: 0.0 for r in range(restarts)}
    used = {r: set() for r in range(restarts)}
    for row in rows:
        inertia[row["r"]] += row["d2"]
        if row["n"] > 0:
            used[row["r"]].add(row["j"])
    return inertia, used


def fit_kmeans(
    points: DataFrame,
    columns: list[str],
    k: int,
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
    id_col: str = "user_id",
) -> KMeansFit:
    """Fit k-means on ``columns`` of ``points`` (which the caller should have materialized).

    All restarts first run until their centres move less than ``tol`` times
    the mean per-column variance (squared Frobenius norm of the shift); the
    restart with the lowest inertia that uses all k clusters is then
    iterated on its own until no centre moves by more than rounding, so the labelling it
    returns is a fixed point: every point is nearest to its own cluster's
    mean.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    variance = points.agg(
        *[F.var_pop(F.col(c)).alias(c) for c in columns]
    ).first()
    scale = sum((variance[c] or 0.0) for c in columns) / max(len(columns), 1)
    centres = _seed_centres(points, columns, id_col, k, restarts, seed)
    first = _lloyd(points, columns, centres, restarts, set(range(restarts)), max_iter,
                   tol * scale)
    inertia, used = _inertia(points, columns, centres, restarts)
    complete = [r for r in range(restarts) if len(used[r]) == k]
    best = min(complete or list(range(restarts)), key=lambda r: (inertia[r], r))
    more = _lloyd(points, columns, centres, restarts, {best}, max_iter, 1e-20 * scale)
    if more[best] >= max_iter:
        raise RuntimeError(f"k-means centres still moved after {max_iter} iterations; raise max_iter")
    final, _ = _inertia(points, columns, {0: centres[best]}, 1)
    return KMeansFit(
        tuple(columns),
        tuple(tuple(c) for c in centres[best]),
        final[0],
        first[best] + more[best],
    )


def fit_restarts(
    points: DataFrame, columns: list[str], k: int, restarts: int = 10, seed: int = 42, max_iter: int = 300,
    id_col: str = "user_id",
) -> list[KMeansFit]:
    """The settled fit of every restart that :func:`fit_kmeans` chooses from, in order."""
    centres = _seed_centres(points, columns, id_col, k, restarts, seed)
    steps = _lloyd(points, columns, centres, restarts, set(range(restarts)), max_iter, 0.0)
    if max(steps.values()) >= max_iter:
        raise RuntimeError(f"k-means centres still moved after {max_iter} iterations; raise max_iter")
    inertia, _ = _inertia(points, columns, centres, restarts)
    return [KMeansFit(tuple(columns), tuple(map(tuple, centres[r])), inertia[r], steps[r]) for r in range(restarts)]


def smallest_id_mapping(labelled: DataFrame, id_col: str = "user_id",
                        label_col: str = "cluster_id") -> dict[int, int]:
    """Old label -> new label, numbering clusters by their smallest id (k rows reach the driver)."""
    firsts = (
        labelled.where(F.col(label_col) >= 0)
        .groupBy(label_col)
        .agg(F.min(id_col).alias("first_id"))
        .orderBy("first_id")
        .collect()
    )
    return {row[label_col]: i for i, row in enumerate(firsts)}


def relabel(label: Column, mapping: dict[int, int]) -> Column:
    """``label`` translated by ``mapping`` as a literal expression; other values pass."""
    expr = None
    for old, new in mapping.items():
        cond = label == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return (label if expr is None else expr.otherwise(label)).cast("int")


def kmeans_labels(
    points: DataFrame,
    columns: list[str],
    k: int,
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    id_col: str = "user_id",
) -> tuple[DataFrame, KMeansFit]:
    """``points`` with an int ``cluster_id``, and the fit that produced it."""
    fit = fit_kmeans(points, columns, k, restarts, seed, max_iter, id_col=id_col)
    labelled = fit.label(points)
    return labelled.withColumn(
        "cluster_id", relabel(F.col("cluster_id"), smallest_id_mapping(labelled, id_col))
    ), fit
