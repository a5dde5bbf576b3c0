"""Z-scoring and principal components of the model features.

Both fits reduce the whole table to a few numbers in one aggregation pass
(means and population deviations; a d x d matrix of sums of products), so
the cost is one scan regardless of size.  The fitted parameters are applied
back as plain column arithmetic, which stays inside generated code.  The
eigen-decomposition of the d x d covariance (d = 7) runs on the driver; it
is a fixed-size matrix, independent of the number of accounts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.schemas import MODEL_FEATURES


def z_name(c: str) -> str:
    return f"z_{c}"


@dataclass(frozen=True)
class ScalerFit:
    """Means and population standard deviations of the scaled columns."""

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]

    def expressions(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.columns, self.means, self.deviations):
            if m is None or s is None or s == 0.0:
                z = F.lit(0.0)
            else:
                z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            out.append(z.alias(z_name(c)))
        return out

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns followed by one ``z_<column>`` per scaled column."""
        return df.select(*(keep if keep is not None else ["user_id"]), *self.expressions())


def fit_scaler(df: DataFrame, columns: list[str] = MODEL_FEATURES) -> ScalerFit:
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return ScalerFit(
        tuple(columns),
        tuple(row[f"m{i}"] for i in range(len(columns))),
        tuple(row[f"s{i}"] for i in range(len(columns))),
    )


def standardize(df: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """``user_id`` and the z-score of each column (population deviation; 0 when constant)."""
    return fit_scaler(df, columns).transform(df)


@dataclass(frozen=True)
class PCAFit:
    """Principal axes of a set of columns: centre, unit components, all eigenvalues."""

    columns: tuple[str, ...]
    mean: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    eigenvalues: tuple[float, ...]

    def variance_ratios(self) -> list[float | None]:
        total = float(sum(self.eigenvalues))
        if not total > 0.0:
            return [None] * len(self.components)
        return [self.eigenvalues[i] / total for i in range(len(self.components))]

    def expressions(self, names: list[str]) -> list[Column]:
        out = []
        for name, comp in zip(names, self.components):
            terms = [
                (F.col(c).cast("double") - F.lit(m)) * F.lit(w)
                for c, m, w in zip(self.columns, self.mean, comp)
            ]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            out.append(total.alias(name))
        return out

    def transform(self, df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.expressions(names))


def _orient(vector: np.ndarray) -> np.ndarray:
    """Sign a component so that its entry of largest magnitude is positive."""
    idx = int(np.argmax(np.abs(vector)))
    return -vector if vector[idx] < 0 else vector


def fit_pca(df: DataFrame, columns: list[str], n_components: int = 2) -> PCAFit:
    """Covariance of ``columns`` in one pass, then its leading eigenvectors."""
    d = len(columns)
    if n_components < 1 or n_components > d:
        raise ValueError(f"n_components must be between 1 and {d}")
    x = [F.col(c).cast("double") for c in columns]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = row["n"]
    if not n:
        raise ValueError("cannot fit principal components on an empty table")
    sums = np.array([row[f"s{i}"] for i in range(d)], dtype=float)
    mean = sums / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            value = (row[f"p{i}_{j}"] - n * mean[i] * mean[j]) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = value
    eigenvalues, vectors = np.linalg.eigh(cov)
    order = np.argsort(eigenvalues)[::-1]
    eigenvalues = np.clip(eigenvalues[order], 0.0, None)
    vectors = vectors[:, order]
    components = tuple(
        tuple(float(v) for v in _orient(vectors[:, i])) for i in range(n_components)
    )
    return PCAFit(
        tuple(columns),
        tuple(float(m) for m in mean),
        components,
        tuple(float(e) for e in eigenvalues),
    )
