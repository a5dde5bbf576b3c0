"""Segmenting accounts: standardize, optionally project, then cluster.

``SegmentationModel.fit_predict`` is the library entry point.  It scales the
model features with the population deviation, optionally projects them on
the leading principal components, clusters the result with k-means (several
restarts) or density clustering, and returns the feature rows with
``cluster_id`` (and ``pca_x``, ``pca_y`` when projecting), together with the
explained variance and the silhouette of the labelling.

The feature table is materialized once; the clustering coordinates are
column arithmetic on it and are materialized once more for the iterative
fits.  K-means labels are an expression of the coordinates, so the output
needs no join; density labels are joined back on ``user_id``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.operators.cell_silhouette import silhouettes
from wayfinder.operators.dbscan import DBSCANParams, dbscan
from wayfinder.operators.kmeans import KMeansFit, fit_kmeans, smallest_id_mapping
from wayfinder.operators.scaling import PCAFit, ScalerFit, fit_pca, fit_scaler, z_name
from wayfinder.operators.silhouette import silhouette_sampled
from wayfinder.schemas import MODEL_FEATURES
from wayfinder.session import materialize, spread

LOG = logging.getLogger("wayfinder.segmentation")

METHODS = ("kmeans", "dbscan")
PCA_NAMES = ["pca_x", "pca_y"]


@dataclass
class SegmentationResult:
    segments: DataFrame
    space: DataFrame
    space_columns: list[str]
    scaler: ScalerFit
    pca: PCAFit | None = None
    kmeans: KMeansFit | None = None
    n_clusters: int | None = None
    silhouette: float | None = None
    silhouette_sample_size: int | None = None
    extras: dict = field(default_factory=dict)

    def explained_variance(self) -> list[float | None] | None:
        return None if self.pca is None else self.pca.variance_ratios()


@dataclass
class SegmentationModel:
    """Scaler, optional PCA and a clusterer, refitted on every call."""

    n_clusters: int = 5
    use_pca: bool = True
    pca_components: int = 2
    seed: int = 42
    restarts: int = 10
    max_iter: int = 300
    eps: float = 0.5
    min_samples: int = 5
    feature_cols: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))
    silhouette_sample: int | None = None  # accounts to score; all by default
    score: bool = True

    def _fit_space(self, features: DataFrame) -> tuple[ScalerFit, PCAFit | None, list[str]]:
        missing = [c for c in self.feature_cols if c not in features.columns]
        if missing:
            raise ValueError(f"feature table lacks model columns: {', '.join(missing)}")
        scaler = fit_scaler(features, self.feature_cols)
        if not self.use_pca:
            return scaler, None, [z_name(c) for c in self.feature_cols]
        z = scaler.transform(features)
        pca = fit_pca(z, [z_name(c) for c in self.feature_cols], self.pca_components)
        return scaler, pca, [f"pc{i + 1}" for i in range(self.pca_components)]

    @staticmethod
    def _coordinates(df: DataFrame, scaler: ScalerFit, pca: PCAFit | None, names: list[str],
                     keep: list[str]) -> DataFrame:
        """``keep`` columns plus the clustering coordinates, as row-local arithmetic."""
        z = df.select(*keep, *scaler.expressions())
        if pca is None:
            return z
        return z.select(*keep, *pca.expressions(names))

    def space(self, features: DataFrame) -> tuple[DataFrame, list[str], ScalerFit, PCAFit | None]:
        """``user_id`` and the clustering coordinates, materialized."""
        scaler, pca, names = self._fit_space(features)
        space = materialize(spread(self._coordinates(features, scaler, pca, names, ["user_id"])))
        return space, names, scaler, pca

    def fit_predict(self, features: DataFrame, method: str = "kmeans") -> SegmentationResult:
        if method not in METHODS:
            raise ValueError(f"unknown method {method!r}; use one of {', '.join(METHODS)}")
        features = materialize(features)
        space, names, scaler, pca = self.space(features)
        kfit = None
        base_cols = list(features.columns)
        if method == "kmeans":
            kfit = fit_kmeans(space, names, self.n_clusters, self.restarts, self.seed,
                              self.max_iter)
            kfit = kfit.renumbered(smallest_id_mapping(kfit.label(space)))
            labelled_space = kfit.label(space)
            # Labels are an expression of the coordinates: no join back needed.
            segments = kfit.label(self._coordinates(features, scaler, pca, names, base_cols))
        else:
            result = dbscan(space, names, DBSCANParams(self.eps, self.min_samples))
            labelled_space = materialize(space.join(result.labels, "user_id"))
            segments = features.join(
                labelled_space.select("user_id", "cluster_id", *names), "user_id"
            )
        out_cols = base_cols + ["cluster_id"]
        if pca is not None:
            for i, name in enumerate(names[:2]):
                segments = segments.withColumn(PCA_NAMES[i], F.col(name))
            if len(names) == 1:
                segments = segments.withColumn("pca_y", F.lit(None).cast("double"))
            out_cols += PCA_NAMES
        # Reports branch off the segments several times; cutting the lineage
        # here keeps their plans small (the labelling is a long expression).
        segments = materialize(segments.select(*out_cols))

        res = SegmentationResult(segments, labelled_space, names, scaler, pca, kfit)
        res.n_clusters = (
            labelled_space.where(F.col("cluster_id") != -1).select("cluster_id").distinct().count()
        )
        if pca is not None:
            LOG.info("explained variance of %d components: %s", len(names),
                     res.explained_variance())
        if self.score and res.n_clusters > 1:
            if self.silhouette_sample is None:
                row = silhouettes(labelled_space, names, ["cluster_id"]).first()
                res.silhouette_sample_size = row["n_points"]
            else:
                row = silhouette_sampled(labelled_space, names, self.silhouette_sample).first()
                res.silhouette_sample_size = row["sample_size"]
            res.silhouette = row["silhouette"]
            LOG.info("silhouette %.6f over %d of the accounts (%d clusters)", res.silhouette,
                     res.silhouette_sample_size, res.n_clusters)
        return res

    def cluster_stats(self, segments: DataFrame) -> DataFrame:
        from wayfinder.operators.reports import cluster_stats

        return cluster_stats(segments, self.feature_cols)
