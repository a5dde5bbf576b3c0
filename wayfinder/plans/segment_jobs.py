"""Jobs of the modelling stage, each reading the raw tables from a folder.

They build the feature table of the activity cohort, then scale, project and
cluster it.  Results that depend on fitted numbers (principal axes, k-means
centres, density clusters) have no plain-SQL statement; their tests check
properties and small brute-force cases instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.operators.cell_silhouette import silhouettes
from wayfinder.operators.dbscan import DBSCANParams, dbscan
from wayfinder.operators.scaling import fit_scaler
from wayfinder.operators.segment_counts import fit_each, label_each
from wayfinder.operators.segmentation import SegmentationModel
from wayfinder.plans import campaigns
from wayfinder.plans.feature_jobs import user_features
from wayfinder.schemas import MODEL_FEATURES
from wayfinder.session import work_folder
from wayfinder.sources.tables import read_raw_tables


def features_of(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of the activity cohort (its filled core is already checkpointed)."""
    return user_features(spark, folder)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the seven model features of every cohort account."""
    features = features_of(spark, folder)
    return fit_scaler(features, MODEL_FEATURES).transform(features)


def _pca_space(spark, folder, components=2):
    model = SegmentationModel(use_pca=True, pca_components=components)
    features = features_of(spark, folder)
    space, names, _scaler, pca = model.space(features)
    return features, space, names, pca


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's coordinates on the two leading principal components."""
    _, space, names, _ = _pca_space(spark, folder)
    return space.select("user_id", F.col(names[0]).alias("pca_x"), F.col(names[1]).alias("pca_y"))


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of standardized-feature variance kept by each of the two components."""
    _, _, _, pca = _pca_space(spark, folder)
    ratios = pca.variance_ratios()
    rows, total = [], 0.0
    for i, r in enumerate(ratios, start=1):
        if r is None:
            rows.append((i, None, None))
        else:
            total += r
            rows.append((i, r, total))
    return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative_ratio double")


def _segments(spark, folder, method, k=3, use_pca=True, score=False):
    model = SegmentationModel(n_clusters=k, use_pca=use_pca, score=score)
    return model.fit_predict(features_of(spark, folder), method=method)


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means segments on the two principal-component coordinates."""
    res = _segments(spark, folder, "kmeans", k=3)
    return res.segments.select("user_id", "pca_x", "pca_y", "cluster_id")


def label_users(spark: SparkSession, folder: str) -> DataFrame:
    """The segments table: feature rows with k-means labels (k=3) and coordinates."""
    return _segments(spark, folder, "kmeans", k=3).segments


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments with the library defaults: PCA to two components, k-means with k=5."""
    return SegmentationModel().fit_predict(features_of(spark, folder)).segments


def segment_kmeans_no_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means segments on the seven standardized features directly."""
    return _segments(spark, folder, "kmeans", k=3, use_pca=False).segments


def dbscan_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Density clusters of accounts in principal-component space; noise is -1."""
    _, space, names, _ = _pca_space(spark, folder)
    return dbscan(space, names, DBSCANParams()).labels


def dbscan_core_components(spark: SparkSession, folder: str) -> DataFrame:
    """Core accounts with their connected group (smallest core id) and neighbour count."""
    _, space, names, _ = _pca_space(spark, folder)
    return dbscan(space, names, DBSCANParams()).core


def cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of density clusters (noise excluded) and of noise accounts."""
    labels = dbscan_segments(spark, folder)
    return labels.agg(
        F.count_distinct(F.when(F.col("cluster_id") != -1, F.col("cluster_id"))).alias(
            "n_clusters"
        ),
        F.count_if(F.col("cluster_id") == -1).alias("noise_points"),
    )


def segment_dbscan_pca(spark: SparkSession, folder: str) -> DataFrame:
    """The segments table from density clustering on two principal components."""
    return _segments(spark, folder, "dbscan", score=True).segments


def segment_dbscan_no_pca(spark: SparkSession, folder: str) -> DataFrame:
    """The segments table from density clustering on the seven standardized features."""
    return _segments(spark, folder, "dbscan", use_pca=False).segments


def segment_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the main run's three k-means segments.

    One row: silhouette of the labels in the clustering space over all accounts,
    the number of accounts scored, of accounts and of clusters, the
    variance kept by each component and in total, and the k-means inertia.
    """
    res = _segments(spark, folder, "kmeans", k=3)
    sil = silhouettes(res.space, res.space_columns, ["cluster_id"]).first()
    ratios = res.explained_variance() or [None, None]
    row = (
        sil["silhouette"],
        sil["n_points"],
        sil["n_points"],
        res.n_clusters,
        ratios[0],
        ratios[1] if len(ratios) > 1 else None,
        None if None in ratios else float(sum(ratios)),
        res.kmeans.inertia,
    )
    return spark.createDataFrame(
        [row],
        "silhouette double, sample_size long, n_points long, n_clusters long, "
        "variance_ratio_1 double, variance_ratio_2 double, explained_variance double, "
        "inertia double",
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share, persona, perk and perk-metric means of the main run's k-means segments."""
    from wayfinder.operators.reports import segment_summary as summarize

    return summarize(_segments(spark, folder, "kmeans", k=3).segments)


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's segment at each month's end of the campaign, all placed by one fit."""
    path = f"{work_folder(spark, 'segment-history')}/model"
    return campaigns.segment_history(spark, read_raw_tables(spark, folder), path)


def compare_segment_counts(
    spark: SparkSession, folder: str, root: str | None = None, ks: tuple[int, ...] = tuple(range(2, 9))
) -> DataFrame:
    """Inertia, silhouette and smallest segment of k-means for several numbers of segments.

    Each account's label for every k is written to ``<root>/labels`` (columns ``cluster_<k>``),
    and the figures are those of the written labels.
    """
    root = (root or work_folder(spark, "segment-counts")).rstrip("/")
    _, space, names, _ = _pca_space(spark, folder)
    fits = fit_each(space, names, list(ks))
    label_each(space, fits).write.mode("overwrite").parquet(f"{root}/labels")
    found = silhouettes(spark.read.parquet(f"{root}/labels"), names, [f"cluster_{k}" for k in sorted(fits)])
    inertia = spark.createDataFrame([(f"cluster_{k}", k, f.inertia) for k, f in fits.items()], "labels string, k int, inertia double")
    return found.join(inertia, "labels").select("k", "n_points", "inertia", "silhouette", "smallest_cluster").orderBy("k")
