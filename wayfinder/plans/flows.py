"""The batch job from raw exports to gold segments and reports.

    raw exports ─ cohort rules ─> silver (Parquet, committed by a record)
      ─ features ─> standardize, PCA, k-means ─> gold segments (Parquet, CSV)
      ─> cluster stats, cluster profile, perk metrics, quality

A run takes a root folder on the shared file system:

    <root>/silver/...                      see ``wayfinder.sources.layers``
    <root>/gold/user_segments/             segments, Parquet
    <root>/gold/user_segments_csv/         the same rows, headed CSV
    <root>/gold/user_segments_enriched/    persona and recommended perk per account
    <root>/gold/reports/<name>/            report tables, Parquet

Silver is reused when a committed write exists (unless ``refresh``), and
rebuilt from the raw exports otherwise, so a run stopped at any point can
simply be started again.  Errors propagate to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from wayfinder.operators import cohort as C
from wayfinder.operators.cohort import CohortTables
from wayfinder.operators.features import engineer_features
from wayfinder.operators.quality import require_readable_times
from wayfinder.operators.reports import (
    PROFILE_METRICS,
    cluster_profile,
    cluster_stats,
    enrich_segments,
    perk_metrics,
    report_rows,
    segment_summary,
)
from wayfinder.operators.segmentation import SegmentationModel, SegmentationResult
from wayfinder.schemas import LAYER_TABLES
from wayfinder.sources.landing import load_bronze, write_csv_export
from wayfinder.sources.layers import (
    finish_stage,
    new_run_id,
    read_gold,
    read_silver,
    stage_record,
    write_gold_csv,
    write_gold_parquet,
    write_silver,
)
from wayfinder.sources.tables import RawTables


@dataclass(frozen=True)
class RawOptions:
    """How strictly raw tables are read.

    ``strict`` stops on unreadable times, which otherwise count as missing.
    ``match_missing_trips`` lets bookings without a trip id belong to the sessions without one.
    """

    strict: bool = False
    match_missing_trips: bool = False


def build_silver_layer(
    spark: SparkSession, raw: RawTables, silver_root: str, options: RawOptions = RawOptions()
) -> DataFrame:
    """Build the cohort tables from the raw exports and commit them as silver.

    The cohort's sessions are written first; accounts, flights and hotels are selected by the
    written sessions, so the raw sessions are not read again for them.  Returns the completion
    record (table_name, row_count).  A missing users or sessions export is an error naming the
    table.
    """
    if raw.users is None:
        raise FileNotFoundError("the users export is missing")
    if raw.sessions is None:
        raise FileNotFoundError("the sessions export is missing")
    if options.strict:
        frames = (raw.users, raw.sessions, raw.flights, raw.hotels)
        require_readable_times(dict(zip(LAYER_TABLES.values(), frames)))
    active = C.active_sessions(raw.sessions)
    alike = options.match_missing_trips
    tables = {
        "sessions": C.cohort_sessions(active, C.cohort_members(C.user_activity(active))),
        "users": lambda written: C.cohort_users(raw.users, written["sessions"].select("user_id").distinct()),
    }
    if raw.flights is not None:
        tables["flights"] = lambda written: C.cohort_flights(raw.flights, written["sessions"], alike)
    if raw.hotels is not None:
        tables["hotels"] = lambda written: C.cohort_hotels(raw.hotels, written["sessions"], alike)
    return write_silver(spark, tables, silver_root)


def load_or_build_silver(
    spark: SparkSession,
    silver_root: str,
    raw_loader: Callable[[], RawTables],
    refresh: bool = False,
    options: RawOptions = RawOptions(),
) -> CohortTables:
    """The committed silver tables, rebuilt first when missing, incomplete or refreshed."""
    found = None
    if not refresh:
        try:
            found = read_silver(spark, silver_root)[0]
        except FileNotFoundError:
            pass
    if found is None:
        build_silver_layer(spark, raw_loader(), silver_root, options)
        found = read_silver(spark, silver_root)[0]
    return replace(found, match_missing_trips=options.match_missing_trips)


def features_from_silver(
    spark: SparkSession,
    silver_root: str,
    raw_loader: Callable[[], RawTables],
    refresh: bool = False,
    options: RawOptions = RawOptions(),
) -> DataFrame:
    """The feature table, from reused or rebuilt silver."""
    return engineer_features(load_or_build_silver(spark, silver_root, raw_loader, refresh, options))


@dataclass
class RunOutput:
    segments: DataFrame
    result: SegmentationResult
    paths: dict[str, str]


def run_segmentation(
    spark: SparkSession,
    root: str,
    raw_loader: Callable[[], RawTables],
    n_clusters: int = 3,
    use_pca: bool = True,
    refresh: bool = False,
    method: str = "kmeans",
    options: RawOptions = RawOptions(),
) -> RunOutput:
    """The whole job: silver, features, segments, gold tables and reports.

    ``method`` is ``"kmeans"`` (``n_clusters`` segments, ten restarts) or
    ``"dbscan"`` (density clusters, noise labelled -1); anything else is
    rejected before any work starts.
    """
    if method not in ("kmeans", "dbscan"):
        raise ValueError(f"unknown method {method!r}; use kmeans or dbscan")
    root = root.rstrip("/")
    paths = {
        "silver": f"{root}/silver",
        "gold": f"{root}/gold/user_segments",
        "gold_csv": f"{root}/gold/user_segments_csv",
        "cluster_stats": f"{root}/gold/reports/cluster_stats",
        "cluster_profile": f"{root}/gold/reports/cluster_profile",
        "perk_metrics": f"{root}/gold/reports/perk_metrics",
        "quality": f"{root}/gold/reports/quality",
        "summary": f"{root}/gold/reports/segment_summary",
        "enriched": f"{root}/gold/user_segments_enriched",
    }
    features = features_from_silver(spark, paths["silver"], raw_loader, refresh, options)
    model = SegmentationModel(n_clusters=n_clusters, use_pca=use_pca)
    result = model.fit_predict(features, method=method)
    write_gold_parquet(result.segments, paths["gold"])
    gold = read_gold(spark, paths["gold"])
    write_gold_csv(gold, paths["gold_csv"])
    stats = cluster_stats(gold, model.feature_cols)
    stats.write.mode("overwrite").parquet(paths["cluster_stats"])
    cluster_profile(cluster_stats(gold, PROFILE_METRICS)).write.mode("overwrite").parquet(
        paths["cluster_profile"]
    )
    perk_metrics(gold).write.mode("overwrite").parquet(paths["perk_metrics"])
    segment_summary(gold).write.mode("overwrite").parquet(paths["summary"])
    enrich_segments(gold).write.mode("overwrite").parquet(paths["enriched"])
    ratios = result.explained_variance() or []
    quality = spark.createDataFrame(
        [
            (
                result.silhouette,
                result.silhouette_sample_size,
                result.n_clusters,
                float(sum(r for r in ratios if r is not None)) if ratios else None,
                result.kmeans.inertia if result.kmeans else None,
            )
        ],
        "silhouette double, silhouette_sample_size long, n_clusters long, "
        "explained_variance double, inertia double",
    )
    quality.write.mode("overwrite").parquet(paths["quality"])
    return RunOutput(gold, result, paths)


def report_from_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Segment reports from a saved gold table only (no refitting)."""
    return report_rows(read_gold(spark, gold_path))


def exported_tables(
    spark: SparkSession, root: str, make: Callable[[], dict[str, DataFrame]], refresh: bool = False
) -> RawTables:
    """The newest CSV exports under ``<root>/landing``, written first unless a run has finished that.

    ``make`` gives the tables to export by their short names.  Everything that follows reads the
    exports alone.
    """
    landing = f"{root}/landing"
    if refresh or stage_record(spark, root, "exports") is None:
        run_id = new_run_id()
        for name, table in make().items():
            write_csv_export(table, f"{landing}/{name}_{run_id}.csv")
        finish_stage(root, "exports", spark.createDataFrame([(run_id,)], "run_id string"))
    return load_bronze(spark, landing)[0]
