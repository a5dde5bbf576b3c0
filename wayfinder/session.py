"""Spark session settings and the shared-folder helpers the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: ANSI arithmetic, adaptive execution with skew
# splitting, and UTC as the session zone (the data itself is zone-free
# ``timestamp_ntz``, so the zone only matters for display).
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None,
    app_name: str = "wayfinder",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    # Let Spark remove checkpoint files of tables that are no longer referenced.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Jobs that need somewhere to write intermediate or demonstration output
    without being handed a root use this; it always lives on the shared
    file system the cluster names, never on a machine-local disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no spark.checkpoint.dir is configured; pass an explicit output root"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Removes the shuffle files of a query when it ends; lost ones are made again.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that is reused several times.

    With a shared checkpoint folder the rows are written there (reliable:
    survives executor loss without recomputing upstream stages), and the
    shuffle files behind them go at once, so that a job of many steps holds
    no more than one step's; without one the rows are persisted in memory
    and on disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            # A query takes the setting when it is made, so make a new one.
            return df.select("*").checkpoint(eager=True)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several later steps read (memory, then disk).

    Lost blocks are recomputed from lineage, so this is safe under executor
    loss; use :func:`materialize` where lineage must be cut (inside loops).
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """Hash-spread a table that feeds CPU-heavy, repeated work over enough partitions.

    Adaptive execution coalesces small shuffle outputs into very few
    partitions, which is right for I/O but leaves iterative numeric work on
    one core.  The partition count follows the row count (about
    ``rows_per_partition`` rows each) and is at least the cluster's default
    parallelism.
    """
    spark = df.sparkSession
    rows = df.count()
    parallelism = spark.sparkContext.defaultParallelism
    target = max(parallelism, -(-rows // rows_per_partition))
    return df.repartition(target)
