"""Structured Streaming versions of the cohort build.

The raw exports arrive as files; each job reads its table as a file stream,
keeps its progress (and any per-account state) in a checkpoint folder, and
writes to sinks that tolerate a replayed micro-batch:

* append-only results go to Spark's file sink, whose commit log makes every
  micro-batch land exactly once;
* results computed with ``foreachBatch`` write each micro-batch to its own
  ``batch=<id>`` folder with overwrite, so a batch replayed after a failure
  replaces its own earlier attempt instead of adding to it;
* running per-account aggregates are kept by Spark's state store (partial
  aggregation before the shuffle, so a very active account is pre-reduced);
  each micro-batch writes only the accounts it changed, and readers take the
  newest row per account.

No job uses a watermark: late rows are expected and none may be dropped, so
state is kept for every key that has been seen.  Restarting a job with the
same checkpoint resumes after the last committed micro-batch.

Each job takes the folder of a table's files, an output root and a
checkpoint root, runs until the input available now is processed, and
returns the result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import duckdb_local_timestamp
from wayfinder.operators import cohort as C
from wayfinder.operators import features as FE
from wayfinder.operators import hotels as H
from wayfinder.plans.cohort_jobs import ACTIVE_SESSIONS_SQL
from wayfinder.schemas import HOTELS_COLUMNS, SESSION_METRIC_COLUMNS
from wayfinder.session import work_folder
from wayfinder.sources.layers import is_folder, path_exists


#: A folder, and which of its files are meant; a table may be one file or a folder of files.
Source = tuple[str, str | None]


def read_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` (optionally only those matching
    ``name_glob``, or in the folder of that name), with the schema of the files already there."""
    if name_glob and is_folder(spark, f"{folder}/{name_glob}"):
        folder, name_glob = f"{folder}/{name_glob}", None
    static = spark.read
    reader = spark.readStream
    if name_glob:
        static = static.option("pathGlobFilter", name_glob)
        reader = reader.option("pathGlobFilter", name_glob)
    reader = reader.schema(static.parquet(folder).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _run(writer, checkpoint: str) -> None:
    # State is kept for every key (no watermark), so it lives in RocksDB on the
    # executors' disks, backed up to the checkpoint, rather than in the heap.
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changes_writer(out: str):
    """A foreachBatch function writing the rows a micro-batch changed to ``<out>/batch=<id>``.

    With the ``update`` output mode a micro-batch carries only the keys whose
    aggregate changed, so each write is proportional to the new input, not
    to the number of keys ever seen.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def _read_current(spark: SparkSession, out: str, key: str, columns: list[str]) -> DataFrame:
    """The newest row of every key across the batch folders (a later batch wins)."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c != key]), F.col("batch")).alias("v")
    )
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in columns if c != key])


def sessions_to_silver(spark: SparkSession, sessions_source: Source, out: str, checkpoint: str,
                       rules: C.CohortRules = C.DEFAULT_RULES) -> DataFrame:
    """Land arriving sessions, parsed and limited to the activity window, in ``out``."""
    active = C.active_sessions(read_stream(spark, *sessions_source), rules)
    _run(active.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*C.SESSION_ORDER)


def running_user_activity(spark: SparkSession, sessions_source: Source, out: str,
                          checkpoint: str, rules: C.CohortRules = C.DEFAULT_RULES) -> DataFrame:
    """Per-account in-window counts, kept in the state store as sessions arrive."""
    activity = C.user_activity(C.active_sessions(read_stream(spark, *sessions_source), rules))
    _run(activity.writeStream.outputMode("update").foreachBatch(_changes_writer(out)), checkpoint)
    return _read_current(spark, out, "user_id",
                         ["user_id", "sessions", "flights_booked", "hotels_booked"])


def running_cohort_membership(spark: SparkSession, sessions_source: Source, out: str,
                              checkpoint: str, rules: C.CohortRules = C.DEFAULT_RULES) -> DataFrame:
    """Accounts that qualify for the cohort, each emitted once when it first qualifies.

    The counts live in the state store; each micro-batch receives the
    accounts whose counts changed, keeps those that now qualify, and drops
    the ones already emitted by earlier micro-batches (an anti join against
    the sink), before writing its own ``batch=<id>`` folder.  Counts only
    grow, so an account never leaves.
    """
    activity = C.user_activity(C.active_sessions(read_stream(spark, *sessions_source), rules))

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        qualified = batch.where(C.qualifies(rules)).select("user_id")
        if path_exists(session, out):
            # A run that stopped in its first write leaves a folder without any file.
            earlier = session.read.schema("user_id long, batch long").parquet(out).where(F.col("batch") < batch_id)
            qualified = qualified.join(earlier.select("user_id"), "user_id", "left_anti")
        qualified.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(activity.writeStream.outputMode("update").foreachBatch(emit), checkpoint)
    return spark.read.schema("user_id long, batch long").parquet(out).select("user_id")


def repair_hotels(spark: SparkSession, hotels_source: Source, out: str, rejected: str,
                  checkpoint: str) -> DataFrame:
    """Repair arriving hotel stays into ``out``; rows failing the nights rule go to ``rejected``."""
    stream = read_stream(spark, *hotels_source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        H.clean_hotels(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        H.rejected_stays(batch).write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}")
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(out).select(*H.HOTEL_OUTPUT_COLUMNS)


def running_session_metrics(spark: SparkSession, sessions_source: Source, out: str,
                            checkpoint: str, rules: C.CohortRules = C.DEFAULT_RULES) -> DataFrame:
    """Per-account session metrics over all in-window sessions, kept as sessions arrive."""
    active = C.active_sessions(read_stream(spark, *sessions_source), rules).where(
        F.col("user_id").isNotNull()
    )
    metrics = FE.session_metrics(active)
    _run(metrics.writeStream.outputMode("update").foreachBatch(_changes_writer(out)), checkpoint)
    return _read_current(spark, out, "user_id", ["user_id", *SESSION_METRIC_COLUMNS])


def session_flight_pairs(spark: SparkSession, sessions_source: Source, flights_source: Source,
                         out: str, checkpoint: str,
                         rules: C.CohortRules = C.DEFAULT_RULES) -> DataFrame:
    """Join arriving in-window sessions with arriving flights on trip_id, both kept in state.

    A flight may arrive before or after its sessions; without a watermark
    both sides stay in the join state, so no match is lost to lateness.
    """
    sessions = C.active_sessions(read_stream(spark, *sessions_source), rules).select(
        "user_id", "session_id", "trip_id"
    ).where(F.col("trip_id").isNotNull())
    flights = read_stream(spark, *flights_source).select(
        F.col("trip_id").alias("f_trip_id"), "checked_bags", "base_fare_usd", "seats"
    )
    pairs = sessions.join(flights, sessions["trip_id"] == flights["f_trip_id"], "inner").select(
        "user_id", "session_id", "trip_id", "checked_bags", "base_fare_usd", "seats"
    )
    _run(pairs.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(
        "user_id", "session_id", "trip_id", "checked_bags", "base_fare_usd", "seats"
    )


# --- Jobs over a folder of tables ----------------------------------------


def _source(folder: str, table: str) -> Source:
    """A table stored as ``<folder>/<table>.parquet`` (a file or a folder of files)."""
    return folder, f"{table}.parquet"


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = work_folder(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_sessions_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving sessions landed in silver, typed and limited to the activity window."""
    out, ckpt = _paths(spark, "stream-sessions")
    return sessions_to_silver(spark, _source(folder, "web_sessions"), out, ckpt)


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account in-window session and booking counts, maintained as sessions arrive."""
    out, ckpt = _paths(spark, "stream-activity")
    return running_user_activity(spark, _source(folder, "web_sessions"), out, ckpt)


def stream_cohort_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort members, each added once when it first qualifies."""
    out, ckpt = _paths(spark, "stream-members")
    return running_cohort_membership(spark, _source(folder, "web_sessions"), out, ckpt)


def stream_hotel_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel stays repaired as they arrive; invalid stays kept aside."""
    out, ckpt = _paths(spark, "stream-hotels")
    return repair_hotels(spark, _source(folder, "hotel_stays"), out, out + "-rejected", ckpt)


def stream_hotel_repair_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows of the stays that the streaming repair rejects, to be corrected at the source."""
    out, ckpt = _paths(spark, "stream-hotels")
    repair_hotels(spark, _source(folder, "hotel_stays"), out, out + "-rejected", ckpt)
    return spark.read.parquet(out + "-rejected").select(*[name for name, _ in HOTELS_COLUMNS])


def stream_session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account in-window session metrics over all accounts, maintained as sessions arrive."""
    out, ckpt = _paths(spark, "stream-metrics")
    return running_session_metrics(spark, _source(folder, "web_sessions"), out, ckpt)


def stream_session_flight_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """In-window sessions matched with flights on trip id as both streams arrive."""
    out, ckpt = _paths(spark, "stream-pairs")
    return session_flight_pairs(
        spark, _source(folder, "web_sessions"), _source(folder, "flight_bookings"), out, ckpt
    )


# --- DuckDB statements of the final results -------------------------------

REJECTED_STAYS_SQL = f"""
SELECT h.* FROM hotel_stays h
WHERE coalesce(date_diff('day', CAST({duckdb_local_timestamp("check_in_time")} AS DATE),
                         CAST({duckdb_local_timestamp("check_out_time")} AS DATE)), 0) <= 0
"""

STREAM_SESSION_METRICS_SQL = f"""
WITH active AS ({ACTIVE_SESSIONS_SQL})
SELECT user_id, count(session_id) AS n_sessions, avg(page_clicks) AS avg_clicks,
       count(*) FILTER (WHERE cancellation) AS total_cancellations,
       avg(CAST(flight_discount AS INTEGER)) AS flight_discount,
       count(*) FILTER (WHERE flight_booked) AS total_flights,
       count(*) FILTER (WHERE hotel_booked) AS hotel_booked
FROM active WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_SESSION_FLIGHT_PAIRS_SQL = f"""
WITH active AS ({ACTIVE_SESSIONS_SQL})
SELECT s.user_id, s.session_id, s.trip_id, f.checked_bags, f.base_fare_usd, f.seats
FROM active s JOIN flight_bookings f ON s.trip_id = f.trip_id
"""
