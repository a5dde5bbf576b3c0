"""The silver and gold layers on a shared file system.

Silver holds the cohort tables as Parquet.  A write is only valid once its
completion record exists, so a job stopped half-way can never be mistaken
for a finished one:

    <root>/runs/<run_id>/<table>/      one Parquet folder per table written
    <root>/completed/<run_id>/         the completion record, written last

The record lists the tables the run holds and their row counts; a reader
takes the newest run with a committed record and only the tables it lists,
so an optional table absent from a later run is absent for readers even if
an older run still holds one.  Nothing is deleted: superseded runs stay in
place until an operator's retention policy removes them.

Gold holds the segments table as Parquet and, for business users, as a
headed CSV folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.operators.cohort import SESSION_ORDER, CohortTables
from wayfinder.schemas import GOLD_SCHEMA
from wayfinder.sources.landing import KEEP_BLANKS, read_csv_export

SILVER_TABLES = ("users", "sessions", "flights", "hotels")
REQUIRED = ("users", "sessions")
RECORD_SCHEMA = "table_name string, row_count bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage_record(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """What a finished stage of a run under ``root`` recorded, or None while it is unfinished."""
    path = f"{root}/stages/{stage}"
    return spark.read.parquet(path) if _committed(spark, path) else None


def finish_stage(root: str, stage: str, record: DataFrame) -> None:
    """Record that a stage is finished; a stage stopped half-way has no record and starts again."""
    record.coalesce(1).write.mode("overwrite").parquet(f"{root}/stages/{stage}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _committed(spark: SparkSession, path: str) -> bool:
    """A Spark-written folder whose job committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def new_run_id() -> str:
    """A run id that sorts by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_silver(
    spark: SparkSession,
    tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
    root: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write each table of ``tables`` as Parquet, in their order, then the completion record (last).

    A table may be a function of the tables written before it, so that it starts from their
    files.  Returns the record: one row per table written, with its row count.
    """
    for name in REQUIRED:
        if tables.get(name) is None:
            raise ValueError(f"silver write needs the {name} table")
    run_id = run_id or new_run_id()
    root = root.rstrip("/")
    rows, written = [], {}
    for name, table in tables.items():
        if table is None:
            continue
        path = f"{root}/runs/{run_id}/{name}"
        (table(written) if callable(table) else table).write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
        rows.append((name, written[name].count()))
    record = spark.createDataFrame(rows, RECORD_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/completed/{run_id}")
    return spark.read.parquet(f"{root}/completed/{run_id}")


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    """The newest run id with a committed completion record, or None."""
    root = root.rstrip("/")
    runs = sorted(_children(spark, f"{root}/completed"))
    for run_id in reversed(runs):
        if _committed(spark, f"{root}/completed/{run_id}"):
            return run_id
    return None


def read_silver(spark: SparkSession, root: str) -> tuple[CohortTables, DataFrame]:
    """The tables of the newest completed silver write and its record.

    Raises ``FileNotFoundError`` when no write completed or when users or
    sessions are missing from it; flights and hotels are optional.
    """
    root = root.rstrip("/")
    run_id = latest_complete_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no completed silver write under {root}")
    record = spark.read.parquet(f"{root}/completed/{run_id}")
    listed = {row["table_name"] for row in record.select("table_name").collect()}
    tables = {}
    for name in SILVER_TABLES:
        path = f"{root}/runs/{run_id}/{name}"
        if name in listed and path_exists(spark, path):
            tables[name] = spark.read.parquet(path)
        elif name in REQUIRED:
            raise FileNotFoundError(f"silver {name} table missing under {root}")
    cohort = CohortTables(
        users=tables["users"],
        sessions=tables["sessions"].select(*SESSION_ORDER),
        flights=tables.get("flights"),
        hotels=tables.get("hotels"),
    )
    return cohort, record


def silver_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per silver table: whether present in the newest completed write, and its rows."""
    cohort, _ = read_silver(spark, root)
    frames = cohort.present()
    rows = [
        (name, name in frames, frames[name].count() if name in frames else None)
        for name in SILVER_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")


def read_legacy_parquet(
    spark: SparkSession, path: str, timestamp_columns: list[str], columns: list[str] | None = None
) -> DataFrame:
    """Read Parquet whose timestamps are stored in nanoseconds without a zone.

    Spark does not read nanosecond timestamps directly; with the legacy
    option they arrive as nanosecond counts, which are turned into local
    timestamps at microsecond precision with zone-free arithmetic (so no
    session time zone can shift them).
    """
    # The option is read again when the scan executes, so it stays on; it only
    # changes how nanosecond timestamps (otherwise unreadable) are presented.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    out = []
    kinds = dict(df.dtypes)
    for c in df.columns:
        if c in timestamp_columns and kinds[c] in ("bigint", "long"):
            micros = F.floor(F.col(c) / F.lit(1000)).cast("bigint")
            epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            out.append(F.timestamp_add("MICROSECOND", micros, epoch).alias(c))
        else:
            out.append(F.col(c))
    result = df.select(*out)
    return result.select(*columns) if columns else result


def write_gold_parquet(segments: DataFrame, path: str) -> None:
    """Write the gold segments table as Parquet, replacing earlier contents."""
    segments.write.mode("overwrite").parquet(path)


def write_gold_csv(segments: DataFrame, path: str) -> None:
    """Write the gold segments table as a headed CSV folder, replacing earlier contents."""
    segments.write.mode("overwrite").option("header", True).option("escape", '"').options(**KEEP_BLANKS).csv(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The saved gold segments table; a clear error when it is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"gold segments table not found at {path}")
    return spark.read.parquet(path)


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """The gold CSV export read back by header name and cast to the gold types."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"gold CSV export not found at {path}")
    columns = [(f.name, f.dataType.simpleString()) for f in GOLD_SCHEMA.fields]
    return read_csv_export(spark, path, columns)
