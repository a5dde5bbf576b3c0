"""Jobs that write layers, each reading the raw tables from a folder.

Each takes ``(spark, folder, root=None)``; without a root the output goes to
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayfinder.operators import extract as X
from wayfinder.operators import reconcile
from wayfinder.operators.quality import validate_tables
from wayfinder.plans import flows
from wayfinder.session import work_folder
from wayfinder.sources.landing import write_csv_export
from wayfinder.sources.layers import write_silver
from wayfinder.sources.tables import read_raw_tables, read_table
from wayfinder.schemas import FLIGHTS_COLUMNS, HOTELS_COLUMNS, SESSIONS_COLUMNS, USERS_COLUMNS
from wayfinder.plans.feature_jobs import cohort_from_folder
from wayfinder.functions.timestamps import duckdb_local_timestamp
from wayfinder.plans.cohort_jobs import (
    COHORT_FLIGHTS_SQL,
    COHORT_HOTELS_SQL,
    COHORT_SESSIONS_SQL,
    COHORT_USERS_SQL,
)
from wayfinder.operators.quality import RULES
from wayfinder.sources.landing import latest_snapshot as choose_latest


def build_silver_layer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and commit silver from the raw tables; per table, the rows written."""
    root = root or work_folder(spark, "silver")
    return flows.build_silver_layer(spark, read_raw_tables(spark, folder), root)


def silver_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the silver cohort tables and return the completion record."""
    root = root or work_folder(spark, "silver")
    return write_silver(spark, cohort_from_folder(spark, folder).present(), root)


def resume_from_silver(
    spark: SparkSession, folder: str, root: str | None = None, refresh: bool = False
) -> DataFrame:
    """Features from a committed silver write under ``root``, rebuilding silver if needed."""
    root = root or work_folder(spark, "silver")
    return flows.features_from_silver(spark, root, lambda: read_raw_tables(spark, folder), refresh)


def segment_users_end_to_end(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole job with three k-means segments on two components; the gold rows."""
    root = root or work_folder(spark, "segmentation")
    run = flows.run_segmentation(spark, root, lambda: read_raw_tables(spark, folder))
    return run.segments


def extract_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that signed up in 2022, all columns, sign-up parsed."""
    return X.extract_users(read_table(spark, folder, "app_users"))


def extract_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the 2022 sign-up accounts, raw columns."""
    users = X.extract_users(read_table(spark, folder, "app_users"))
    return X.extract_sessions(read_table(spark, folder, "web_sessions"), users)


def extract_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights reached through sessions of 2022 sign-up accounts."""
    users = X.extract_users(read_table(spark, folder, "app_users"))
    return X.extract_flights(
        read_table(spark, folder, "flight_bookings"), read_table(spark, folder, "web_sessions"),
        users,
    )


def extract_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels reached through sessions of 2022 sign-up accounts, raw values."""
    users = X.extract_users(read_table(spark, folder, "app_users"))
    return X.extract_hotels(
        read_table(spark, folder, "hotel_stays"), read_table(spark, folder, "web_sessions"), users
    )


EXPORT_LAYOUT = {
    "users": USERS_COLUMNS,
    "sessions": SESSIONS_COLUMNS,
    "flights": FLIGHTS_COLUMNS,
    "hotels": HOTELS_COLUMNS,
}


def extract_signup_cohort(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the 2022 sign-up cohort as four headed CSV folders; rows written per table."""
    root = (root or work_folder(spark, "landing")).rstrip("/")
    parts = {
        "users": extract_users(spark, folder),
        "sessions": extract_sessions(spark, folder),
        "flights": extract_flights(spark, folder),
        "hotels": extract_hotels(spark, folder),
    }
    rows = []
    for name, df in parts.items():
        # Rows are counted while they are written, in the same pass.
        observation = Observation(f"export_{name}")
        write_csv_export(df.observe(observation, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
        rows.append((name, int(observation.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def segment_signup_cohort(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    refresh: bool = False,
    options: flows.RawOptions = flows.RawOptions(),
) -> DataFrame:
    """From source tables to gold for the accounts that signed up in 2022; the gold rows.

    Exports the cohort as CSV under ``<root>/landing`` and works from the newest exports alone.
    A run that was stopped goes on from its last finished stage; one that finished silver reuses
    it.  Rows that the extraction repeats stay repeated.
    """
    root = (root or work_folder(spark, "signup-cohort")).rstrip("/")

    def tables() -> dict[str, DataFrame]:
        jobs = {"users": extract_users, "sessions": extract_sessions, "flights": extract_flights, "hotels": extract_hotels}
        return {name: job(spark, folder) for name, job in jobs.items()}

    loader = lambda: flows.exported_tables(spark, root, tables, refresh)
    return flows.run_segmentation(spark, root, loader, refresh=refresh, options=options).segments


def validate_raw_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rule counts over the raw tables; valid and rejected rows are written under ``root``."""
    root = root or work_folder(spark, "validation")
    raw = read_raw_tables(spark, folder)
    tables = {
        "app_users": raw.users,
        "web_sessions": raw.sessions,
        "flight_bookings": raw.flights,
        "hotel_stays": raw.hotels,
    }
    return validate_tables(spark, tables, root)


def reconcile_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and trips that one raw table refers to and another lacks, with their row counts."""
    return reconcile.reconcile_bookings(read_raw_tables(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """For each raw table, the landed export file whose path sorts last among its matches."""
    return choose_latest(read_table(spark, folder, "landing_files"))


# --- DuckDB statements of the same results -------------------------------

_TS_SIGNUP = duckdb_local_timestamp("sign_up_date")

EXTRACT_USERS_SQL = f"""
SELECT user_id, {_TS_SIGNUP} AS sign_up_date, birthdate, gender, married, has_children,
       home_country, home_city, home_airport, home_airport_lat, home_airport_lon
FROM app_users
WHERE {_TS_SIGNUP} BETWEEN TIMESTAMP '{X.SIGNUP_START}' AND TIMESTAMP '{X.SIGNUP_END}'
"""

EXTRACT_SESSIONS_SQL = f"""
SELECT s.* FROM web_sessions s JOIN ({EXTRACT_USERS_SQL}) u ON s.user_id = u.user_id
"""

EXTRACT_FLIGHTS_SQL = f"""
SELECT f.* FROM flight_bookings f
JOIN web_sessions s ON f.trip_id = s.trip_id
JOIN ({EXTRACT_USERS_SQL}) u ON s.user_id = u.user_id
"""

EXTRACT_HOTELS_SQL = f"""
SELECT h.* FROM hotel_stays h
JOIN web_sessions s ON h.trip_id = s.trip_id
JOIN ({EXTRACT_USERS_SQL}) u ON s.user_id = u.user_id
"""

EXTRACT_SIGNUP_COHORT_SQL = f"""
SELECT 'users' AS table_name, count(*) AS row_count FROM ({EXTRACT_USERS_SQL})
UNION ALL SELECT 'sessions', count(*) FROM ({EXTRACT_SESSIONS_SQL})
UNION ALL SELECT 'flights', count(*) FROM ({EXTRACT_FLIGHTS_SQL})
UNION ALL SELECT 'hotels', count(*) FROM ({EXTRACT_HOTELS_SQL})
"""

BUILD_SILVER_LAYER_SQL = f"""
SELECT 'users' AS table_name, count(*) AS row_count FROM ({COHORT_USERS_SQL})
UNION ALL SELECT 'sessions', count(*) FROM ({COHORT_SESSIONS_SQL})
UNION ALL SELECT 'flights', count(*) FROM ({COHORT_FLIGHTS_SQL})
UNION ALL SELECT 'hotels', count(*) FROM ({COHORT_HOTELS_SQL})
"""


def _rule_sql(kind: str, column: str) -> str:
    if kind == "null":
        return f"{column} IS NULL"
    return (
        f"({column} IS NOT NULL AND trim({column}) NOT IN ('', 'N/A') "
        f"AND {duckdb_local_timestamp(column)} IS NULL)"
    )


def _validate_sql() -> str:
    parts = []
    for table, rules in RULES.items():
        for name, kind, column in rules:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS rule, "
                f"count(*) FILTER (WHERE {_rule_sql(kind, column)}) AS failed_rows FROM {table}"
            )
        none_failed = " AND ".join(f"NOT coalesce({_rule_sql(k, c)}, false)" for _, k, c in rules)
        parts.append(
            f"SELECT '{table}', 'valid', count(*) FILTER (WHERE {none_failed}) FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_TABLES_SQL = _validate_sql()

LATEST_SNAPSHOT_SQL = """
WITH names AS (
  SELECT * FROM (VALUES ('users', 0), ('sessions', 1), ('flights', 2), ('hotels', 3)) t(table_name, o)),
direct AS (
  SELECT file_path, substr(file_path, 16) AS name FROM landing_files
  WHERE starts_with(file_path, 'landing/bronze/') AND strpos(substr(file_path, 16), '/') = 0)
SELECT n.table_name, max(d.file_path) AS file_path
FROM names n LEFT JOIN direct d ON d.name LIKE '%' || n.table_name || '%.csv'
GROUP BY n.table_name, n.o ORDER BY n.o
"""
