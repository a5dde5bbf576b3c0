"""Jobs about accounts and trips as a whole, outside of the campaign's cohort.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfinder.functions.timestamps import duckdb_local_timestamp
from wayfinder.operators import retention, trips
from wayfinder.plans.cohort_jobs import CLEAN_HOTELS_SQL
from wayfinder.plans.storage_jobs import EXTRACT_USERS_SQL
from wayfinder.sources.tables import read_raw_tables, read_table


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """What share of each month's new accounts comes back and books in the months after."""
    return retention.signup_retention(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "web_sessions")
    )


def trip_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: who booked it, when, whether it was cancelled and what it cost."""
    return trips.trip_ledger(read_raw_tables(spark, folder))


_START = duckdb_local_timestamp("session_start")

SIGNUP_RETENTION_SQL = f"""
WITH accounts AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS signup_month
  FROM ({EXTRACT_USERS_SQL}) WHERE user_id IS NOT NULL),
sizes AS (SELECT signup_month, count(*) AS accounts FROM accounts GROUP BY ALL),
visits AS (
  SELECT user_id, {_START} AS started, coalesce(flight_booked, false) OR coalesce(hotel_booked, false) AS booked
  FROM web_sessions)
SELECT signup_month, datediff('month', signup_month, started) AS month_number, accounts,
       count(DISTINCT user_id) AS active_accounts,
       count(DISTINCT user_id) FILTER (WHERE booked) AS booking_accounts,
       count(DISTINCT user_id) / accounts AS retention
FROM accounts JOIN sizes USING (signup_month) JOIN visits USING (user_id)
WHERE started >= signup_month GROUP BY 1, 2, 3
"""

TRIP_LEDGER_SQL = f"""
WITH visits AS (
  SELECT trip_id, user_id, cancellation, {_START} AS started FROM web_sessions WHERE trip_id IS NOT NULL),
bookings AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY started NULLS LAST, user_id NULLS LAST) AS place
  FROM visits WHERE NOT cancellation),
cancelled AS (SELECT trip_id, min(started) AS cancelled_at FROM visits WHERE cancellation GROUP BY trip_id),
fares AS (SELECT DISTINCT trip_id, base_fare_usd FROM flight_bookings),
stays AS (
  SELECT trip_id, sum(nights * rooms * hotel_per_room_usd) AS hotel_usd
  FROM (SELECT DISTINCT * FROM ({CLEAN_HOTELS_SQL})) GROUP BY trip_id)
SELECT t.trip_id, b.user_id, b.started AS booked_at, c.cancelled_at, f.base_fare_usd AS flight_usd, h.hotel_usd
FROM (SELECT DISTINCT trip_id FROM visits) t
LEFT JOIN bookings b ON b.trip_id = t.trip_id AND b.place = 1
LEFT JOIN cancelled c ON c.trip_id = t.trip_id
LEFT JOIN fares f ON f.trip_id = t.trip_id
LEFT JOIN stays h ON h.trip_id = t.trip_id
"""
