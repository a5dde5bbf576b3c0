"""Jobs of the feature stage, each reading the raw tables from a folder.

The jobs build the cohort lazily from the raw exports and return one of the
intermediate or final feature tables.  The ``*_SQL`` constants state the
same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.operators import features as FE
from wayfinder.plans import cohort_jobs as CJ
from wayfinder.operators.cohort import CohortTables, build_cohort
from wayfinder.operators.quantiles import bounds_frame
from wayfinder.plans.cohort_jobs import (
    ACTIVE_SESSIONS_SQL,
    COHORT_MEMBERS_SQL,
    USER_ACTIVITY_SQL,
    COHORT_FLIGHTS_SQL,
    COHORT_HOTELS_SQL,
    COHORT_SESSIONS_SQL,
    COHORT_USERS_SQL,
)
from wayfinder.schemas import CAPPED_FEATURES
from wayfinder.sources.tables import RawTables, read_raw_tables
from wayfinder.session import materialize


def cohort_from_folder(
    spark: SparkSession, folder: str, with_flights: bool = True, with_hotels: bool = True
) -> CohortTables:
    raw = read_raw_tables(spark, folder)
    return build_cohort(
        raw.users,
        raw.sessions,
        raw.flights if with_flights else None,
        raw.hotels if with_hotels else None,
    )


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Household and home-airport attributes of each cohort account."""
    return FE.user_profile(cohort_from_folder(spark, folder).users)


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """In-window browsing, booking, discount and cancellation summary per account."""
    return FE.session_metrics(cohort_from_folder(spark, folder).sessions)


def session_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort flights paired with every cohort session carrying their trip."""
    c = cohort_from_folder(spark, folder)
    return FE.session_flights(c.sessions, c.flights)


def session_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired cohort hotels paired with every cohort session carrying their trip."""
    c = cohort_from_folder(spark, folder)
    return FE.session_hotels(c.sessions, c.hotels)


def flight_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean checked bags, fare and seats per account over session-flight pairs."""
    c = cohort_from_folder(spark, folder)
    return FE.flight_metrics_of(c.sessions, c.flights)


def hotel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean recomputed nights and room price per account over session-hotel pairs."""
    c = cohort_from_folder(spark, folder)
    return FE.hotel_metrics_of(c.sessions, c.hotels)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Profile with session, flight and hotel metrics attached; nothing filled yet."""
    c = cohort_from_folder(spark, folder)
    return FE.assemble_features(
        FE.user_profile(c.users),
        FE.session_metrics(c.sessions),
        FE.flight_metrics_of(c.sessions, c.flights),
        FE.hotel_metrics_of(c.sessions, c.hotels),
    )


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled features with nulls replaced by 0 or false."""
    return FE.filled_features_of_raw(read_raw_tables(spark, folder))


def quantile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 1% and 99% bounds of the four capped features."""
    filled = materialize(FE.filled_features_of_raw(read_raw_tables(spark, folder)))
    bounds = FE.capping_bounds(filled, CAPPED_FEATURES, exact=True)
    return bounds_frame(spark, bounds, CAPPED_FEATURES, 0.01, 0.99)


def quantile_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1% and 99% bounds (rank error at most 0.01% of n)."""
    filled = FE.filled_features_of_raw(read_raw_tables(spark, folder))
    bounds = FE.capping_bounds(filled, CAPPED_FEATURES, exact=False)
    return bounds_frame(spark, bounds, CAPPED_FEATURES, 0.01, 0.99)


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """The filled features with the four heavy-tailed columns capped."""
    filled = materialize(FE.filled_features_of_raw(read_raw_tables(spark, folder)))
    bounds = FE.capping_bounds(filled, CAPPED_FEATURES)
    return FE.winsorize(filled, bounds, CAPPED_FEATURES)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations per in-window session of each cohort account."""
    filled = FE.filled_features_of_raw(read_raw_tables(spark, folder))
    return FE.with_cancellation_rate(filled).select("user_id", "cancellation_rate")


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The per-account feature table of the activity cohort."""
    return FE.finished_features(FE.filled_features_of_raw(read_raw_tables(spark, folder)))


def features_without_optional_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built as if no flight or hotel export existed."""
    raw = read_raw_tables(spark, folder)
    return FE.finished_features(FE.filled_features_of_raw(RawTables(raw.users, raw.sessions)))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each stage of the silver build and of the feature table."""
    stages = {
        "active_sessions": CJ.active_sessions,
        "user_activity": CJ.user_activity,
        "cohort_members": CJ.cohort_members,
        "cohort_sessions": CJ.cohort_sessions,
        "cohort_users": CJ.cohort_users,
        "cohort_flights": CJ.cohort_flights,
        "cohort_hotels": CJ.cohort_hotels,
        "user_features": user_features,
    }
    counted = None
    for name, job in stages.items():
        part = job(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(name).alias("stage"), "row_count")
        counted = part if counted is None else counted.unionByName(part)
    return counted


# --- DuckDB statements of the same results -------------------------------

FEATURE_CTES = f"""
cs AS ({COHORT_SESSIONS_SQL}),
cu AS ({COHORT_USERS_SQL}),
cf AS ({COHORT_FLIGHTS_SQL}),
ch AS ({COHORT_HOTELS_SQL}),
profile AS (
  SELECT DISTINCT ON (user_id) user_id, has_children, married, home_airport_lat, home_airport_lon
  FROM cu),
sm AS (
  SELECT user_id, count(session_id) AS n_sessions, avg(page_clicks) AS avg_clicks,
         count(*) FILTER (WHERE cancellation) AS total_cancellations,
         avg(CAST(flight_discount AS INTEGER)) AS flight_discount,
         count(*) FILTER (WHERE flight_booked) AS total_flights,
         count(*) FILTER (WHERE hotel_booked) AS hotel_booked
  FROM cs GROUP BY user_id),
sf AS (
  SELECT s.user_id, s.session_id, s.trip_id, f.checked_bags, f.base_fare_usd, f.seats
  FROM cs s JOIN cf f ON s.trip_id = f.trip_id),
fm AS (
  SELECT user_id, avg(checked_bags) AS checked_bags, avg(base_fare_usd) AS avg_flight_fare,
         avg(seats) AS seats
  FROM sf GROUP BY user_id),
sh AS (
  SELECT s.user_id, s.session_id, s.trip_id, h.nights, h.hotel_per_room_usd
  FROM cs s JOIN ch h ON s.trip_id = h.trip_id),
hm AS (
  SELECT user_id, avg(nights) AS nights, avg(hotel_per_room_usd) AS avg_hotel_price
  FROM sh GROUP BY user_id),
assembled AS (
  SELECT p.user_id, p.has_children, p.married, p.home_airport_lat, p.home_airport_lon,
         sm.n_sessions, sm.avg_clicks, sm.total_cancellations, sm.flight_discount,
         sm.total_flights, sm.hotel_booked, fm.checked_bags, fm.avg_flight_fare, fm.seats,
         hm.nights, hm.avg_hotel_price
  FROM profile p LEFT JOIN sm USING (user_id) LEFT JOIN fm USING (user_id)
       LEFT JOIN hm USING (user_id)),
filled AS (
  SELECT user_id, coalesce(has_children, false) AS has_children,
         coalesce(married, false) AS married,
         coalesce(home_airport_lat, 0) AS home_airport_lat,
         coalesce(home_airport_lon, 0) AS home_airport_lon,
         coalesce(n_sessions, 0) AS n_sessions, coalesce(avg_clicks, 0) AS avg_clicks,
         coalesce(total_cancellations, 0) AS total_cancellations,
         coalesce(flight_discount, 0) AS flight_discount,
         coalesce(total_flights, 0) AS total_flights, coalesce(hotel_booked, 0) AS hotel_booked,
         coalesce(checked_bags, 0) AS checked_bags,
         coalesce(avg_flight_fare, 0) AS avg_flight_fare, coalesce(seats, 0) AS seats,
         coalesce(nights, 0) AS nights, coalesce(avg_hotel_price, 0) AS avg_hotel_price
  FROM assembled),
bounds AS (
  SELECT quantile_cont(avg_clicks, 0.01) AS lo_clicks, quantile_cont(avg_clicks, 0.99) AS hi_clicks,
         quantile_cont(avg_flight_fare, 0.01) AS lo_fare,
         quantile_cont(avg_flight_fare, 0.99) AS hi_fare,
         quantile_cont(avg_hotel_price, 0.01) AS lo_price,
         quantile_cont(avg_hotel_price, 0.99) AS hi_price,
         quantile_cont(nights, 0.01) AS lo_nights, quantile_cont(nights, 0.99) AS hi_nights
  FROM filled),
capped AS (
  SELECT user_id, has_children, married, home_airport_lat, home_airport_lon, n_sessions,
         least(greatest(avg_clicks, lo_clicks), hi_clicks) AS avg_clicks,
         total_cancellations, flight_discount, total_flights, hotel_booked, checked_bags,
         least(greatest(avg_flight_fare, lo_fare), hi_fare) AS avg_flight_fare, seats,
         least(greatest(nights, lo_nights), hi_nights) AS nights,
         least(greatest(avg_hotel_price, lo_price), hi_price) AS avg_hotel_price
  FROM filled, bounds),
features AS (
  SELECT *, CASE WHEN n_sessions > 0 THEN total_cancellations / n_sessions ELSE 0.0 END
            AS cancellation_rate
  FROM capped)
"""


def feature_sql(select: str) -> str:
    """A DuckDB statement over the feature-stage views (cs, cu, cf, ch, ..., features)."""
    return f"WITH {FEATURE_CTES}\n{select}"


USER_PROFILE_SQL = feature_sql("SELECT * FROM profile")
SESSION_METRICS_SQL = feature_sql("SELECT * FROM sm")
SESSION_FLIGHTS_SQL = feature_sql("SELECT * FROM sf")
SESSION_HOTELS_SQL = feature_sql("SELECT * FROM sh")
FLIGHT_METRICS_SQL = feature_sql("SELECT * FROM fm")
HOTEL_METRICS_SQL = feature_sql("SELECT * FROM hm")
ASSEMBLE_FEATURES_SQL = feature_sql("SELECT * FROM assembled")
FILL_MISSING_SQL = feature_sql("SELECT * FROM filled")
WINSORIZE_SQL = feature_sql("SELECT * FROM capped")
CANCELLATION_RATE_SQL = feature_sql(
    "SELECT user_id, CASE WHEN n_sessions > 0 THEN total_cancellations / n_sessions ELSE 0.0 END"
    " AS cancellation_rate FROM filled"
)
USER_FEATURES_SQL = feature_sql("SELECT * FROM features")
QUANTILE_BOUNDS_SQL = feature_sql(
    """SELECT 'avg_clicks' AS column_name, lo_clicks AS lower, hi_clicks AS upper FROM bounds
UNION ALL SELECT 'avg_flight_fare', lo_fare, hi_fare FROM bounds
UNION ALL SELECT 'avg_hotel_price', lo_price, hi_price FROM bounds
UNION ALL SELECT 'nights', lo_nights, hi_nights FROM bounds"""
)

FEATURES_WITHOUT_OPTIONAL_TABLES_SQL = f"""
WITH cs AS ({COHORT_SESSIONS_SQL}),
cu AS ({COHORT_USERS_SQL}),
profile AS (
  SELECT DISTINCT ON (user_id) user_id, has_children, married, home_airport_lat, home_airport_lon
  FROM cu),
sm AS (
  SELECT user_id, count(session_id) AS n_sessions, avg(page_clicks) AS avg_clicks,
         count(*) FILTER (WHERE cancellation) AS total_cancellations,
         avg(CAST(flight_discount AS INTEGER)) AS flight_discount,
         count(*) FILTER (WHERE flight_booked) AS total_flights,
         count(*) FILTER (WHERE hotel_booked) AS hotel_booked
  FROM cs GROUP BY user_id),
filled AS (
  SELECT p.user_id, coalesce(p.has_children, false) AS has_children,
         coalesce(p.married, false) AS married,
         coalesce(p.home_airport_lat, 0) AS home_airport_lat,
         coalesce(p.home_airport_lon, 0) AS home_airport_lon,
         coalesce(n_sessions, 0) AS n_sessions, coalesce(avg_clicks, 0) AS avg_clicks,
         coalesce(total_cancellations, 0) AS total_cancellations,
         coalesce(flight_discount, 0) AS flight_discount,
         coalesce(total_flights, 0) AS total_flights, coalesce(hotel_booked, 0) AS hotel_booked
  FROM profile p LEFT JOIN sm USING (user_id)),
bounds AS (
  SELECT quantile_cont(avg_clicks, 0.01) AS lo, quantile_cont(avg_clicks, 0.99) AS hi FROM filled)
SELECT user_id, has_children, married, home_airport_lat, home_airport_lon, n_sessions,
       least(greatest(avg_clicks, lo), hi) AS avg_clicks, total_cancellations, flight_discount,
       total_flights, hotel_booked,
       CASE WHEN n_sessions > 0 THEN total_cancellations / n_sessions ELSE 0.0 END
         AS cancellation_rate
FROM filled, bounds
"""

STAGE_COUNTS_SQL = f"""
SELECT 'active_sessions' AS stage, count(*) AS row_count FROM ({ACTIVE_SESSIONS_SQL})
UNION ALL SELECT 'user_activity', count(*) FROM ({USER_ACTIVITY_SQL})
UNION ALL SELECT 'cohort_members', count(*) FROM ({COHORT_MEMBERS_SQL})
UNION ALL SELECT 'cohort_sessions', count(*) FROM ({COHORT_SESSIONS_SQL})
UNION ALL SELECT 'cohort_users', count(*) FROM ({COHORT_USERS_SQL})
UNION ALL SELECT 'cohort_flights', count(*) FROM ({COHORT_FLIGHTS_SQL})
UNION ALL SELECT 'cohort_hotels', count(*) FROM ({COHORT_HOTELS_SQL})
UNION ALL SELECT 'user_features', count(*) FROM ({USER_FEATURES_SQL})
"""
