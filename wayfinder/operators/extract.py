"""The sign-up cohort extraction that produces the raw landing files.

Accounts that signed up inside a date range (both ends inclusive, compared
with the parsed sign-up time, so a sign-up later on the last day than
midnight is outside) are selected with all their columns; their sessions,
and the flights and hotels reached through those sessions, follow.

The extraction is a chain of inner joins: a session appears once per
matching account row, and a booking once per matching (session, account
row) pair, so a trip seen in a booking and a cancellation visit is
exported twice.  Qualifying (trip, account) pairs are formed first and only
then joined to the bookings, so the large booking tables meet a reduced
key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import local_timestamp
from wayfinder.schemas import FLIGHTS_COLUMNS, HOTELS_COLUMNS, SESSIONS_COLUMNS, USERS_COLUMNS

SIGNUP_START = "2022-01-01 00:00:00"
SIGNUP_END = "2022-12-31 00:00:00"


def extract_users(users: DataFrame, start: str = SIGNUP_START, end: str = SIGNUP_END) -> DataFrame:
    """Accounts whose parsed sign-up lies in [start, end]; sign_up_date parsed."""
    parsed = users.withColumn("sign_up_date", local_timestamp("sign_up_date"))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return parsed.where(F.col("sign_up_date").between(lo, hi)).select(
        *[name for name, _ in USERS_COLUMNS]
    )


def extract_sessions(sessions: DataFrame, users_of_cohort: DataFrame) -> DataFrame:
    """Sessions of the extracted accounts, once per matching account row; raw columns."""
    ids = users_of_cohort.select("user_id").where(F.col("user_id").isNotNull())
    return sessions.join(ids, "user_id", "inner").select(*[n for n, _ in SESSIONS_COLUMNS])


def _cohort_trips(sessions: DataFrame, users_of_cohort: DataFrame) -> DataFrame:
    ids = users_of_cohort.select("user_id").where(F.col("user_id").isNotNull())
    trips = sessions.select("trip_id", "user_id").where(F.col("trip_id").isNotNull())
    return trips.join(ids, "user_id", "inner").select("trip_id")


def extract_flights(
    flights: DataFrame, sessions: DataFrame, users_of_cohort: DataFrame
) -> DataFrame:
    """Flights once per (session, account row) of the cohort carrying their trip."""
    return flights.join(_cohort_trips(sessions, users_of_cohort), "trip_id", "inner").select(
        *[n for n, _ in FLIGHTS_COLUMNS]
    )


def extract_hotels(hotels: DataFrame, sessions: DataFrame, users_of_cohort: DataFrame) -> DataFrame:
    """Hotels once per (session, account row) of the cohort carrying their trip; raw values."""
    return hotels.join(_cohort_trips(sessions, users_of_cohort), "trip_id", "inner").select(
        *[n for n, _ in HOTELS_COLUMNS]
    )
