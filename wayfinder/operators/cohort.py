"""The activity cohort: who is active after the campaign cutoff, and their rows.

A session is *active* when it starts at or after the cutoff (local wall
clock).  An account is a *cohort member* when, over its active sessions, it
is a returning visitor (more than one session) or a booker (any flight or
hotel booking).  The silver layer holds the cohort's sessions, accounts,
flights and repaired hotels.

Shuffles: one aggregation by ``user_id`` (partial aggregation on the map
side, so a very active account is pre-reduced per partition) and semi joins
by ``user_id`` and ``trip_id``.  The semi joins are plain equi-joins, so
adaptive execution can split a skewed account across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import local_timestamp
from wayfinder.operators.hotels import clean_hotels
from wayfinder.schemas import SESSIONS_COLUMNS, USERS_COLUMNS

SESSION_ORDER = [name for name, _ in SESSIONS_COLUMNS]
USER_ORDER = [name for name, _ in USERS_COLUMNS]


@dataclass(frozen=True)
class CohortRules:
    """Parameters of the activity cohort.

    ``cutoff`` is inclusive.  An account qualifies with more than
    ``min_sessions`` sessions, or more than ``min_flights`` flight bookings,
    or more than ``min_hotels`` hotel bookings inside the window.
    """

    cutoff: str = "2023-01-04 00:00:00"
    min_sessions: int = 1
    min_flights: int = 0
    min_hotels: int = 0


DEFAULT_RULES = CohortRules()


def parse_sessions(sessions: DataFrame) -> DataFrame:
    """The sessions with ``session_start`` as a local timestamp, columns in table order."""
    return sessions.withColumn("session_start", local_timestamp("session_start")).select(
        *SESSION_ORDER
    )


def parse_users(users: DataFrame) -> DataFrame:
    """The accounts with ``sign_up_date`` as a local timestamp, columns in table order."""
    return users.withColumn("sign_up_date", local_timestamp("sign_up_date")).select(*USER_ORDER)


def active_sessions(sessions: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Sessions starting at or after the cutoff; unparseable starts drop out."""
    cutoff = F.lit(rules.cutoff).cast("timestamp_ntz")
    return parse_sessions(sessions).where(F.col("session_start") >= cutoff)


def user_activity(active: DataFrame) -> DataFrame:
    """Per account: sessions (non-null ids), flights booked and hotels booked."""
    return (
        active.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count_if(F.col("flight_booked")).alias("flights_booked"),
            F.count_if(F.col("hotel_booked")).alias("hotels_booked"),
        )
    )


def qualifies(rules: CohortRules = DEFAULT_RULES):
    """The cohort rule as a predicate over :func:`user_activity` columns."""
    return (
        (F.col("sessions") > rules.min_sessions)
        | (F.col("flights_booked") > rules.min_flights)
        | (F.col("hotels_booked") > rules.min_hotels)
    )


def cohort_members(activity: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The user_ids of returning visitors and bookers."""
    return activity.where(qualifies(rules)).select("user_id")


def cohort_sessions(active: DataFrame, members: DataFrame) -> DataFrame:
    """Active sessions of members (also for accounts missing from the user table)."""
    return active.join(members, "user_id", "left_semi").select(*SESSION_ORDER)


def cohort_users(users: DataFrame, members: DataFrame) -> DataFrame:
    """Account rows of members, sign-up parsed; copies stay copies."""
    return parse_users(users).join(members, "user_id", "left_semi").select(*USER_ORDER)


def _of_cohort_trips(bookings: DataFrame, sessions_of_cohort: DataFrame, match_missing: bool) -> DataFrame:
    trips = sessions_of_cohort.select("trip_id")
    if not match_missing:
        return bookings.join(trips.where(F.col("trip_id").isNotNull()), "trip_id", "left_semi")
    trips = trips.distinct().withColumnRenamed("trip_id", "cohort_trip")
    return bookings.join(trips, F.col("trip_id").eqNullSafe(F.col("cohort_trip")), "left_semi")


def cohort_flights(flights: DataFrame, sessions_of_cohort: DataFrame, match_missing: bool = False) -> DataFrame:
    """Flight rows whose trip occurs in a cohort session, once each.

    With ``match_missing``, a booking without a trip id belongs to the sessions without one.
    """
    return _of_cohort_trips(flights, sessions_of_cohort, match_missing)


def cohort_hotels(hotels: DataFrame, sessions_of_cohort: DataFrame, match_missing: bool = False) -> DataFrame:
    """Repaired hotel rows whose trip occurs in a cohort session, once each; as in :func:`cohort_flights`."""
    return _of_cohort_trips(clean_hotels(hotels), sessions_of_cohort, match_missing)


@dataclass(frozen=True)
class CohortTables:
    """The silver cohort tables; flights and hotels are absent when their input was.

    ``match_missing_trips`` says that bookings and sessions without a trip id belong together.
    """

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame | None
    hotels: DataFrame | None
    match_missing_trips: bool = False

    def present(self) -> dict[str, DataFrame]:
        tables = {"users": self.users, "sessions": self.sessions}
        if self.flights is not None:
            tables["flights"] = self.flights
        if self.hotels is not None:
            tables["hotels"] = self.hotels
        return tables


def build_cohort(
    users: DataFrame,
    sessions: DataFrame,
    flights: DataFrame | None = None,
    hotels: DataFrame | None = None,
    rules: CohortRules = DEFAULT_RULES,
) -> CohortTables:
    """The silver cohort tables from the raw exports (lazy; nothing is written)."""
    if users is None:
        raise ValueError("the users table is required")
    if sessions is None:
        raise ValueError("the sessions table is required")
    active = active_sessions(sessions, rules)
    members = cohort_members(user_activity(active), rules)
    sessions_of_cohort = cohort_sessions(active, members)
    return CohortTables(
        users=cohort_users(users, members),
        sessions=sessions_of_cohort,
        flights=None if flights is None else cohort_flights(flights, sessions_of_cohort),
        hotels=None if hotels is None else cohort_hotels(hotels, sessions_of_cohort),
    )
