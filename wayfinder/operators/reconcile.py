"""Accounts and trips that one raw table refers to and another lacks.

Such records drop out of the segments without a trace.  The ids of all tables are put under each
other and grouped once per kind of id, counting where each occurs; a problem is then a count of
zero beside one that is not.  Counting starts before anything moves, so an id with many rows is
no burden, and no table is joined to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.sources.tables import RawTables


def _counted(tables: list[tuple[DataFrame, str, dict[str, Column]]]) -> DataFrame:
    """Per ``id``: over all tables, the sums of the named conditions (0 for those of other tables)."""
    names = [name for _, _, conditions in tables for name in conditions]
    parts = [
        df.select(
            F.col(key).cast("string").alias("id"),
            *[(conditions[n].cast("long") if n in conditions else F.lit(0).cast("long")).alias(n) for n in names],
        )
        for df, key, conditions in tables
    ]
    return reduce(DataFrame.union, parts).groupBy("id").agg(*[F.sum(n).alias(n) for n in names])


def _problems(counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A row for each (problem, rows concerned, rows missing) rule that an id breaks."""
    found = [
        F.when((F.col(rows) > 0) & (F.col("id").isNull() | (F.col(other) == 0)),
               F.struct(F.lit(problem).alias("problem"), "id", F.col(rows).alias("row_count")))
        for problem, rows, other in rules
    ]
    return counts.select(F.inline(F.filter(F.array(*found), lambda p: p.isNotNull())))


def reconcile_bookings(raw: RawTables) -> DataFrame:
    """One row per problem and id: ``problem``, ``id`` as text and ``row_count``.

    Sessions without their account, bookings without a session, and sessions that booked a
    flight or hotel which the booking table lacks.  A missing trip id matches nothing, and all
    such rows share a row with a null id; sessions without an account id are left out.  A
    booking table that is absent counts as empty.
    """
    one = F.lit(1)
    accounts = _counted([
        (raw.users, "user_id", {"accounts": one}),
        (raw.sessions.where(F.col("user_id").isNotNull()), "user_id", {"visits": one}),
    ])
    booked = {name: F.coalesce(F.col(f"{name}_booked"), F.lit(False)) for name in ("flight", "hotel")}
    none = raw.sessions.select("trip_id").limit(0)
    trips = _counted([
        (raw.sessions, "trip_id", {"sessions": one, "with_flight": booked["flight"], "with_hotel": booked["hotel"]}),
        (none if raw.flights is None else raw.flights, "trip_id", {"flights": one}),
        (none if raw.hotels is None else raw.hotels, "trip_id", {"hotels": one}),
    ])
    return _problems(accounts, [("session_without_account", "visits", "accounts")]).union(
        _problems(trips, [
            ("flight_without_session", "flights", "sessions"),
            ("hotel_without_session", "hotels", "sessions"),
            ("session_without_flight", "with_flight", "flights"),
            ("session_without_hotel", "with_hotel", "hotels"),
        ])
    )


RECONCILE_BOOKINGS_SQL = """
SELECT 'session_without_account' AS problem, CAST(user_id AS VARCHAR) AS id, count(*) AS row_count
FROM web_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
""" + "".join(
    f"""
UNION ALL
SELECT '{problem}', a.trip_id, count(*) FROM {table} a
WHERE {rule} AND NOT EXISTS (SELECT 1 FROM {other} b WHERE b.trip_id = a.trip_id) GROUP BY a.trip_id
"""
    for problem, table, rule, other in [
        ("flight_without_session", "flight_bookings", "true", "web_sessions"),
        ("hotel_without_session", "hotel_stays", "true", "web_sessions"),
        ("session_without_flight", "web_sessions", "flight_booked", "flight_bookings"),
        ("session_without_hotel", "web_sessions", "hotel_booked", "hotel_stays"),
    ]
)
