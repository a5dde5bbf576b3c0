"""One reconciled row per trip from its visits and bookings.

Every input is first grouped by trip, which leaves all of them partitioned alike for the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import local_timestamp
from wayfinder.operators.hotels import clean_hotels
from wayfinder.sources.tables import RawTables


def trip_ledger(raw: RawTables) -> DataFrame:
    """Per trip id of the sessions: who booked it and when, when it was cancelled, what it cost.

    The first booking visit counts, of equal starts that of the smallest account id; missing
    values come last.  A trip that was only cancelled has no ``user_id`` and ``booked_at``.
    Cancelled trips keep their amounts.  Repeated rows of any table change nothing; an amount is
    null without a booking, and hotel rows that lack a factor of their price are skipped.
    """
    start, user = F.col("start"), F.col("user_id")
    first = F.struct(start.isNull().alias("no_start"), "start", user.isNull().alias("no_user"), "user_id")
    trips = (
        raw.sessions.where(F.col("trip_id").isNotNull())
        .select("trip_id", "user_id", "cancellation", local_timestamp("session_start").alias("start"))
        .groupBy("trip_id")
        .agg(F.min(F.when(~F.col("cancellation"), first)).alias("first"),
             F.min(F.when(F.col("cancellation"), start)).alias("cancelled_at"))
    )
    if raw.flights is None:
        trips = trips.withColumn("flight_usd", F.lit(None).cast("double"))
    else:
        # A trip has one flight; further rows are copies of it.
        fares = raw.flights.groupBy("trip_id").agg(F.max("base_fare_usd").alias("flight_usd"))
        trips = trips.join(fares, "trip_id", "left")
    if raw.hotels is None:
        trips = trips.withColumn("hotel_usd", F.lit(None).cast("double"))
    else:
        price = F.col("nights") * F.col("rooms") * F.col("hotel_per_room_usd")
        stays = clean_hotels(raw.hotels).distinct().groupBy("trip_id").agg(F.sum(price).alias("hotel_usd"))
        trips = trips.join(stays, "trip_id", "left")
    return trips.select(
        "trip_id", "first.user_id", F.col("first.start").alias("booked_at"), "cancelled_at", "flight_usd", "hotel_usd"
    )
