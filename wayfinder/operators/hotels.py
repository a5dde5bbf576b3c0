"""Repair of hotel bookings.

The stored ``nights`` of a stay is unreliable at the source, so it is
recomputed as the number of calendar days between the check-in and
check-out dates (times of day ignored).  Stays that do not last at least
one calendar night are invalid and dropped.  All of it is row-local: no
shuffle, one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import local_timestamp

HOTEL_OUTPUT_COLUMNS = [
    "trip_id",
    "hotel_name",
    "nights",
    "rooms",
    "check_in_time",
    "check_out_time",
    "hotel_per_room_usd",
]


def calendar_nights(check_in: Column, check_out: Column) -> Column:
    """Calendar days from the check-in date to the check-out date, as bigint."""
    return F.datediff(F.to_date(check_out), F.to_date(check_in)).cast("bigint")


def recompute_nights(hotels: DataFrame) -> DataFrame:
    """One row per stay: trip_id, stored_nights, parsed check_in/check_out, nights_actual."""
    check_in = local_timestamp("check_in_time")
    check_out = local_timestamp("check_out_time")
    return hotels.select(
        "trip_id",
        F.col("nights").cast("bigint").alias("stored_nights"),
        check_in.alias("check_in"),
        check_out.alias("check_out"),
    ).withColumn("nights_actual", calendar_nights(F.col("check_in"), F.col("check_out")))


def valid_stays(recomputed: DataFrame, min_nights: int = 1) -> DataFrame:
    """Keep the recomputed stays lasting at least ``min_nights`` calendar nights."""
    return recomputed.where(F.col("nights_actual") >= min_nights)


def clean_hotels(hotels: DataFrame, min_nights: int = 1) -> DataFrame:
    """Parse check times, replace ``nights`` with calendar nights, drop invalid stays."""
    parsed = hotels.select(
        "trip_id",
        "hotel_name",
        "rooms",
        local_timestamp("check_in_time").alias("check_in_time"),
        local_timestamp("check_out_time").alias("check_out_time"),
        "hotel_per_room_usd",
    ).withColumn("nights", calendar_nights(F.col("check_in_time"), F.col("check_out_time")))
    return parsed.where(F.col("nights") >= min_nights).select(*HOTEL_OUTPUT_COLUMNS)


def rejected_stays(hotels: DataFrame, min_nights: int = 1) -> DataFrame:
    """The raw rows that :func:`clean_hotels` drops, with their raw values."""
    nights = calendar_nights(
        local_timestamp("check_in_time"), local_timestamp("check_out_time")
    )
    return hotels.where(nights.isNull() | (nights < min_nights))
