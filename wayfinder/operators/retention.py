"""How many of each month's new accounts come back and book in the months after sign-up.

Sessions are reduced to one row per account and month before they meet the accounts, so an
account with very many sessions weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.functions.timestamps import local_timestamp
from wayfinder.operators.extract import extract_users


def _month(moment: Column) -> Column:
    return F.trunc(F.to_date(moment), "month")


def signup_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per ``signup_month`` and ``month_number`` after it with a session: how many ``accounts``
    signed up, how many were active and how many booked, and ``retention``, the active share.

    Sign-ups of the export year count, and sessions of any time from the sign-up month on.
    Repeated rows change nothing; sessions without an account or a readable start are left out.
    """
    accounts = (
        extract_users(users).where(F.col("user_id").isNotNull())
        .select("user_id", _month(F.col("sign_up_date")).alias("signup_month")).distinct()
    )
    booked = F.coalesce("flight_booked", F.lit(False)) | F.coalesce("hotel_booked", F.lit(False))
    visits = (
        sessions.select("user_id", _month(local_timestamp("session_start")).alias("month"), booked.alias("booked"))
        .where(F.col("user_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("user_id", "month").agg(F.max("booked").alias("booked"))
    )
    later = 12 * (F.year("month") - F.year("signup_month")) + F.month("month") - F.month("signup_month")
    active = (
        accounts.join(visits, "user_id").withColumn("month_number", later).where("month_number >= 0")
        .groupBy("signup_month", "month_number")
        .agg(F.count("*").alias("active_accounts"), F.count_if("booked").alias("booking_accounts"))
    )
    sizes = accounts.groupBy("signup_month").agg(F.count("*").alias("accounts"))
    return active.join(sizes, "signup_month").select(
        "signup_month", "month_number", "accounts", "active_accounts", "booking_accounts",
        (F.col("active_accounts") / F.col("accounts")).alias("retention"),
    )
