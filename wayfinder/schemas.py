"""Table layouts: raw exports, silver cohort tables, features and segments.

Columns are matched by name everywhere; these lists fix the order in which
outputs are written and the types raw text is cast to.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS_COLUMNS = [
    ("user_id", "bigint"),
    ("sign_up_date", "string"),
    ("birthdate", "string"),
    ("gender", "string"),
    ("married", "boolean"),
    ("has_children", "boolean"),
    ("home_country", "string"),
    ("home_city", "string"),
    ("home_airport", "string"),
    ("home_airport_lat", "double"),
    ("home_airport_lon", "double"),
]

SESSIONS_COLUMNS = [
    ("session_id", "string"),
    ("user_id", "bigint"),
    ("trip_id", "string"),
    ("session_start", "string"),
    ("session_end", "string"),
    ("flight_discount", "boolean"),
    ("hotel_discount", "boolean"),
    ("flight_discount_amount", "double"),
    ("hotel_discount_amount", "double"),
    ("flight_booked", "boolean"),
    ("hotel_booked", "boolean"),
    ("page_clicks", "bigint"),
    ("cancellation", "boolean"),
]

FLIGHTS_COLUMNS = [
    ("trip_id", "string"),
    ("origin_airport", "string"),
    ("destination", "string"),
    ("destination_airport", "string"),
    ("seats", "bigint"),
    ("return_flight_booked", "boolean"),
    ("departure_time", "string"),
    ("return_time", "string"),
    ("checked_bags", "bigint"),
    ("trip_airline", "string"),
    ("destination_airport_lat", "double"),
    ("destination_airport_lon", "double"),
    ("base_fare_usd", "double"),
]

HOTELS_COLUMNS = [
    ("trip_id", "string"),
    ("hotel_name", "string"),
    ("nights", "bigint"),
    ("rooms", "bigint"),
    ("check_in_time", "string"),
    ("check_out_time", "string"),
    ("hotel_per_room_usd", "double"),
]

RAW_TABLES = {
    "app_users": USERS_COLUMNS,
    "web_sessions": SESSIONS_COLUMNS,
    "flight_bookings": FLIGHTS_COLUMNS,
    "hotel_stays": HOTELS_COLUMNS,
}

# Short names of the four tables in the landing, silver and reporting layers.
LAYER_TABLES = {
    "users": "app_users",
    "sessions": "web_sessions",
    "flights": "flight_bookings",
    "hotels": "hotel_stays",
}

PROFILE_COLUMNS = ["user_id", "has_children", "married", "home_airport_lat", "home_airport_lon"]
SESSION_METRIC_COLUMNS = [
    "n_sessions",
    "avg_clicks",
    "total_cancellations",
    "flight_discount",
    "total_flights",
    "hotel_booked",
]
FLIGHT_METRIC_COLUMNS = ["checked_bags", "avg_flight_fare", "seats"]
HOTEL_METRIC_COLUMNS = ["nights", "avg_hotel_price"]

FEATURE_COLUMNS = (
    PROFILE_COLUMNS
    + SESSION_METRIC_COLUMNS
    + FLIGHT_METRIC_COLUMNS
    + HOTEL_METRIC_COLUMNS
    + ["cancellation_rate"]
)

# Model inputs, in the order the scaler, PCA and clusterers see them.
MODEL_FEATURES = [
    "avg_clicks",
    "total_flights",
    "cancellation_rate",
    "avg_flight_fare",
    "avg_hotel_price",
    "nights",
    "checked_bags",
]

# Features capped at their 1% and 99% quantiles.
CAPPED_FEATURES = ["avg_clicks", "avg_flight_fare", "avg_hotel_price", "nights"]

SEGMENT_COLUMNS = FEATURE_COLUMNS + ["cluster_id", "pca_x", "pca_y"]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("home_airport_lat", T.DoubleType()),
        T.StructField("home_airport_lon", T.DoubleType()),
        T.StructField("n_sessions", T.LongType()),
        T.StructField("avg_clicks", T.DoubleType()),
        T.StructField("total_cancellations", T.LongType()),
        T.StructField("flight_discount", T.DoubleType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("hotel_booked", T.LongType()),
        T.StructField("checked_bags", T.DoubleType()),
        T.StructField("avg_flight_fare", T.DoubleType()),
        T.StructField("seats", T.DoubleType()),
        T.StructField("nights", T.DoubleType()),
        T.StructField("avg_hotel_price", T.DoubleType()),
        T.StructField("cancellation_rate", T.DoubleType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("pca_x", T.DoubleType()),
        T.StructField("pca_y", T.DoubleType()),
    ]
)

