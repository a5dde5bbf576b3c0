"""Saved segment models, agreement of labellings, and ids that only one table knows."""

from __future__ import annotations

import numpy as np
import pytest
from wayfinder.operators.reconcile import reconcile_bookings
from wayfinder.sources.tables import RawTables


def test_reconciling_without_booking_tables_and_with_missing_ids(spark):
    users = spark.createDataFrame([(1,), (1,)], "user_id long")
    rows = [(1, "a", True, None), (2, None, True, True), (2, None, True, False), (None, "b", None, True)]
    sessions = spark.createDataFrame(rows, "user_id long, trip_id string, flight_booked boolean, hotel_booked boolean")
    hotels = spark.createDataFrame([("B",), ("b ",), (None,)], "trip_id string")
    found = {tuple(r) for r in reconcile_bookings(RawTables(users, sessions, None, hotels)).collect()}
    assert found == {
        ("session_without_account", "2", 2), ("session_without_flight", "a", 1), ("session_without_flight", None, 2),
        ("session_without_hotel", "b", 1), ("session_without_hotel", None, 1),
        ("hotel_without_session", "B", 1), ("hotel_without_session", "b ", 1), ("hotel_without_session", None, 1),
    }
