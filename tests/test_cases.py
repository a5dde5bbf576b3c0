"""Cohort, repair, feature, storage and streaming behaviour on small hand-built rows.

All accounts, sessions, stays and files below are made up for the tests.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from wayfinder.operators import cohort as C
from wayfinder.operators.features import engineer_features, session_flights, flight_metrics
from wayfinder.operators.hotels import clean_hotels, recompute_nights
from wayfinder.operators.segmentation import SegmentationModel
from wayfinder.plans import flows
from wayfinder.schemas import SESSIONS_COLUMNS, USERS_COLUMNS
from wayfinder.sources.layers import read_silver, write_silver
from wayfinder.sources.tables import RawTables
from wayfinder.streaming import jobs as S

SESSION_SCHEMA = ", ".join(f"{n} {k}" for n, k in SESSIONS_COLUMNS)
USER_SCHEMA = ", ".join(f"{n} {k}" for n, k in USERS_COLUMNS)


def session(sid, uid, start, flight=False, hotel=False, trip=None, clicks=10, cancel=False,
            discount=None):
    return (sid, uid, trip, start, None, discount, None, None, None, flight, hotel, clicks, cancel)


def user(uid, signup="2022-05-01", married=None, children=True):
    return (uid, signup, None, "F", married, children, "X", "Y", "AAA", 1.0, 2.0)


def test_cohort_rules(spark):
    rows = [
        # returning visitor: two plain visits, one exactly at the cutoff
        session("a1", 1, "2023-01-04 00:00:00"), session("a2", 1, "2023-02-01 10:00:00"),
        session("b1", 2, "2023-02-01 10:00:00", flight=True, trip="t2"),
        session("c1", 3, "2023-02-01 10:00:00", hotel=True, trip="t3"),
        session("d1", 4, "2023-02-01 10:00:00"),
        # booking one second before the cutoff does not count
        session("e1", 5, "2023-01-03 23:59:59", flight=True, trip="t5"),
        session("e2", 5, "2023-02-01 10:00:00"),
        # a null session id does not count as a session
        session("f1", 6, "2023-02-01 10:00:00"), session(None, 6, "2023-02-02 10:00:00"),
        session("g1", None, "2023-02-01"), session("g2", None, "2023-02-02"),
        # the offset is dropped: local 00:30 on the cutoff day is inside
        session("h1", 8, "2023-01-04 00:30:00+02:00", flight=True, trip="t8"),
    ]
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    members = C.cohort_members(C.user_activity(C.active_sessions(sessions)))
    assert sorted(r["user_id"] for r in members.collect()) == [1, 2, 3, 8]


def test_hotel_nights_repair(spark):
    rows = [
        ("t1", "H", -2, 1, "2023-03-01 15:00:00", "2023-03-04 11:00:00", 100.0),
        ("t2", "H", 0, 1, "2023-03-01 23:00:00", "2023-03-02 01:00:00", 100.0),
        ("t3", "H", 1, 1, "2023-03-01 09:00:00", "2023-03-01 20:00:00", 100.0),
        ("t4", "H", 1, 1, "2023-03-05 15:00:00", "2023-03-04 11:00:00", 100.0),
        ("t5", "H", 2, 1, "2023-03-01 15:00:00", None, 100.0),
        ("t6", "H", 2, 1, "2023-03-01 15:00:00", "N/A", 100.0),
    ]
    hotels = spark.createDataFrame(
        rows,
        "trip_id string, hotel_name string, nights bigint, rooms bigint, check_in_time string, "
        "check_out_time string, hotel_per_room_usd double",
    )
    nights = {r["trip_id"]: r["nights_actual"] for r in recompute_nights(hotels).collect()}
    assert nights == {"t1": 3, "t2": 1, "t3": 0, "t4": -1, "t5": None, "t6": None}
    kept = {r["trip_id"]: r["nights"] for r in clean_hotels(hotels).collect()}
    assert kept == {"t1": 3, "t2": 1}


def test_features_of_one_account_with_two_sessions(spark):
    users = spark.createDataFrame([user(1, children=True, married=True)], USER_SCHEMA)
    sessions = spark.createDataFrame(
        [
            session("s1", 1, "2023-02-01 10:00:00", flight=True, clicks=10, cancel=True,
                    discount=True, trip="t1"),
            session("s2", 1, "2023-02-02 10:00:00", clicks=20, discount=False),
        ],
        SESSION_SCHEMA,
    )
    cohort = C.build_cohort(users, sessions)
    row = engineer_features(cohort).first()
    assert row["avg_clicks"] == 15.0
    assert row["total_flights"] == 1
    assert row["cancellation_rate"] == 0.5
    assert row["has_children"] is True
    assert row["n_sessions"] == 2 and row["total_cancellations"] == 1
    assert row["flight_discount"] == 0.5 and row["hotel_booked"] == 0
    assert "checked_bags" not in row.asDict()


def test_trips_weigh_once_per_session(spark):
    sessions = spark.createDataFrame(
        [
            session("s1", 1, "2023-02-01", flight=True, trip="A"),
            session("s2", 1, "2023-02-02", flight=True, trip="A", cancel=True),
            session("s3", 1, "2023-02-03", flight=True, trip="B"),
            session("s4", 1, "2023-02-04", trip=None),
        ],
        SESSION_SCHEMA,
    )
    flights = spark.createDataFrame(
        [("A", 1, 1, 100.0), ("B", 1, 1, 400.0), (None, 1, 1, 9999.0)],
        "trip_id string, checked_bags bigint, seats bigint, base_fare_usd double",
    )
    fare = flight_metrics(session_flights(sessions, flights)).first()["avg_flight_fare"]
    assert fare == 200.0


def test_user_without_sessions_is_zero_filled(spark):
    users = spark.createDataFrame([user(1), user(2, married=None)], USER_SCHEMA)
    sessions = spark.createDataFrame(
        [session("s1", 1, "2023-02-01", flight=True, trip="t"), session("s2", 2, "2023-02-01"),
         session("s3", 2, "2023-02-02")],
        SESSION_SCHEMA,
    )
    cohort = C.build_cohort(users, sessions)
    rows = {r["user_id"]: r for r in engineer_features(cohort).collect()}
    assert rows[2]["married"] is False
    assert rows[2]["total_flights"] == 0


def test_segmentation_rejects_unknown_method(spark):
    with pytest.raises(ValueError):
        SegmentationModel().fit_predict(spark.range(1), method="spectral")


def test_silver_needs_a_completion_record(spark, scratch):
    users = spark.createDataFrame([user(1)], USER_SCHEMA)
    sessions = spark.createDataFrame([session("s1", 1, "2023-02-01", flight=True, trip="t")],
                                     SESSION_SCHEMA)
    root = f"file://{scratch}/silver"
    # A stopped write: tables without a record are ignored.
    users.write.parquet(f"{root}/runs/00000000-stopped/users")
    with pytest.raises(FileNotFoundError):
        read_silver(spark, root)
    calls = []

    def loader():
        calls.append(1)
        return RawTables(users, sessions)

    first = flows.load_or_build_silver(spark, root, loader)
    assert calls == [1] and first.sessions.count() == 1 and first.flights is None
    flows.load_or_build_silver(spark, root, loader)
    assert calls == [1]
    flows.load_or_build_silver(spark, root, loader, refresh=True)
    assert calls == [1, 1]


def test_silver_keeps_timestamps_local(spark, scratch):
    sessions = spark.createDataFrame([session("s1", 1, "2023-01-04 00:30:00+02:00")], SESSION_SCHEMA)
    users = spark.createDataFrame([user(1)], USER_SCHEMA)
    root = f"file://{scratch}/silver"
    write_silver(spark, {"users": C.parse_users(users), "sessions": C.parse_sessions(sessions)}, root)
    cohort, record = read_silver(spark, root)
    start = cohort.sessions.first()["session_start"]
    assert str(start) == "2023-01-04 00:30:00"
    assert dict(cohort.sessions.dtypes)["session_start"] == "timestamp_ntz"
    assert {r["table_name"] for r in record.collect()} == {"users", "sessions"}


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    rows = [session(f"s{i}", i % 3, f"2023-02-{i + 1:02d} 10:00:00", flight=i % 2 == 0,
                    trip=f"t{i}") for i in range(6)]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    df.limit(3).coalesce(1).write.parquet(os.path.join(incoming, "part1"))
    source = (f"file://{incoming}/*", None)
    out, ckpt = f"file://{scratch}/out", f"file://{scratch}/ckpt"
    first = S.sessions_to_silver(spark, source, out, ckpt).count()
    assert first == 3
    again = S.sessions_to_silver(spark, source, out, ckpt).count()
    assert again == 3
    df.subtract(df.limit(3)).coalesce(1).write.parquet(os.path.join(incoming, "part2"))
    assert S.sessions_to_silver(spark, source, out, ckpt).count() == 6


def test_stream_membership_emits_each_account_once(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    spark.createDataFrame(
        [session("a", 1, "2023-02-01"), session("b", 2, "2023-02-01", hotel=True, trip="h")],
        SESSION_SCHEMA,
    ).coalesce(1).write.parquet(os.path.join(incoming, "p1"))
    source = (f"file://{incoming}/*", None)
    out, ckpt = f"file://{scratch}/members", f"file://{scratch}/ckpt"
    assert sorted(r[0] for r in S.running_cohort_membership(spark, source, out, ckpt).collect()) == [2]
    spark.createDataFrame(
        [session("c", 1, "2023-02-02"), session("d", 2, "2023-02-03")], SESSION_SCHEMA
    ).coalesce(1).write.parquet(os.path.join(incoming, "p2"))
    got = [r[0] for r in S.running_cohort_membership(spark, source, out, ckpt).collect()]
    assert sorted(got) == [1, 2]


def test_odd_rows_feature_table_has_one_row_per_account(spark, odd_dir):
    from wayfinder.plans.feature_jobs import user_features

    features = user_features(spark, odd_dir)
    assert features.count() == features.select("user_id").distinct().count()
    nulls = features.select(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in features.columns]
    ).first()
    assert all(v == 0 for v in nulls)
    assert math.isfinite(features.agg(F.sum("avg_clicks")).first()[0])


def test_running_activity_keeps_the_newest_count_per_account(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    first = [session("a", 1, "2023-02-01"), session("b", 2, "2023-02-01", flight=True, trip="t")]
    second = [session("c", 1, "2023-02-02", hotel=True, trip="h"), session("d", 3, "2023-02-02")]
    spark.createDataFrame(first, SESSION_SCHEMA).coalesce(1).write.parquet(f"{incoming}/p1")
    source = (f"file://{incoming}/*", None)
    out, ckpt = f"file://{scratch}/activity", f"file://{scratch}/ckpt"
    S.running_user_activity(spark, source, out, ckpt)
    spark.createDataFrame(second, SESSION_SCHEMA).coalesce(1).write.parquet(f"{incoming}/p2")
    got = {r["user_id"]: tuple(r)[1:] for r in S.running_user_activity(spark, source, out, ckpt).collect()}
    assert got == {1: (2, 0, 1), 2: (1, 1, 0), 3: (1, 0, 0)}
