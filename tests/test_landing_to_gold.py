"""The job from source tables over CSV exports and silver to gold, and its options."""

from __future__ import annotations

import duckdb
import pytest

from tests.oracle import TABLES, assert_same_rows
from wayfinder.operators.features import filled_features
from wayfinder.plans import feature_jobs, flows, storage_jobs
from wayfinder.schemas import FEATURE_COLUMNS, FLIGHTS_COLUMNS, HOTELS_COLUMNS, SESSIONS_COLUMNS, USERS_COLUMNS
from wayfinder.sources.layers import _children
from wayfinder.sources.tables import RawTables

EXTRACTS = {
    "app_users": storage_jobs.EXTRACT_USERS_SQL,
    "web_sessions": storage_jobs.EXTRACT_SESSIONS_SQL,
    "flight_bookings": storage_jobs.EXTRACT_FLIGHTS_SQL,
    "hotel_stays": storage_jobs.EXTRACT_HOTELS_SQL,
}


def extracted(folder: str, out: str) -> str:
    """The exported tables by SQL, as the feature statement expects its input."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, sql in EXTRACTS.items():
        text = "* REPLACE (strftime(sign_up_date, '%Y-%m-%d %H:%M:%S') AS sign_up_date)" if name == "app_users" else "*"
        con.execute(f"COPY (SELECT {text} FROM ({sql})) TO '{out}/{name}.parquet' (FORMAT parquet)")
    return out


def test_signup_cohort_from_tables_to_gold(spark, medium_dir, scratch, tmp_path):
    root = f"{scratch}/run"
    gold = storage_jobs.segment_signup_cohort(spark, medium_dir, root)
    assert_same_rows(gold.select(*FEATURE_COLUMNS), extracted(medium_dir, str(tmp_path)), feature_jobs.USER_FEATURES_SQL)
    rows = {r["user_id"]: r for r in gold.collect()}
    assert {r["cluster_id"] for r in rows.values()} == {0, 1, 2}
    for report in ("cluster_stats", "cluster_profile", "perk_metrics", "quality"):
        assert spark.read.parquet(f"{root}/gold/reports/{report}").count() > 0

    # Without its source tables, a second run has only the finished silver to go by.
    again = storage_jobs.segment_signup_cohort(spark, f"{scratch}/nowhere", root)
    assert {r["user_id"]: r for r in again.collect()} == rows
    assert len(_children(spark, f"{root}/silver/completed")) == 1


def raw_tables(spark, start="2023-02-01 10:00:00", nights=("2023-03-01 12:00:00", "2023-03-04 12:00:00")) -> RawTables:
    """One made-up account with a visit without a trip id, and bookings without one."""
    def table(columns, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], ", ".join(f"{c} {t}" for c, t in columns))

    visit = {"session_id": "a", "user_id": 1, "session_start": start, "flight_booked": True, "hotel_booked": True, "cancellation": False}
    return RawTables(
        table(USERS_COLUMNS, {"user_id": 1, "sign_up_date": "2022-02-01", "home_city": 'Öst "by"\nline, two '}),
        table(SESSIONS_COLUMNS, visit, visit | {"session_id": "b", "trip_id": "t"}),
        table(FLIGHTS_COLUMNS, {"trip_id": "t", "seats": 1}, {"seats": 4}),
        table(HOTELS_COLUMNS, {"check_in_time": nights[0], "check_out_time": nights[1], "hotel_per_room_usd": 9.0}),
    )


def test_stopped_run_goes_on_from_its_exports(spark, scratch):
    raw = raw_tables(spark)
    tables = {"users": raw.users, "sessions": raw.sessions, "flights": raw.flights}
    first = flows.exported_tables(spark, scratch, lambda: tables)
    assert first.hotels is None and first.users.first() == raw.users.first()
    again = flows.exported_tables(spark, scratch, lambda: pytest.fail("exported twice"))
    assert set(again.sessions.collect()) == set(raw.sessions.collect())


def test_missing_sessions_export_is_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match="sessions"):
        flows.exported_tables(spark, scratch, lambda: {"users": raw_tables(spark).users})


@pytest.mark.parametrize("match,seats,nights", [(False, 1.0, 0.0), (True, 2.5, 3.0)])
def test_missing_trip_ids_match_on_request(spark, scratch, match, seats, nights):
    options = flows.RawOptions(match_missing_trips=match)
    silver = flows.load_or_build_silver(spark, scratch, lambda: raw_tables(spark), options=options)
    row = filled_features(silver).first()
    assert (row["seats"], row["nights"]) == (seats, nights)


def test_strict_runs_stop_on_unreadable_times(spark, scratch):
    bad = raw_tables(spark, nights=("2023-02-30 12:00:00", "N/A"))
    with pytest.raises(ValueError, match=r"hotel_stays.check_in_time \(1 rows\)$"):
        flows.build_silver_layer(spark, bad, scratch, flows.RawOptions(strict=True))
    flows.build_silver_layer(spark, bad, scratch)
    flows.build_silver_layer(spark, raw_tables(spark), scratch, flows.RawOptions(strict=True))
