"""Evidence for perks against all pairs of accounts, its resampling, and segments over time."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from wayfinder.functions.timestamps import local_timestamp
from wayfinder.operators.features import filled_features_by_month, filled_features_of_raw
from wayfinder.operators.perk_evidence import compare_perks
from wayfinder.operators.reports import PERKS, perk_metric_ci
from wayfinder.schemas import RAW_TABLES
from wayfinder.sources.tables import RawTables

METRICS = [m for m, _ in PERKS]


def _segments(spark, rows):
    columns = ", ".join(f"{m} double" for m in METRICS)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"user_id long, cluster_id int, {columns}")


def test_perk_evidence_counts_every_pair(spark):
    random = np.random.default_rng(3)
    # The last metric is the same for everyone.
    rows = [(int(c), *map(float, random.integers(0, top, 4)), 7.0) for top in (4, 90) for c in random.integers(-1, 3, 40)]
    found = {(r["cluster_id"], r["metric"]): r for r in compare_perks(_segments(spark, rows)).collect()}
    assert len(found) == 4 * len(METRICS)
    for (cluster, metric), row in found.items():
        at = 1 + METRICS.index(metric)
        inside, outside = ([r[at] for r in rows if (r[0] == cluster) == own] for own in (True, False))
        a, b, n = len(inside), len(outside), len(rows)
        share = sum((x > y) + (x == y) / 2 for x in inside for y in outside) / (a * b)
        assert (row["accounts"], row["others"]) == (a, b)
        assert row["superiority"] == pytest.approx(share)
        counts = np.unique([r[at] for r in rows], return_counts=True)[1]
        s = math.sqrt(a * b / 12 * (n + 1 - sum(int(t) ** 3 - int(t) for t in counts) / (n * (n - 1))))
        assert row["z_score"] == (pytest.approx((share - 0.5) * a * b / s) if metric != METRICS[-1] else None)


def test_perk_evidence_without_others(spark):
    rows = compare_perks(_segments(spark, [(1, *[2.0] * 5), (1, *[3.0] * 5)])).collect()
    assert [(r["others"], r["superiority"], r["z_score"]) for r in rows] == [(0, None, None)] * 5
    assert compare_perks(_segments(spark, [])).count() == 0


def test_bootstrap_interval_fits_the_standard_error(spark):
    values = np.random.default_rng(8).exponential(10, (3000, 5))
    rows = [(int(i % 2), *map(float, v)) for i, v in enumerate(values)] + [(5, *[4.0] * 5)]
    for row in perk_metric_ci(_segments(spark, rows)).collect():
        if row["cluster_id"] == 5:
            assert row["lower"] == row["upper"] == 4
            continue
        own = values[row["cluster_id"] :: 2, METRICS.index(row["metric"])]
        error = 1.96 * own.std() / math.sqrt(len(own))
        assert row["lower"] == pytest.approx(own.mean() - error, abs=0.25 * error)
        assert row["upper"] == pytest.approx(own.mean() + error, abs=0.25 * error)


def test_features_by_month_equal_those_of_the_sessions_until_then(spark):
    random = np.random.default_rng(5)

    def table(name, rows):
        columns = RAW_TABLES[name]
        full = [tuple(row.get(c) for c, _ in columns) for row in rows]
        return spark.createDataFrame(full, ", ".join(f"{c} {kind}" for c, kind in columns))

    sessions = [
        {
            "session_id": str(i), "user_id": int(random.integers(1, 30)) if i % 20 else None,
            "trip_id": f"t{random.integers(40)}" if i % 3 else None,
            "session_start": f"2023-{random.choice([1, 2, 5, 12]):02}-{random.integers(1, 29):02} 10:00:00",
            "flight_discount": [True, False, None][i % 3], "flight_booked": i % 7 == 0, "hotel_booked": i % 11 == 0,
            "page_clicks": int(random.integers(50)) if i % 5 else None, "cancellation": i % 13 == 0,
        }
        for i in range(120)
    ]
    flights = [{"trip_id": f"t{i % 30}", "seats": i % 4, "checked_bags": i % 3 or None, "base_fare_usd": 1.5 * i} for i in range(45)]
    hotels = [
        {"trip_id": f"t{i}", "check_in_time": "2023-06-01 12:00:00", "check_out_time": f"2023-06-{1 + i % 9:02} 10:00:00", "hotel_per_room_usd": 9.0 * i}
        for i in range(20, 50)
    ]
    raw = RawTables(
        table("app_users", [{"user_id": i} for i in range(1, 25)]), table("web_sessions", sessions),
        table("flight_bookings", flights), table("hotel_stays", hotels),
    )
    found = {}
    for month, user, *features in filled_features_by_month(raw).collect():
        found.setdefault(month, {})[user] = features
    assert [m.month for m in sorted(found)] == [1, 2, 5, 12]
    for month in found:
        until = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        known = replace(raw, sessions=raw.sessions.where(local_timestamp("session_start") < str(until)))
        expected = {user: features for user, *features in filled_features_of_raw(known).collect()}
        assert found[month].keys() == expected.keys()
        for user, features in expected.items():
            assert found[month][user] == pytest.approx(features)
