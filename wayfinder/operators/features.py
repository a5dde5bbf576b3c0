"""One row of behavioural features per cohort account.

Three per-account aggregates (sessions; flights through the sessions that
carry their trip; hotels likewise) are left-joined onto the account profile,
missing values are filled with zero (or false for flags), four heavy-tailed
columns are capped at their 1% and 99% quantiles, and the cancellation rate
is derived.

Every aggregate is keyed by ``user_id`` and hash-partitioned on it, so the
three left joins onto the profile reuse that partitioning and need no
further exchange.  Trips are deliberately not de-duplicated: a trip seen in
a booking and a cancellation visit weighs twice in the flight and hotel
means, as the business definition of these metrics requires.  Those means
are computed from per-trip sums and per-(account, trip) visit counts, so a
trip with many visits or many repeated booking rows never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfinder.operators.cohort import DEFAULT_RULES, CohortRules, CohortTables, active_sessions
from wayfinder.operators.hotels import clean_hotels
from wayfinder.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from wayfinder.schemas import (
    CAPPED_FEATURES,
    FLIGHT_METRIC_COLUMNS,
    HOTEL_METRIC_COLUMNS,
    PROFILE_COLUMNS,
    SESSION_METRIC_COLUMNS,
)
from wayfinder.session import materialize
from wayfinder.sources.tables import RawTables


def user_profile(users_of_cohort: DataFrame) -> DataFrame:
    """Household and home-airport attributes, one row per account."""
    return users_of_cohort.select(*PROFILE_COLUMNS).dropDuplicates(["user_id"])


def _flag(c: str) -> Column:
    return F.col(c).cast("int")


def session_metrics(sessions_of_cohort: DataFrame) -> DataFrame:
    """Per account: session count, mean clicks, cancellations, discount share, bookings."""
    return sessions_of_cohort.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"),
        F.avg("page_clicks").alias("avg_clicks"),
        F.count_if(F.col("cancellation")).alias("total_cancellations"),
        F.avg(_flag("flight_discount")).alias("flight_discount"),
        F.count_if(F.col("flight_booked")).alias("total_flights"),
        F.count_if(F.col("hotel_booked")).alias("hotel_booked"),
    )


def session_flights(sessions_of_cohort: DataFrame, flights_of_cohort: DataFrame) -> DataFrame:
    """Every (session, flight) pair sharing a non-null trip_id: flights get an owner."""
    s = sessions_of_cohort.select("user_id", "session_id", "trip_id")
    f = flights_of_cohort.select("trip_id", "checked_bags", "base_fare_usd", "seats")
    return s.join(f, "trip_id", "inner").select(
        "user_id", "session_id", "trip_id", "checked_bags", "base_fare_usd", "seats"
    )


def session_hotels(sessions_of_cohort: DataFrame, hotels_of_cohort: DataFrame) -> DataFrame:
    """Every (session, repaired hotel) pair sharing a non-null trip_id."""
    s = sessions_of_cohort.select("user_id", "session_id", "trip_id")
    h = hotels_of_cohort.select("trip_id", "nights", "hotel_per_room_usd")
    return s.join(h, "trip_id", "inner").select(
        "user_id", "session_id", "trip_id", "nights", "hotel_per_room_usd"
    )


def flight_metrics(pairs: DataFrame) -> DataFrame:
    """Per account: mean checked bags, fare and seats over its session-flight pairs."""
    return pairs.groupBy("user_id").agg(
        F.avg("checked_bags").alias("checked_bags"),
        F.avg("base_fare_usd").alias("avg_flight_fare"),
        F.avg("seats").alias("seats"),
    )


def hotel_metrics(pairs: DataFrame) -> DataFrame:
    """Per account: mean recomputed nights and room price over its session-hotel pairs."""
    return pairs.groupBy("user_id").agg(
        F.avg("nights").alias("nights"),
        F.avg("hotel_per_room_usd").alias("avg_hotel_price"),
    )


def _weighted_sums(
    sessions_of_cohort: DataFrame,
    bookings: DataFrame,
    measures: dict[str, str],
    match_missing: bool = False,
    keys: tuple[str, ...] = ("user_id",),
) -> DataFrame:
    """Per account, the sum (``s_``) and number (``n_``) of each measure over its (session, booking) pairs.

    Every pair of one trip shares that trip's bookings, so both sides are reduced per trip
    first: bookings to per-trip sums and counts of each measure, sessions to
    per-(account, trip) counts.  The join then meets one row per trip on the
    booking side, however many sessions or repeated booking rows a trip has.
    """
    known = F.lit(True) if match_missing else F.col("trip_id").isNotNull()
    per_trip = bookings.where(known).groupBy(F.col("trip_id").alias("booked_trip")).agg(
        *[F.sum(F.col(src).cast("double")).alias(f"s_{out}") for out, src in measures.items()],
        *[F.count(src).alias(f"n_{out}") for out, src in measures.items()],
    )
    visits = (
        sessions_of_cohort.where(known)
        .groupBy(*keys, "trip_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    trip, booked = F.col("trip_id"), F.col("booked_trip")
    joined = visits.join(per_trip, trip.eqNullSafe(booked) if match_missing else trip == booked)
    return joined.groupBy(*keys).agg(
        *[F.sum(F.col("visits") * F.col(f"{part}_{out}")).alias(f"{part}_{out}") for out in measures for part in "sn"]
    )


def _means(measures: Iterable[str]) -> list[Column]:
    """The means of sums and numbers named as by :func:`_weighted_sums`."""
    return [F.when(F.col(f"n_{out}") > 0, F.col(f"s_{out}") / F.col(f"n_{out}")).alias(out) for out in measures]


FLIGHT_MEASURES = {"checked_bags": "checked_bags", "avg_flight_fare": "base_fare_usd", "seats": "seats"}
HOTEL_MEASURES = {"nights": "nights", "avg_hotel_price": "hotel_per_room_usd"}


def flight_metrics_of(
    sessions_of_cohort: DataFrame, flights_of_cohort: DataFrame, match_missing: bool = False
) -> DataFrame:
    """:func:`flight_metrics` of the session-flight pairs, computed from per-trip aggregates."""
    sums = _weighted_sums(sessions_of_cohort, flights_of_cohort, FLIGHT_MEASURES, match_missing)
    return sums.select("user_id", *_means(FLIGHT_MEASURES))


def hotel_metrics_of(
    sessions_of_cohort: DataFrame, hotels_of_cohort: DataFrame, match_missing: bool = False
) -> DataFrame:
    """:func:`hotel_metrics` of the session-hotel pairs, computed from per-trip aggregates."""
    sums = _weighted_sums(sessions_of_cohort, hotels_of_cohort, HOTEL_MEASURES, match_missing)
    return sums.select("user_id", *_means(HOTEL_MEASURES))


def assemble_features(
    profile: DataFrame,
    sessions_m: DataFrame,
    flights_m: DataFrame | None = None,
    hotels_m: DataFrame | None = None,
) -> DataFrame:
    """Left-join the metric tables onto the profile; absent tables add no columns."""
    out = profile.join(sessions_m, "user_id", "left")
    columns = PROFILE_COLUMNS + SESSION_METRIC_COLUMNS
    if flights_m is not None:
        out = out.join(flights_m, "user_id", "left")
        columns += FLIGHT_METRIC_COLUMNS
    if hotels_m is not None:
        out = out.join(hotels_m, "user_id", "left")
        columns += HOTEL_METRIC_COLUMNS
    return out.select(*columns)


def fill_missing(features: DataFrame) -> DataFrame:
    """Nulls become 0 in numeric columns and false in flag columns; types are kept."""
    out = []
    for name, kind in features.dtypes:
        if name in ("user_id", "month"):
            out.append(F.col(name))
        elif kind == "boolean":
            out.append(F.coalesce(F.col(name), F.lit(False)).alias(name))
        else:
            out.append(F.coalesce(F.col(name), F.lit(0).cast(kind)).alias(name))
    return features.select(*out)


def clip(c: str, lower: float | None, upper: float | None) -> Column:
    """``c`` limited to [lower, upper]; a null value stays null."""
    x = F.col(c)
    capped = x
    if lower is not None:
        capped = F.greatest(capped, F.lit(float(lower)))
    if upper is not None:
        capped = F.least(capped, F.lit(float(upper)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(capped).alias(c)


def winsorize(
    features: DataFrame,
    bounds: dict[tuple[str, float], float | None],
    columns: list[str],
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Cap ``columns`` at their bounds, keeping every row; other columns pass unchanged."""
    present = [c for c in columns if c in features.columns]
    return features.select(
        *[
            clip(c, bounds.get((c, lower)), bounds.get((c, upper))) if c in present else F.col(c)
            for c in features.columns
        ]
    )


def capping_bounds(
    filled: DataFrame,
    columns: list[str],
    lower: float = 0.01,
    upper: float = 0.99,
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    present = [c for c in columns if c in filled.columns]
    if not present:
        return {}
    compute = exact_quantiles if exact else approx_quantiles
    return compute(filled, present, [lower, upper], accuracy)


def with_cancellation_rate(features: DataFrame) -> DataFrame:
    """Add cancellations per session (0 for an account without sessions)."""
    rate = F.when(
        F.col("n_sessions") > 0, F.col("total_cancellations") / F.col("n_sessions")
    ).otherwise(F.lit(0.0))
    return features.withColumn("cancellation_rate", rate.cast("double"))


def filled_features(cohort: CohortTables) -> DataFrame:
    """Profile plus metrics with missing values filled, before capping."""
    profile = user_profile(cohort.users)
    sessions_m = session_metrics(cohort.sessions)
    sessions, alike = cohort.sessions, cohort.match_missing_trips
    flights_m = None if cohort.flights is None else flight_metrics_of(sessions, cohort.flights, alike)
    hotels_m = None if cohort.hotels is None else hotel_metrics_of(sessions, cohort.hotels, alike)
    return fill_missing(assemble_features(profile, sessions_m, flights_m, hotels_m))


def _qualifies(rules: CohortRules) -> Column:
    """The cohort rule as a predicate over the session metrics."""
    return (
        (F.col("n_sessions") > rules.min_sessions)
        | (F.col("total_flights") > rules.min_flights)
        | (F.col("hotel_booked") > rules.min_hotels)
    )


def filled_features_of_raw(raw: RawTables, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """:func:`filled_features` of the cohort, straight from the raw tables.

    The metrics that decide who is in the cohort are features anyway, so the in-window sessions
    are grouped by account once and the rule is applied to the result; a second grouping, by
    account and trip, serves flights and hotels alike.  Both are aggregated before they move, so
    an account with a large share of all sessions is no more work than another.
    """
    active = active_sessions(raw.sessions, rules).where(F.col("user_id").isNotNull())
    members = session_metrics(active).where(_qualifies(rules))
    out = user_profile(raw.users).join(members, "user_id")
    columns = PROFILE_COLUMNS + SESSION_METRIC_COLUMNS
    if raw.flights is not None:
        out = out.join(flight_metrics_of(active, raw.flights), "user_id", "left")
        columns = columns + FLIGHT_METRIC_COLUMNS
    if raw.hotels is not None:
        out = out.join(hotel_metrics_of(active, clean_hotels(raw.hotels)), "user_id", "left")
        columns = columns + HOTEL_METRIC_COLUMNS
    return fill_missing(out.select(*columns))


def filled_features_by_month(raw: RawTables, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """:func:`filled_features_of_raw` as it stood at the end of each ``month`` with an active session.

    Every feature comes from sums over an account's sessions, so these are taken once for each
    month and added up from month to month; the tables are not read again for every month.
    """
    month = F.trunc(F.to_date("session_start"), "month")
    active = active_sessions(raw.sessions, rules).withColumn("month", month)
    months = [row["month"] for row in active.select("month").distinct().orderBy("month").collect()]
    active = active.where(F.col("user_id").isNotNull())
    keys = ("user_id", "month")
    means = {"avg_clicks": F.col("page_clicks"), "flight_discount": _flag("flight_discount")}
    sums = active.groupBy(*keys).agg(
        F.count("session_id").alias("n_sessions"),
        F.count_if(F.col("cancellation")).alias("total_cancellations"),
        F.count_if(F.col("flight_booked")).alias("total_flights"),
        F.count_if(F.col("hotel_booked")).alias("hotel_booked"),
        *[F.sum(c).alias(f"s_{out}") for out, c in means.items()],
        *[F.count(c).alias(f"n_{out}") for out, c in means.items()],
    )
    columns, measures = PROFILE_COLUMNS + SESSION_METRIC_COLUMNS, list(means)
    if raw.flights is not None:
        sums = sums.join(_weighted_sums(active, raw.flights, FLIGHT_MEASURES, keys=keys), list(keys), "left")
        columns, measures = columns + FLIGHT_METRIC_COLUMNS, measures + list(FLIGHT_MEASURES)
    if raw.hotels is not None:
        sums = sums.join(_weighted_sums(active, clean_hotels(raw.hotels), HOTEL_MEASURES, keys=keys), list(keys), "left")
        columns, measures = columns + HOTEL_METRIC_COLUMNS, measures + list(HOTEL_MEASURES)
    so_far = Window.partitionBy("user_id").orderBy("month")
    totals = [c for c in sums.columns if c not in keys]
    known = sums.select(
        "user_id", F.col("month").alias("since"), F.lead("month").over(so_far).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in totals],
    ).where(_qualifies(rules))
    # An account's sums hold until its next month with a session.
    listed = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    holds = F.filter(listed, lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    known = known.select("*", *_means(measures)).withColumn("month", F.explode(holds))
    return fill_missing(user_profile(raw.users).join(known, "user_id").select("month", *columns))


def engineer_features(
    cohort: CohortTables,
    capped: list[str] = CAPPED_FEATURES,
    lower: float = 0.01,
    upper: float = 0.99,
    exact_bounds: bool = True,
) -> DataFrame:
    """The feature table: fill, cap ``capped`` at their quantile bounds, add the rate.

    The filled table is cut from its lineage once (it feeds the bounds and
    the capped output), so the cohort build runs a single time.
    """
    if cohort.sessions is None:
        raise ValueError("the sessions table is required to build features")
    return finished_features(filled_features(cohort), capped, lower, upper, exact_bounds)


def finished_features(
    filled: DataFrame,
    capped: list[str] = CAPPED_FEATURES,
    lower: float = 0.01,
    upper: float = 0.99,
    exact_bounds: bool = True,
) -> DataFrame:
    """Filled features with ``capped`` at their quantile bounds and the cancellation rate."""
    filled = materialize(filled)
    bounds = capping_bounds(filled, capped, lower, upper, exact_bounds)
    return with_cancellation_rate(winsorize(filled, bounds, capped, lower, upper))
