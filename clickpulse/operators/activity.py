"""Active-user metrics: daily, weekly, monthly, rolling, retention and approximate counts.

Distinct counts run as Spark's two-phase distinct aggregation: rows are first
reduced to distinct (group, key) pairs with map-side partial aggregation, then
counted per group from per-partition partial counts.  No group is ever
collected in one task, however hot a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import (
    epoch_of_wall_clock,
    local_date,
    month_label,
    ntz_epoch_seconds,
    session_id,
    wall_clock,
    week_start,
)
from clickpulse.operators.events import T_COL, valid_times
from clickpulse.operators.sessionize import CELL, NO_CELL, START, cell_of, gap_seconds_of, session_cells
from clickpulse.operators.sessions import weekly_activity

# Relative standard deviation asked of HyperLogLog++ for approximate counts;
# 1% keeps every estimate well inside a 5% error bound.
APPROX_RSD = 0.01


def _valid_days(raw: DataFrame, zone: str) -> DataFrame:
    return valid_times(raw).select("user_id", local_date(T_COL, zone).alias("event_date"))


def monthly_active_users(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct users per local calendar month 'yyyy-MM'."""
    d = _valid_days(raw, zone)
    return d.groupBy(month_label("event_date").alias("month")).agg(F.count_distinct("user_id").alias("mau_users"))


def user_days(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct (user, local day) pairs of valid rows."""
    return _valid_days(raw, zone).distinct()


def rolling_active_users(raw: DataFrame, days: int = 7, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For every local day from the first to the last active day, distinct users of the last ``days`` days.

    Each distinct (user, day) pair is copied to the ``days`` days whose window
    holds it, then counted per day with a distinct aggregate.  Days without
    any user in their window appear with 0 from a calendar spine.
    """
    pairs = user_days(raw, zone)
    spread = pairs.select(
        "user_id", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("day")
    )
    bounds = pairs.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    counts = spread.groupBy(F.col("day").alias("event_date")).agg(F.count_distinct("user_id").alias("users_7d"))
    return spine.join(counts, "event_date", "left").select(
        "event_date", F.coalesce("users_7d", F.lit(0)).cast("long").alias("users_7d")
    )


def user_weeks(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct (user, Monday week start date) pairs of valid rows."""
    d = _valid_days(raw, zone)
    return d.select("user_id", F.trunc("event_date", "week").alias("week")).distinct()


def weekly_new_users(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local week: active users, users whose first valid row is in it, and the rest."""
    uw = user_weeks(raw, zone)
    first = uw.groupBy("user_id").agg(F.min("week").alias("week"))
    new = first.groupBy("week").agg(F.count(F.lit(1)).alias("new_users"))
    active = uw.groupBy("week").agg(F.count(F.lit(1)).alias("active_users"))
    out = active.join(new, "week", "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("long"))
    return out.select(
        F.date_format("week", "yyyy-MM-dd").alias("week_start_kst"),
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
    )


def weekly_cohort_retention(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Users grouped by the local week of their first valid event, and how many are active each later week.

    ``week_offset`` counts weeks since the cohort week (0 is the cohort week,
    where every cohort user is active).  Built from distinct (user, week)
    pairs and one per-user minimum, joined on the user.
    """
    uw = user_weeks(raw, zone)
    first = uw.groupBy("user_id").agg(F.min("week").alias("cohort"))
    tagged = uw.join(first, "user_id", "inner").withColumn(
        "week_offset", (F.datediff("week", "cohort") / 7).cast("int")
    )
    active = tagged.groupBy("cohort", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort", "inner").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
        "week_offset",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("active_share"),
    )


def weekly_retention(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local week: active users, those active again the next week, and the share.

    An equi-join of distinct (user, week) pairs to themselves shifted by seven
    days: each pair meets at most one partner, so nothing multiplies.
    """
    uw = user_weeks(raw, zone)
    nxt = uw.select("user_id", F.date_sub("week", 7).alias("week"), F.lit(1).alias("_again"))
    joined = uw.join(nxt, ["user_id", "week"], "left")
    agg = joined.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"), F.count("_again").alias("retained_users")
    )
    return agg.select(
        F.date_format("week", "yyyy-MM-dd").alias("week_start_kst"),
        "active_users",
        "retained_users",
        (F.col("retained_users") / F.col("active_users")).cast("double").alias("retention"),
    )


def approx_daily_users(raw: DataFrame, zone: str = DEFAULT_ZONE, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct users per local day (HyperLogLog++)."""
    d = _valid_days(raw, zone)
    return d.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))


def late_affected_days(late: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local days holding valid late rows: late row count and distinct users."""
    d = _valid_days(late, zone)
    return d.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("user_id").alias("users")
    )


# --- the shared events table ---------------------------------------------------


def events_times(events: DataFrame) -> DataFrame:
    """(``user_id``, ``_t``) of the shared events table, its zone-less ``ts`` read as UTC.

    Times are truncated to whole seconds; rows without a time or user are
    dropped, repeated rows and event ids are kept.
    """
    return events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", ntz_epoch_seconds("ts").alias(T_COL)
    )


def weekly_activity_from_events(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Weekly users and sessions from the shared events table."""
    gap = gap_seconds_of(gap_minutes)
    cells = session_cells(events_times(events), gap, split_by={"event_date": local_date(T_COL, zone)})
    return weekly_activity(cells.withColumn("session_id", session_id("user_id", START)))


# --- the curated table ---------------------------------------------------------


def in_date_range(curated: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ``event_date`` lies in [start, end]; a partition filter on the table."""
    out = curated
    if start is not None:
        out = out.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("event_date") <= F.lit(end).cast("date"))
    return out


def check_range(start: str | None, end: str | None) -> None:
    """Reject a report range whose end precedes its start."""
    import datetime as _dt

    if start is not None and end is not None:
        if _dt.date.fromisoformat(end) < _dt.date.fromisoformat(start):
            raise ValueError(f"report range ends ({end}) before it starts ({start})")


def weekly_report(
    curated: DataFrame, start: str | None = None, end: str | None = None, show_weeks: int | None = None
) -> DataFrame:
    """Weekly active users and sessions over a date range of the curated table.

    One pruned scan and one aggregate give both distinct counts.  Weeks are
    Monday-start, labelled 'yyyy-MM-dd'; edge weeks are partial and empty
    weeks absent.  Sorted by week; the query itself is not capped, and
    ``show_weeks`` keeps only the first weeks for display.
    """
    check_range(start, end)
    rows = in_date_range(curated, start, end)
    report = (
        rows.groupBy(week_start("event_date").alias("week_start_kst"))
        .agg(F.count_distinct("user_id").alias("wau_users"), F.count_distinct("session_id").alias("wau_sessions"))
        .orderBy("week_start_kst")
    )
    return report.limit(show_weeks) if show_weeks is not None else report


def wau_by_user(curated: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct users per Monday-start week over a date range, sorted by week."""
    check_range(start, end)
    rows = in_date_range(curated, start, end)
    return (
        rows.groupBy(week_start("event_date").alias("week_start_kst"))
        .agg(F.count_distinct("user_id").alias("wau_users"))
        .orderBy("week_start_kst")
    )


def wau_by_session(curated: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct sessions per Monday-start week over a date range, sorted by week."""
    check_range(start, end)
    rows = in_date_range(curated, start, end)
    return (
        rows.groupBy(week_start("event_date").alias("week_start_kst"))
        .agg(F.count_distinct("session_id").alias("wau_sessions"))
        .orderBy("week_start_kst")
    )


def weekly_visits_per_user(curated: DataFrame) -> DataFrame:
    """Weekly users, sessions and sessions per active user."""
    wk = curated.groupBy(week_start("event_date").alias("week_start_kst")).agg(
        F.count_distinct("user_id").alias("wau_users"), F.count_distinct("session_id").alias("wau_sessions")
    )
    return wk.withColumn("visits_per_user", F.try_divide("wau_sessions", "wau_users").cast("double"))


def sessions_per_user(curated: DataFrame) -> DataFrame:
    """Distinct sessions and rows of each user in the curated table."""
    return curated.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("events")
    )


def week_labels(curated: DataFrame) -> DataFrame:
    """Each local day present in the curated table with its Monday week label."""
    return curated.select("event_date").distinct().select("event_date", week_start("event_date").alias("week_start_kst"))


def approx_weekly_users(curated: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct users per week (HyperLogLog++), for cheap dashboards."""
    return curated.groupBy(week_start("event_date").alias("week_start_kst")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")
    )


def approx_weekly_sessions(curated: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct sessions per week (HyperLogLog++)."""
    return curated.groupBy(week_start("event_date").alias("week_start_kst")).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("est_sessions")
    )


def session_id_drift(curated: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per stored day: rows, and rows whose stored session id differs from re-sessionizing the stored rows.

    The stored (user, time) pairs are sessionized again with the given gap;
    days loaded in pieces without enough lookback, or with another gap, show
    drift.  Work is the cell pass over two stored columns plus one join of the
    distinct (user, second, id) table; rows are never sorted per user.
    """
    gap = gap_seconds_of(gap_minutes)
    times = curated.select("user_id", F.unix_seconds("event_time_utc").alias(T_COL))
    cells = session_cells(times, gap).select("user_id", CELL, START)
    stored = curated.groupBy("event_date", "user_id", F.unix_seconds("event_time_utc").alias(T_COL), "session_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    key = F.coalesce(cell_of(T_COL, gap), F.lit(NO_CELL))
    joined = stored.withColumn(CELL, key).join(cells, ["user_id", CELL], "inner")
    drifted = ~F.col("session_id").eqNullSafe(session_id("user_id", START))
    return joined.groupBy("event_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(drifted, F.col("_n")).otherwise(0)).cast("long").alias("drifted_rows"),
    )


def curated_consistency(curated: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows of the curated table whose derived columns disagree with their own values.

    Four checks, each always reported: 'session_id' (id vs user and session
    start), 'kst_shift' (local time vs instant), 'event_date' (day vs local
    time) and 'start_order' (session start after the event).
    """
    start_epoch = epoch_of_wall_clock("session_start_kst", zone)
    expected_id = session_id("user_id", start_epoch)
    checks = {
        "session_id": ~F.col("session_id").eqNullSafe(expected_id),
        "kst_shift": ~F.col("event_time_kst").eqNullSafe(wall_clock(F.unix_seconds("event_time_utc"), zone)),
        "event_date": ~F.col("event_date").eqNullSafe(F.to_date("event_time_kst")),
        "start_order": F.coalesce(F.col("session_start_kst") > F.col("event_time_kst"), F.lit(False)),
    }
    sums = curated.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return sums.selectExpr(f"stack({len(checks)}, {stack}) as (check, violations)")
