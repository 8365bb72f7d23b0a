"""Session-level reports over raw events.

All of them aggregate the session cell table of
:func:`clickpulse.operators.sessionize.raw_session_cells` -- one row per
(user, gap cell, local date) that already carries its session -- so no report
touches the event rows a second time and none joins cells back to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import instant_from_epoch, local_date, wall_clock, week_start
from clickpulse.operators.events import T_COL, valid_events, valid_times
from clickpulse.operators.sessionize import (
    CELL,
    COUNT,
    FIRST,
    LAST,
    NO_CELL,
    OPENS,
    START,
    cell_of,
    gap_seconds_of,
    raw_session_cells,
    session_cells,
)


def sessions_table(cells: DataFrame) -> DataFrame:
    """One row per session from its cells: first and last time, events, first and last date."""
    return cells.groupBy("user_id", START, "session_id").agg(
        F.max(LAST).alias("_end"),
        F.sum(COUNT).alias("events"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )


def session_summary(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per session: user, start, end, events, duration and the local days it spans."""
    s = sessions_table(raw_session_cells(raw, gap_minutes, zone))
    return s.select(
        "session_id",
        "user_id",
        instant_from_epoch(START).alias("session_start_utc"),
        instant_from_epoch("_end").alias("session_end_utc"),
        "events",
        (F.col("_end") - F.col(START)).cast("long").alias("duration_seconds"),
        "first_event_date",
        "last_event_date",
        (F.datediff("last_event_date", "first_event_date") + 1).cast("int").alias("days_spanned"),
    )


def session_ids(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per session: its id, user, and start as a UTC instant and a local wall clock."""
    cells = raw_session_cells(raw, gap_minutes, zone, by_date=False)
    return cells.select("session_id", "user_id", START).distinct().select(
        "session_id",
        "user_id",
        instant_from_epoch(START).alias("session_start_utc"),
        wall_clock(START, zone).alias("session_start_kst"),
    )


def events_per_session_histogram(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Number of sessions for each session size (events, repeats included)."""
    s = sessions_table(raw_session_cells(raw, gap_minutes))
    return s.groupBy("events").agg(F.count(F.lit(1)).alias("sessions"))


def session_duration_histogram(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Number of sessions for each whole-minute duration, with no upper bucket."""
    s = sessions_table(raw_session_cells(raw, gap_minutes))
    minutes = F.floor((F.col("_end") - F.col(START)) / 60).cast("long")
    return s.groupBy(minutes.alias("duration_minutes")).agg(F.count(F.lit(1)).alias("sessions"))


def sessions_crossing_days(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sessions whose rows fall on more than one local day, and whether they cross a week."""
    s = sessions_table(raw_session_cells(raw, gap_minutes, zone))
    return s.where(F.col("first_event_date") != F.col("last_event_date")).select(
        "session_id",
        "user_id",
        "first_event_date",
        "last_event_date",
        (week_start("first_event_date") != week_start("last_event_date")).alias("crosses_week"),
    )


def gap_sensitivity(raw: DataFrame, gaps_minutes=(5, 30, 360), zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sessions and day or week crossings for each session gap, in one pass over the rows.

    Each valid (user, time) is paired with every gap before the partial
    aggregation, so one scan and one shuffle build the cells of all gaps; the
    session window then runs per (gap, user) over cells.
    """
    gaps = [gap_seconds_of(g) for g in gaps_minutes]
    times = valid_times(raw).select("user_id", T_COL, F.explode(F.array(*[F.lit(g) for g in gaps])).alias("_gap"))
    cells = times.groupBy(
        "_gap", "user_id", F.floor(F.col(T_COL) / F.col("_gap")).alias(CELL), local_date(T_COL, zone).alias("_day")
    ).agg(F.min(T_COL).alias(FIRST), F.max(T_COL).alias(LAST))
    by_user = Window.partitionBy("_gap", "user_id").orderBy(FIRST)
    previous_last = F.lag(LAST).over(by_user)
    opens = previous_last.isNull() | (F.col(FIRST) - previous_last >= F.col("_gap"))
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn(OPENS, opens).withColumn(START, F.max(F.when(F.col(OPENS), F.col(FIRST))).over(running))
    per_session = cells.groupBy("_gap", "user_id", START).agg(F.min("_day").alias("_d0"), F.max("_day").alias("_d1"))
    return per_session.groupBy((F.col("_gap") / 60).cast("int").alias("gap_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_d0") != F.col("_d1"), 1)).alias("crossing_day"),
        F.count(F.when(week_start("_d0") != week_start("_d1"), 1)).alias("crossing_week"),
    )


def daily_active_users(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct users and sessions with a row on each local day."""
    cells = raw_session_cells(raw, gap_minutes, zone)
    return cells.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau_users"), F.count_distinct("session_id").alias("dau_sessions")
    )


def daily_sessions_started(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sessions starting on each local day and the events (on any day) they hold."""
    s = sessions_table(raw_session_cells(raw, gap_minutes, zone))
    return s.groupBy(F.col("first_event_date").alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("long").alias("events")
    )


def user_activity_summary(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per-user events, sessions, active local days and first and last event."""
    cells = raw_session_cells(raw, gap_minutes, zone)
    return cells.groupBy("user_id").agg(
        F.sum(COUNT).cast("long").alias("events"),
        F.count_distinct(START).alias("sessions"),
        F.count_distinct("event_date").alias("active_days"),
        instant_from_epoch(F.min(FIRST)).alias("first_event_utc"),
        instant_from_epoch(F.max(LAST)).alias("last_event_utc"),
    )


def session_funnel(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sessions per start day that reach view, then cart, then purchase, in time order.

    A session reaches a step when it has an event of that type at or after the
    first time it reached the previous step (events in the same second count
    as in order).  Event types are compared trimmed and lower-cased.

    Each gap cell keeps its first view, its last purchase and the seconds with
    a cart event, at most one per second of the gap.  A purchase counts if the
    session's last one isn't before the first cart after its first view.
    """
    gap = gap_seconds_of(gap_minutes)
    rows = valid_events(raw).withColumn(T_COL, F.unix_seconds("event_time_utc"))
    at = lambda step: F.when(F.lower(F.trim(F.col("event_type"))) == step, F.col(T_COL))
    steps = [F.min(at("view")).alias("_view"), F.max(at("purchase")).alias("_purchase"), F.collect_set(at("cart")).alias("_carts")]
    cells = session_cells(rows, gap, also=steps).withColumn("_seen", F.min("_view").over(Window.partitionBy("user_id", START)))
    cells = cells.withColumn("_carted", F.array_min(F.filter("_carts", lambda t: t >= F.col("_seen"))))
    reached = cells.groupBy("user_id", START).agg(
        F.min("_view").alias("_view"), F.max("_purchase").alias("_purchase"), F.min("_carted").alias("_cart")
    )
    return reached.groupBy(local_date(START, zone).alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("_view").alias("view_sessions"),
        F.count("_cart").alias("cart_sessions"),
        F.count(F.when(F.col("_purchase") >= F.col("_cart"), 1)).alias("purchase_sessions"),
    )


def session_conversion_by_category(
    raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Per top-level category: sessions that viewed it, bought from it, and did both.

    The top-level category is the part of ``category_code`` before the first
    dot (NULL when there is no code); event types are compared trimmed and
    lower-cased.  Rows are reduced to one row per (user, second, category)
    with flags before they meet the session cells, then to one row per
    (category, session).
    """
    gap = gap_seconds_of(gap_minutes)
    valid = valid_events(raw).withColumn(T_COL, F.unix_seconds("event_time_utc"))
    kind = F.lower(F.trim(F.col("event_type")))
    top = F.substring_index(F.col("category_code"), ".", 1).alias("top_category")
    seconds = valid.groupBy("user_id", T_COL, top).agg(
        F.max(kind == F.lit("view")).alias("_viewed"), F.max(kind == F.lit("purchase")).alias("_bought")
    )
    cells = session_cells(valid.select("user_id", T_COL), gap).select("user_id", CELL, START)
    key = F.coalesce(cell_of(T_COL, gap), F.lit(NO_CELL))
    seconds = seconds.withColumn(CELL, key).join(cells, ["user_id", CELL], "inner")
    per_session = seconds.groupBy("top_category", "user_id", START).agg(
        F.max("_viewed").alias("_viewed"), F.max("_bought").alias("_bought")
    )
    return per_session.groupBy("top_category").agg(
        F.count(F.when(F.col("_viewed"), 1)).alias("viewing_sessions"),
        F.count(F.when(F.col("_bought"), 1)).alias("buying_sessions"),
        F.count(F.when(F.col("_viewed") & F.col("_bought"), 1)).alias("viewing_and_buying_sessions"),
    )


def weekly_activity(cells: DataFrame) -> DataFrame:
    """Distinct users and sessions per Monday-start local week, from session cells."""
    return (
        cells.groupBy(week_start("event_date").alias("week_start_kst"))
        .agg(F.count_distinct("user_id").alias("wau_users"), F.count_distinct("session_id").alias("wau_sessions"))
        .orderBy("week_start_kst")
    )


def weekly_activity_from_raw(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """End-to-end weekly users and sessions straight from raw events."""
    return weekly_activity(raw_session_cells(raw, gap_minutes, zone))
