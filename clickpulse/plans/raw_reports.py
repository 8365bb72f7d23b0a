"""Job entry points over the raw event tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``raw_events.parquet``, ``late_events.parquet``, ``events.parquet``) and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.config import DEFAULT_GAP_MINUTES
from clickpulse.operators import activity, behavior, events, late, sessionize, sessions
from clickpulse.plans.common import read_table, use_utc_clock


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc_clock(spark)
    return read_table(spark, data_dir, "raw_events")


# --- parsing and validity ------------------------------------------------------


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's time text with its parsed UTC instant (NULL when malformed)."""
    raw = _raw(spark, data_dir)
    return events.with_event_time(raw).select("event_time", "event_time_utc")


def event_time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts by the shape of the event time text."""
    return events.time_format_audit(_raw(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a good time and a user, with the parsed instant."""
    return events.valid_events(_raw(spark, data_dir))


def invalid_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dropped before sessionizing, each with the first reason that applies."""
    return events.invalid_events(_raw(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows arriving more than once, identical in all nine columns."""
    return events.duplicate_rows(_raw(spark, data_dir))


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seoul wall clock and local day of each valid raw row."""
    return events.local_times(_raw(spark, data_dir))


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows per local day."""
    return events.rows_per_local_date(_raw(spark, data_dir))


def tie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of valid rows of one user at one second."""
    return events.tie_groups(_raw(spark, data_dir))


def hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least one percent of all valid rows."""
    return events.hot_users(_raw(spark, data_dir))


def weekly_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows and users per local week and event type as given."""
    return events.weekly_events_by_type(_raw(spark, data_dir))


# --- per-event window operators ------------------------------------------------


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row with the time of the user's previous event."""
    return sessionize.previous_event(_raw(spark, data_dir))


def event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row with whole seconds since the user's previous event."""
    return sessionize.event_gap(_raw(spark, data_dir))


def session_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row flagged when it opens a session at a 5-minute gap."""
    return sessionize.session_boundary(_raw(spark, data_dir), DEFAULT_GAP_MINUTES)


def session_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row with the number of its session within its user."""
    return sessionize.session_ordinal(_raw(spark, data_dir), DEFAULT_GAP_MINUTES)


def session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row with the earliest time of its session."""
    return sessionize.session_start(_raw(spark, data_dir), DEFAULT_GAP_MINUTES)


def sessionize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows as curated rows with session ids at a 5-minute gap."""
    return sessionize.sessionize(_raw(spark, data_dir), DEFAULT_GAP_MINUTES)


def sessionize_long_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows sessionized at a 360-minute gap; sessions cross days and weeks."""
    return sessionize.sessionize(_raw(spark, data_dir), 360)


def load_range(spark: SparkSession, data_dir: str, start: str = "2025-04-01", end: str = "2025-04-07") -> DataFrame:
    """Sessionize all raw rows, then keep a local day range.

    The filter sits above the session join on purpose: rows outside the range
    still decide the ids of rows inside it.
    """
    cur = sessionize.sessionize(_raw(spark, data_dir), DEFAULT_GAP_MINUTES)
    return activity.in_date_range(cur, start, end)


# --- session reports -----------------------------------------------------------


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with its size, duration and days."""
    return sessions.session_summary(_raw(spark, data_dir))


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's deterministic id with its user and start."""
    return sessions.session_ids(_raw(spark, data_dir))


def events_per_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by number of events."""
    return sessions.events_per_session_histogram(_raw(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by duration in whole minutes."""
    return sessions.session_duration_histogram(_raw(spark, data_dir))


def sessions_crossing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows fall on more than one local day."""
    return sessions.sessions_crossing_days(_raw(spark, data_dir))


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts and crossings for gaps of 5, 30 and 360 minutes."""
    return sessions.gap_sensitivity(_raw(spark, data_dir), (5, 30, 360))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and sessions per local day."""
    return sessions.daily_active_users(_raw(spark, data_dir))


def daily_sessions_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions starting per local day and the events they hold."""
    return sessions.daily_sessions_started(_raw(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return sessions.user_activity_summary(_raw(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per start day reaching view, cart and purchase in order."""
    return sessions.session_funnel(_raw(spark, data_dir))


def session_conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions viewing and buying per top-level category."""
    return sessions.session_conversion_by_category(_raw(spark, data_dir))


def weekly_activity_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users and sessions straight from raw events."""
    return sessions.weekly_activity_from_raw(_raw(spark, data_dir))


def weekly_activity_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users and sessions from the shared events table."""
    use_utc_clock(spark)
    return activity.weekly_activity_from_events(read_table(spark, data_dir, "events"))


# --- active users --------------------------------------------------------------


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per local month."""
    return activity.monthly_active_users(_raw(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the seven days ending each local day."""
    return activity.rolling_active_users(_raw(spark, data_dir), 7)


def weekly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active users split into first-time and returning."""
    return activity.weekly_new_users(_raw(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's users active again the next week."""
    return activity.weekly_retention(_raw(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first-active week and the share of them active in each later week."""
    return activity.weekly_cohort_retention(_raw(spark, data_dir))


def approx_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per local day."""
    return activity.approx_daily_users(_raw(spark, data_dir))


# --- late deliveries -----------------------------------------------------------


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_events")


def late_events_affected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local days receiving valid late rows."""
    use_utc_clock(spark)
    return activity.late_affected_days(_late(spark, data_dir))


def session_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events whose session id changes once late rows are merged in."""
    raw = _raw(spark, data_dir)
    return late.session_id_changes(raw, _late(spark, data_dir))


def late_reload_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest set of local days to reload after merging late rows."""
    raw = _raw(spark, data_dir)
    return late.reload_closure(raw, _late(spark, data_dir))


def backfill_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong session ids of lookback backfills of 0, 1 and 7 days against a full load."""
    raw = _raw(spark, data_dir)
    both = raw.unionByName(_late(spark, data_dir))
    return late.backfill_equivalence(both, "2025-04-21", "2025-04-30", (0, 1, 7))


# --- behaviour -----------------------------------------------------------------


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sessionized row of about one percent of users, chosen by a seeded hash."""
    return behavior.sample_users(_raw(spark, data_dir), fraction=0.01, seed=42)


def bot_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user burst, tie and session-shape features with a likely-automated flag."""
    return behavior.bot_user_flags(_raw(spark, data_dir))


def session_gap_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inter-event gap quantiles per local hour of day."""
    return behavior.gap_quantiles_by_hour(_raw(spark, data_dir))


def gap_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session gap learned from the distribution of inter-event gaps."""
    return behavior.gap_threshold_fit(_raw(spark, data_dir))

