"""Job entry points over the curated warehouse table (``warehouse_events.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import activity
from clickpulse.plans.common import read_table, use_utc_clock
from clickpulse.sources import warehouse

REPORT_FROM = "2025-02-15"
REPORT_TO = "2025-03-01"


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc_clock(spark)
    return read_table(spark, data_dir, "warehouse_events")


def weekly_report(spark: SparkSession, data_dir: str, start: str = REPORT_FROM, end: str = REPORT_TO) -> DataFrame:
    """Weekly active users and sessions over a day range of the curated table."""
    return activity.weekly_report(_curated(spark, data_dir), start, end)


def weekly_report_of_table(spark: SparkSession, database: str, table: str, start: str, end: str) -> DataFrame:
    """Weekly active users and sessions of a registered table; only the partitions in the day range are read."""
    return activity.weekly_report(warehouse.scan_table(spark, database, table), start, end)


def report_range(spark: SparkSession, data_dir: str, start: str = REPORT_FROM, end: str = REPORT_TO) -> DataFrame:
    """Curated rows of a report's day range: the partition filter every weekly report starts from."""
    return activity.in_date_range(_curated(spark, data_dir), start, end)


def wau_by_user(spark: SparkSession, data_dir: str, start: str = REPORT_FROM, end: str = REPORT_TO) -> DataFrame:
    """Exact distinct users per Monday-start week over a day range."""
    return activity.wau_by_user(_curated(spark, data_dir), start, end)


def wau_by_session(spark: SparkSession, data_dir: str, start: str = REPORT_FROM, end: str = REPORT_TO) -> DataFrame:
    """Exact distinct sessions per Monday-start week over a day range."""
    return activity.wau_by_session(_curated(spark, data_dir), start, end)


def weekly_visits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per active user for each week of the curated table."""
    return activity.weekly_visits_per_user(_curated(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions and rows of each user."""
    return activity.sessions_per_user(_curated(spark, data_dir))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored local day with its Monday week label."""
    return activity.week_labels(_curated(spark, data_dir))


def approx_wau_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per week."""
    return activity.approx_weekly_users(_curated(spark, data_dir))


def approx_wau_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per week."""
    return activity.approx_weekly_sessions(_curated(spark, data_dir))


def session_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per day whose session id differs from re-sessionizing the stored rows."""
    return activity.session_id_drift(_curated(spark, data_dir))


def session_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose derived columns disagree with their own values, per check."""
    return activity.curated_consistency(_curated(spark, data_dir))
