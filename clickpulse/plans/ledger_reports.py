"""Job entry points over the run ledger (``run_markers.parquet``) and job requests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import ledger, requests
from clickpulse.plans.common import read_table, use_utc_clock

# Fixed "now" for crash detection in the shipped reports, so reruns give the same rows.
RECOVERY_NOW = _dt.datetime(2025, 5, 7, 0, 0, 0, tzinfo=_dt.timezone.utc)
RECOVERY_MIN_AGE_HOURS = 6.0


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc_clock(spark)
    return read_table(spark, data_dir, "run_markers")


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each load run."""
    return ledger.run_status(_ledger(spark, data_dir))


def crashed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that started but never closed, with the days each must reload."""
    return ledger.crashed_runs(_ledger(spark, data_dir), RECOVERY_NOW, RECOVERY_MIN_AGE_HOURS)


def day_last_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the latest successful run that loaded it."""
    return ledger.day_last_loaded(_ledger(spark, data_dir))


def failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs grouped by the first line of their error."""
    return ledger.failed_run_errors(_ledger(spark, data_dir))


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of runs active at the same time on overlapping days."""
    return ledger.concurrent_runs(_ledger(spark, data_dir))


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted request checked, with defaults resolved."""
    use_utc_clock(spark)
    return requests.validate_requests(read_table(spark, data_dir, "load_requests"))
