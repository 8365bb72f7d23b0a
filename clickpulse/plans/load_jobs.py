"""Job entry points that write: ingest, partitioned writes, backfills and the quarantine.

Each run writes under a fresh folder in the session's shared checkpoint
location (see :func:`clickpulse.plans.common.scratch_dir`) and returns what it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.config import DEFAULT_GAP_MINUTES
from clickpulse.operators import events, sessionize
from clickpulse.plans import loads
from clickpulse.plans.common import read_table, scratch_dir, use_utc_clock
from clickpulse.sources import warehouse

INGEST_FROM = "2025-03-01"
INGEST_TO = "2025-04-30"
BACKFILL_FROM = "2025-04-21"
BACKFILL_TO = "2025-04-30"


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw events into a fresh curated table for a day range and read the range back.

    The table is registered in the ``analytics`` database under a per-run name
    so repeated runs in one session never collide.
    """
    use_utc_clock(spark)
    base = scratch_dir(spark, "ingest")
    table = "event_log_" + base.rsplit("-", 1)[-1]
    raw = read_table(spark, data_dir, "raw_events")
    loads.ingest(
        spark,
        [f"{data_dir.rstrip('/')}/raw_events.parquet"],
        f"{base}/warehouse",
        f"{base}/warehouse",
        INGEST_FROM,
        INGEST_TO,
        DEFAULT_GAP_MINUTES,
        True,
        "analytics",
        table,
        raw=raw,
    )
    return warehouse.scan_table(spark, "analytics", table, INGEST_FROM, INGEST_TO)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sessionized raw rows as day folders; per folder, rows and sessions read back."""
    use_utc_clock(spark)
    location = scratch_dir(spark, "days") + "/warehouse"
    curated = sessionize.sessionize(read_table(spark, data_dir, "raw_events"), DEFAULT_GAP_MINUTES)
    warehouse.write_days(curated, location)
    return warehouse.rows_and_sessions_per_day(warehouse.read_location(spark, location))


def backfill_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a day range from raw and late rows with one day of lookback; the reloaded rows."""
    use_utc_clock(spark)
    base = scratch_dir(spark, "backfill")
    raw = read_table(spark, data_dir, "raw_events").unionByName(read_table(spark, data_dir, "late_events"))
    loads.backfill_lookback(spark, raw, f"{base}/warehouse", f"{base}/warehouse", BACKFILL_FROM, BACKFILL_TO, 1)
    return loads.read_days(spark, f"{base}/warehouse", BACKFILL_FROM, BACKFILL_TO)


def invalid_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dropped before sessionizing, written as a quarantine table and read back."""
    use_utc_clock(spark)
    location = scratch_dir(spark, "quarantine")
    events.invalid_events(read_table(spark, data_dir, "raw_events")).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)
