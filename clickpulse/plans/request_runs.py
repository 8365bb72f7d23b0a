"""Running submitted requests: loads one after the other, reports side by side.

A request that fails is reported with its error and keeps no other one from
running.  Loads leave a note of the days that each of them wrote, in the folder
``_requests`` of the warehouse, which scans and overwrites leave alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickpulse.config import CURATED_COLUMNS
from clickpulse.functions import week_start
from clickpulse.operators.requests import JOB_INGEST, validate_requests
from clickpulse.plans import loads
from clickpulse.sources import warehouse
from clickpulse.sources.ledger_store import utc_now

log = logging.getLogger(__name__)

WRITES_SCHEMA = "request_id bigint, run_id string, event_date date, written_at timestamp"


@dataclass(frozen=True)
class Outcome:
    """What became of a request: the run that it started, or why it was rejected or failed."""

    request_id: int
    run_id: str | None = None
    error: str | None = None


def _checked(requests: DataFrame) -> DataFrame:
    """Requests with the verdict on them and their resolved settings."""
    given = requests.select("request_id", "submitted_at", "input_paths", "warehouse_path", "checkpoint_path", "start_date", "end_date")
    return validate_requests(requests).join(given, "request_id")


def _failed(request_id: int, error: str) -> Outcome:
    log.error("request %s: %s", request_id, error)
    return Outcome(request_id, error=error)


def _writes_path(warehouse_path: str) -> str:
    return f"{warehouse_path.rstrip('/')}/_requests"


def _day_files(spark: SparkSession, location: str, start: str, end: str) -> dict[dt.date, str]:
    """One file name per stored day of a range; a day that is written again gets new names."""
    try:
        stored = warehouse.read_location(spark, location)
    except AnalysisException:
        return {}
    days = stored.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return dict(days.groupBy("event_date").agg(F.min("_metadata.file_path")).collect())


def run_load_requests(
    spark: SparkSession, requests: DataFrame, read_inputs: Callable[[SparkSession, Sequence[str]], DataFrame] | None = None
) -> list[Outcome]:
    """Run all ingest requests in the order in which they were submitted; invalid ones are rejected before any write.

    ``read_inputs`` turns a request's input paths into raw rows; by default they are CSV exports.
    """
    asked = _checked(requests).where(F.col("job") == JOB_INGEST).orderBy("submitted_at", "request_id").collect()
    outcomes = [_failed(r.request_id, r.reason) for r in asked if not r.valid]
    for r in asked:
        if not r.valid:
            continue
        try:
            before = _day_files(spark, r.warehouse_path, r.start_date, r.end_date)
            run = loads.ingest(
                spark, r.input_paths, r.warehouse_path, r.checkpoint_path, r.start_date, r.end_date, r.gap_minutes, r.repair_partitions,
                r.database_name, r.table_name, raw=read_inputs(spark, r.input_paths) if read_inputs else None,
            )
            after = _day_files(spark, r.warehouse_path, r.start_date, r.end_date)
            now = utc_now()
            rows = [(r.request_id, run, day, now) for day, name in after.items() if before.get(day) != name]
            spark.createDataFrame(rows, WRITES_SCHEMA).coalesce(1).write.mode("append").parquet(_writes_path(r.warehouse_path))
            outcomes.append(Outcome(r.request_id, run))
        except Exception as exc:  # later requests still run
            outcomes.append(_failed(r.request_id, str(exc).split("\n")[0]))
    return outcomes


def rows_with_request(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """All stored rows with the request that last wrote their day (null for days written otherwise)."""
    writes = spark.read.schema(WRITES_SCHEMA).parquet(_writes_path(warehouse_path))
    last = writes.groupBy("event_date").agg(F.max_by("request_id", "written_at").alias("request_id"))
    # One row per calendar day.
    rows = warehouse.read_location(spark, warehouse_path).join(F.broadcast(last), "event_date", "left")
    return rows.select("request_id", *CURATED_COLUMNS)


def run_report_requests(spark: SparkSession, requests: DataFrame) -> tuple[DataFrame, list[Outcome]]:
    """Weekly users and sessions for every report request, and the requests that failed.

    All requests on one table are answered in one scan of the days that they
    cover.  A week, or the part of it, that several requests ask for is counted once.
    """
    asked = _checked(requests).where(F.col("job") != JOB_INGEST)
    failed = [_failed(r.request_id, r.reason) for r in asked.where("not valid").select("request_id", "reason").collect()]
    asked = asked.where("valid").select("request_id", F.lower("database_name").alias("database"), F.lower("table_name").alias("table"), "start_date", "end_date")
    results = spark.createDataFrame([], "request_id bigint, week_start_kst string, wau_users bigint, wau_sessions bigint")
    for database, table in asked.select("database", "table").distinct().collect():
        ours = asked.where((F.col("database") == database) & (F.col("table") == table))
        if warehouse.table_location(spark, database, table) is None:
            failed += [_failed(r.request_id, f"there is no table {database}.{table}") for r in ours.select("request_id").collect()]
            continue
        results = results.unionByName(weekly_reports(warehouse.scan_table(spark, database, table), ours))
    return results, failed


def weekly_reports(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """Weekly users and sessions of ``stored`` for each ``(request_id, start_date, end_date)`` of ``asked``."""
    within = lambda low, high: F.col("event_date").between(F.col(low).cast("date"), F.col(high).cast("date"))
    # Requests meet calendar days here, not rows.
    covered = F.broadcast(asked).join(stored.select("event_date").distinct(), within("start_date", "end_date"))
    parts = covered.groupBy("request_id", week_start("event_date").alias("week_start_kst")).agg(
        F.min("event_date").alias("first"), F.max("event_date").alias("last")
    )
    days = [r.event_date for r in covered.select("event_date").distinct().collect()]
    dates = asked.sparkSession.createDataFrame([(d,) for d in days], "event_date date")
    slices = parts.select("week_start_kst", "first", "last").distinct().join(dates, within("first", "last"))
    seen = stored.where(F.col("event_date").isin(days)).select("event_date", "user_id", "session_id").distinct()
    counts = seen.join(F.broadcast(slices), "event_date").groupBy("week_start_kst", "first", "last").agg(
        F.count_distinct("user_id").alias("wau_users"), F.count_distinct("session_id").alias("wau_sessions")
    )
    return parts.join(counts, ["week_start_kst", "first", "last"]).select("request_id", "week_start_kst", "wau_users", "wau_sessions")
