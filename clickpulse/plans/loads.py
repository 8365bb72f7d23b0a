"""Load jobs: ingest, backfills, late-day reloads and crash recovery.

Every load follows the same shape:

1. parameters are validated before anything is written;
2. the run is recorded as ``started`` in the ledger (a failure here aborts);
3. rows are sessionized over all the input they depend on, and only then cut
   to the days being loaded, so rows outside the range still decide ids inside
   it;
4. the days present in the output replace their stored folders (dynamic
   partition overwrite); every other day, and the ledger folder, is untouched;
5. the catalog learns new day folders (partition repair) and cached file
   listings are refreshed;
6. ``success`` is appended, or ``failed`` with the error, which is re-raised.

Reruns are idempotent: the same input writes the same days with the same ids.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import (
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    DEFAULT_GAP_MINUTES,
    DEFAULT_ZONE,
    STATE_FAILED,
    STATE_RECOVERED,
    STATE_STARTED,
    STATE_SUCCESS,
)
from clickpulse.functions import epoch_seconds, local_date
from clickpulse.operators.events import T_COL, valid_events
from clickpulse.operators.ledger import crashed_runs
from clickpulse.operators.requests import IngestRequest, ingest_request
from clickpulse.operators.sessionize import (
    assign_sessions,
    curated_projection,
    gap_seconds_of,
    sessionize_days,
    sessionize_range,
)
from clickpulse.plans.common import ensure_checkpoint_dir
from clickpulse.sources import csv as csv_source
from clickpulse.sources import ledger_store
from clickpulse.sources import warehouse


log = logging.getLogger(__name__)


def _day(value) -> Column:
    """A date literal from a ``date`` or ISO text (any year)."""
    return F.lit(str(value)).cast("date")


@contextmanager
def recorded(
    spark: SparkSession, checkpoint_path: str, ranges: Sequence[tuple], gap_minutes: int, inputs: Sequence[str] = ()
) -> Iterator[list[str]]:
    """Record one run per day range ``(first, last)`` around the load in the ``with`` block.

    The runs are ``started`` before it and ``success`` after it; if it raises,
    they are ``failed`` with the error, which goes on to the caller.
    """
    location = ledger_store.ledger_location(checkpoint_path)
    now = ledger_store.utc_now()
    runs = [(ledger_store.new_run_id(now), (first, last, gap_minutes, list(inputs))) for first, last in ranges]
    ledger_store.append_states(spark, location, [(run, STATE_STARTED, now, *params, None) for run, params in runs])
    try:
        yield [run for run, _ in runs]
    except BaseException as exc:
        end, message = ledger_store.utc_now(), str(exc) or type(exc).__name__
        ledger_store.try_append(spark, location, [(run, STATE_FAILED, end, None, None, None, None, message) for run, _ in runs])
        raise
    end = ledger_store.utc_now()
    ledger_store.try_append(spark, location, [(run, STATE_SUCCESS, end, *params, None) for run, params in runs])


def day_ranges(days: DataFrame) -> list[tuple[_dt.date, _dt.date]]:
    """First and last day of every unbroken stretch of ``event_date`` in a list of calendar days."""
    ranges: list[tuple[_dt.date, _dt.date]] = []
    for (day,) in days.select("event_date").distinct().orderBy("event_date").collect():
        if ranges and day - ranges[-1][1] == _dt.timedelta(days=1):
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def _crashed(spark: SparkSession, location: str, now: _dt.datetime, min_age_hours: float) -> tuple[DataFrame, DataFrame]:
    """The days that crashed runs must reload, and the rows that relabel these runs, both as of now."""
    ensure_checkpoint_dir(spark)
    ledger = ledger_store.read_ledger(spark, location)
    crashed = crashed_runs(ledger, now, min_age_hours).checkpoint(eager=True)
    return crashed, _open_started(ledger, now, min_age_hours).checkpoint(eager=True)


def recover_crashed(
    spark: SparkSession, checkpoint_path: str, now: _dt.datetime | None = None, min_age_hours: float = 6.0
) -> DataFrame:
    """Relabel runs left in the started state as recovered and return the days they must reload.

    Recovery only relabels: it reruns nothing, and it logs a warning with the
    days of each relabelled run.  The crashed runs are materialized (a reliable
    checkpoint in the shared checkpoint folder) before the recovered rows are
    appended, so the returned rows stay those found.
    """
    location = ledger_store.ledger_location(checkpoint_path)
    crashed, relabel = _crashed(spark, location, now or ledger_store.utc_now(), min_age_hours)
    if not relabel.isEmpty():
        for run in crashed.groupBy("run_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).toLocalIterator():
            log.warning("run %s never finished; reload its days %s to %s", run.run_id, run.lo, run.hi)
        ledger_store.append_frame(relabel, location)
    return crashed


def _open_started(ledger: DataFrame, now: _dt.datetime, min_age_hours: float) -> DataFrame:
    """One recovered row for every old enough run with a started row and no closing row."""
    closed = ledger.where(F.col("state").isin(STATE_SUCCESS, STATE_FAILED, STATE_RECOVERED)).select("run_id")
    cutoff = now - _dt.timedelta(hours=min_age_hours)
    started = (
        ledger.where(F.col("state") == STATE_STARTED)
        .groupBy("run_id")
        .agg(F.min("ts").alias("_ts"))
        .where(F.col("_ts") <= F.lit(cutoff).cast("timestamp"))
        .join(closed, "run_id", "left_anti")
    )
    return started.select(
        "run_id",
        F.lit(STATE_RECOVERED).alias("state"),
        F.lit(now).cast("timestamp").alias("ts"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("int").alias("gap_minutes"),
        F.lit(None).cast("array<string>").alias("inputs"),
        F.lit(None).cast("string").alias("error"),
    )


def _load_days(
    spark: SparkSession, curated: DataFrame, location: str, database: str | None, table: str | None, repair: bool
) -> None:
    warehouse.write_days(curated, location)
    if database and table:
        warehouse.register_table(spark, database, table, location)
        if repair:
            warehouse.repair_partitions(spark, database, table)
    warehouse.refresh(spark, location, database, table)


def ingest(
    spark: SparkSession,
    inputs: Sequence[str],
    warehouse_path: str,
    checkpoint_path: str,
    start_date,
    end_date,
    gap_minutes: int | None = None,
    repair_partitions: bool | None = None,
    database: str | None = None,
    table: str | None = None,
    zone: str = DEFAULT_ZONE,
    raw: DataFrame | None = None,
    recover_min_age_hours: float = 6.0,
) -> str:
    """Load raw event files for a local day range into the curated table; return the run id.

    ``inputs`` are CSV export paths read under the fixed schema, binding by
    position.  ``raw`` may instead hand over already parsed raw rows (the nine
    raw columns); ``inputs`` are then recorded only.  Earlier runs left in the
    started state become recovered first, once older than
    ``recover_min_age_hours`` so that a live concurrent run is not taken for a
    crash.  The database and external table
    are created if missing, and new day folders registered unless
    ``repair_partitions`` is false.
    """
    req: IngestRequest = ingest_request(
        inputs, warehouse_path, checkpoint_path, start_date, end_date, gap_minutes, repair_partitions, database, table
    )
    recover_crashed(spark, req.checkpoint_path, min_age_hours=recover_min_age_hours)
    days = [(req.start_date, req.end_date)]
    with recorded(spark, req.checkpoint_path, days, req.gap_minutes, req.inputs) as (run_id,):
        warehouse.register_table(spark, req.database, req.table, req.warehouse_path)
        source = raw if raw is not None else csv_source.read_raw_csv(spark, list(req.inputs))
        in_range = sessionize_range(source, req.start_date, req.end_date, req.gap_minutes, zone)
        _load_days(spark, in_range, req.warehouse_path, req.database, req.table, req.repair_partitions)
    return run_id


def backfill_lookback(
    spark: SparkSession,
    raw: DataFrame,
    warehouse_path: str,
    checkpoint_path: str,
    start_date: str,
    end_date: str,
    lookback_days: int = 1,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    database: str | None = None,
    table: str | None = None,
) -> str:
    """Reload a local day range, sessionizing with ``lookback_days`` previous days as context.

    Only valid rows dated from ``start - lookback`` to ``end`` take part, so a
    session older than the lookback gets a new id; see
    :func:`backfill_seeded` for the exact alternative.
    """
    req = ingest_request(["<dataframe>"], warehouse_path, checkpoint_path, start_date, end_date, gap_minutes)
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    with recorded(spark, checkpoint_path, [(req.start_date, req.end_date)], req.gap_minutes) as (run_id,):
        gap = gap_seconds_of(req.gap_minutes)
        valid = valid_events(raw).withColumn(T_COL, epoch_seconds("event_time_utc"))
        day = local_date(T_COL, zone)
        lo = F.date_sub(_day(req.start_date), lookback_days)
        context = valid.where(day.between(lo, _day(req.end_date)))
        curated = curated_projection(assign_sessions(context, gap), zone)
        in_range = curated.where(F.col("event_date").between(_day(req.start_date), _day(req.end_date)))
        _load_days(spark, in_range, warehouse_path, database, table, True)
    return run_id


def backfill_seeded(
    spark: SparkSession,
    raw: DataFrame,
    warehouse_path: str,
    start_date: str,
    end_date: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Load new days so sessions continue from the stored warehouse; return the new rows as written.

    A session can only go on from a stored event less than a gap before the
    first new day.  Only those days are read (with a partition filter), for
    each user's last event and its session's start.  Rows stored for the days
    being loaded play no part, so a corrected reload also splits sessions
    again.  The run is recorded under ``checkpoint_path``, by default the
    warehouse.
    """
    req = ingest_request(["<dataframe>"], warehouse_path, warehouse_path, start_date, end_date, gap_minutes)
    gap = gap_seconds_of(req.gap_minutes)
    with recorded(spark, checkpoint_path or warehouse_path, [(req.start_date, req.end_date)], req.gap_minutes):
        seeds = last_events(warehouse.read_location(spark, warehouse_path), req.start_date, gap)
        # Materialize what is read from the folder that is about to be written.
        ensure_checkpoint_dir(spark)
        seeds = seeds.checkpoint(eager=True)
        valid = valid_events(raw).withColumn(T_COL, epoch_seconds("event_time_utc"))
        new_rows = valid.where(local_date(T_COL, zone).between(_day(req.start_date), _day(req.end_date)))
        curated = curated_projection(assign_sessions(new_rows, gap, seeds=seeds), zone)
        _load_days(spark, curated, warehouse_path, None, None, False)
    return read_days(spark, warehouse_path, req.start_date, req.end_date)


def last_events(stored: DataFrame, before, gap_seconds: int) -> DataFrame:
    """Each user's last stored event of the days within a gap before the day ``before``.

    Columns: ``user_id``, ``_t`` and ``_since``, the start of the event's
    session, both in epoch seconds.
    """
    edge = stored.where(F.col("event_date").between(F.date_sub(_day(before), -(-gap_seconds // 86400)), F.date_sub(_day(before), 1)))
    since = F.substring_index("session_id", "_", -1).cast("long")
    last = F.max(F.struct(epoch_seconds("event_time_utc").alias(T_COL), since.alias("_since"))).alias("last")
    return edge.groupBy("user_id").agg(last).select("user_id", "last.*")


def read_days(spark: SparkSession, location: str, start, end) -> DataFrame:
    """Curated rows stored for a day range, read back by path with partition pruning."""
    df = warehouse.read_location(spark, location)
    return df.where(F.col("event_date").between(_day(start), _day(end))).select(*CURATED_COLUMNS)


def late_days(late: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct local days of valid late rows."""
    v = valid_events(late)
    return v.select(local_date(epoch_seconds("event_time_utc"), zone).alias("event_date")).distinct()


def reload_late_days(
    spark: SparkSession,
    raw: DataFrame,
    late: DataFrame,
    warehouse_path: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    database: str | None = None,
    table: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Reload every local day that received late rows, sessionizing raw and late rows together.

    Exactly the affected days are overwritten; all others are kept.  Each
    unbroken stretch of days is recorded as a run under ``checkpoint_path``, by
    default the warehouse.  Returns the reloaded rows read back from the
    warehouse.
    """
    ensure_checkpoint_dir(spark)
    days = late_days(late, zone).checkpoint(eager=True)
    with recorded(spark, checkpoint_path or warehouse_path, day_ranges(days), gap_minutes):
        reloaded = sessionize_days(raw.unionByName(late), days, gap_minutes, zone)
        _load_days(spark, reloaded, warehouse_path, database, table, True)
    stored = warehouse.read_location(spark, warehouse_path)
    return stored.join(F.broadcast(days), "event_date", "left_semi").select(*CURATED_COLUMNS)


def load_range(
    spark: SparkSession,
    raw: DataFrame,
    warehouse_path: str,
    start_date: str,
    end_date: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    checkpoint_path: str | None = None,
) -> None:
    """Sessionize all raw rows and replace the stored days of a range that have output rows.

    The run is recorded under ``checkpoint_path``, by default the warehouse.
    """
    req = ingest_request(["<dataframe>"], warehouse_path, warehouse_path, start_date, end_date, gap_minutes)
    with recorded(spark, checkpoint_path or warehouse_path, [(req.start_date, req.end_date)], req.gap_minutes):
        in_range = sessionize_range(raw, req.start_date, req.end_date, gap_minutes, zone)
        _load_days(spark, in_range, warehouse_path, None, None, False)


def resume_crashed_load(
    spark: SparkSession,
    raw: DataFrame,
    warehouse_path: str,
    checkpoint_path: str,
    now: _dt.datetime | None = None,
    min_age_hours: float = 6.0,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Reload the days of crashed runs so the table matches an uninterrupted load.

    All raw rows are sessionized and only the crashed runs' days are
    overwritten; each unbroken stretch of them is recorded as a new run.  The
    crashed runs become recovered once their days are written, so a resume that
    fails can be repeated.  Returns the reloaded rows read back from the
    warehouse.
    """
    location = ledger_store.ledger_location(checkpoint_path)
    crashed, relabel = _crashed(spark, location, now or ledger_store.utc_now(), min_age_hours)
    days = crashed.select(F.col("day").alias("event_date")).distinct()
    ranges = day_ranges(days)
    if ranges:
        with recorded(spark, checkpoint_path, ranges, gap_minutes):
            _load_days(spark, sessionize_days(raw, days, gap_minutes, zone), warehouse_path, None, None, False)
    if not relabel.isEmpty():
        ledger_store.append_frame(relabel, location)
    if not ranges:
        return spark.createDataFrame([], CURATED_SCHEMA).select(*CURATED_COLUMNS)
    stored = warehouse.read_location(spark, warehouse_path)
    return stored.join(F.broadcast(days), "event_date", "left_semi").select(*CURATED_COLUMNS)
