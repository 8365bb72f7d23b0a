"""The run ledger: an append-only table with one row per state change of a load run.

States are 'started', 'success', 'failed' and 'recovered'.  A run's current
state takes, among its success and failed rows, the latest (a failed row wins
a tie); without one it is 'recovered' when such a row exists, else 'started'.
Every report below is an aggregate per run (or per day), so rows appended
twice change nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import STATE_FAILED, STATE_RECOVERED, STATE_STARTED, STATE_SUCCESS

_PARAMS = ("start_date", "end_date", "gap_minutes", "inputs")


def _state(name: str) -> Column:
    return F.col("state") == F.lit(name)


def _params_struct() -> Column:
    return F.struct(*[F.col(c) for c in _PARAMS])


def run_status(ledger: DataFrame) -> DataFrame:
    """Current state of each run, with its start, finish, parameters and error."""
    closing = _state(STATE_SUCCESS) | _state(STATE_FAILED)
    close_order = F.when(closing, F.struct(F.col("ts"), _state(STATE_FAILED).alias("_failed")))
    carries = F.col("start_date").isNotNull() | F.col("end_date").isNotNull() | F.col("gap_minutes").isNotNull() | F.col(
        "inputs"
    ).isNotNull()
    per_run = ledger.groupBy("run_id").agg(
        F.max_by(F.struct("state", "ts", "error"), close_order).alias("_close"),
        F.max(_state(STATE_RECOVERED)).alias("_recovered"),
        F.min(F.when(_state(STATE_STARTED), F.col("ts"))).alias("started_at"),
        F.min_by(_params_struct(), F.when(_state(STATE_STARTED), F.col("ts"))).alias("_from_start"),
        F.min_by(_params_struct(), F.when(carries, F.col("ts"))).alias("_from_any"),
    )
    params = F.coalesce(F.col("_from_start"), F.col("_from_any"))
    state = F.coalesce(
        F.col("_close.state"),
        F.when(F.col("_recovered"), F.lit(STATE_RECOVERED)),
        F.lit(STATE_STARTED),
    )
    return per_run.select(
        "run_id",
        state.alias("state"),
        "started_at",
        F.col("_close.ts").alias("finished_at"),
        params["start_date"].alias("start_date"),
        params["end_date"].alias("end_date"),
        params["gap_minutes"].alias("gap_minutes"),
        params["inputs"].alias("inputs"),
        F.when(F.col("_close.state") == F.lit(STATE_FAILED), F.col("_close.error")).alias("error"),
    )


def _first_started(ledger: DataFrame) -> DataFrame:
    """Per run with a started row: earliest started ts and the days of that row."""
    started = ledger.where(_state(STATE_STARTED))
    return started.groupBy("run_id").agg(
        F.min("ts").alias("started_at"),
        F.min_by(F.struct("start_date", "end_date"), F.col("ts")).alias("_days"),
    )


def crashed_runs(ledger: DataFrame, now: _dt.datetime, min_age_hours: float = 6.0) -> DataFrame:
    """Runs that started but never closed, one row per local day they must reload.

    A run is crashed when it has a started row, no success, failed or
    recovered row, and its earliest start is at least ``min_age_hours`` before
    ``now`` (younger runs may still be live).  Runs without dates yield no rows.
    """
    closed = ledger.where(_state(STATE_SUCCESS) | _state(STATE_FAILED) | _state(STATE_RECOVERED)).select("run_id")
    cutoff = now - _dt.timedelta(hours=min_age_hours)
    first = _first_started(ledger).where(F.col("started_at") <= F.lit(cutoff).cast("timestamp"))
    open_runs = first.join(closed, "run_id", "left_anti")
    days = F.explode(F.sequence(F.col("_days.start_date"), F.col("_days.end_date")))
    return open_runs.select("run_id", days.alias("day"), "started_at")


def day_last_loaded(ledger: DataFrame) -> DataFrame:
    """For each local day, the succeeded run that loaded it last and how many succeeded runs covered it."""
    success = ledger.where(_state(STATE_SUCCESS)).groupBy("run_id").agg(F.max("ts").alias("loaded_at"))
    runs = _first_started(ledger).join(success, "run_id", "inner")
    per_day = runs.select(
        "run_id", "loaded_at", F.explode(F.sequence(F.col("_days.start_date"), F.col("_days.end_date"))).alias("day")
    )
    return per_day.groupBy("day").agg(
        F.max_by(F.struct("run_id", "loaded_at"), F.struct("loaded_at", "run_id")).alias("_last"),
        F.count_distinct("run_id").alias("successful_runs"),
    ).select("day", F.col("_last.run_id").alias("run_id"), F.col("_last.loaded_at").alias("loaded_at"), "successful_runs")


def error_head(error: Column) -> Column:
    """First line of an error message, trimmed; '(none)' when the message is null or empty."""
    first = F.regexp_extract(F.coalesce(error, F.lit("")), r"^([^\r\n]*)", 1)
    trimmed = F.regexp_replace(first, r"^\s+|\s+$", "")
    return F.when(F.coalesce(error, F.lit("")) == "", F.lit("(none)")).otherwise(trimmed)


def failed_run_errors(ledger: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their latest error."""
    failed = ledger.where(_state(STATE_FAILED))
    per_run = failed.groupBy("run_id").agg(
        F.max_by(F.struct(F.col("error")), F.col("ts")).alias("_last"), F.max("ts").alias("_ts")
    )
    return per_run.groupBy(error_head(F.col("_last.error")).alias("error_head")).agg(
        F.count(F.lit(1)).alias("runs"), F.max("_ts").alias("last_failed_at")
    )


# Width of the time buckets used to pair runs whose activity overlaps.
OVERLAP_BUCKET_SECONDS = 3600


def concurrent_runs(ledger: DataFrame, bucket_seconds: int = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """Pairs of runs active at the same time on overlapping local days.

    A range join done as a bucketed equi-join: each run is spread over the
    hours in which it was active, pairs meet only in a shared hour, and exact
    checks of the intervals follow.  The shared days come from the two ranges.
    """
    span = ledger.groupBy("run_id").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    runs = _first_started(ledger).where(F.col("_days.start_date").isNotNull() & F.col("_days.end_date").isNotNull())
    runs = runs.join(span, "run_id", "inner").select(
        "run_id", "_lo", "_hi", F.col("_days.start_date").alias("_d0"), F.col("_days.end_date").alias("_d1")
    )
    lo_b = F.floor(F.unix_seconds("_lo") / bucket_seconds).cast("long")
    hi_b = F.floor(F.unix_seconds("_hi") / bucket_seconds).cast("long")
    cells = runs.select("*", F.explode(F.sequence(lo_b, hi_b)).alias("_bucket"))
    a = cells.select(*[F.col(c).alias(f"a{c}") for c in cells.columns])
    b = cells.select(*[F.col(c).alias(f"b{c}") for c in cells.columns])
    pairs = a.join(
        b,
        (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("arun_id") < F.col("brun_id"))
        & (F.col("a_lo") <= F.col("b_hi"))
        & (F.col("b_lo") <= F.col("a_hi")),
        "inner",
    )
    shared = F.datediff(F.least("a_d1", "b_d1"), F.greatest("a_d0", "b_d0")) + 1
    pairs = pairs.select(F.col("arun_id").alias("run_a"), F.col("brun_id").alias("run_b"), shared.cast("int").alias("shared_days"))
    return pairs.where("shared_days > 0").distinct()
