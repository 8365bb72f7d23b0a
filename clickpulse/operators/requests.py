"""Checks on submitted job requests, before anything runs.

A request is an ``ingest`` or a ``report``.  Checks run in order and the first
failure is the reason: for ingests ``no_inputs``, ``no_warehouse`` and
``no_checkpoint``; for both ``bad_start``, ``bad_end`` and ``end_before_start``
(dates must be exactly ``yyyy-MM-dd`` and real); for ingests ``bad_gap`` (the
resolved gap below one minute).  Defaults are resolved alongside: gap 5,
partition repair on, database ``default`` and table ``event_log``; reports
have no gap or repair setting.  Names needing quotes are accepted as given --
every statement quotes them.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_DATABASE, DEFAULT_GAP_MINUTES, DEFAULT_TABLE

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
JOB_INGEST = "ingest"


def _date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: whether it may run, the first failing check, and resolved settings."""
    ingest = F.col("job") == F.lit(JOB_INGEST)
    start = _date(F.col("start_date"))
    end = _date(F.col("end_date"))
    gap = F.coalesce(F.col("gap_minutes"), F.lit(DEFAULT_GAP_MINUTES))
    no_inputs = F.col("input_paths").isNull() | (F.size("input_paths") == 0)
    reason = (
        F.when(ingest & no_inputs, F.lit("no_inputs"))
        .when(ingest & _blank(F.col("warehouse_path")), F.lit("no_warehouse"))
        .when(ingest & _blank(F.col("checkpoint_path")), F.lit("no_checkpoint"))
        .when(start.isNull(), F.lit("bad_start"))
        .when(end.isNull(), F.lit("bad_end"))
        .when(end < start, F.lit("end_before_start"))
        .when(ingest & (gap < 1), F.lit("bad_gap"))
    )
    return requests.select(
        "request_id",
        "job",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(ingest, gap).cast("int").alias("gap_minutes"),
        F.when(ingest, F.coalesce(F.col("repair_partitions"), F.lit(True))).alias("repair_partitions"),
        F.coalesce(F.col("database_name"), F.lit(DEFAULT_DATABASE)).alias("database_name"),
        F.coalesce(F.col("table_name"), F.lit(DEFAULT_TABLE)).alias("table_name"),
    )


@dataclass(frozen=True)
class IngestRequest:
    """Validated parameters of one ingest run."""

    inputs: tuple[str, ...]
    warehouse_path: str
    checkpoint_path: str
    start_date: _dt.date
    end_date: _dt.date
    gap_minutes: int = DEFAULT_GAP_MINUTES
    repair_partitions: bool = True
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE


def _parse_date(text, name: str) -> _dt.date:
    if isinstance(text, _dt.date):
        return text
    if not isinstance(text, str) or not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"{name} must be a date as yyyy-MM-dd, got {text!r}")
    try:
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {text!r}") from exc


def ingest_request(
    inputs,
    warehouse_path: str,
    checkpoint_path: str,
    start_date,
    end_date,
    gap_minutes: int | None = None,
    repair_partitions: bool | None = None,
    database: str | None = None,
    table: str | None = None,
) -> IngestRequest:
    """Check ingest parameters in the documented order; raise ``ValueError`` on the first failure."""
    if inputs is None or len([p for p in inputs if p]) == 0:
        raise ValueError("no_inputs: at least one input path is required")
    if not warehouse_path:
        raise ValueError("no_warehouse: a warehouse path is required")
    if not checkpoint_path:
        raise ValueError("no_checkpoint: a checkpoint path is required")
    start = _parse_date(start_date, "start date")
    end = _parse_date(end_date, "end date")
    if end < start:
        raise ValueError(f"end_before_start: {end} is before {start}")
    gap = DEFAULT_GAP_MINUTES if gap_minutes is None else gap_minutes
    if isinstance(gap, bool) or not isinstance(gap, int) or gap < 1:
        raise ValueError(f"bad_gap: the session gap must be a whole number of minutes above 0, got {gap!r}")
    return IngestRequest(
        inputs=tuple(p for p in inputs if p),
        warehouse_path=warehouse_path,
        checkpoint_path=checkpoint_path,
        start_date=start,
        end_date=end,
        gap_minutes=gap,
        repair_partitions=True if repair_partitions is None else bool(repair_partitions),
        database=database or DEFAULT_DATABASE,
        table=table or DEFAULT_TABLE,
    )
