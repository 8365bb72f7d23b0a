"""Row-level operators over raw events: parsing, validity, quarantine and audits.

A raw row is *valid* when its event time is good (see
:func:`clickpulse.functions.parse_event_time`) and its user is not NULL.  Only
valid rows are sessionized; every other row goes to the quarantine with the
first reason that applies.  No other filter exists: event types, prices and
products are passed through untouched, and repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_ZONE, RAW_COLUMNS
from clickpulse.functions import (
    epoch_seconds,
    event_time_format,
    local_date,
    parse_event_time,
    wall_clock,
    week_start,
)

# Internal column holding whole UTC epoch seconds of an event.
T_COL = "_t"

REASON_NULL_TIME = "null_time"
REASON_BAD_TIME = "bad_time"
REASON_NULL_USER = "null_user"


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_time_utc``, the parsed instant of ``event_time`` (NULL when bad)."""
    return raw.withColumn("event_time_utc", parse_event_time("event_time"))


ON_BAD_TIME_DROP = "drop"
ON_BAD_TIME_ERROR = "error"


def valid_events(raw: DataFrame, on_bad_time: str = ON_BAD_TIME_DROP) -> DataFrame:
    """Raw rows with a good time and a user: nine raw columns plus ``event_time_utc``.

    The NULL filter sits below any later shuffle, so rows without a user never
    pile up in one partition.  With ``on_bad_time="error"`` a non-NULL time
    that is not good fails the job (naming the text) instead of being dropped.
    """
    parsed = with_event_time(raw)
    if on_bad_time == ON_BAD_TIME_ERROR:
        bad = F.col("event_time").isNotNull() & F.col("event_time_utc").isNull()
        checked = F.when(bad, F.raise_error(F.concat(F.lit("malformed event_time: "), F.col("event_time"))))
        parsed = parsed.withColumn("event_time_utc", F.coalesce(F.col("event_time_utc"), checked.cast("timestamp")))
    elif on_bad_time != ON_BAD_TIME_DROP:
        raise ValueError("on_bad_time must be 'drop' or 'error'")
    return parsed.where(F.col("event_time_utc").isNotNull() & F.col("user_id").isNotNull()).select(
        *RAW_COLUMNS, "event_time_utc"
    )


def valid_times(raw: DataFrame) -> DataFrame:
    """``user_id`` and epoch seconds of every valid row (repeats kept): the sessionizing input."""
    parsed = with_event_time(raw)
    return parsed.where(F.col("event_time_utc").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", epoch_seconds("event_time_utc").alias(T_COL)
    )


def invalid_reason():
    """First reason a raw row is not valid, or NULL for a valid row."""
    return (
        F.when(F.col("event_time").isNull(), F.lit(REASON_NULL_TIME))
        .when(parse_event_time("event_time").isNull(), F.lit(REASON_BAD_TIME))
        .when(F.col("user_id").isNull(), F.lit(REASON_NULL_USER))
    )


def invalid_events(raw: DataFrame) -> DataFrame:
    """Quarantine: every raw row that is not valid, with the first reason that applies.

    Together with :func:`valid_events` it holds every raw row exactly once.
    """
    return raw.select(*RAW_COLUMNS, invalid_reason().alias("reason")).where(F.col("reason").isNotNull())


def time_format_audit(raw: DataFrame) -> DataFrame:
    """Raw row counts by the shape of their event time text."""
    return raw.groupBy(event_time_format("event_time").alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def local_times(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local wall clock and calendar day of each valid row."""
    v = valid_times(raw)
    return v.select(
        "user_id",
        F.timestamp_seconds(T_COL).alias("event_time_utc"),
        wall_clock(T_COL, zone).alias("event_time_kst"),
        local_date(T_COL, zone).alias("event_date"),
    )


def rows_per_local_date(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid row count per local calendar day."""
    v = valid_times(raw)
    return v.groupBy(local_date(T_COL, zone).alias("event_date")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in all nine columns (NULLs equal), with their size.

    Nearly all rows differ, so counting them where they are read would only
    fill a task's memory with every row of its file part.  They are dealt out
    first: a task then holds the rows of one shuffle partition.  The price
    isn't among the keys for that, since equal prices have several binary forms.
    """
    return (
        raw.repartition(*[c for c in RAW_COLUMNS if c != "price"])
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def tie_groups(raw: DataFrame) -> DataFrame:
    """Valid rows of one user at one second, when two or more share it.

    ``distinct_rows`` counts distinct nine-column values in the group.  It is
    computed in two partial-aggregated steps (per distinct row, then per
    group), never by collecting a group.
    """
    v = valid_events(raw)
    per_value = v.groupBy("user_id", "event_time_utc", *[c for c in RAW_COLUMNS if c != "user_id"]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_value.groupBy("user_id", "event_time_utc")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def hot_users(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all valid rows.

    Per-user counts are partial-aggregated; the total is a scalar subquery
    (one partial count per task), so nothing is joined or collected.
    """
    v = valid_times(raw)
    total = v.agg(F.count(F.lit(1))).scalar()
    per_user = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    return (
        per_user.withColumn("share", (F.col("events") / total).cast("double"))
        .where(F.col("share") >= F.lit(min_share))
        .select("user_id", "events", "share")
    )


def weekly_events_by_type(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid rows and distinct users per local week and event type, types kept exactly."""
    v = valid_events(raw).withColumn(T_COL, epoch_seconds("event_time_utc"))
    return v.groupBy(week_start(local_date(T_COL, zone)).alias("week_start_kst"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
