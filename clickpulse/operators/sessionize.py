"""Sessionizing: split each user's events at inactivity gaps of ``gap`` seconds or more.

Rules (kept exactly):

* per user, in time order, an event opens a session when it is the user's first
  or lies at least ``gap`` seconds after the previous *distinct* time, so a gap
  of exactly the threshold splits;
* events at the same second always share a session;
* a session has no maximum length and is not cut at midnight;
* the session id is ``{user_id}_{UTC epoch seconds of the session's first event}``,
  so it does not depend on input order or partitioning.

How it runs
-----------
A plain ``Window.partitionBy(user).orderBy(time)`` sorts each user's whole
history in one task, so a single bot user holding a third of all rows would
hold a third of the job in one task.  Instead we use *gap cells*: the time
line is cut into cells ``floor(t / gap)``.  Two events in one cell are less than
``gap`` apart, so a session can only open at the first event of a cell, and
all events of a cell share a session.  The job therefore:

1. aggregates rows to one row per (user, cell) with first and last time and a
   row count -- a hash aggregate with map-side partial aggregation, which
   collapses bursts before any shuffle;
2. runs the session window over the cell table only.  A user's window
   partition has at most ``time span / gap`` rows however many events they
   have, so skew on users is bounded by the calendar, not the data;
3. joins cells back to rows on (user, cell) when per-row output is needed.
   Adaptive execution broadcasts the cell table when its measured size is
   small, and otherwise splits any skewed (user, cell) partition of the row
   side.

Cells may be split further by keys that are functions of the time (such as
the local date) without changing the result; the session reports use that to
count per-day figures without touching rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import epoch_of_wall_clock, instant_from_epoch, local_date, session_id, wall_clock
from clickpulse.operators.events import T_COL, valid_events, valid_times

CELL = "_cell"
FIRST = "_first"
LAST = "_last"
COUNT = "_n"
OPENS = "_opens"
START = "_start"
ORDINAL = "_ordinal"

# A cell number no event can have (cells of real times are far from it).
NO_CELL = -(2**62)
# Block width, in seconds, for the per-event predecessor operators.  A block of
# one user holds at most this many distinct seconds.
PREDECESSOR_BLOCK_SECONDS = 3600
# Copies of one aggregated row that a single array makes.
REPLICATE_CHUNK = 4096


def gap_seconds_of(gap_minutes: int) -> int:
    """Validate a session gap in minutes and return it in seconds."""
    if isinstance(gap_minutes, bool) or not isinstance(gap_minutes, int) or gap_minutes <= 0:
        raise ValueError(f"session gap must be a positive whole number of minutes, got {gap_minutes!r}")
    return gap_minutes * 60


def cell_of(t: Column | str, gap_seconds: int) -> Column:
    """Gap cell of an epoch-seconds column."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / F.lit(gap_seconds)).cast("long")


def session_cells(
    times: DataFrame,
    gap_seconds: int,
    user: str = "user_id",
    t: str = T_COL,
    split_by: dict[str, Column] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per (user, gap cell[, split keys]) with its session.

    Columns: ``user``, ``_cell``, split keys, ``_first``, ``_last``, ``_n``
    (row count), ``_opens`` (the cell opens a session), ``_start`` (epoch seconds
    of its session's first event) and ``_ordinal`` (1-based session number within
    the user).  ``split_by`` maps names to expressions that must be functions of
    the time column (e.g. the local date).  ``also`` holds further aggregates of a
    cell's rows, so that reports on sessions need no second pass over them.
    """
    split_by = split_by or {}
    keys = [F.col(user), cell_of(t, gap_seconds).alias(CELL)] + [e.alias(k) for k, e in split_by.items()]
    cells = times.groupBy(*keys).agg(
        F.min(t).alias(FIRST), F.max(t).alias(LAST), F.count(F.lit(1)).alias(COUNT), *also
    )
    by_user = Window.partitionBy(user).orderBy(FIRST)
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_last = F.lag(LAST).over(by_user)
    opens = previous_last.isNull() | (F.col(FIRST) - previous_last >= F.lit(gap_seconds))
    return (
        cells.withColumn(OPENS, opens)
        .withColumn(START, F.max(F.when(F.col(OPENS), F.col(FIRST))).over(running))
        .withColumn(ORDINAL, F.sum(F.col(OPENS).cast("long")).over(running))
    )


def assign_sessions(
    rows: DataFrame,
    gap_seconds: int,
    user: str = "user_id",
    t: str = T_COL,
    context: DataFrame | None = None,
    rows_in_context: bool = False,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``_start`` and ``_ordinal`` to every row by joining it to its gap cell.

    ``context`` holds extra (user, t) events that shape sessions without being
    returned, such as stored events a new load continues from.  When
    ``rows_in_context`` the context already holds every row's time and alone
    builds the cells.  ``seeds`` holds one event (user, t) per user from before
    all rows, with the start ``_since`` of the session that it lies in: a
    session that goes on from it keeps that start.
    """
    context = seeds if context is None else context
    times = rows.select(user, t)
    if context is not None:
        times = context.select(user, t) if rows_in_context else times.unionByName(context.select(user, t))
    cells = session_cells(times, gap_seconds, user, t).select(user, CELL, START, ORDINAL)
    if seeds is not None:
        known = seeds.select(user, F.col(t).alias(START), "_since")
        cells = cells.join(known, [user, START], "left").withColumn(START, F.coalesce("_since", START)).drop("_since")
    # Rows reaching here always have a time, so the key is declared non-null:
    # otherwise the optimizer adds a null check on the join key that re-runs
    # the whole time parsing for every row.
    key = F.coalesce(cell_of(t, gap_seconds), F.lit(NO_CELL))
    return rows.withColumn(CELL, key).join(cells, [user, CELL], "inner").drop(CELL)


def curated_projection(sessioned: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The 13 curated columns from rows carrying raw values, ``_t`` and ``_start``."""
    return sessioned.select(
        instant_from_epoch(T_COL).alias("event_time_utc"),
        wall_clock(T_COL, zone).alias("event_time_kst"),
        "event_type",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "price",
        "user_id",
        F.col("user_session").alias("source_user_session"),
        session_id("user_id", START).alias("session_id"),
        wall_clock(START, zone).alias("session_start_kst"),
        local_date(T_COL, zone).alias("event_date"),
    )


def sessionize(
    raw: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    context: DataFrame | None = None,
    on_bad_time: str = "drop",
) -> DataFrame:
    """Raw rows to curated rows labelled with deterministic session ids.

    Invalid rows are dropped first (``on_bad_time="error"`` fails on a
    malformed time instead); repeated rows are kept.  ``context`` is an
    optional DataFrame of (``user_id``, ``_t``) events that take part in
    sessionizing without being returned.
    """
    gap = gap_seconds_of(gap_minutes)
    valid = valid_events(raw, on_bad_time).withColumn(T_COL, F.unix_seconds("event_time_utc"))
    return curated_projection(assign_sessions(valid, gap, context=context), zone)


def sessionize_days(raw: DataFrame, days: DataFrame, gap_minutes: int, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Curated rows of the local days listed in ``days`` (column ``event_date``), sessionized over all rows.

    ``days`` is a list of calendar days, small by construction, and is
    broadcast.  Only the rows of those days go through the per-row join and projection;
    every valid row still shapes the session cells (two columns, aggregated
    before the shuffle), so ids match a full load exactly.
    """
    gap = gap_seconds_of(gap_minutes)
    valid = valid_events(raw).withColumn(T_COL, F.unix_seconds("event_time_utc"))
    context = valid.select("user_id", T_COL)
    chosen = valid.withColumn("_day", local_date(T_COL, zone)).join(
        F.broadcast(days.select(F.col("event_date").alias("_day"))), "_day", "left_semi"
    )
    return curated_projection(assign_sessions(chosen.drop("_day"), gap, context=context, rows_in_context=True), zone)


def _day_text(day, days: int) -> str | None:
    """Text of the day so many days from ``day``; None outside the years 1 to 9999."""
    try:
        return str(dt.date.fromisoformat(str(day)) + dt.timedelta(days))
    except OverflowError:
        return None


def sessionize_range(raw: DataFrame, start, end, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Curated rows of the local days ``start`` to ``end``, with the session ids that a full load gives.

    Later events never change where a session starts.  Earlier ones matter only
    to users who were active less than a gap before the first day; for them,
    all earlier times take part.  Good times sort like their text, so most rows
    of other days are dropped before their time is parsed.
    """
    gap = gap_seconds_of(gap_minutes)
    day = local_date(T_COL, zone)
    first, last = (F.lit(str(d)).cast("date") for d in (start, end))

    def between(low: str | None, high: str | None) -> DataFrame:
        rows = raw if low is None else raw.where(F.col("event_time") >= low)
        return rows if high is None else rows.where(F.col("event_time") < high)

    # A local day lies within a day of the same day in UTC.
    rows = valid_events(between(_day_text(start, -1), _day_text(end, 2))).withColumn(T_COL, F.unix_seconds("event_time_utc"))
    rows = rows.where(day.between(first, last))
    midnight = epoch_of_wall_clock(F.lit(f"{start} 00:00:00").cast("timestamp_ntz"), zone)
    recent = valid_times(between(_day_text(start, -2 - gap // 86400), _day_text(start, 2))).where(day < first)
    active = recent.where(F.col(T_COL) > midnight - gap).select("user_id").distinct()
    earlier = valid_times(between(None, _day_text(start, 2))).where(day < first).join(active, "user_id", "left_semi")
    context = rows.select("user_id", T_COL).unionByName(earlier)
    return curated_projection(assign_sessions(rows, gap, context=context, rows_in_context=True), zone)


def raw_session_cells(
    raw: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    by_date: bool = True,
) -> DataFrame:
    """Session cells of the valid raw rows, split by local date when ``by_date``.

    Adds ``session_id`` and, when split, ``event_date``.  Session-level
    reports aggregate this table instead of the rows.
    """
    gap = gap_seconds_of(gap_minutes)
    split = {"event_date": local_date(T_COL, zone)} if by_date else None
    cells = session_cells(valid_times(raw), gap, split_by=split)
    return cells.withColumn("session_id", session_id("user_id", START))


# --- per-event predecessor operators -----------------------------------------


def replicate(df: DataFrame, copies: str, index: str = "_k") -> DataFrame:
    """Emit ``copies`` copies of each row, numbered 1.. in ``index``.

    Copies are made chunk by chunk, so no array grows with a row's count.
    """
    n = F.col(copies)
    last_chunk = F.floor((n - 1) / REPLICATE_CHUNK)
    chunks = df.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    first = F.col("_chunk") * REPLICATE_CHUNK + 1
    last = F.least(n, first + REPLICATE_CHUNK - 1)
    return chunks.withColumn(index, F.explode(F.sequence(first, last))).drop("_chunk")


def distinct_times_with_previous(raw: DataFrame, block_seconds: int = PREDECESSOR_BLOCK_SECONDS) -> DataFrame:
    """One row per distinct (user, second) of valid rows: ``_t``, ``_n`` and ``_prev``.

    ``_prev`` is the user's latest earlier valid second (NULL for the first).
    The window runs per (user, hour block), which holds at most 3,600 distinct
    seconds; a block's first time takes the previous block's last time from a
    per-(user, block) table.
    """
    times = valid_times(raw).groupBy("user_id", T_COL).agg(F.count(F.lit(1)).alias(COUNT))
    times = times.withColumn("_blk", F.floor(F.col(T_COL) / F.lit(block_seconds)).cast("long"))
    in_block = Window.partitionBy("user_id", "_blk").orderBy(T_COL)
    times = times.withColumn("_prev_local", F.lag(T_COL).over(in_block))
    blocks = times.groupBy("user_id", "_blk").agg(F.max(T_COL).alias("_blk_last"))
    blocks = blocks.withColumn("_prev_blk_last", F.lag("_blk_last").over(Window.partitionBy("user_id").orderBy("_blk")))
    joined = times.join(blocks.select("user_id", "_blk", "_prev_blk_last"), ["user_id", "_blk"], "inner")
    return joined.select(
        "user_id", T_COL, COUNT, F.coalesce("_prev_local", "_prev_blk_last").alias("_prev")
    )


def _per_event(distinct: DataFrame, first_value: Column, tie_value: Column, name: str) -> DataFrame:
    """Expand per-second rows to per-event rows: one gets ``first_value``, the other ties ``tie_value``."""
    rows = replicate(distinct, COUNT)
    value = F.when(F.col("_k") == 1, first_value).otherwise(tie_value)
    return rows.select("user_id", instant_from_epoch(T_COL).alias("event_time_utc"), value.alias(name))


def previous_event(raw: DataFrame) -> DataFrame:
    """Each valid event with the time of the same user's previous event.

    Among k events of a user at one second, one carries the previous distinct
    time (NULL for the user's first) and the other k-1 carry their own time.
    """
    d = distinct_times_with_previous(raw)
    first = instant_from_epoch("_prev")
    tie = instant_from_epoch(T_COL)
    return _per_event(d, first, tie, "previous_time_utc")


def event_gap(raw: DataFrame) -> DataFrame:
    """Each valid event with whole seconds since the user's previous event (0 for ties)."""
    d = distinct_times_with_previous(raw)
    return _per_event(d, (F.col(T_COL) - F.col("_prev")).cast("long"), F.lit(0).cast("long"), "gap_seconds")


def session_boundary(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each valid event flagged 1 when it opens a session; ties after the first get 0."""
    gap = gap_seconds_of(gap_minutes)
    d = distinct_times_with_previous(raw)
    opens = F.col("_prev").isNull() | (F.col(T_COL) - F.col("_prev") >= F.lit(gap))
    return _per_event(d, opens.cast("int"), F.lit(0), "boundary")


def session_ordinal(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each valid event with the 1-based number of its session within its user."""
    gap = gap_seconds_of(gap_minutes)
    rows = assign_sessions(valid_times(raw), gap)
    return rows.select(
        "user_id", instant_from_epoch(T_COL).alias("event_time_utc"), F.col(ORDINAL).alias("session_ordinal")
    )


def session_start(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each valid event with the earliest time of its session."""
    gap = gap_seconds_of(gap_minutes)
    rows = assign_sessions(valid_times(raw), gap)
    return rows.select(
        "user_id",
        instant_from_epoch(T_COL).alias("event_time_utc"),
        instant_from_epoch(START).alias("session_start_utc"),
    )
