"""Jobs that change stored days without the exports that they came from.

:func:`merge_delivery` adds a delivery to the stored rows,
:func:`rebuild_sessions` cuts the stored rows into sessions anew, and
:func:`erase_users` removes all rows of some users.  All go through :mod:`clickpulse.sources.rewrites`, so a stop loses and doubles nothing,
and a second call finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.config import CURATED_COLUMNS, DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import epoch_seconds, local_date, session_id, wall_clock
from clickpulse.operators.events import T_COL, valid_events
from clickpulse.operators.sessionize import (
    CELL,
    COUNT,
    FIRST,
    START,
    assign_sessions,
    cell_of,
    curated_projection,
    gap_seconds_of,
    session_cells,
)
from clickpulse.plans.common import ensure_checkpoint_dir
from clickpulse.plans.loads import last_events, recorded
from clickpulse.sources import rewrites, warehouse

# While the files of stored days hold so many rows on average, a merge leaves rows that don't change where they lie;
# otherwise it groups the days' rows into few files again.
ROWS_PER_FILE = 20_000
# Bits that mark changed cells, 64 to a row of a broadcast table.
MARKS = 1 << 24


def _stored_start() -> Column:
    return F.substring_index("session_id", "_", -1).cast("long")


def _with_start(rows: DataFrame, zone: str) -> DataFrame:
    """Stored rows with the session id and start of ``_start``, all other values as they are."""
    ids = {"session_id": session_id("user_id", START), "session_start_kst": wall_clock(START, zone)}
    return rows.withColumns(ids).select(*CURATED_COLUMNS)


def _uuid_text(packed: Column) -> Column:
    digits = F.lower(F.hex(packed))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(parts[0], *[c for part in parts[1:] for c in (F.lit("-"), part)])


def merge_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    name: str,
    warehouse_path: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
    checkpoint_path: str | None = None,
) -> bool:
    """Add the valid rows of a raw delivery to the stored table; False if ``name`` was merged before.

    ``name`` identifies the delivery: it tells a delivery that comes again from
    rows that repeat, which are all kept.  Afterwards sessions are those of all
    rows together.  Only days that gain rows or whose session ids change are
    rewritten.

    A delivery can only change sessions from its first day on, and only those
    of its own users.  Sessions that began earlier are continued from the last
    stored events before that day, so the days before it aren't read.
    """
    gap = gap_seconds_of(gap_minutes)
    rewrites.finish(spark, warehouse_path)
    if rewrites.is_done(spark, warehouse_path, name):
        return False
    ensure_checkpoint_dir(spark)
    new = valid_events(delivery).withColumn(T_COL, epoch_seconds("event_time_utc")).withColumn("event_date", local_date(T_COL, zone))
    # Lists of calendar days.
    days = {row["event_date"] for row in new.select("event_date").distinct().collect()}
    first, last = min(days, default=None), max(days, default=None)
    with recorded(spark, checkpoint_path or warehouse_path, [(first, last)], gap_minutes, [name]):
        if first is None:
            rewrites.note(spark, warehouse_path, "nothing to merge", name, rewrites.DONE)
            return True
        stored = warehouse.read_location(spark, warehouse_path)
        recent = stored.where(F.col("event_date") >= F.lit(first)).withColumn(T_COL, epoch_seconds("event_time_utc"))
        recent = recent.withColumn(START, _stored_start())
        seeds = last_events(stored, first, gap)
        starts = _changed_starts(recent, new, seeds, gap).checkpoint(eager=True)  # read twice below
        days |= {row["event_date"] for row in starts.where("_stored").select("event_date").distinct().collect()}
        kept = recent.where(F.col("event_date").isin(list(days)))
        same = None
        files = stored.where(F.col("event_date").isin(list(days))).groupBy("_metadata.file_path").count()
        if (files.agg(F.avg("count")).first()[0] or 0) >= ROWS_PER_FILE:
            same, kept = _apart(kept, starts, gap)
        merged = _merged(kept, new, starts, gap, zone)
        rewrites.replace_days(same.unionByName(merged) if same else merged, warehouse_path, name, grouped=True)
    return True


def _changed_starts(recent: DataFrame, new: DataFrame, seeds: DataFrame, gap: int) -> DataFrame:
    """Session starts of the delivery's users that a gap cell's own rows don't tell.

    One row per user, cell and day with ``_start``, left out where all rows are
    stored with that start, or none is stored and the first row opens the
    session.  ``_stored`` says whether the cell has stored rows.
    """
    users = new.select("user_id").distinct()
    seeds = seeds.join(users, "user_id", "left_semi")
    times = recent.select("user_id", T_COL, "event_date", F.col(START).alias("_old")).join(users, "user_id", "left_semi")
    times = times.unionByName(new.select("user_id", T_COL, "event_date"), allowMissingColumns=True)
    times = times.unionByName(seeds.select("user_id", T_COL), allowMissingColumns=True)
    old = [F.min("_old").alias("_least"), F.max("_old").alias("_most"), F.count("_old").alias("_kept")]
    cells = session_cells(times, gap, split_by={"event_date": F.col("event_date")}, also=old)
    known = seeds.select("user_id", F.col(T_COL).alias(START), "_since")
    cells = cells.where("event_date is not null").join(known, ["user_id", START], "left").withColumn(START, F.coalesce("_since", START))
    untouched = (F.col("_kept") == F.col(COUNT)) & (F.col("_least") == F.col(START)) & (F.col("_most") == F.col(START))
    opened = (F.col("_kept") == 0) & (F.col(FIRST) == F.col(START))
    changed = cells.where(~F.coalesce(untouched, F.lit(False)) & ~opened)
    return changed.select("user_id", CELL, "event_date", START, (F.col("_kept") > 0).alias("_stored"))


def _apart(kept: DataFrame, starts: DataFrame, gap: int) -> tuple[DataFrame, DataFrame]:
    """Stored rows that surely stay as they are, in curated form, and those whose session may change.

    Cells with a new start set one of ``MARKS`` bits each.  Their table has a
    fixed size, however large the delivery is; a bit shared by chance only
    sends a few more rows through the shuffle.
    """
    mark = F.pmod(F.xxhash64("user_id", CELL), F.lit(MARKS))
    word, bit = F.floor(mark / 64).alias("_word"), F.pmod(mark, F.lit(64)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")
    marks = starts.where("_stored").groupBy(word).agg(bits)
    rows = kept.withColumn(CELL, cell_of(T_COL, gap)).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.bit_get("_bits", bit), F.lit(0)) == 1
    return rows.where(~marked).select(*CURATED_COLUMNS), rows.where(marked).select(*kept.columns)


def _merged(kept: DataFrame, new: DataFrame, starts: DataFrame, gap: int, zone: str) -> DataFrame:
    """Stored and new rows in curated form, day by day, with the sessions of ``starts``.

    The starts travel among the rows, so a single shuffle both brings them to
    their rows and groups the rows by day.  Session columns are made after it.
    """
    added = curated_projection(new.withColumn(START, F.lit(None).cast("long")), zone).withColumn(START, F.lit(None).cast("long"))
    rows = kept.select(*CURATED_COLUMNS, START).unionByName(added).drop("session_id", "session_start_kst")
    rows = rows.withColumn(CELL, cell_of(epoch_seconds("event_time_utc"), gap))
    # The widest column: ids that are UUIDs travel as their 16 bytes, all others as they are.
    source = F.col("source_user_session")
    packed = F.unhex(F.replace(source, F.lit("-"), F.lit("")))
    rows = rows.withColumn("_uuid", F.when(_uuid_text(packed) == source, packed))
    rows = rows.withColumn("source_user_session", F.when(F.col("_uuid").isNull(), source))
    told = starts.select("user_id", CELL, "event_date", F.col(START).alias("_told"))
    rows = rows.unionByName(told, allowMissingColumns=True).repartitionByRange("event_date", "user_id", CELL)
    cell = Window.partitionBy("event_date", "user_id", CELL)
    opening = F.min(epoch_seconds("event_time_utc")).over(cell)
    start = F.coalesce(F.max("_told").over(cell), START, opening)
    rows = rows.withColumn("_new", start).where("_told is null").withColumn(START, F.col("_new"))
    return _with_start(rows.withColumn("source_user_session", F.coalesce("source_user_session", _uuid_text(F.col("_uuid")))), zone)


def rebuild_sessions(
    spark: SparkSession,
    warehouse_path: str,
    gap_minutes: int,
    zone: str = DEFAULT_ZONE,
    checkpoint_path: str | None = None,
    database: str | None = None,
    table: str | None = None,
) -> None:
    """Cut all stored rows into sessions at another gap, and merge each day's small files.

    Works from the stored rows alone and keeps every one of them, repeats
    included, with all values but the session's.
    """
    gap = gap_seconds_of(gap_minutes)
    rewrites.finish(spark, warehouse_path)
    stored = warehouse.read_location(spark, warehouse_path)
    days = stored.agg(F.min("event_date"), F.max("event_date")).first()
    with recorded(spark, checkpoint_path or warehouse_path, [tuple(days)], gap_minutes):
        rows = assign_sessions(stored.withColumn(T_COL, epoch_seconds("event_time_utc")), gap)
        rewrites.replace_days(_with_start(rows, zone), warehouse_path, f"sessions at {gap_minutes} minutes")
        warehouse.refresh(spark, warehouse_path, database, table)


def erase_users(
    spark: SparkSession,
    users: DataFrame,
    warehouse_path: str,
    checkpoint_path: str | None = None,
    database: str | None = None,
    table: str | None = None,
) -> None:
    """Remove every stored row whose ``user_id`` is among those of ``users``; all other rows stay as they are.

    Only days that hold such rows are rewritten; a day that holds nothing else
    is left without rows.  Copies of days that interrupted rewrites left behind
    are cleaned in the same way.  Null and repeated ids are no error.

    The run ledger notes the run without days: loading days again, as for other
    crashed runs, would bring the erased rows back.  Run a stopped erasure again instead.
    """
    ensure_checkpoint_dir(spark)
    with recorded(spark, checkpoint_path or warehouse_path, [(None, None)], None):
        listed = users.where("user_id is not null").select("user_id").distinct().checkpoint(eager=True)
        _erase(spark, listed, warehouse_path)
        warehouse.refresh(spark, warehouse_path, database, table)


def _erase(spark: SparkSession, listed: DataFrame, location: str) -> None:
    rewrites.finish(spark, location)
    stored = warehouse.read_location(spark, location)
    # One row per user and day, so a user with many rows weighs no more than others.
    present = stored.select("user_id", "event_date").distinct().join(listed.withColumn("_listed", F.lit(True)), "user_id", "left")
    days = present.groupBy("event_date").agg(F.count("_listed").alias("erased"), F.count("*").alias("users")).where("erased > 0").collect()
    shared = [d["event_date"] for d in days if d["erased"] < d["users"]]
    if shared:
        kept = stored.where(F.col("event_date").isin(shared)).join(listed, "user_id", "left_anti")
        rewrites.replace_days(kept, location, "erased users")
    for day in days:
        if day["event_date"] not in shared:
            warehouse.empty_day(spark, location, day["event_date"])
    warehouse.refresh(spark, location)
    for copy in rewrites.copies(spark, location):
        _erase(spark, listed, copy)
