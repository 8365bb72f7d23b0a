"""Column expressions for event times, local calendars and session ids.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  None of the results depend on the session time zone: instants
are parsed with an explicit UTC offset, and local wall clocks are built as
``TIMESTAMP_NTZ`` from epoch seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_ZONE

# A good raw time: 'yyyy-MM-dd HH:mm:ss', optionally followed by exactly ' UTC'.
# '\z' is the very end: '$' would also match before a final line break.
GOOD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?\z"
UTC_SUFFIX = " UTC"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse a raw event time into a UTC instant (``TIMESTAMP``), or NULL.

    The text must be exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and a
    time with hours 00-23, optionally followed by exactly `` UTC``.  Anything
    else, including surrounding spaces, other suffixes or fractional seconds,
    gives NULL; parsing never fails the job.  Once the pattern has fixed the
    shape, the text is cast with an explicit UTC designator, which rejects
    impossible dates and times and ignores the session time zone.
    """
    t = _col(text)
    instant = F.concat(F.substring(t, 1, 19), F.lit("Z")).try_cast("timestamp")
    return F.when(t.rlike(GOOD_TIME_PATTERN), instant)


def event_time_format(text: Column | str) -> Column:
    """Classify a raw event time as 'utc_suffix', 'no_suffix', 'null' or 'malformed'."""
    t = _col(text)
    parsed = parse_event_time(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(t.endswith(UTC_SUFFIX), F.lit("utc_suffix"))
        .otherwise(F.lit("no_suffix"))
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole UTC epoch seconds of a ``TIMESTAMP`` instant."""
    return F.unix_seconds(_col(ts))


def ntz_epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a zone-less ``TIMESTAMP_NTZ`` read as UTC.

    Sub-second parts are dropped (times are truncated to the second).
    """
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts))


def instant_from_epoch(seconds: Column | str) -> Column:
    """``TIMESTAMP`` instant of UTC epoch seconds."""
    return F.timestamp_seconds(_col(seconds))


def fixed_offset_seconds(zone: str) -> int | None:
    """Seconds east of UTC for 'UTC', 'Z' or a '+HH:MM' offset; None for a named region."""
    if zone in ("UTC", "Z"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):(\d{2})", zone)
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def wall_clock(seconds: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall clock (``TIMESTAMP_NTZ``) at ``zone`` of an instant given as epoch seconds.

    A fixed offset is plain arithmetic; a named region goes through the zone rules.
    """
    offset = fixed_offset_seconds(zone)
    if offset is not None:
        return F.timestamp_add("SECOND", _col(seconds) + F.lit(offset), _epoch_ntz())
    utc_wall = F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_date(seconds: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date at ``zone`` of an instant given as epoch seconds."""
    offset = fixed_offset_seconds(zone)
    if offset is not None:
        return F.date_from_unix_date(F.floor((_col(seconds) + F.lit(offset)) / F.lit(86400)).cast("int"))
    return F.to_date(wall_clock(seconds, zone))


def epoch_of_wall_clock(wall: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """UTC epoch seconds of a ``TIMESTAMP_NTZ`` wall clock read at ``zone``."""
    offset = fixed_offset_seconds(zone)
    if offset is not None:
        return ntz_epoch_seconds(wall) - F.lit(offset)
    return ntz_epoch_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall)))


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``, as text 'yyyy-MM-dd'."""
    return F.date_format(F.trunc(_col(day), "week"), "yyyy-MM-dd")


def month_label(day: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def session_id(user: Column | str, start_seconds: Column | str) -> Column:
    """Deterministic session id: user id, '_', UTC epoch seconds of the session start."""
    return F.concat_ws("_", _col(user).cast("string"), _col(start_seconds).cast("string"))
