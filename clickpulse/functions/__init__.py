"""Scalar column functions: event-time parsing, local calendars, ids and CSV text."""
from clickpulse.functions.timecols import (
    GOOD_TIME_PATTERN,
    epoch_of_wall_clock,
    epoch_seconds,
    event_time_format,
    fixed_offset_seconds,
    instant_from_epoch,
    local_date,
    month_label,
    ntz_epoch_seconds,
    parse_event_time,
    session_id,
    wall_clock,
    week_start,
)

__all__ = [
    "GOOD_TIME_PATTERN",
    "epoch_of_wall_clock",
    "epoch_seconds",
    "event_time_format",
    "fixed_offset_seconds",
    "instant_from_epoch",
    "local_date",
    "month_label",
    "ntz_epoch_seconds",
    "parse_event_time",
    "session_id",
    "wall_clock",
    "week_start",
]
