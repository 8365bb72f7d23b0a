"""Laws that hold on the shipped tables: conservation, ordering of counts, exact backfills."""

from __future__ import annotations

import os

from clickpulse.config import RAW_COLUMNS
from clickpulse.operators import events, sessions
from clickpulse.operators.sessionize import sessionize


def _raw(spark, data_root, sub="odd"):
    return spark.read.parquet(os.path.join(data_root, sub, "raw_events.parquet"))


def test_valid_and_quarantined_rows_partition_the_input(spark, data_root):
    raw = _raw(spark, data_root)
    valid = events.valid_events(raw).select(*RAW_COLUMNS)
    bad = events.invalid_events(raw).select(*RAW_COLUMNS)
    assert valid.count() + bad.count() == raw.count()
    assert valid.unionAll(bad).exceptAll(raw).count() == 0
    assert raw.exceptAll(valid.unionAll(bad)).count() == 0


def test_weekly_sessions_at_least_users(spark, data_root):
    rows = sessions.weekly_activity_from_raw(_raw(spark, data_root)).collect()
    assert rows and all(r.wau_sessions >= r.wau_users for r in rows)


def test_sessions_do_not_grow_with_the_gap(spark, data_root):
    rows = sorted(sessions.gap_sensitivity(_raw(spark, data_root), (1, 5, 30, 360)).collect())
    counts = [r.sessions for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_rows_are_dealt_out_before_copies_are_counted(raw_df):
    plan = events.duplicate_rows(raw_df([("2021-06-07 01:00:00", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange") :]
