"""Sessionizing: the rules on gaps, ties, ids, local days and input order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.operators import sessionize as sz


def ids(df):
    """(event_time_kst, user_id, session_id, event_date) sorted."""
    rows = df.select("event_time_kst", "user_id", "session_id", "event_date").collect()
    return sorted((r.event_time_kst, r.user_id, r.session_id, r.event_date) for r in rows)


def sessions_of(df):
    return {r.session_id for r in df.select("session_id").collect()}


# Made up: user 41 pauses twice for longer than five minutes, user 58 not at all.  09:00 UTC is 1622710800.
MORNING = [
    ("2021-06-03 09:00:00 UTC", 41),
    ("2021-06-03 09:02:30 UTC", 41),
    ("2021-06-03 09:06:00 UTC", 41),
    ("2021-06-03 09:19:00 UTC", 58),
    ("2021-06-03 09:20:00 UTC", 41),
    ("2021-06-03 09:21:00 UTC", 58),
    ("2021-06-03 11:45:10 UTC", 41),
]


def test_long_pauses_split_each_users_events(raw_df):
    out = sz.sessionize(raw_df(MORNING))
    assert sessions_of(out) == {"41_1622710800", "41_1622712000", "41_1622720710", "58_1622711940"}


@pytest.mark.parametrize(("second", "sessions"), [("09:04:59", 1), ("09:05:00", 2), ("09:05:01", 2)])
def test_a_pause_of_the_whole_gap_opens_a_session(raw_df, second, sessions):
    out = sz.sessionize(raw_df([("2021-06-03 09:00:00 UTC", 6), (f"2021-06-03 {second} UTC", 6)]))
    assert len(sessions_of(out)) == sessions


def test_late_evening_in_utc_is_the_next_day_in_seoul(raw_df):
    row = sz.sessionize(raw_df([("2021-12-31 22:10:05 UTC", 73)])).first()
    assert row.event_date == dt.date(2022, 1, 1)
    assert row.event_time_kst == row.session_start_kst == dt.datetime(2022, 1, 1, 7, 10, 5)


def test_any_order_of_rows_gives_the_same_sessions(raw_df):
    straight = ids(sz.sessionize(raw_df(MORNING)))
    for seed in range(2):
        mixed = random.Random(seed).sample(MORNING, len(MORNING))
        assert ids(sz.sessionize(raw_df(mixed).repartition(3))) == straight


@pytest.mark.parametrize("ending", ["\n", "\r", "\u2028"])
def test_a_line_break_after_the_time_makes_it_bad(raw_df, ending):
    assert sz.sessionize(raw_df([("2021-06-03 09:00:00" + ending, 1)])).count() == 0


def test_gap_counts_from_previous_event_and_ties_share(raw_df):
    rows = [
        ("2019-10-01 00:00:00 UTC", 1),
        ("2019-10-01 00:04:59 UTC", 1),
        ("2019-10-01 00:09:58 UTC", 1),
        ("2019-10-01 00:00:00 UTC", 2),
        ("2019-10-01 00:10:00 UTC", 2),
        ("2019-10-01 00:10:00 UTC", 2),
    ]
    out = sz.sessionize(raw_df(rows))
    got = sorted((r.user_id, r.session_id) for r in out.select("user_id", "session_id").collect())
    assert got == [
        (1, "1_1569888000"),
        (1, "1_1569888000"),
        (1, "1_1569888000"),
        (2, "2_1569888000"),
        (2, "2_1569888600"),
        (2, "2_1569888600"),
    ]


def test_sessions_cross_midnight_and_suffix_is_optional(raw_df):
    rows = [("2019-10-06 14:58:00 UTC", 3), ("2019-10-06 15:01:00", 3)]
    out = sz.sessionize(raw_df(rows))
    got = sorted((r.session_id, r.event_date) for r in out.collect())
    assert got == [("3_1570373880", dt.date(2019, 10, 6)), ("3_1570373880", dt.date(2019, 10, 7))]


def test_bad_times_and_users_are_dropped(raw_df):
    rows = [
        (None, 1),
        ("2019-10-01 00:00:00 UTC", None),
        ("oops", 1),
        ("2019-02-30 00:00:00", 1),
        ("2019-10-01T00:00:00", 1),
        ("2019-10-01 00:00:00 KST", 1),
        ("2019-10-01 24:00:00", 1),
        (" 2019-10-01 00:00:00", 1),
        ("2019-10-01 00:00:00 utc", 1),
        ("2019-10-01 00:00:00.250 UTC", 1),
        ("2019-10-01 00:00:00 UTC", 5),
    ]
    out = sz.sessionize(raw_df(rows))
    assert [r.user_id for r in out.collect()] == [5]


def test_gap_must_be_positive(raw_df):
    with pytest.raises(ValueError):
        sz.sessionize(raw_df(MORNING), gap_minutes=0)
    with pytest.raises(ValueError):
        sz.sessionize(raw_df(MORNING), gap_minutes=-5)


def test_result_does_not_depend_on_session_time_zone(spark, raw_df):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = ids(sz.sessionize(raw_df(MORNING)))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        b = ids(sz.sessionize(raw_df(MORNING)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


# --- against a brute-force sessionizer ----------------------------------------------


def brute_force(rows, gap):
    """Plain Python sessionizing of (epoch seconds, user) pairs: session start per row."""
    by_user = {}
    for t, u in rows:
        by_user.setdefault(u, []).append(t)
    start = {}
    for u, ts in by_user.items():
        prev = None
        current = None
        for t in sorted(set(ts)):
            if prev is None or t - prev >= gap:
                current = t
            start[(u, t)] = current
            prev = t
    return sorted((u, t, start[(u, t)]) for t, u in rows)


def _as_text(t):
    return (dt.datetime(2025, 3, 1) + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 4000), st.integers(1, 3)), min_size=1, max_size=40),
    st.sampled_from([1, 2, 5]),
)
def test_matches_brute_force(raw_df, events, gap_minutes):
    base = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [(_as_text(t), u) for t, u in events]
    out = sz.sessionize(raw_df(rows), gap_minutes)
    got = sorted(
        (r.user_id, r.t - base, int(r.session_id.split("_")[1]) - base)
        for r in out.select("user_id", F.unix_seconds("event_time_utc").alias("t"), "session_id").collect()
    )
    assert got == brute_force(events, gap_minutes * 60)


def test_hot_user_with_many_ties(raw_df):
    """One user holding most rows, many at the same second, still sessionizes exactly."""
    rng = random.Random(7)
    events = [(rng.randrange(0, 3000), 1) for _ in range(300)]
    events += [(1000, 1)] * 200 + [(rng.randrange(0, 3000), 2) for _ in range(20)]
    rows = [(_as_text(t), u) for t, u in events]
    out = sz.sessionize(raw_df(rows), 5)
    base = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    got = sorted(
        (r.user_id, r.t - base, int(r.session_id.split("_")[1]) - base)
        for r in out.select("user_id", F.unix_seconds("event_time_utc").alias("t"), "session_id").collect()
    )
    assert got == brute_force(events, 300)


def test_previous_event_and_ties(raw_df):
    rows = [
        ("2025-03-01 00:00:00", 1),
        ("2025-03-01 00:00:00", 1),
        ("2025-03-01 00:05:00", 1),
        ("2025-03-01 01:00:10", 1),
        ("2025-03-01 00:00:00", 2),
    ]
    df = raw_df(rows)
    gaps = sorted((r.user_id, -1 if r.gap_seconds is None else r.gap_seconds) for r in sz.event_gap(df).collect())
    assert gaps == [(1, -1), (1, 0), (1, 300), (1, 3310), (2, -1)]
    previous = sorted(
        (r.user_id, r.p)
        for r in sz.previous_event(df).select("user_id", F.unix_seconds("previous_time_utc").alias("p")).collect()
        if r.p is not None
    )
    assert previous == [(1, 1740787200), (1, 1740787200), (1, 1740787500)]
    flags = sorted((r.user_id, r.boundary) for r in sz.session_boundary(df).collect())
    assert flags == [(1, 0), (1, 1), (1, 1), (1, 1), (2, 1)]
    ordinals = sorted((r.user_id, r.session_ordinal) for r in sz.session_ordinal(df).collect())
    assert ordinals == [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1)]


def test_replicate_spreads_large_counts(spark):
    df = spark.createDataFrame([(1, 10_000), (2, 3), (3, 0)], "k int, n long")
    out = sz.replicate(df, "n").groupBy("k").agg(F.count(F.lit(1)).alias("count"), F.max("_k").alias("top")).collect()
    assert sorted((r.k, r.top) for r in out) == [(1, 10_000), (2, 3)]
    assert sorted((r.k, r["count"]) for r in out) == [(1, 10_000), (2, 3)]


def test_named_zone_and_fixed_offset_agree(spark):
    from clickpulse.functions import epoch_of_wall_clock, local_date, wall_clock

    df = spark.createDataFrame([(1740787200,), (1572535800,), (1570373880,)], "t long")
    rows = df.select(
        wall_clock("t", "+09:00").alias("a"),
        wall_clock("t", "Asia/Seoul").alias("b"),
        local_date("t", "+09:00").alias("c"),
        local_date("t", "Asia/Seoul").alias("d"),
        epoch_of_wall_clock(wall_clock("t", "+09:00"), "+09:00").alias("e"),
        epoch_of_wall_clock(wall_clock("t", "Asia/Seoul"), "Asia/Seoul").alias("f"),
        "t",
    ).collect()
    for r in rows:
        assert r.a == r.b and r.c == r.d and r.e == r.f == r.t


def test_malformed_time_can_fail_the_job(raw_df):
    rows = [("2019-10-01 00:00:00 UTC", 1), (None, 1), ("2019-10-01T00:00:00", 1)]
    assert sz.sessionize(raw_df(rows)).count() == 1
    with pytest.raises(Exception, match="malformed event_time"):
        sz.sessionize(raw_df(rows), on_bad_time="error").collect()
    ok = [("2019-10-01 00:00:00 UTC", 1), (None, 1), ("2019-10-01 00:01:00", None)]
    assert sz.sessionize(raw_df(ok), on_bad_time="error").count() == 1


@pytest.mark.parametrize("gap", [5, 360, 2147483647])
def test_a_range_alone_has_the_ids_of_a_full_load(spark, raw_df, gap):
    rng, start = random.Random(gap), dt.datetime(2021, 6, 5)
    rows = [(f"{start + dt.timedelta(seconds=rng.randrange(5 * 86400))}", rng.randrange(30)) for _ in range(600)]
    rows += [(f"{start + dt.timedelta(minutes=4 * i)} UTC", 99) for i in range(1500)] + [("2021-06-07", 1), ("2021-06-07 9:00:00", 1), (None, 1)]
    raw = raw_df(rows)
    for first, last in (("2021-06-07", "2021-06-08"), ("0001-01-01", "9999-12-31"), ("2021-06-20", "2021-06-21")):
        whole = sessionize(raw, gap).where(F.col("event_date").between(first, last))
        assert sorted(map(str, sessionize_range(raw, first, last, gap).collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("gap", [5, 360, 2147483647])
def test_a_range_alone_has_the_ids_of_a_full_load(raw_df, gap):
    rng, start = random.Random(gap), dt.datetime(2021, 6, 5)
    rows = [(f"{start + dt.timedelta(seconds=rng.randrange(5 * 86400))}", rng.randrange(30)) for _ in range(600)]
    rows += [(f"{start + dt.timedelta(minutes=4 * i)} UTC", 99) for i in range(1500)] + [("2021-06-07", 1), ("2021-06-07 9:00:00", 1), (None, 1)]
    raw = raw_df(rows)
    for first, last in (("2021-06-07", "2021-06-08"), ("0001-01-01", "9999-12-31"), ("2021-06-20", "2021-06-21")):
        whole = sz.sessionize(raw, gap).where(F.col("event_date").between(first, last))
        assert ids(sz.sessionize_range(raw, first, last, gap)) == ids(whole)
