"""Samples, bot flags, the learned gap and approximate counts, checked by laws and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from clickpulse.operators import activity, behavior, sessions
from clickpulse.operators.events import hot_users
from clickpulse.operators.sessionize import sessionize
from tests.conftest import raw_row


def _raw(spark, data_root, sub="sf0.01"):
    return spark.read.parquet(os.path.join(data_root, sub, "raw_events.parquet"))


def test_sample_keeps_whole_users_and_about_one_percent(spark, data_root):
    raw = _raw(spark, data_root)
    sample = behavior.sample_users(raw, 0.01, seed=42)
    full = sessionize(raw)
    users = full.select("user_id").distinct().count()
    chosen = sample.select("user_id").distinct().count()
    assert abs(chosen / users - 0.01) <= 0.003
    cols = full.columns
    assert sample.exceptAll(full).count() == 0
    whole = full.join(sample.select("user_id").distinct(), "user_id", "left_semi").select(*cols)
    assert whole.exceptAll(sample).count() == 0 and sample.exceptAll(whole).count() == 0
    again = behavior.sample_users(raw, 0.01, seed=42).select("user_id").distinct()
    assert again.exceptAll(sample.select("user_id").distinct()).count() == 0


def _text(seconds):
    return (dt.datetime(2025, 3, 1) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_gap_fit_separates_within_and_between_session_gaps(spark, raw_df):
    # Made-up traffic: bursts with gaps of about 20 seconds, separated by pauses of about 4 hours.
    rng = random.Random(3)
    rows = []
    for user in range(1, 31):
        t = 0
        for _ in range(8):
            for _ in range(rng.randint(5, 15)):
                t += max(1, int(rng.lognormvariate(math.log(20), 0.5)))
                rows.append((_text(t), user))
            t += int(rng.lognormvariate(math.log(4 * 3600), 0.4))
    fit = behavior.gap_threshold_fit(raw_df(rows)).first()
    distinct_gaps = 0
    by_user = {}
    for text, user in rows:
        by_user.setdefault(user, set()).add(text)
    for times in by_user.values():
        distinct_gaps += len(times) - 1
    assert fit.gaps == distinct_gaps
    assert 120 <= fit.threshold_seconds <= 3600
    assert fit.within_mean_seconds < 60 < 3600 < fit.between_mean_seconds


def test_bot_features_match_brute_force(spark, raw_df):
    # A made-up bot: 60 events in one minute, ten per second; a made-up person with a few clicks.
    rows = [(_text(s // 10), 1) for s in range(60)] + [(_text(s * 90), 2) for s in range(5)]
    flags = {r.user_id: r for r in behavior.bot_user_flags(raw_df(rows), min_events=50).collect()}
    assert flags[1].events == 60 and flags[1].max_events_per_second == 10
    assert flags[1].tie_share == 1.0 and flags[1].is_bot
    assert flags[2].events == 5 and flags[2].max_events_per_second == 1
    assert flags[2].tie_share == 0.0 and not flags[2].is_bot
    assert flags[2].sessions == 1 and flags[1].sessions == 1


def test_approximate_counts_within_five_percent(spark, data_root):
    raw = _raw(spark, data_root)
    approx = {r.event_date: r.est_users for r in activity.approx_daily_users(raw).collect()}
    exact = {r.event_date: r.dau_users for r in sessions.daily_active_users(raw).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    curated = sessionize(raw)
    est = {r.week_start_kst: r.est_sessions for r in activity.approx_weekly_sessions(curated).collect()}
    real = {r.week_start_kst: r.wau_sessions for r in activity.weekly_visits_per_user(curated).collect()}
    assert est.keys() == real.keys()
    assert all(abs(est[w] - real[w]) <= 0.05 * real[w] for w in real)


def test_hot_users_by_share(spark, raw_df):
    rows = [raw_row(_text(i), 1) for i in range(98)] + [raw_row(_text(5), 2), raw_row(_text(6), 3)]
    hot = sorted((r.user_id, r.events) for r in hot_users(raw_df(rows), 0.01).collect())
    assert hot == [(1, 98), (2, 1), (3, 1)]
    assert sorted(r.user_id for r in hot_users(raw_df(rows), 0.05).collect()) == [1]


def test_sample_requires_a_fraction(raw_df):
    with pytest.raises(ValueError):
        behavior.sample_users(raw_df([(_text(0), 1)]), 1.5)


def test_gap_quantiles_by_hour_match_brute_force(spark, data_root):
    import numpy as np

    from clickpulse.operators.events import valid_times

    raw = _raw(spark, data_root, "odd")
    got = {r.hour_kst: r for r in behavior.gap_quantiles_by_hour(raw).collect()}
    times = valid_times(raw).select("user_id", "_t").distinct().collect()
    by_user = {}
    for r in times:
        by_user.setdefault(r.user_id, []).append(r._t)
    gaps = {}
    for ts in by_user.values():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            gaps.setdefault(((b + 9 * 3600) // 3600) % 24, []).append(b - a)
    assert set(got) == set(gaps)
    for hour, values in gaps.items():
        row, arr = got[hour], np.sort(np.array(values))
        assert row.gaps == len(values)
        assert abs(row.share_over_gap - float(np.mean(arr >= 300))) < 1e-12
        for q, value in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
            rank = np.searchsorted(arr, value, side="right") / len(arr)
            low = np.searchsorted(arr, value, side="left") / len(arr)
            assert low - 1e-3 <= q <= rank + 1e-3
