"""The warehouse, loads, the ledger and the weekly report, end to end on small inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickpulse.config import LEDGER_SCHEMA
from clickpulse.operators import ledger
from clickpulse.operators.sessionize import sessionize
from clickpulse.plans import loads
from clickpulse.sources import ledger_store

# Made up: two users with three sessions in the week of 7 June, one session in the next.
WEEKS = [
    ("2021-06-07 03:00:00 UTC", 11),
    ("2021-06-08 02:00:00 UTC", 12),
    ("2021-06-09 06:30:00 UTC", 11),
    ("2021-06-15 01:00:00 UTC", 13),
    ("2021-06-15 01:02:00 UTC", 13),
]


def report_rows(df):
    return [tuple(r) for r in df.collect()]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)


def test_run_status_and_crashed_runs(spark):
    d1, d3 = dt.date(2019, 10, 1), dt.date(2019, 10, 3)
    rows = [
        ("a", "started", ts("2019-10-01 00:00"), d1, d1, 5, ["x"], None),
        ("a", "success", ts("2019-10-01 00:10"), d1, d1, 5, ["x"], None),
        ("b", "started", ts("2019-10-01 01:00"), d1, d1, 5, ["x"], None),
        ("b", "failed", ts("2019-10-01 01:10"), None, None, None, None, "boom\nstack"),
        ("c", "started", ts("2019-10-01 02:00"), d1, d3, 5, ["x"], None),
        ("c", "started", ts("2019-10-01 02:00"), d1, d3, 5, ["x"], None),
        ("d", "started", ts("2019-10-01 03:00"), d1, d1, 5, ["x"], None),
        ("d", "recovered", ts("2019-10-02 03:00"), d1, d1, 5, ["x"], None),
        ("d", "success", ts("2019-10-02 04:00"), d1, d1, 5, ["x"], None),
    ]
    status = {r.run_id: (r.state, r.error) for r in ledger.run_status(_ledger(spark, rows)).collect()}
    assert status == {"a": ("success", None), "b": ("failed", "boom\nstack"), "c": ("started", None), "d": ("success", None)}
    crashed = ledger.crashed_runs(_ledger(spark, rows), ts("2019-10-05 00:00"), 6)
    assert sorted((r.run_id, r.day) for r in crashed.collect()) == [
        ("c", dt.date(2019, 10, 1)),
        ("c", dt.date(2019, 10, 2)),
        ("c", dt.date(2019, 10, 3)),
    ]
    assert ledger.crashed_runs(_ledger(spark, rows), ts("2019-10-01 05:00"), 6).count() == 0
    heads = {r.error_head: r.runs for r in ledger.failed_run_errors(_ledger(spark, rows)).collect()}
    assert heads == {"boom": 1}


def test_recovery_relabels_once(spark, tmp_path):
    checkpoint = str(tmp_path / "ck")
    d1 = dt.date(2019, 10, 1)
    ledger_store.append_states(
        spark, ledger_store.ledger_location(checkpoint), [("c", "started", ts("2019-10-01 02:00"), d1, d1, 5, ["x"], None)]
    )
    first = loads.recover_crashed(spark, checkpoint, ts("2019-10-05 00:00"), 6)
    assert first.count() == 1
    again = loads.recover_crashed(spark, checkpoint, ts("2019-10-05 00:00"), 6)
    assert again.count() == 0
    states = sorted(r.state for r in ledger_store.read_ledger(spark, ledger_store.ledger_location(checkpoint)).collect())
    assert states == ["recovered", "started"]


def test_ingest_validates_before_writing(spark, tmp_path):
    wh = str(tmp_path / "wh")
    bad = [
        dict(inputs=["a.csv"], gap_minutes=0),
        dict(inputs=[]),
        dict(inputs=["a.csv"], start_date="2019-10-05", end_date="2019-10-01"),
        dict(inputs=["a.csv"], start_date="2019-02-30"),
    ]
    for params in bad:
        kwargs = dict(start_date="2019-10-01", end_date="2019-10-02")
        kwargs.update(params)
        inputs = kwargs.pop("inputs")
        with pytest.raises(ValueError):
            loads.ingest(spark, inputs, wh, wh, **kwargs)
    assert not os.path.exists(wh)


def test_backfill_lookback_decides_ids(spark, raw_df, tmp_path):
    rows = [("2019-10-06 14:58:00 UTC", 3), ("2019-10-06 15:01:00", 3)]
    ids = {}
    for lookback in (0, 1):
        wh = str(tmp_path / f"wh{lookback}")
        loads.backfill_lookback(spark, raw_df(rows), wh, wh, "2019-10-07", "2019-10-07", lookback)
        ids[lookback] = [r.session_id for r in loads.read_days(spark, wh, "2019-10-07", "2019-10-07").collect()]
    assert ids == {0: ["3_1570374060"], 1: ["3_1570373880"]}
    states = ledger_store.read_ledger(spark, ledger_store.ledger_location(str(tmp_path / "wh1")))
    assert sorted(r.state for r in states.collect()) == ["started", "success"]


def test_failed_start_record_aborts_before_any_write(spark, raw_df, tmp_path):
    wh = tmp_path / "wh"
    wh.mkdir()
    (wh / "_runs").write_text("a file where the ledger folder should be")
    with pytest.raises(Exception):
        loads.backfill_lookback(spark, raw_df(WEEKS), str(wh), str(wh), "2019-10-07", "2019-10-07", 1)
    assert not any(name.startswith("event_date=") for name in os.listdir(wh))
