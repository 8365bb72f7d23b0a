"""Plan shape: built-in expressions only, pruned scans, bounded broadcasts and bounded windows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.operators import sessionize as sz
from clickpulse.operators.events import valid_times
from clickpulse.plans import raw_reports, warehouse_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_job_plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = [
        raw_reports.sessionize_raw,
        raw_reports.session_summary,
        raw_reports.previous_event,
        raw_reports.weekly_activity_from_raw,
        raw_reports.late_reload_closure,
        warehouse_reports.weekly_report,
    ]
    for job in jobs:
        plan = plan_text(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_cell_aggregate_reads_two_columns(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    cells = sz.session_cells(valid_times(raw), 300)
    plan = plan_text(cells)
    assert "ReadSchema: struct<event_time:string,user_id:bigint>" in plan
    assert "partial_min" in plan and "partial_max" in plan


def test_hot_user_cells_are_bounded_by_time_span(spark):
    # A made-up hot user: 20,000 events inside one hour, bursts of ties included.
    base = 1_740_787_200
    df = spark.range(0, 20_000).select(F.lit(7).cast("long").alias("user_id"), (F.col("id") % 3600 + base).alias("_t"))
    cells = sz.session_cells(df, 300)
    assert cells.count() <= 3600 // 300 + 1
    assert cells.agg(F.sum("_n")).first()[0] == 20_000


def test_sessionize_windows_run_over_cells_not_rows(spark, data_root):
    plan = plan_text(raw_reports.sessionize_raw(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, plan
    for line in windows:
        assert "_first" in line and "_t#" not in line.split("windowspecdefinition")[-1]
