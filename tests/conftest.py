"""Shared fixtures: one local Spark session, the test-data folder and row builders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from clickpulse.config import RAW_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session whose clock is not UTC, so zone mistakes show up."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def raw_row(event_time, user_id, **overrides):
    """A raw row that varies only in time and user; every other field is a fixed placeholder."""
    row = {
        "event_time": event_time,
        "event_type": "view",
        "product_id": 1,
        "category_id": 2,
        "category_code": None,
        "brand": None,
        "price": 0.0,
        "user_id": user_id,
        "user_session": "src",
    }
    row.update(overrides)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


@pytest.fixture
def raw_df(spark):
    """Build a raw DataFrame from (event_time, user_id) pairs or full tuples."""

    def make(rows):
        built = [r if len(r) == len(RAW_SCHEMA.fields) else raw_row(*r) for r in rows]
        return spark.createDataFrame(built, RAW_SCHEMA)

    return make


def utc(text: str) -> dt.datetime:
    """A naive UTC datetime from 'yyyy-MM-dd HH:mm:ss'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
