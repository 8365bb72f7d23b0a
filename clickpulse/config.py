"""Schemas, column names and defaults shared by every job.

The raw schema is fixed and declared, never inferred: CSV exports bind their
fields by position to these nine columns.  The curated schema is the layout of
the day-partitioned warehouse table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Nine raw columns in the order CSV exports carry them.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# The header line an export is expected to start with.
EXPECTED_HEADER = ",".join(RAW_COLUMNS)

# Curated (warehouse) columns, in table order; event_date is the partition key.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("event_time_utc", T.TimestampType()),
        T.StructField("event_time_kst", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("source_user_session", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_start_kst", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
PARTITION_COLUMN = "event_date"

# One row per run state change in the append-only run ledger.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("gap_minutes", T.IntegerType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)
LEDGER_DIRNAME = "_runs"

# Run states recorded in the ledger.
STATE_STARTED = "started"
STATE_SUCCESS = "success"
STATE_FAILED = "failed"
STATE_RECOVERED = "recovered"

DEFAULT_GAP_MINUTES = 5
# Korean Standard Time: UTC+9 with no daylight saving.
DEFAULT_ZONE = "+09:00"
DEFAULT_DATABASE = "default"
DEFAULT_TABLE = "event_log"
