"""Storage of the run ledger: an append-only Parquet table under the checkpoint path.

The ledger lives in an underscore-prefixed folder (``_runs``) so that, when the
checkpoint path is the warehouse itself, table scans, partition repair and
dynamic overwrites all leave it alone.  Rows are only ever appended.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from clickpulse.config import LEDGER_DIRNAME, LEDGER_SCHEMA

log = logging.getLogger(__name__)

KST = _dt.timezone(_dt.timedelta(hours=9))


def ledger_location(checkpoint_path: str) -> str:
    """Folder of the ledger table under a checkpoint path."""
    return f"{checkpoint_path.rstrip('/')}/{LEDGER_DIRNAME}"


def ledger_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything was ever written to the ledger folder (a file listing, no data read)."""
    try:
        spark.read.schema(LEDGER_SCHEMA).parquet(location)
    except AnalysisException:
        return False
    return True


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The ledger rows; an empty ledger when nothing was written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def append_states(spark: SparkSession, location: str, rows: list[tuple]) -> None:
    """Append run state rows (in ledger column order) without rewriting earlier rows."""
    if not rows:
        return
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(location)
    spark.catalog.refreshByPath(location)


def append_frame(ledger_rows: DataFrame, location: str) -> None:
    """Append ledger rows computed by Spark (for example one recovered row per crashed run)."""
    ledger_rows.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(location)
    ledger_rows.sparkSession.catalog.refreshByPath(location)


def new_run_id(now: _dt.datetime | None = None) -> str:
    """Run id: KST date of the start as yyyyMMdd, '-', eight hex digits."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now.astimezone(KST):%Y%m%d}-{uuid.uuid4().hex[:8]}"


def utc_now() -> _dt.datetime:
    """Current time as an aware UTC datetime."""
    return _dt.datetime.now(_dt.timezone.utc)


def try_append(spark: SparkSession, location: str, rows: list[tuple]) -> None:
    """Append rows, logging instead of raising: recording an outcome never masks it."""
    try:
        append_states(spark, location, rows)
    except Exception as exc:  # the run's own outcome must win over a ledger failure
        log.error("could not record run state in %s: %s", location, exc)
