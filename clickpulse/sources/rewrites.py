"""Replacing stored days in a way that survives a stop at any moment.

New content of a day often depends on what is stored for it, so a stop in the
middle of an overwrite could lose rows for good.  Here the new days are first
written whole beside the table, then noted as ready, and only then put in
place of the stored ones.  A stop before the note leaves the table as it was;
after it, :func:`finish` puts the same days in place again, which changes
nothing where that was done already.

Everything lies under ``_rewrites`` in the table's folder, which scans, partition
repair and overwrites leave alone.  Jobs that rewrite days call :func:`finish`
first; other loads should do so too after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickpulse.sources import warehouse
from clickpulse.sources.ledger_store import utc_now

DIRNAME = "_rewrites"
LOG_SCHEMA = "rewrite string, name string, step string, ts timestamp"
READY, DONE = "ready", "done"


def _path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{DIRNAME}/{name}"


def history(spark: SparkSession, location: str) -> DataFrame:
    """All steps noted for a table: ``rewrite``, the ``name`` of what it brought in, ``step`` and ``ts``."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_path(location, "log"))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def note(spark: SparkSession, location: str, rewrite: str, name: str, step: str) -> None:
    """Add one step to the table's history."""
    row = spark.createDataFrame([(rewrite, name, step, utc_now())], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_path(location, "log"))
    spark.catalog.refreshByPath(_path(location, "log"))


def is_done(spark: SparkSession, location: str, name: str) -> bool:
    """Whether a rewrite called ``name`` is in place."""
    return not history(spark, location).where((F.col("name") == name) & (F.col("step") == DONE)).isEmpty()


def replace_days(rows: DataFrame, location: str, name: str, grouped: bool = False) -> None:
    """Replace each stored day that ``rows`` holds by its rows there; ``rows`` may read the table itself.

    ``grouped`` rows already lie day by day in their partitions and aren't shuffled again.
    """
    spark, rewrite = rows.sparkSession, uuid.uuid4().hex
    folder = _path(location, rewrite)
    warehouse.write_days(rows, folder, grouped, "zstd")
    note(spark, location, rewrite, name, READY)
    _put_in_place(spark, location, rewrite, name)
    made = spark._jvm.org.apache.hadoop.fs.Path(folder)  # by this very call, and no longer needed
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def _put_in_place(spark: SparkSession, location: str, rewrite: str, name: str) -> None:
    warehouse.write_day_files(warehouse.read_location(spark, _path(location, rewrite)), location)
    note(spark, location, rewrite, name, DONE)
    warehouse.refresh(spark, location)


def finish(spark: SparkSession, location: str) -> list[str]:
    """Put the days of interrupted rewrites in place, oldest first; returns the names.

    Their copies stay in ``_rewrites`` until an operator deletes them.
    """
    steps = history(spark, location).groupBy("rewrite", "name").agg(F.min("ts").alias("ts"), F.max(F.col("step") == DONE).alias("done"))
    left = steps.where("not done").orderBy("ts", "rewrite").collect()
    for row in left:
        _put_in_place(spark, location, row["rewrite"], row["name"])
    return [row["name"] for row in left]


def copies(spark: SparkSession, location: str) -> list[str]:
    """Folders with copies of days that interrupted rewrites left behind."""
    parent = spark._jvm.org.apache.hadoop.fs.Path(_path(location, ""))
    files = parent.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(parent) if files.exists(parent) else []
    return sorted(f.getPath().toString() for f in found if f.isDirectory() and f.getPath().getName() != "log")
