"""Helpers shared by the job entry points: table locations, session clock, scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def use_utc_clock(spark: SparkSession) -> None:
    """Run the job with a UTC session clock.

    Every operator is independent of the session time zone; the setting only
    fixes how ``TIMESTAMP`` values are rendered to callers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder used to cut lineage; see :func:`scratch_dir` for the rules."""
    base = _checkpoint_dir(spark)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base
    scratch_dir(spark, "checkpoint")
    return _checkpoint_dir(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables and stream checkpoints.

    It lies under the shared folder the cluster names in
    ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a
    local-mode session without either gets a folder of its own, which then
    also becomes its checkpoint directory.
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        base = tempfile.mkdtemp(prefix="clickpulse-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return f"{base.rstrip('/')}/clickpulse-{purpose}-{uuid.uuid4().hex[:12]}"
