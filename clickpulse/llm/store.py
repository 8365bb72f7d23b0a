"""Intermediate tables that outlive lost executors, and components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.plans.common import scratch_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once into the cluster's shared folder and read it back.

    Plans that use the result several times neither recompute it nor depend on
    executors that held a part of it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: one row ``(id, root)`` per id.

    ``root`` is the component's smallest id.  Every pass links each id to the
    smallest id among its neighbours, first the larger neighbours and then the
    smaller ones, until the links form stars.  A pass moves rows in proportion
    to the links, so a huge component is never gathered in one place, and the
    number of passes grows with the logarithm of a component's width.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = settle(links, "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = larger.where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a")
        links = smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = settle(links.select("e.*").where("a <> b").distinct(), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links: equal when a pass changed nothing."""
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())
