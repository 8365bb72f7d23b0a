"""Nearest neighbours by cosine through a vantage-point tree for each shard.

Vectors are scaled to length 1, where the straight distance orders pairs as
the cosine does and obeys the triangle inequality.  A tree splits its vectors
by their distance from a vantage point; a query skips a side that the
inequality rules out.  ``relax`` above 1 skips more sides for speed; with 1 the
search is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
#: Vectors of one shard, on average.
SHARD = 8192
#: Cosines that differ by less than this may come out in either order before they are worked out exactly.
ROUNDING = 1e-12


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``(vec_id, v)`` with the rows whose vector has only finite components, not all 0, as doubles."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


class VantageTree:
    """A tree over distinct unit vectors; ``ids`` lists the ids of each, ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        raw = np.ascontiguousarray(vectors[order])
        _, first, group = np.unique(raw.view(f"V{raw.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        by = np.argsort(group, kind="stable")
        self.ids = np.split(ids[order][by], np.cumsum(np.bincount(group))[:-1])
        self.raw = raw[first]
        self.unit = self.raw / np.linalg.norm(self.raw, axis=1, keepdims=True)
        self.root = self._build(np.arange(len(first)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        # The point farthest from the first one lies at the edge and splits well.
        start = self._distance(self.unit[rows], self.unit[rows[0]])
        vantage = self.unit[rows[start.argmax()]]
        far = self._distance(self.unit[rows], vantage)
        radius = np.median(far)
        inside = far <= radius
        if inside.all():
            return rows  # nearly all at one distance: no split helps
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (a @ b)))

    def _leaves(self, queries: np.ndarray, worst, read) -> None:
        """Call ``read(leaf, who)`` for all leaves that can hold something within ``worst(who)`` of the queries ``who``."""

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                read(node, who)
                return
            vantage, radius, inner, outer = node
            far = self._distance(queries[who], vantage)
            within = far <= radius
            visit(inner, who[within])
            visit(outer, who[~within])
            # The other side can hold something nearer only within the worst distance so far.
            other = np.abs(far - radius) <= worst(who)
            visit(outer, who[within & other])
            visit(inner, who[~within & other])

        visit(self.root, np.arange(len(queries)))

    def nearest(self, queries: np.ndarray, k: int, relax: float) -> list[np.ndarray]:
        """For each unit query, all rows whose cosine reaches that of the ``k``-th nearest, give or take rounding."""
        best = np.full((len(queries), k), -np.inf)
        reach = lambda least: np.sqrt(np.maximum(0, 2 - 2 * least.clip(-1))) / relax + 1e-9

        def improve(leaf: np.ndarray, who: np.ndarray) -> None:
            score = np.hstack([best[who], queries[who] @ self.unit[leaf].T])
            best[who] = np.partition(score, -k, axis=1)[:, -k:]

        self._leaves(queries, lambda who: reach(best[who].min(axis=1)), improve)
        least, found = best.min(axis=1) - ROUNDING, [[] for _ in queries]

        def collect(leaf: np.ndarray, who: np.ndarray) -> None:
            at, row = np.nonzero(queries[who] @ self.unit[leaf].T >= least[who, None])
            for query, hit in zip(who[at].tolist(), leaf[row].tolist(), strict=True):
                found[query].append(hit)

        self._leaves(queries, lambda who: reach(least[who]), collect)
        return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, vector: str = "embedding", k: int = 5, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``.  A query's own ``vec_id`` is no
    candidate.  ``score`` is the cosine of the original vectors; ties go to the
    smaller ``vec_id``.  Null ids and vectors that are null, zero or hold null
    or non-finite components take no part.  Repeated ids count once.

    Shards are dealt by a hash and have a fixed mean size.  A task holds one
    shard's tree and reads the queries batch by batch.
    """
    rows = usable(vectors, vector).dropDuplicates(["vec_id"])
    shards = max(1, math.ceil(vectors.count() / SHARD))
    rows = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "v")
    asked = usable(queries, vector).dropDuplicates(["vec_id"])
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "v")
    both = rows.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, trees = None, [], {}
        for batch in batches:
            for (now, asks), part in batch.groupby(["shard", "asks"]):
                if now != shard:
                    shard, held, trees = now, [], {}
                if not asks:
                    held.append(part)
                    continue
                if held:  # the shard is complete once its first query comes; vectors of another length have a tree of their own
                    whole = pd.concat(held)
                    trees = {n: VantageTree(g["vec_id"].to_numpy(), np.stack(g["v"])) for n, g in whole.groupby(whole["v"].str.len())}
                    held = []
                for n, group in part.groupby(part["v"].str.len()):
                    if n in trees:
                        yield _answers(trees[n], group["vec_id"].to_numpy(), np.stack(group["v"]), k, relax)

    found = both.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _exact_sum(values: np.ndarray) -> Fraction:
    """The sum of ``values`` to twice the precision of a double."""
    high = math.fsum(values)
    return Fraction(high) + Fraction(math.fsum([*values, -high]))


def _answers(tree: VantageTree, names: np.ndarray, vectors: np.ndarray, k: int, relax: float) -> pd.DataFrame:
    # One more than asked for, as the query itself may be among them.
    near = tree.nearest(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), k + 1, relax)
    squares: dict[int, Fraction] = {}
    out = []
    for name, vector, rows in zip(names.tolist(), vectors, near, strict=True):
        own, found = _exact_sum(vector * vector), []
        for row in rows:
            if row not in squares:
                squares[row] = _exact_sum(tree.raw[row] ** 2)
            # Rounded once, at the end: vectors of one direction tie whatever their lengths.
            dot = _exact_sum(vector * tree.raw[row])
            score = math.copysign(math.sqrt(dot * dot / (own * squares[row])), dot)
            found += [(-score, i) for i in tree.ids[row][: k + 1].tolist() if i != name]
        out += [(name, i, -score) for score, i in heapq.nsmallest(k, found)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": float})
