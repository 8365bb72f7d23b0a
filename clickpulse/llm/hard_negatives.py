"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

A shard keeps its rows in one list for each dimension, sorted by that
component.  An anchor reads all lists in step, each from the end that its own
component favours, and scores every row that it meets in full.  The values at
the places reached so far bound the score of all rows not met yet, so the
search ends once that bound falls strictly below the last wanted place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one shard, on average.
SHARD = 8192
#: Places of each list that the first step reads; every further step reads as many as all before.
FIRST_STEP = 32
#: Below this size a double holds every whole number.
EXACT = 1 << 53


def whole_vectors(rows: DataFrame, vector: str, label: Column, scale: int) -> DataFrame:
    """``(vec_id, label, v)`` with components ``floor(scale * x)``.

    Rows with a null id, label or vector, or any null or non-finite component,
    are left out.  Of rows that share an id the one with the smallest label, then vector, stays.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite)
    rows = rows.select("vec_id", F.struct(label.cast("bigint").alias("label"), F.transform(v, lambda x: F.floor(x * scale)).alias("v")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


class SortedLists:
    """Rows of whole numbers with their order by each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.labels, self.rows = ids[by_id], labels[by_id], rows[by_id]
        self.order = np.argsort(self.rows, axis=0)
        self.levels = np.take_along_axis(self.rows, self.order, 0).astype(float)
        self.most = int(np.abs(self.rows).max(initial=0))
        self.floats = self.rows.astype(float)

    def best(self, anchor: np.ndarray, wanted: list[tuple[np.ndarray, float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each ``(allowed, low, high)``, the first ``k`` allowed rows with a score in that range.

        Returns their places and scores, best first and ties by id.
        """
        size, width = self.rows.shape
        exact = max(1, self.most) * int(np.abs(anchor).max(initial=0)) * width < EXACT
        rows, anchor = (self.floats, anchor.astype(float)) if exact else (self.rows, anchor)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, met, depth = np.zeros(size, rows.dtype), np.zeros(size, bool), 0
        open_ = [n for n, (_, low, high) in enumerate(wanted) if low <= high]
        while open_ and depth < size:
            reach = min(size, max(FIRST_STEP, 2 * depth))
            now = np.zeros(size, bool)
            now[self.order[size - reach : size - depth, up]] = True
            now[self.order[depth:reach, down]] = True
            new = np.flatnonzero(now & ~met)
            scores[new] = rows[new] @ anchor
            met[new] = True
            depth = reach
            if met.all():
                break
            bound = self.levels[size - depth, up] @ anchor[up] + self.levels[depth - 1, down] @ anchor[down]
            bound += 0 if exact else abs(bound) * 1e-9  # a rounded bound must not end the search too early
            open_ = [n for n in open_ if bound >= wanted[n][1] and not self._settled(scores, met, wanted[n], k, bound)]
        if not len(up) and not len(down):
            met[:] = True  # an anchor of zeros scores 0 with every row
        return [self._first(scores, met, window, k) for window in wanted]

    @staticmethod
    def _fitting(scores: np.ndarray, met: np.ndarray, window: tuple) -> np.ndarray:
        allowed, low, high = window
        return np.flatnonzero(met & allowed & (scores >= low) & (scores <= high))

    def _settled(self, scores: np.ndarray, met: np.ndarray, window: tuple, k: int, bound: float) -> bool:
        return np.count_nonzero(scores[self._fitting(scores, met, window)] > bound) >= k

    def _first(self, scores: np.ndarray, met: np.ndarray, window: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
        fit = self._fitting(scores, met, window)
        if len(fit) > k:  # ties with the last place stay for the order by id
            fit = fit[scores[fit] >= np.partition(scores[fit], -k)[-k]]
        fit = fit[np.argsort(-scores[fit], kind="stable")][:k]
        return fit, scores[fit].astype(np.int64)


def search_shards(rows: DataFrame, anchors: DataFrame, answer: Callable[[SortedLists, dict], list[tuple]], schema: str) -> DataFrame:
    """``answer(lists, anchor)`` for every shard of ``rows`` and every row of ``anchors``.

    Both have ``vec_id``, ``label`` and ``v``; anchors also have ``positives``.
    A task holds the lists of one shard and reads the anchors batch by batch.
    Vectors of different lengths never meet.
    """
    shards = max(1, math.ceil(rows.count() / SHARD))
    none = F.lit(None).cast(anchors.schema["positives"].dataType)
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "label", "v", none.alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "v", "positives")
    both = held.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    names = [field.split()[0] for field in schema.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, lists = None, [], {}
        for batch in batches:
            found = []
            for (now, asks), part in batch.groupby(["shard", "asks"]):
                if now != shard:
                    shard, parts, lists = now, [], {}
                if not asks:
                    parts.append(part)
                    continue
                if parts:  # a shard is complete once its first anchor comes
                    whole, parts = pd.concat(parts), []
                    lists = {n: SortedLists(g["vec_id"].to_numpy(), g["label"].to_numpy(), np.stack(g["v"])) for n, g in whole.groupby(whole["v"].str.len())}
                for anchor in part.to_dict("records"):
                    if len(anchor["v"]) in lists:
                        found += answer(lists[len(anchor["v"])], anchor)
            yield pd.DataFrame(found, columns=names).astype("int64")

    return both.mapInPandas(search, schema)


def _ranked(found: DataFrame, keys: list[str], name: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    ``rows`` and ``anchors`` come from :func:`whole_vectors`.  An anchor's
    positives are its ``positives`` best other rows of its label.  For each of
    them, the result has the first ``negatives`` rows of other labels whose
    score lies between ``low`` and ``high`` percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Higher scores come first, ties go to the smaller id.  Anchors without a
    positive, and positives without such rows, yield none.  Scores must fit 64 bits.
    """
    everything = (-np.inf, np.inf)

    def same_label(lists: SortedLists, anchor: dict) -> list[tuple]:
        allowed = (lists.labels == anchor["label"]) & (lists.ids != anchor["vec_id"])
        places, scores = lists.best(anchor["v"], [(allowed, *everything)], positives)[0]
        return [(anchor["vec_id"], *found) for found in zip(lists.ids[places].tolist(), scores.tolist(), strict=True)]

    def in_windows(lists: SortedLists, anchor: dict) -> list[tuple]:
        other = lists.labels != anchor["label"]
        known = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"]]
        # Whole scores n with low * s <= 100 * n <= high * s.
        windows = [(other, -(-low * s // 100), high * s // 100) for _, s in known]
        out = []
        for (name, score), (places, scores) in zip(known, lists.best(anchor["v"], windows, negatives), strict=True):
            out += [(anchor["vec_id"], name, score, *found) for found in zip(lists.ids[places].tolist(), scores.tolist(), strict=True)]
        return out

    unasked = anchors.select("*", F.lit(None).cast("int").alias("positives"))
    near = search_shards(rows, unasked, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = _ranked(near, ["anchor_id"], "positive_id", "positive_score", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search_shards(rows, anchors.join(near, "vec_id"), in_windows, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
