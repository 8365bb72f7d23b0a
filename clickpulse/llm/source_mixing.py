"""Mixing sources to target weights by pivotal dependent rounding.

A source's documents are all wanted the same fractional number of times.  The
whole part is taken outright.  The rest is rounded by duels: two documents
pool their fractions until one of them is 0 or 1 and the other carries what
remains.  Documents of like size meet first, so a source's total stays close
to its target.  Blocks of documents are rounded side by side; the one document
that each block leaves open meets those of other blocks on the next level,
down to one open document per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.store import settle
from clickpulse.llm.text import count_words

#: Documents rounded in one block, on average.
BLOCK = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order (null last) take the weights in turn.  The
    targets share the total size by weight but stop at ``most`` times a
    source's size; what is cut off goes to the others by weight.  The sums run
    over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    per = per.select("*", F.get(turn, (F.row_number().over(order) - 1) % len(weights)).alias("weight"))
    # Sources reach their limit in this order as the common level rises.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = room / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    per = per.select("*", F.when(level * F.col("weight") <= most * F.col("source_size"), level).alias("level"))
    # The first source that stays below its limit sets the level for it and all after it.
    level = F.first("level", ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(most * F.col("source_size"), F.coalesce(level * F.col("weight"), most * F.col("source_size")))
    return per.select("source", "source_size", target.cast("double").alias("target"))


def _uniform(seed: int, *parts: Column) -> Column:
    """A fixed number in [0, 1) for each combination of ``parts``."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _duel(seed: int):
    """Fold step: the carried unit meets the next one; the settled unit joins ``done``."""

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        total = old["p"] + new["p"]
        u = _uniform(seed, old["key"], new["key"])
        # Below 1 one of them drops to 0; from 1 on one of them rises to 1.  Each keeps its expected value.
        low = total < 1
        old_settles = F.when(low, u * total >= old["p"]).otherwise(u * (2 - total) < 1 - new["p"])
        settled, carried = F.when(old_settles, old).otherwise(new), F.when(old_settles, new).otherwise(old)
        done = F.struct(settled["key"].alias("key"), F.when(low, 0).otherwise(1).alias("more"))
        carried = F.struct(*[carried[c].alias(c) for c in ("size", "key")], F.when(low, total).otherwise(total - 1).alias("p"))
        return F.struct(carried.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    return step


def round_copies(units: DataFrame, seed: int = 7) -> DataFrame:
    """``(key, more)``: whether each unit gets one more copy.

    ``units`` has ``source``, ``size``, ``key`` (unique, non-null) and ``p``,
    the wanted fraction in [0, 1).  The same input gives the same result.
    """
    left, settled, level = units.select("source", "size", "key", "p"), [], 0
    while True:
        # A block holds documents of one source and like size, spread by hash: blocks are even and don't depend on the partitions.
        bucket = F.floor(F.log2(F.col("size") + 1) * 4) if level == 0 else F.lit(0)
        rows = left.select("*", bucket.alias("bucket"))
        blocks = rows.groupBy("source", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        rows = rows.alias("r").join(blocks.alias("b"), F.expr("r.source <=> b.source and r.bucket = b.bucket"))
        block = F.pmod(F.xxhash64(F.lit(seed + level), "r.key"), F.col("b.blocks"))
        rows = rows.select("r.source", "r.bucket", block.alias("block"), F.struct("r.size", "r.key", "r.p").alias("unit"))
        rows = rows.groupBy("source", "bucket", "block").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        none = F.array().cast("array<struct<key:bigint,more:int>>")
        start = F.struct(F.get("units", F.lit(0)).alias("open"), none.alias("done"))
        folded = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _duel(seed))
        rows = settle(rows.select("source", folded.alias("out")), "rounding")
        settled.append(rows.select(F.explode("out.done").alias("d")).select("d.*"))
        left = rows.select("source", "out.open.*")
        level += 1
        if not left.groupBy("source").count().where("count > 1").take(1):
            break
    # One open unit per source is left; chance decides it.
    last = left.select("key", F.when(_uniform(seed, F.col("key"), F.lit(-1)) < F.col("p"), 1).otherwise(0).alias("more"))
    for part in settled:
        last = last.unionByName(part)
    return last


def plan_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct ``(doc_id, source, size)`` with ``repeats`` (its rows
    in ``docs``), ``source_size``, ``target`` and ``copies`` (per row).
    Repeated rows share one decision.  A document's size is its number of
    words, 0 for a null text.
    """
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    units = settle(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("repeats")), "sizes")
    targets = source_targets(units.select("source", (F.col("size") * F.col("repeats")).alias("size")))
    rows = units.alias("u").join(targets.alias("t"), F.expr("u.source <=> t.source")).select("u.*", "t.source_size", "t.target")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), F.coalesce("source", F.lit("")), F.col("source").isNull(), "size")
    rows = rows.select("*", F.floor(wanted + 1e-12).alias("whole"), wanted.alias("wanted"), key.alias("key"))
    fraction = F.greatest(F.col("wanted") - F.col("whole"), F.lit(0.0))
    more = round_copies(rows.where((fraction > 1e-12) & (F.col("size") > 0)).select("source", (F.col("size") * F.col("repeats")).alias("size"), "key", fraction.alias("p")), seed)
    rows = rows.join(more.groupBy("key").agg(F.max("more").alias("more")), "key", "left")
    return rows.select("doc_id", "source", "size", "repeats", "source_size", "target", (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` takes it, with its columns unchanged."""
    plan = plan_mix(docs, seed).where("copies > 0").select("doc_id", "source", "size", "copies")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), count_words(F.col("text")).alias("size"))
    same = F.expr("d.row.doc_id <=> p.doc_id and d.row.source <=> p.source and d.size = p.size")
    rows = rows.alias("d").join(plan.alias("p"), same).select("d.row", F.explode(F.sequence(F.lit(1), F.col("p.copies").cast("int"))).alias("copy"))
    return rows.select("row.*")
