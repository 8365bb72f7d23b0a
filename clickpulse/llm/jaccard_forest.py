"""Near-duplicate join of texts on word shingles, through a MinHash LSH forest.

Each tree of the forest has MinHash values of its own, and texts meet in a tree
where they share a prefix of them.  All trees use the longest prefix at which a
pair at the threshold is missed with no more than the allowed chance, one in a
billion by default; longer prefixes would find nothing that this one doesn't.
Texts that meet in any tree form candidate groups; within a group every pair is
compared by its exact Jaccard similarity, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import components, settle
from clickpulse.llm.text import window_hashes, words

SHINGLE = 5
#: Texts of one side of a comparison block, on average.
BLOCK = 400
#: 64-bit words of the sieve that keeps texts without a partner out of the shuffle: 16 MB at most.
SIEVE_WORDS = 1 << 20


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which two texts of similarity ``threshold`` meet in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``id`` (a 64-bit hash of its words) and ``shingles`` (hashes of its distinct runs of five words).

    A text of one to four words has one shingle, all its words; a text without
    words has none.  Texts with the same words are copies and share an ``id``.
    """
    rest = [c for c in texts.columns if c != "text"]
    rows = texts.select(*rest, words(F.col("text")).alias("words"))
    few = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>"))
    shingles = F.when(F.size("words") < SHINGLE, few).otherwise(F.array_distinct(window_hashes(F.col("words"), SHINGLE)))
    return rows.select(*rest, F.xxhash64("words").alias("id"), shingles.alias("shingles"))


def tree_keys(rows: DataFrame, trees: int, length: int, seed: int = 11) -> DataFrame:
    """Replace ``shingles`` by ``keys``: per tree, a hash of the first ``length`` MinHash values; none without shingles."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1 << 62, size=trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = rng.integers(1 << 62, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rest = [f for f in rows.schema.fields if f.name != "shingles"]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for shingles in batch.pop("shingles"):
                if not len(shingles):
                    keys.append(shingles)
                    continue
                least = np.full(len(factors), np.iinfo(np.uint64).max)
                for at in range(0, len(shingles), 4096):
                    x = np.asarray(shingles[at : at + 4096]).view(np.uint64)
                    hashed = factors[:, None] * (x ^ (x >> np.uint64(31)))
                    np.minimum(least, hashed.min(axis=1), out=least)
                least = least ^ (least >> np.uint64(29))
                keys.append((least.reshape(trees, length) * mixers).sum(axis=1, dtype=np.uint64).view(np.int64))
            yield batch.assign(keys=keys)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest) + ", keys array<bigint>"
    return rows.select(*[f.name for f in rest], "shingles").mapInPandas(sign, schema)


def candidate_links(keys: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each text ``id`` to the smallest id that shares one of its ``keys``."""
    rows = keys.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(shared, "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()


def sift(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Drop most of the ``texts`` whose ``doc_id`` isn't among the values ``first`` of ``chosen``; a join decides on the rest.

    A bitmap of fixed size marks the hashes of the wanted ids.  It lets a few
    others through, more of them the fuller it is, but never drops a wanted one.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(SIEVE_WORDS * 64))
    bit = lambda name: F.expr(f"shiftleft(1L, cast(pmod(xxhash64({name}), 64) as int))")
    word = lambda name: F.floor(place(name) / 64)
    sieve = chosen.groupBy(word("first").alias("word")).agg(F.bit_or(bit("first")).alias("bits"))
    rows = texts.select("doc_id", "text", word("doc_id").alias("word"), bit("doc_id").alias("bit"))
    return rows.join(F.broadcast(sieve), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("doc_id", "text")


def compare_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all pairs of texts within each ``root`` exactly: rows ``(a, b, n)``.

    ``members`` has ``root``, ``blocks`` (over how many blocks the group is
    spread), ``id``, ``copies`` and ``shingles``.  Each row tells of
    one comparison block that text ``a`` was in: ``n`` documents there are
    similar to it, and similar texts lead from it to ``b``.  Pairs are counted
    and not emitted.  A group larger than a block is dealt out to all pairs of
    its blocks, so no task holds more than two blocks.
    """
    rows = members.select("*", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("own"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.select("root", "id", "copies", "shingles", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "own"))
        near = similar(group["shingles"].tolist(), threshold)
        if key[1] != key[2]:
            near &= own[:, None] != own[None, :]  # pairs within one block have a task of their own
        np.fill_diagonal(near, False)
        lead = np.arange(len(ids))
        while True:  # each text takes over the smallest lead among its neighbours until all agree
            least = np.minimum(lead, np.where(near, lead[None, :], len(ids)).min(axis=1))
            if (least == lead).all():
                break
            lead = least
        return pd.DataFrame({"a": ids, "b": ids[lead], "n": near.astype(np.int64) @ copies})

    # Dealt out by block pair: by root alone, one task would get all blocks of a large group.
    return rows.repartition("root", "x", "y").groupBy("root", "x", "y").applyInPandas(compare, "a bigint, b bigint, n bigint")


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Boolean matrix: which pairs of sets have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 8192):  # a slice of the shingles at a time bounds the memory
        low, high = np.searchsorted(column, (at, at + 8192))
        has = np.zeros((len(sets), min(8192, int(shared.sum()) - at)), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        both += has @ has.T
    return both.astype(float) * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6


def join_similar(docs: DataFrame, *, threshold: float = 0.8, trees: int = 70, longest: int = 16, recall: float = 1 - 1e-9) -> DataFrame:
    """Each document's class of near duplicates and number of links.

    ``doc_id``; ``class_id``, the smallest ``doc_id`` that links of similar
    texts lead to; ``n_links``, how many other documents have a Jaccard
    similarity of ``threshold`` or more with it, exact copies included;
    ``id``, which copies share; and ``root``, the smallest ``id`` of the class,
    which tells classes apart where a ``doc_id`` has several texts.  A null or wordless text is like no other: it
    has no links and is its own class.  Repeated rows count as copies.  A null
    ``doc_id`` names a class only where no copy has another.
    """
    length = prefix_length(threshold, trees, longest, recall)
    texts = docs.select("doc_id", "text")
    signed = settle(tree_keys(with_shingles(texts), trees, length), "signatures")
    worded = signed.where(F.size("keys") > 0)
    firsts = worded.groupBy("id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    groups = components(candidate_links(worded.dropDuplicates(["id"])))
    # Only texts that met another one are read again for their shingles.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = settle(groups.join(blocks, "root").join(firsts, "id"), "candidates")
    read = sift(texts, chosen).alias("t").join(chosen.alias("c"), F.expr("t.doc_id <=> c.first")).select("c.root", "c.blocks", "c.copies", F.col("c.id").alias("wanted"), "t.text")
    compared = settle(compare_blocks(with_shingles(read).where("id = wanted"), threshold), "compared")
    roots = components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    texts = firsts.join(roots, "id", "left").join(links, "id", "left")
    texts = texts.select("id", "first", F.coalesce("root", "id").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    classes = texts.join(texts.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("id", "class_id", "n_links", "root")
    alone = signed.where(F.size("keys") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), "id", F.col("id").alias("root"))
    return worded.select("doc_id", "id").join(classes, "id").select("doc_id", "class_id", "n_links", "id", "root").unionByName(alone)


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest ``doc_id``; columns unchanged.

    Of repeated rows one stays, also where similar texts share that ``doc_id``.  Documents without words all stay.
    """
    found = settle(join_similar(docs, **options), "classes")
    kept = found.where("doc_id <=> class_id").groupBy("doc_id", "root").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.xxhash64(words(F.col("text"))).alias("id"))
    rows = rows.alias("d").join(kept.alias("k"), F.expr("d.row.doc_id <=> k.doc_id and d.id = k.id"), "left_semi")
    if kept.where("rows > 1").take(1):
        rows = rows.groupBy("row.doc_id", "id").agg(F.first("row").alias("row"))
    return rows.select("row.*")
