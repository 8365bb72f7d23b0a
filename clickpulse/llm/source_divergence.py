"""How the sources of a language differ in their use of words, through a frequent-pattern tree.

Two sources are compared by a sum over all kept terms.  Where a term occurs in
neither of them, or in one alone, its part of the sum depends on counts that
many terms have in common.  Only terms that occur in both need a correction,
and these come from a tree: each term is a path of its sources in order, with
what each source says about the term, and terms with equal beginnings share
nodes.  A node stands for all terms below it, so the pair of a node and one of
its ancestors is worked out once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.store import settle

#: Bytes of a text as terms: A-Z in lower case, a-z and everything beyond ASCII; the rest separates.
TERM_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)
#: Bytes of text whose terms are counted at a time; a longer document is taken whole.
STRETCH = 32 << 20

#: The audit with the library's default settings, stated over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text, row_number() OVER () AS row FROM documents),
words AS (SELECT row, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 10),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
full_counts AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
own AS (SELECT *, 1 + (1000000000 * (n + 2)) // (sum(n) OVER w + 2 * count(*) OVER w)::HUGEINT AS p FROM full_counts WINDOW w AS (PARTITION BY lang, source)),
of_lang AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM counts GROUP BY ALL),
lang_p AS (SELECT *, 1 + (1000000000 * (n + 2)) // (sum(n) OVER w + 2 * count(*) OVER w)::HUGEINT AS q FROM of_lang WINDOW w AS (PARTITION BY lang)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) AS value
             FROM own x JOIN own y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source),
terms AS (SELECT o.lang, o.source, 'term' AS part, o.term AS item, ((p - q) * (p - q)) // (p + q) AS value FROM own o JOIN lang_p USING (lang, term) WHERE o.n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and each value's place among them."""
    found = values.dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of some texts; and for each occurrence, the term's place among them and the text's."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    gaps = content == 32
    cut = np.zeros(len(content) + 1, bool)
    cut[1:-1] = gaps[:-1] & ~gaps[1:]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)  # each piece is a term with the gap after it, or the gap that a text begins with
    pieces, piece = _numbered(pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(content)))
    terms, term = _numbered(pc.ascii_rtrim(pieces, " "))
    term, text = term[piece], np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(cuts, offsets)))
    filled = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[term]
    return terms, term[filled], text[filled]


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    (langs, lang), (sources, source) = _numbered(batch["lang"]), _numbered(batch["source"])
    groups, group = np.unique(lang * len(sources) + source, return_inverse=True)
    terms, term, text = _terms(batch["text"].cast(pa.large_string()))
    # Sorted by group, term and text, equal numbers are a term's occurrences in one text.
    places = np.sort((group[text] * len(terms) + term) * len(batch) + text)
    pairs = places // len(batch)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    n = np.diff(first, append=len(pairs))
    held = np.add.reduceat(np.diff(places, prepend=-1) != 0, first, dtype=np.int64) if len(first) else n
    group, term = np.divmod(pairs[first], max(len(terms), 1))
    lang, source = np.divmod(groups[group], len(sources))
    names = [values.take(pa.array(at)).cast(pa.string()) for values, at in ((langs, lang), (sources, source), (terms, term))]
    return pa.RecordBatch.from_arrays([*names, pa.array(n, pa.int64()), pa.array(held, pa.int64())], ["lang", "source", "term", "n", "held"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, held)``: occurrences of each term, and how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretch = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // STRETCH
            starts = np.flatnonzero(np.diff(stretch, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                yield _count(batch.slice(start, end - start))

    rows = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n bigint, held bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))


def share(count: str, total: str) -> str:
    """SQL for ``1 + floor(10**9 * (count + 2) / total)``, exact for any counts; null where ``total`` is 0."""
    return f"1 + (cast(1000000000 as decimal(10,0)) * cast({count} + 2 as decimal(20,0))) div nullif(cast({total} as decimal(20,0)), 0)"


def gap(p, q):
    """``floor((p - q)**2 / (p + q))`` for whole numbers."""
    return (p - q) * (p - q) // (p + q)


GAP_SQL = "(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


class Tree:
    """The tree of some sorted paths.

    A node goes by the place of its entry in the first path that holds it, all
    paths laid end to end.
    """

    def __init__(self, lang: np.ndarray, sizes: np.ndarray, entries: list[np.ndarray], times: np.ndarray):
        path = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        places = np.arange(len(path))
        depth = places - first[path]
        # An entry is shared if the path before has the same ones up to there.
        same = (path > 0) & (depth < sizes[path - 1]) & (lang[path] == lang[path - 1])
        here = np.flatnonzero(same)
        there = first[path[here] - 1] + depth[here]
        same[here] = np.logical_and.reduce([values[here] == values[there] for values in entries])
        breaks = np.cumsum(~same)
        shared = breaks == (breaks - ~same)[first][path]
        # The node of a shared entry is the last one that began at its depth.
        order = np.argsort(depth, kind="stable")
        node = np.empty_like(places)
        node[order] = order[np.maximum.accumulate(np.where(shared[order], 0, places))]
        self.nodes = np.flatnonzero(~shared)
        self.parent = np.where(depth > 0, node[places - 1], -1)
        #: Number of terms below each node.
        self.below = np.zeros(len(places), np.int64)
        np.add.at(self.below, node, times[path])

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a node and one of its ancestors, first the parents."""
        nodes, above = self.nodes, self.parent[self.nodes]
        while len(nodes := nodes[above >= 0]):
            above = above[above >= 0]
            yield nodes, above
            above = self.parent[above]


def _fold(batch: pa.RecordBatch) -> pa.RecordBatch:
    entries = batch["path"].flatten()
    (langs, lang), (sources, source) = _numbered(batch["lang"]), _numbered(entries.field("source"))
    p, zero = (entries.field(name).to_numpy() for name in ("p", "zero"))
    sizes = batch["path"].value_lengths().to_numpy().astype(np.int64)
    tree = Tree(lang, sizes, [source, p, zero], batch["times"].to_numpy())
    lang, sums = np.repeat(lang, sizes), []
    for node, above in tree.meetings():
        value = gap(p[node], p[above]) - gap(p[node], zero[above]) - gap(zero[node], p[above]) + gap(zero[node], zero[above])
        pair = (lang[node] * len(sources) + source[above]) * len(sources) + source[node]
        sums.append(pd.Series(tree.below[node] * value).groupby(pair).sum())
    total = pd.concat(sums).groupby(level=0).sum()
    rest, item = np.divmod(total.index.to_numpy(), len(sources))
    lang, source = np.divmod(rest, len(sources))
    names = [values.take(pa.array(at)) for values, at in ((langs, lang), (sources, source), (sources, item))]
    return pa.RecordBatch.from_arrays([*names, pa.array(total.to_numpy(), pa.int64())], ["lang", "source", "item", "value"])


def shared_corrections(paths: DataFrame) -> DataFrame:
    """Fold the tree of ``(lang, path, times)`` rows into ``(lang, source, item, value)`` corrections.

    A path lists two or more ``(source, p, zero)`` by source, ``zero`` being the
    share of a term that the source lacks.  In sorted rows equal beginnings are
    neighbours, so a task builds the tree of one batch of rows at a time.  Parts
    of a tree may lie in several batches and tasks: their corrections add up.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_fold(batch) for batch in batches if len(batch))

    return paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").select("lang", "path", "times").mapInArrow(fold, "lang string, source string, item string, value bigint")


def audit_sources(docs: DataFrame, *, least: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source.

    Rows ``lang, source, part, item, value, rank``.  Part ``pair`` compares a
    source with every other one (``item``) of its language over all kept terms,
    those in at least ``least`` of the language's documents; part ``term`` lists
    up to ``top`` terms that the source uses more than its language does.  A
    share counts billionths, with 2 added to each count; two shares differ by
    ``(p - q)**2 / (p + q)``, cut to whole numbers.  Ranks follow the value,
    largest first, and then the item's bytes.

    A null text, lang or source is an empty one, and repeated rows are documents
    of their own.  Sources without kept terms take part; without any kept term
    in the language all values are 0.  A term's row holds one entry for each
    source of its language, as the result does for each source.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    entry = F.collect_list(F.struct("source", "n"))
    kept = count_terms(docs).groupBy("lang", "term").agg(F.sum("held").alias("held"), F.sum("n").alias("all"), entry.alias("entries"))
    kept = settle(kept.where(F.col("held") >= least).select("lang", "term", "all", "entries"), "terms")
    entries = kept.select("lang", "term", "all", F.explode("entries").alias("e")).select("lang", "term", "all", "e.*")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_n"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    groups = groups.selectExpr("lang", "source", "coalesce(terms, 0L) terms", "coalesce(n, 0L) + 2 * coalesce(terms, 0L) total", "lang_n + 2 * terms lang_total")
    groups = settle(groups.selectExpr("*", f"{share('0L', 'total')} zero"), "sources")

    rows = entries.join(groups, ["lang", "source"]).selectExpr("lang", "source", "term", f"{share('n', 'total')} p", "zero", f"{share('`all`', 'lang_total')} q")
    marks = rows.where("p > q").selectExpr("lang", "source", "'term' part", "term item", f"{GAP_SQL.format(p='p', q='q')} value")

    # All terms as if both sources lacked them, then what changes where one has them, then where both do.
    others = groups.selectExpr("lang", "source item", "zero none")
    base = groups.join(others, "lang").where("source <> item")
    none = GAP_SQL.format(p="zero", q="none")
    base = base.selectExpr("lang", "source", "item", f"coalesce(terms * ({none}), 0L) value")
    alone = rows.groupBy("lang", "source", "p", "zero").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item")
    alone = alone.selectExpr("lang", "source", "item", f"times * ({GAP_SQL.format(p='p', q='none')} - {none}) value")
    path = F.sort_array(F.collect_list(F.struct("source", "p", "zero"))).alias("path")
    paths = rows.groupBy("lang", "term").agg(path).where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("times"))
    both = alone.unionByName(shared_corrections(paths)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = both.selectExpr("lang", "item source", "source item", "value")
    pairs = base.unionByName(both).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.unionByName(marks.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top))
