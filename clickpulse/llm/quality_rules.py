"""Quality rules learned as an ordered decision list.

Sequential covering learns from labelled documents: a rule grows one threshold
condition at a time, is pruned on labelled documents that it didn't grow on,
and takes the documents it covers out of the next rule's way.  The result is a
short list of readable conditions that becomes one Spark ``CASE`` expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text import bind, carry, window_hashes, words

#: Characters that mark up tables, prices and junk rather than prose.
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: The measures that rules may use, each a number that doesn't grow with a text's length (but for length_in_words).
MEASURES = {
    "length_in_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "echoed_words": "n_echoes / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document) and a column for each count over its whole text.

    The counts are plain columns and not a struct: Spark would compute a
    struct's field anew wherever a rule reads it.  A null text counts as an empty one.  ``n_repeat_words`` counts the words
    inside eight-word windows that occur at least twice in the text, the first
    occurrence included; ``n_dup_lines`` the lines with a word that equal an
    earlier line; ``n_echoes`` the words equal to the word before them.
    """
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    rows = carry(docs).select("row", body.alias("body"), words(body).alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("*", lines.alias("lines"), window_hashes(F.col("words"), WINDOW).alias("windows"), F.size("words").alias("size"))
    length = F.length("body")
    counts = {
        "n_words": F.col("size"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": length - F.length(F.translate("body", SYMBOLS, "")),
        "n_capitals": F.regexp_count("body", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_covered(F.col("windows"))),
        "n_echoes": F.size(F.filter("words", lambda w, i: w == F.get(F.col("words"), i - 1))),
    }
    return rows.select("row", *[c.cast("long").alias(n) for n, c in counts.items()])


def _covered(windows: Column) -> Column:
    """Words inside the windows whose hash occurs more than once, by sorting the windows."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(order: Column) -> Column:
        twin = lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(order, twin), lambda x: x["i"]))

    def add(state: Column, i: Column) -> Column:
        new = i + WINDOW - F.greatest(i, state["end"])
        return F.struct((state["n"] + new).alias("n"), (i + WINDOW).alias("end"))

    return F.aggregate(bind(placed, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda s: s["n"])


def with_measures(rows: DataFrame) -> DataFrame:
    """Add the columns of :data:`MEASURES` to a table with the counts."""
    return rows.select("*", *[F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()])


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample: int = 20_000,
    cuts: int = 24,
    tails: Sequence[float] = (0.01, 0.02, 0.98, 0.99, 0.995),
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.95,
) -> list[Rule]:
    """Learn the ordered rules that name low-quality documents (``label`` = 0).

    At most ``sample`` labelled rows are used, picked by a hash of their id, so
    the statistics that reach the driver are bounded: one row for each distinct
    combination of binned measures.  Thresholds lie at even quantiles and in the
    ``tails``, so a rule can single out a few extreme documents.  A rule must be
    right for ``min_precision`` of the documents that it names among those it
    wasn't grown on.  Rows with a null id or label are left out;
    without labels of both kinds there are no rules.
    """
    chosen = labels.where(f"doc_id is not null and `{label}` is not null").groupBy("doc_id").agg(F.min(label).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    some = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held = F.pmod(F.xxhash64("row.doc_id", F.lit(1)), F.lit(3)) == 0
    table = with_measures(text_counts(some)).select((F.col("row.good") == 0).alias("bad"), held.alias("held"), *MEASURES).persist()
    names = list(MEASURES)
    steps = sorted({*(i / cuts for i in range(1, cuts)), *tails})
    found = table.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first()
    edges = [sorted(set(found[n] or [])) for n in names]
    # A measure's bin is the number of thresholds below it, so "bin > k" says "measure > edges[k]".
    binned = [_bin(F.col(n), cut) for n, cut in zip(names, edges, strict=True)]
    cells = table.groupBy(F.array(*binned).alias("bins"), "bad", "held").count().collect()
    table.unpersist()
    grow = [(c["bins"], c["bad"], c["count"]) for c in cells if not c["held"]]
    held = [(c["bins"], c["bad"], c["count"]) for c in cells if c["held"]]
    rules = []
    while len(rules) < max_rules:
        rule = _prune(_grow(grow, edges, max_conditions), held)
        bad, good = _count(held, rule)
        if not rule or bad < 2 or bad < min_precision * (bad + good):
            break
        rules.append(tuple(Condition(names[m], above, edges[m][k]) for m, above, k in rule))
        grow, held = ([c for c in part if not _covers(rule, c[0])] for part in (grow, held))
    return rules


def _bin(value: Column, cuts: list[float]) -> Column:
    """Number of ``cuts`` below a value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value)) if cuts else F.lit(0)


def _covers(rule: Sequence[tuple[int, bool, int]], bins: Sequence[int]) -> bool:
    return all((bins[m] > k) == above for m, above, k in rule)


def _count(cells: list, rule: Sequence) -> tuple[int, int]:
    """Low-quality and other documents that a rule covers."""
    bad = sum(n for bins, low, n in cells if low and _covers(rule, bins))
    return bad, sum(n for bins, low, n in cells if not low and _covers(rule, bins))


def _grow(cells: list, edges: list[list[float]], most: int) -> list[tuple[int, bool, int]]:
    """Add the condition with the largest information gain until the rule covers bad documents only."""
    rule: list[tuple[int, bool, int]] = []
    while len(rule) < most:
        cells = [c for c in cells if _covers(rule, c[0])]
        bad, good = _count(cells, ())
        if not bad or not good:
            break
        base, best, gain = math.log2(bad / (bad + good)), None, 1e-9
        for m, cut in enumerate(edges):
            below = {True: [0] * (len(cut) + 1), False: [0] * (len(cut) + 1)}
            for bins, low, n in cells:
                below[low][bins[m]] += n
            b = g = 0
            for k in range(len(cut)):
                b, g = b + below[True][k], g + below[False][k]
                for above, p, n in ((False, b, g), (True, bad - b, good - g)):
                    if p and (now := p * (math.log2(p / (p + n)) - base)) > gain:
                        best, gain = (m, above, k), now
        if not best:
            break
        rule.append(best)
    return rule


def _prune(rule: list, held: list) -> list:
    """The prefix of the rule that separates unseen documents best; the shortest of equals."""

    def worth(n: int) -> float:
        bad, good = _count(held, rule[:n])
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]


def matched_rule(rules: Sequence[Rule]) -> Column:
    """Number (from 1) of the first rule that holds, or null: an ordered ``CASE`` expression."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        out = out.when(holds, F.lit(number))
    return out


def judge(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``row``, the counts, the measures, ``base_failed``, ``rule`` and ``kept`` for every document.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated
    words; they and the documents that a learned rule names aren't kept.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = with_measures(text_counts(docs)).select("*", failed.alias("base_failed"), matched_rule(rules).alias("rule"))
    # Always true, but Spark can't move it: a filter on ``kept`` then stays above the counts and doesn't repeat them for each condition.
    in_place = F.monotonically_increasing_id() >= 0
    return rows.select("*", (~F.col("base_failed") & F.col("rule").isNull() & in_place).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules learned from ``labels``, with their columns unchanged."""
    return judge(docs, learn_rules(docs, labels)).where("kept").select("row.*")
