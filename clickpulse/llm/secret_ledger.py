"""Secret scans over every historical version of a text, remembered in a ledger.

A version is addressed by the hash of its content (its blob).  The ledger holds
which rule versions have scanned which blobs and what they found, so a run
scans only the pairs of blob and rule version that no run has seen, once per
blob however many paths share it, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.text import bind
from clickpulse.plans.common import scratch_dir


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Names the rule in the ledger; any change to the rule gives another name."""
        said = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}-{hashlib.sha256(said.encode()).hexdigest()[:12]}"


#: The order of the rules also orders findings that start at the same character.
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start:bigint,place:int,end:bigint,rule:string,kind:string>"
PIECE = "struct<place:int,number:int,gap:bigint,whole:bigint,value:bigint>"
#: Characters of a chunk that a text is cut into to be redacted.
CHUNK = 1024
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def blob_of(text: Column) -> Column:
    """Content address of a text; a null text is the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_pieces(text: Column, rule: SecretRule, place: int) -> Column:
    """The rule's matches in a text, each with its number and its length, and that of its checked group and of the text before it.

    Splitting at the pattern gives the texts between the matches, so the
    lengths add up to each match's position in code points.
    """

    def measure(found: Column) -> Column:
        size = lambda name, i: F.length(F.get(found[name], i)).cast("bigint").alias(name)
        return F.transform(F.sequence(F.lit(0), F.size(found["whole"]) - 1), lambda i: F.struct(F.lit(place).alias("place"), i.alias("number"), size("gap", i), size("whole", i), size("value", i)))

    pattern = F.lit(rule.pattern)
    parts = F.struct(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    return F.when(text.rlike(rule.pattern), bind(parts, measure)).otherwise(F.array().cast(f"array<{PIECE}>"))


def place_spans(pieces: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Entries of the ledger from rows ``(blob, rules, piece)``: one span for each long enough match, none for a null piece.

    Positions are running sums over a blob's matches of one rule, so the work
    grows in step with the findings of a text.  A blob that was read from
    several equal rows gives equal entries: only the first of its repeated pieces counts.
    """
    before = Window.partitionBy("blob", "piece.place").orderBy("piece.number")
    pieces = pieces.withColumn("again", F.lag("piece.number").over(before).eqNullSafe(F.col("piece.number")))
    end = F.sum(F.when(~F.col("again"), F.col("piece.gap") + F.col("piece.whole"))).over(before)
    said = lambda value: F.get(F.array(*[F.lit(value(r)) for r in rules]), F.col("piece.place"))
    span = F.struct((F.col("end") - F.col("piece.whole")).alias("start"), F.col("piece.place").alias("place"), F.col("end"), said(lambda r: r.version).alias("rule"), said(lambda r: r.kind).alias("kind"))
    rows = pieces.select("*", end.alias("end")).where(F.col("piece").isNull() | (F.col("piece.value") >= said(lambda r: r.least)))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.select("blob", "rules", F.when(F.col("piece").isNull(), none).otherwise(F.array(span)).alias("spans"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the ledger at ``path``; a missing one is empty."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(LEDGER).parquet(path) if found else spark.createDataFrame([], LEDGER)


def scan_new_blobs(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, text: str = "text", path: str = "doc_id") -> None:
    """Scan every blob of ``versions`` with the rule versions it hasn't met, and append the findings to the ledger.

    Of the rows that share a blob, the one with the smallest ``path`` is read.
    An interrupted run appends nothing or everything that it scanned; a
    repeated entry changes no result.
    """
    spark = versions.sparkSession
    known = read_ledger(spark, ledger)
    names = F.array(*[F.lit(r.version) for r in rules])
    rows = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    firsts = rows.groupBy(blob_of(F.col("body")).alias("blob")).agg(F.min("path").alias("path"))
    todo = firsts.join(seen, "blob", "left").select("blob", "path", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo"))
    todo = todo.where(F.size("todo") > 0)
    rows = rows.select("path", blob_of(F.col("body")).alias("blob"), "body").alias("v")
    rows = rows.join(todo.alias("t"), F.expr("v.path <=> t.path and v.blob = t.blob")).select("t.blob", "t.todo", "v.body")
    none = F.array().cast(f"array<{PIECE}>")
    found = [F.when(F.array_contains("todo", r.version), find_pieces(F.col("body"), r, i)).otherwise(none) for i, r in enumerate(rules)]
    # The null piece stands for the blob itself and says which rules have scanned it.
    pieces = rows.select("blob", "todo", F.explode(F.concat(F.array(F.lit(None).cast(PIECE)), *found)).alias("piece"))
    said = F.when(F.col("piece").isNull(), F.col("todo")).otherwise(F.array().cast("array<string>")).alias("rules")
    place_spans(pieces.select("blob", said, "piece"), rules).write.mode("append").parquet(ledger)


def findings(spark: SparkSession, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``(blob, spans, clean, reach)`` for the blobs in which the given rule versions found something.

    ``clean`` has the ranges of the text before each group of overlapping
    spans, and ``reach`` is the end of the last one.
    """
    rows = read_ledger(spark, ledger).select("blob", F.explode("spans").alias("span"))
    rows = rows.where(F.col("span.rule").isin([r.version for r in rules])).distinct()
    earlier = Window.partitionBy("blob").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", F.coalesce(F.max("span.end").over(earlier), F.lit(0)).alias("reach"))
    gap = F.when(F.col("span.start") >= F.col("reach"), F.struct(F.col("reach").alias("start"), F.col("span.start").alias("end")))
    return rows.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"), F.sort_array(F.collect_list(gap)).alias("clean"), F.max("span.end").alias("reach"))


def scan_documents(docs: DataFrame, ledger: str | None = None, rules: Sequence[SecretRule] = RULES, columns: Sequence[str] | None = None) -> DataFrame:
    """``row`` (the document), its ``blob``, ``spans`` (by start, then by the order of the rules), ``clean`` and ``reach``.

    Every row gets its findings, repeated rows and rows with a null id
    included; the array is empty where nothing was found.  Without a
    ``ledger`` path the run starts one of its own.  ``row`` keeps the named
    ``columns``, by default all; without the text far less is shuffled.
    """
    ledger = ledger or scratch_dir(docs.sparkSession, "secret-ledger")
    scan_new_blobs(docs, ledger, rules)
    kept = F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("row")
    rows = docs.select(kept, blob_of(docs["text"]).alias("blob"))
    found = findings(docs.sparkSession, ledger, rules)
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(found, "blob", "left").select("row", "blob", F.coalesce("spans", none).alias("spans"), "clean", "reach")


def redact(text: Column, clean: Column, reach: Column, mark: str = "[SECRET]") -> Column:
    """The text with every group of overlapping spans replaced by ``mark``; unchanged where ``reach`` is null.

    The text is cut into chunks once, so that each clean range is read from its own chunks and not from the start.
    """

    def join(chunks: Column) -> Column:
        def read(start: Column, end: Column) -> Column:
            def part(n: Column) -> Column:
                low = F.greatest(start - n * CHUNK, F.lit(0))
                return F.substring(F.get(chunks, n.cast("int")), (low + 1).cast("int"), (F.least(end - n * CHUNK, F.lit(CHUNK)) - low).cast("int"))

            numbers = F.sequence(F.floor(start / CHUNK), F.floor((end - 1) / CHUNK))
            return F.when(end > start, F.array_join(F.transform(numbers, part), "")).otherwise("")

        marked = F.array_join(F.transform(clean, lambda c: F.concat(read(c["start"], c["end"]), F.lit(mark))), "")
        return F.concat(marked, read(reach, F.length(text).cast("bigint")))

    return F.when(reach.isNull(), text).otherwise(bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), join))


def redact_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """All documents with their columns; found secrets are replaced in ``text`` and ``n_chars`` follows."""
    rows = scan_documents(docs, ledger)
    clean = rows.select("row", "reach", redact(F.col("row.text"), F.col("clean"), F.col("reach")).alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("reach").isNotNull(), F.length("clean")).otherwise(F.col("row.n_chars")).cast("bigint")
    return clean.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
