"""Removal of passages that repeat word for word, found through fixed-block anchors.

The index holds blocks of words cut one after the other from every text.  A
passage as long as a window holds a whole block wherever the cuts fall, so
each of its copies has a run of words that is another copy's block.  Every run
of a block's length is held against the index; around a hit, the windows that
hold it are compared in whole with those of all other places, and windows that
repeat join up to the longest exact repeat.

Runs are compared by fingerprints: 64 bits for a block, 96 for a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import settle

WINDOW = 35
#: Characters or words that are hashed in one step: few enough to stay in a processor's cache.
SLICE = 1 << 17
#: Rows of one frame handed to Spark.
FRAME = 1 << 17
#: The sieve's 64-bit words are found by the top bits of a fingerprint: 32 MB whatever the input.
SIEVE_BITS = 22
#: Both parts of a window's fingerprint in one number, for a sieve.
WINDOW_PRINT = "head ^ shiftleft(cast(tail as bigint), 32)"
#: Factor of the rolling sums; odd, so that it has an inverse among 64-bit numbers.
FACTOR = 0x9E3779B97F4A7C15

_GAP = np.zeros(256, bool)
_GAP[[*b"\t\n\v\f\r "]] = True


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, from 0 on, as 64-bit numbers that wrap around."""
    out = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        series = np.full(size, factor, np.uint64)
        series[0] = 1
        out.append(np.cumprod(series))
    return out[0], out[1]


_SERIES = _powers(SLICE + 1)


def _ranges(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A fingerprint of each range of ``values``, the same wherever the range stands."""
    power, back = _SERIES if len(values) <= SLICE else _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * back[: len(sums)][starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def word_prints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every word of ``text``, and where each word starts."""
    prints, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = at + SLICE // 2
        while end < len(text) and not _GAP[text[end]]:
            end += 1
        part = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        edges = np.flatnonzero(np.diff(_GAP[part], prepend=True, append=True))
        prints.append(_ranges(part + np.uint64(1), edges[::2], edges[1::2]))
        places.append(edges[::2] + at)
        at = end
    return np.concatenate(prints), np.concatenate(places)


def run_prints(words: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of every ``width`` consecutive words."""
    out = [np.zeros(0, np.uint64)]
    for at in range(0, len(words) - width + 1, SLICE - width + 1):
        part = words[at : at + SLICE]
        out.append(_ranges(part, slice(0, len(part) - width + 1), slice(width, None)))
    return np.concatenate(out)


@dataclass
class Passage:
    """Neighbouring texts of a batch, hashed in one go since many short arrays cost more."""

    first: int  # place of the first text in its batch
    words: np.ndarray  # fingerprints of all words
    counts: np.ndarray  # words of each text

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    @cached_property
    def owners(self) -> np.ndarray:
        """For every word, the text that it belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """For every word, its place in its text."""
        return np.arange(len(self.words)) - self.starts[self.owners]

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of ``width`` words from each word on, and whether these all lie in its text."""
        found = run_prints(self.words, width)
        return found, self.places[: len(found)] + width <= self.counts[self.owners[: len(found)]]

    def addresses(self) -> np.ndarray:
        """A fingerprint of all words of each text."""
        return _ranges(self.words, self.starts, self.starts + self.counts).view(np.int64)


def read_passages(texts: Iterable[str]) -> Iterator[Passage]:
    """The texts in groups of about one slice; a long text makes a group of its own."""
    group, size, first = [], 0, 0
    for number, text in enumerate([*texts, None]):
        raw = None if text is None else text.encode()
        if group and (raw is None or size + len(raw) > SLICE // 2):
            words, places = word_prints(b"\n".join(group))
            ends = np.cumsum([len(g) + 1 for g in group])
            yield Passage(first, words, np.diff(np.searchsorted(places, ends), prepend=0))
            group, size, first = [], 0, number
        if raw is not None:
            group.append(raw)
            size += len(raw) + 1


def _marks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sieve's word for each fingerprint, and the four bits that mark it there."""
    bits = np.zeros_like(prints)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((prints >> np.uint64(shift)) & np.uint64(63))
    return (prints >> np.uint64(64 - SIEVE_BITS)).astype(np.int64), bits


def _holds(sieve: np.ndarray, prints: np.ndarray) -> np.ndarray:
    word, bits = _marks(prints)
    return (sieve[word] & bits) == bits


def index_blocks(docs: DataFrame, block: int) -> DataFrame:
    """``(block, twice)``: fingerprints of all blocks, and whether one stands in two places."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for passage in read_passages(batch["text"].fillna("")):
                runs, whole = passage.runs(block)
                yield pd.DataFrame({"block": runs[whole & (passage.places[: len(runs)] % block == 0)].view(np.int64)})

    return docs.select("text").mapInPandas(cut, "block bigint").groupBy("block").agg((F.count("*") > 1).alias("twice"))


def build_sieve(blocks: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the index; blocks in two places are marked once more, with turned bits.

    It keeps most windows that don't repeat out of the shuffle.  The more
    blocks it holds, the more of them it lets through; results never depend on it.
    """
    turned = F.expr("shiftleft(block, 32) | shiftrightunsigned(block, 32)")
    marks = blocks.select(F.explode(F.when(F.col("twice"), F.array("block", turned)).otherwise(F.array("block"))).alias("b"))
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(b, {shift}) & 63 as int))" for shift in (0, 6, 12, 18))
    words = marks.groupBy(F.expr(f"shiftrightunsigned(b, {64 - SIEVE_BITS})").cast("int").alias("word")).agg(F.bit_or(F.expr(bits)).alias("bits"))
    found = words.toArrow()
    sieve = np.zeros(1 << SIEVE_BITS, np.uint64)
    sieve[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sieve


def candidate_windows(passage: Passage, sieve: np.ndarray, window: int, block: int) -> pd.DataFrame:
    """The windows that hold a hit: ``owner`` (the text), ``start``, and both parts of their fingerprint.

    A run of words that is a block of its own text counts only if the index
    has that block twice.  A window's fingerprint is made of those of its
    first and last runs, which together cover it.
    """
    runs, whole = passage.runs(block)
    hits = np.zeros(len(runs), bool)
    own = passage.places[: len(runs)] % block == 0
    hits[whole & ~own] = _holds(sieve, runs[whole & ~own])
    blocks = runs[whole & own]
    hits[whole & own] = _holds(sieve, (blocks << np.uint64(32)) | (blocks >> np.uint64(32)))
    before = np.concatenate([[0], np.cumsum(hits)])
    reach = min(window - block + 1, len(before))
    starts = np.flatnonzero(before[reach:] > before[: len(before) - reach])
    starts = starts[passage.places[starts] + window <= passage.counts[passage.owners[starts]]]
    head, tail = runs[starts].view(np.int64), runs[starts + window - block].astype(np.uint32).view(np.int32)
    return pd.DataFrame({"owner": passage.owners[starts], "start": passage.places[starts], "head": head, "tail": tail})


def held_by(sieve: np.ndarray, found: pd.DataFrame) -> pd.DataFrame:
    """The windows of ``found`` that the sieve over :data:`WINDOW_PRINT` lets through."""
    prints = found["head"].to_numpy().view(np.uint64) ^ (found["tail"].to_numpy().astype(np.int64).view(np.uint64) << np.uint64(32))
    return found[_holds(sieve, prints)]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeats(docs: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """Each document without the words of windows that also start elsewhere.

    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words
    joined by single spaces) and ``kept`` (those words as a text; null where the
    document stays as it is).  Words are the runs between white space; a null
    or empty text has none.  A repeated row counts as another document, so
    its windows repeat.  Other columns play no part.
    """
    block = (window + 1) // 2
    texts = docs.select("doc_id", "text")
    sieve = docs.sparkSession.sparkContext.broadcast(build_sieve(index_blocks(texts, block)))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for passage in read_passages(batch["text"].fillna("")):
                yield candidate_windows(passage, sieve.value, window, block)[["head", "tail"]]

    windows = texts.mapInPandas(candidates, "head bigint, tail int")
    # Written out, so that the join deals both sides anew and adaptive execution can split a window that a third of all texts share.
    repeated = settle(windows.groupBy("head", "tail").count().where("count > 1").select("head", "tail"), "repeated-windows")
    # Many candidates share a block with another text but not a whole window; most of them stay out of the join.
    prints = repeated.select(F.expr(WINDOW_PRINT).alias("block"), F.lit(False).alias("twice"))
    again = docs.sparkSession.sparkContext.broadcast(build_sieve(prints))

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].astype("Int64").array
            for passage in read_passages(batch["text"].fillna("")):
                found = held_by(again.value, candidate_windows(passage, sieve.value, window, block))
                addresses = passage.addresses()
                for at in range(0, len(found), FRAME):
                    part = found.iloc[at : at + FRAME]
                    yield part.assign(doc_id=ids.take(part["owner"] + passage.first), address=addresses[part["owner"]]).drop(columns="owner")

    places = texts.mapInPandas(seek, "start bigint, head bigint, tail int, doc_id bigint, address bigint")
    found = places.join(repeated, ["head", "tail"], "left_semi")
    # 64 starts to a number: however often a row repeats, its starts take no more room than its text.
    bits = F.bit_or(F.expr("shiftleft(1L, cast(start & 63 as int))")).alias("bits")
    found = found.groupBy("doc_id", "address", F.shiftright("start", 6).alias("chunk")).agg(bits)
    found = found.groupBy("doc_id", "address").agg(F.collect_list(F.struct("chunk", "bits")).alias("starts"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only texts with a window that may repeat are handed on; the others are known to stay as they are.
        for batch in batches:
            texts, rows = batch["text"].fillna("").tolist(), []
            for passage in read_passages(texts):
                touched = set(held_by(again.value, candidate_windows(passage, sieve.value, window, block))["owner"].tolist())
                for number, (count, address) in enumerate(zip(passage.counts.tolist(), passage.addresses().tolist(), strict=True)):
                    text = texts[passage.first + number]
                    rows.append((count, _digest(text.encode().split()), address, text if number in touched else None))
            out = pd.DataFrame(rows, columns=["n_words", "sha", "address", "text"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").array)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for count, sha, text, starts in zip(batch["n_words"], batch["sha"], batch["text"], batch["starts"], strict=True):
                if starts is None:
                    rows.append((count, 0, sha, None))
                    continue
                change = np.zeros(count + 1, np.int64)
                for part in starts:
                    at = 64 * part["chunk"] + np.flatnonzero(np.unpackbits(np.array([part["bits"]], "<i8").view(np.uint8), bitorder="little"))
                    change[at] += 1
                    change[at + window] -= 1
                kept = [word for word, times in zip(text.encode().split(), np.cumsum(change).tolist(), strict=False) if not times]
                rows.append((count, count - len(kept), _digest(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").array)

    known = texts.mapInPandas(describe, "n_words bigint, sha string, address bigint, text string, doc_id bigint")
    joined = known.alias("k").join(found.alias("f"), F.expr("k.doc_id <=> f.doc_id and k.address = f.address"), "left")
    rows = joined.select("k.doc_id", "k.n_words", "k.sha", "k.text", "f.starts")
    return rows.mapInPandas(cut, "n_words bigint, n_removed bigint, kept_sha256 string, kept string, doc_id bigint").select("doc_id", "n_words", "n_removed", "kept_sha256", "kept")
