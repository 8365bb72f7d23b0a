"""Packing documents into training sequences with a bounded number of open windows.

Each partition tokenizes its documents and packs them as they come: full
windows are cut off long documents, and a remainder goes to the open window
that it fills best.  When it fits into none, the fullest window is emitted.
The pieces in windows still open at the end of a partition are packed again
together with those of its neighbours.
"""

from __future__ import annotations

import os
import uuid
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from clickpulse.llm.store import settle

WIDTH = 2048
END_ID = 1
#: Runs that are longer than this are tokenized each time they come.
LONG_RUN = 64
#: Characters of text that are tokenized and packed at a time; a longer document is taken whole.
STRETCH = 4 << 20
PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
SCHEMA = ", ".join(f"{name} bigint" for name in [*PIECES, "sequence_id", "offset"]) + ", open boolean"

SPACES = " \t\n\v\f\r"
LETTER, SIGN, SPACE, BINDING = 1, 2, 4, 8
#: What each byte of a text is.  An apostrophe (it's), a bar (<|endoftext|>) and all beyond ASCII bind their neighbours.
KINDS = np.array([BINDING if b > 127 or chr(b) in "'|" else SPACE if chr(b) in SPACES else LETTER if chr(b).isalpha() else SIGN for b in range(256)], np.uint8)


def split_runs(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut into runs, and the number of the run that each text starts with (and the last one ends before).

    A run ends after white space, and where an ASCII letter meets another sign
    of ASCII that binds nothing.  No token reaches over such a place.
    """
    text = pa.array(texts, pa.large_string())
    _, offsets, content = text.buffers()
    content = content or pa.py_buffer(b"")
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    kinds = KINDS[np.frombuffer(content, np.uint8, offsets[-1])]
    left, right = kinds[:-1], kinds[1:]
    cut = np.zeros(len(kinds) + 1, bool)
    cut[1:-1] = (left | right == LETTER | SIGN) | (left == SPACE) & (right != SPACE)
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), content)
    return runs.dictionary_encode(), np.searchsorted(cuts, offsets)


class Remembered:
    """Texts and their token ids, in flat arrays.  The empty text, which has none, is always there."""

    def __init__(self) -> None:
        self.names = pa.array([""], pa.large_string())
        self.sizes, self.ids = np.zeros(1, np.int64), np.empty(0, "<u4")

    def __len__(self) -> int:
        return len(self.names)

    def __iter__(self) -> Iterator[str]:
        return iter(self.names.to_pylist())

    def held(self) -> int:
        """Bytes of memory."""
        return self.names.nbytes + self.sizes.nbytes + self.ids.nbytes

    def add(self, names: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.names = pa.concat_arrays([self.names, names])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])

    def forget(self, longer_than: int) -> None:
        """Drop all texts of more characters."""
        stay = pc.less_equal(pc.utf8_length(self.names), longer_than)
        if stay.false_count:
            mask = stay.to_numpy(zero_copy_only=False)
            self.ids = self.ids[np.repeat(mask, self.sizes)]
            self.names, self.sizes = self.names.filter(stay), self.sizes[mask]


class WordIds:
    """Token ids (little-endian, 32 bits each) of texts, with every word tokenized once.

    The tokenizer lower-cases, drops white space and splits a text into words
    and runs of signs, so the ids of a run (see ``split_runs``) depend on
    nothing around it.  ``words`` remembers words of ASCII letters in lower case,
    ``runs`` all other runs as they stand.  New words are tokenized together, and
    the ids that end a word tell where one stops.  The memory starts afresh once it
    holds about ``most`` bytes, and no run of more than ``LONG_RUN`` characters
    outlasts the call that it came with.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 64 << 20):
        self.tokenizer, self.most = tokenizer, most
        # Lower-case ASCII words need neither normalizing nor a search for their ends.
        self.plain = Tokenizer.from_str(tokenizer.to_str())
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.runs = Remembered(), Remembered()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.words.held() + self.runs.held() > self.most:
            self.words, self.runs = Remembered(), Remembered()
        runs, bounds = split_runs(texts)
        names = pc.ascii_rtrim(runs.dictionary, SPACES)
        simple = pc.ascii_is_alpha(names)
        words, others = pc.ascii_lower(names.filter(simple)), names.filter(pc.invert(simple))
        known = self._learn(self.words, words, self.plain), self._learn(self.runs, others, self.tokenizer)

        # Where the ids of each distinct run lie, and how many there are.
        mask, at = simple.to_numpy(zero_copy_only=False), np.empty(len(names), np.int64)
        at[mask], at[~mask] = known[0], known[1] + len(self.words)
        sizes, ids = (np.concatenate(both) for both in ((self.words.sizes, self.runs.sizes), (self.words.ids, self.runs.ids)))
        first, sizes = (np.cumsum(sizes) - sizes)[at], sizes[at]

        codes = runs.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(first[codes] - ends[:-1], counts)
        places += np.arange(len(places))
        ids, cuts = ids[places], ends[bounds].tolist()
        self.words.forget(LONG_RUN)
        self.runs.forget(LONG_RUN)
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, memory: Remembered, names: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        """The places of ``names`` in the memory, which takes in those that it lacks."""
        places, before = pc.index_in(names, memory.names), len(memory)
        lacks = places.is_null()
        missing = names.filter(lacks)
        new = missing.unique()
        letters = pc.utf8_is_alpha(new)
        words, mixed = new.filter(letters), new.filter(pc.invert(letters))
        if len(words):
            ids = _ids(tokenizer, [" ".join(words.to_numpy(zero_copy_only=False))])[0]
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(words):
                memory.add(words, ids, np.diff(cuts, prepend=0))
            else:  # some letter turns into several words once it is normalized
                mixed = new
        if len(mixed):
            found = _ids(tokenizer, mixed.to_pylist())
            memory.add(mixed, np.concatenate(found), np.array([len(ids) for ids in found]))
        places = places.fill_null(0).to_numpy().astype(np.int64)
        places[lacks.to_numpy(zero_copy_only=False)] = pc.index_in(missing, memory.names.slice(before)).to_numpy() + before
        return places


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(found.ids, "<u4") for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _word_ids(path: str, call: str) -> WordIds:
    """The tokenizer file and what is known of its words, which a worker's tasks of one ``call`` share."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already keep the cores busy
    return WordIds(Tokenizer.from_file(path))


class OpenWindows:
    """At most ``count`` windows that still have room, kept by their fill."""

    def __init__(self, count: int, width: int):
        self.count, self.width = count, width
        self.fills: list[tuple[int, int]] = []  # (tokens, number of the window), ascending
        self.pieces: dict[int, list] = {}
        self.next = 0

    def add(self, length: int, pieces: list) -> list[tuple[int, list]]:
        """Place pieces of ``length`` tokens together; returns the windows that this closes."""
        closed = []
        at = bisect_left(self.fills, (self.width - length + 1, -1)) - 1
        if at >= 0:
            fill, number = self.fills.pop(at)
        else:
            if len(self.fills) >= self.count:
                _, full = self.fills.pop()
                closed.append((full, self.pieces.pop(full)))
            fill, number = 0, self.next
            self.next += 1
            self.pieces[number] = []
        self.pieces[number] += pieces
        if fill + length == self.width:
            closed.append((number, self.pieces.pop(number)))
        else:
            insort(self.fills, (fill + length, number))
        return closed


def _rows(windows: Iterable[tuple[int, list]], base: int, still_open: bool) -> Iterator[tuple]:
    for number, pieces in windows:
        offset = 0
        for piece in pieces:
            yield (*piece[:5], base + number, offset, still_open)
            offset += piece[2]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[*PIECES, "sequence_id", "offset", "open"]).astype({"doc_id": "Int64"})


def _base() -> int:
    """Sequence ids of one task never meet those of another; a repeated task gets the same ones."""
    return TaskContext.get().partitionId() << 32


def pack_documents(docs: DataFrame, tokenizer: str, *, width: int = WIDTH, windows: int = 32, fan_in: int = 64) -> DataFrame:
    """Pack every document of ``docs``; one row per piece.

    ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place there).
    A document's tokens are those of the tokenizer file ``tokenizer`` and a
    closing id 1; a null or empty text has that id alone.  Repeated rows are
    packed each on their own; rows with a null id keep it.

    ``windows`` is the number of windows a task keeps open, and ``fan_in`` the
    number of tasks whose leftovers are merged together, so what one task merges
    is bounded by ``windows * fan_in`` windows.
    """

    call = uuid.uuid4().hex

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, packer, base = _word_ids(tokenizer, call), OpenWindows(windows, width), _base()
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // STRETCH):
                rows = []
                for doc, tokens in zip(batch.loc[part.index, "doc_id"].astype("Int64"), ids.encode(part.tolist()), strict=True):
                    tokens += END_ID.to_bytes(4, "little")
                    total = len(tokens) // 4
                    for start in range(0, total, width):
                        piece = tokens[4 * start : 4 * (start + width)]
                        length = len(piece) // 4
                        rows += _rows(packer.add(length, [(doc, start, length, zlib.crc32(piece), total)]), base, False)
                yield _frame(rows)
        yield _frame([*_rows(packer.pieces.items(), base, True)])

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        # Longest first, each where it fits best; every window stays open until all pieces are placed.
        left = left.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True])
        packer, closed = OpenWindows(len(left), width), []
        for piece in left[PIECES].itertuples(index=False, name=None):
            closed += packer.add(piece[2], [piece])
        names = sorted(set(left["sequence_id"]))
        windows = [*closed, *packer.pieces.items()]
        if len(windows) > len(names):  # the first packing was tighter, so it stays
            return left.assign(open=False).astype({"doc_id": "Int64"})
        # A merged window takes over the id of a window that it replaces.
        return _frame([row for name, (_, pieces) in zip(names[: len(windows)], windows, strict=True) for row in _rows([(0, pieces)], name, False)])

    rows = settle(docs.select("doc_id", "text").mapInPandas(tokenize, SCHEMA), "packed")
    group = F.floor(F.shiftright("sequence_id", 32) / fan_in).alias("tasks")
    merged = rows.where("open").groupBy(group).applyInPandas(merge, SCHEMA)
    return rows.where("not open").unionByName(merged).drop("open")
