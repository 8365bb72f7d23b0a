"""Fuzzy search for short license notices.

A notice that may differ by ``errors`` edits is split into ``2 * errors + 2``
pieces.  An edit spoils one piece at most, so more than half of them must stand
in the text unchanged and nearly in line.  Exact searches for the pieces find
such places, and only there does a pattern with bounded errors check the edits
and give the span.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: Bytes of a text as words: A-Z in lower case, digits, a-z and everything beyond ASCII; the rest separates.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    """Words of a notice in lower case, its license, and how many edits still count as the notice.

    ``names`` are the words that tell this license from others; they allow no edit.
    """

    label: str
    words: str
    errors: int = 0
    names: tuple[str, ...] = ()

    @cached_property
    def target(self) -> bytes:
        return f" {self.words} ".encode()

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """The notice cut into pieces of about one length, each with its place; one piece if it allows no edit."""
        many = 2 * self.errors + 2 if self.errors else 1
        cuts = [len(self.target) * i // many for i in range(many + 1)]
        return [(a, self.target[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def places(self, line: bytes) -> list[int]:
        """Where the notice may begin, give or take its edits: enough pieces stand there in line."""
        hits = []
        for offset, piece in self.pieces:
            at = line.find(piece)
            while at >= 0:
                hits.append((at - offset, offset))
                at = line.find(piece, at + 1)
        hits.sort()
        need, held, first, found = len(self.pieces) - self.errors, Counter(), 0, []
        for place, offset in hits:
            held[offset] += 1
            while hits[first][0] < place - self.errors:
                held[hits[first][1]] -= 1
                held += Counter()  # drops pieces that are out of reach
                first += 1
            if len(held) >= need:
                found.append(place)
        return found

    @cached_property
    def pattern(self) -> regex.Pattern:
        body = regex.escape(self.words.encode(), special_only=True)
        return regex.compile(rb"(?b)(?<= )(?:" + body + b"){e<=%d}(?= )" % self.errors)


#: Names of licenses, found word for word.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
#: Opening lines of common license notices, found with about one edit in twelve characters.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", 4, ("apache", "version 2 0")),
    Notice("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", 8, ("gnu general public license",)),
    Notice("gpl-notice", "this work is licensed under the gnu general public license", 5, ("gnu general public license",)),
    Notice("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit-notice", "released under the mit license", 3, ("mit",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", 6, ("mozilla",)),
    Notice("creative-commons", "this work is licensed under a creative commons attribution", 5, ("creative commons",)),
    Notice("all-rights-reserved", "all rights reserved", 1),
)
SPAN = "struct<label:string,first_word:bigint,last_word:bigint,start:bigint,end:bigint,edits:int,score:double>"


def find_notices(line: bytes, notices: Sequence[Notice]) -> list[tuple[Notice, int, int, int]]:
    """``(notice, start, end, edits)`` for every place of a notice in ``line``, words with one space around each."""
    found = []
    for notice in notices:
        slack, end = notice.errors, -1
        for place in notice.places(line):
            if place + slack < end - 1:
                continue  # another piece of the match before
            # The library's search takes time with the length of what it is given, so it gets this place alone.
            low = max(0, place - slack, end - 1)
            near = max(0, low - 1)
            match = notice.pattern.search(line[near : place + len(notice.target) + slack], low - near)
            if match and near + match.start() >= end:
                whole = line[near + match.start() - 1 : near + match.end() + 1]
                if all(b" %s " % name.encode() in whole for name in notice.names):
                    found.append((notice, near + match.start(), near + match.end(), sum(match.fuzzy_counts)))
                    end = near + match.end()
    return found


def scan_licenses(docs: DataFrame, names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``named`` and ``noticed`` for every document.

    ``named`` holds the places of ``names`` and ``noticed`` those of
    ``notices``, each with its words (counted from 0), its span of characters
    in the text, its edits and a score (1 for no edits).  Both are empty for a
    null or empty text.  Repeated rows are reported each on their own.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                raw = (text or "").encode()
                words = raw.translate(WORD_BYTES).split()
                line = b" %s " % b" ".join(words)
                rows.append((len(words), *_spans(raw, line, [find_notices(line, part) for part in (names, notices)])))
            out = pd.DataFrame(rows, columns=["n_words", "named", "noticed"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_words", "named", "noticed"]]

    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id bigint, n_words bigint, named array<{SPAN}>, noticed array<{SPAN}>")


def _spans(raw: bytes, line: bytes, found: list[list[tuple[Notice, int, int, int]]]) -> list[list[dict]]:
    """Words and characters of all findings; the text is read once, however many there are."""
    if not any(found):
        return [[] for _ in found]
    edges = np.flatnonzero(np.diff(np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    words = [[(np.searchsorted(gaps, start) - 1, np.searchsorted(gaps, end) - 1) for _, start, end, _ in part] for part in found]
    characters, at = {0: 0}, 0
    for place in sorted({int(p) for part in words for first, last in part for p in (starts[first], ends[last])}):
        characters[place] = characters[at] + len(raw[at:place].decode())
        at = place
    return [
        [
            {
                "label": notice.label, "first_word": int(first), "last_word": int(last), "start": characters[int(starts[first])],
                "end": characters[int(ends[last])], "edits": edits, "score": 1 - edits / len(notice.words),
            }
            for (notice, _, _, edits), (first, last) in zip(part, places, strict=True)
        ]
        for part, places in zip(found, words, strict=True)
    ]
