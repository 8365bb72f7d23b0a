"""Hard negatives, source divergence and repeated passages against brute force, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import hard_negatives, repeat_anchors, source_divergence

DOCS = "doc_id bigint, text string, lang string, source string, start string, path int"


def passage(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdeé*", k=rng.randint(1, 5))) for _ in range(count)]


def without_repeats(rows, window):
    """Words, removed words and digest of the rest, by counting every window."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    windows = Counter(tuple(words[i : i + window]) for words in texts for i in range(len(words) - window + 1))
    out = []
    for (name, *_), words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - window + 1) if windows[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((name, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [35, 8])
def test_every_repeated_window_goes(spark, window):
    rng = random.Random(window)
    shared = passage(rng, 80)
    rows = [(i, " ".join([*passage(rng, i), *shared[i % 7 : 34 + i], *passage(rng, 20)]), None, None, "clash", 1) for i in range(0, 46, 3)]
    rows += [(100, "\t".join(shared[20:54]) + " end", "", "", None, None), (101, " ".join(shared[:40] * 3), "", "", None, None)]
    rows += [(102, None, None, None, None, None), (103, " \n ", None, None, None, None), (None, " ".join(passage(rng, 50)), None, None, None, None)]
    rows += [(104, " ".join(passage(rng, 50)), None, None, None, None)] * 2 + [(105, "w" * 300_000 + " " + " ".join(["same"] * 50_000 + shared), "", "", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = repeat_anchors.remove_repeats(docs, window=window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got), key=str) == without_repeats(rows, window)
    assert {r.doc_id for r in got if r.kept is None} >= {102, 103, None}


def test_no_documents_no_repeats(spark):
    assert repeat_anchors.remove_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_fingerprints_do_not_depend_on_slices():
    rng = random.Random(3)
    words = passage(rng, 90_000)
    whole = " ".join(words).encode()
    prints, places = repeat_anchors.word_prints(whole)
    assert len(prints) == len(words) and places[1] == len(words[0].encode()) + 1
    by_word = {}
    assert all(by_word.setdefault(w, p) == p for w, p in zip(words, prints.tolist(), strict=True))
    assert len(set(by_word.values())) == len(by_word)
    runs = repeat_anchors.run_prints(np.tile(prints, 2), 18)
    assert len(runs) == 180_000 - 17 and (runs[: 90_000 - 17] == runs[90_000:]).all()


def test_divergence_matches_its_sql(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["Alpha", "beta", "été", "d4e", "Z", f"w{i % 5}"], k=30)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None]), None, 0) for i in range(150)]
    rows += [rows[0]] * 12 + [(900, None, "fr", "a", None, None), (901, "12 34", "fr", "b", None, None), (None, "alone", "xx", None, None, None)]
    got = source_divergence.audit_sources(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "start", "path"]))
    want = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert {r.value for r in got if r.lang == "fr"} == {0}
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).collect() == []


def negatives_by_hand(rows, anchors):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.array([[int(np.floor(256 * x)) for x in r[2]] for r in rows], np.int64)
    out = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[at] and j != at][:5]:
            fit = [j for j in order if labels[j] != labels[at] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [tuple(map(int, (ids[at], ids[p], k, ids[j], scores[p], scores[j]))) for k, j in enumerate(fit[:3], 1)]
    return sorted(out)


def test_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD", 150)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), rng.normal(size=6).round(1).tolist()) for i in range(400)]  # rounding makes ties
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(40)] + [(500, 1, [0.0] * 6), (501, 2, [1e3] * 6)]
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, [1.0] * 5 + [None]), (603, 1, [float("nan")] * 6), (None, 1, rows[0][2]), (604, 1, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:9]], "vec_id bigint, label int, embedding array<double>, shard string")
    whole = hard_negatives.whole_vectors(table, "embedding", F.col("label"), 256)
    anchors = [0, 7, 50, 401, 500, 501, 604]
    got = hard_negatives.mine_negatives(whole, whole.where(F.col("vec_id").isin(anchors)))
    assert sorted(tuple(r) for r in got.collect()) == negatives_by_hand(rows, anchors)
    assert hard_negatives.mine_negatives(whole.limit(0), whole.limit(0)).collect() == []


def test_the_threshold_ends_a_search_early():
    rows = np.stack([np.arange(4000), np.arange(4000) % 7], axis=1)
    lists = hard_negatives.SortedLists(np.arange(4000), np.zeros(4000), rows)
    met = []
    lists._first, first = lambda scores, seen, *rest: met.append(seen.sum()) or first(scores, seen, *rest), lists._first
    places, scores = lists.best(np.array([5, 0]), [(np.ones(4000, bool), -np.inf, np.inf)], 3)[0]
    assert places.tolist() == [3999, 3998, 3997] and scores.tolist() == [19995, 19990, 19985]
    assert met[0] < 100


def test_windows_that_only_share_a_block_stay_out_of_the_join(spark):
    passage = next(repeat_anchors.read_passages([" ".join(f"w{i}" for i in range(300))]))
    found = repeat_anchors.candidate_windows(passage, np.full(1 << repeat_anchors.SIEVE_BITS, ~np.uint64(0)), 35, 18)
    repeated = spark.createDataFrame(found[["head", "tail"]].iloc[100:110], "head bigint, tail int")
    prints = repeated.select(F.expr(repeat_anchors.WINDOW_PRINT).alias("block"), F.lit(False).alias("twice"))
    held = repeat_anchors.held_by(repeat_anchors.build_sieve(prints), found)
    assert len(found) == 266 and set(range(100, 110)) <= set(held["start"]) and len(held) < 20


def test_the_tree_of_paths_meets_every_pair_of_entries_once():
    rng = random.Random(9)
    paths = sorted((rng.choice([0, 0, 1]), [(source, rng.randint(1, 2)) for source in range(5) if rng.random() < 0.8] or [(0, 1)]) for _ in range(200))
    lang, sizes, times = np.array([l for l, _ in paths]), np.array([len(path) for _, path in paths]), np.arange(1, 201)
    source, p = (np.array([entry[k] for _, path in paths for entry in path]) for k in (0, 1))
    tree = source_divergence.Tree(lang, sizes, [source, p], times)
    begun = {(l, *path[: i + 1]) for l, path in paths for i in range(len(path))}
    assert len(tree.nodes) == len(begun) < len(source)
    found, wanted = Counter(), Counter()
    for nodes, above in tree.meetings():
        for node, other in zip(nodes.tolist(), above.tolist(), strict=True):
            found[source[other], p[other], source[node], p[node]] += tree.below[node]
    for (_, path), many in zip(paths, times.tolist(), strict=True):
        for other, node in itertools.combinations(path, 2):
            wanted[*other, *node] += many
    assert found == wanted
