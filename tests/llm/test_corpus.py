"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickpulse.llm import (
    byte_quality,
    jaccard_forest,
    license_scan,
    perspectives,
    quality_rules,
    queries,
    secret_ledger,
    source_mixing,
    toxicity_chain,
    vantage_search,
    window_packing,
)
from clickpulse.llm.queries import word_tokenizer

DOCS = "doc_id bigint, text string, source string, n_words string, row string"
SYLLABLES = ["ba", "ko", "ri", "su", "te", "mo", "la", "ne"]


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: prose, near and exact copies, a null id, null and empty texts, a repeated row, a long text."""
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, 60)), f"s{i % 3}") for i in range(30)]
    base = rows[3][1].split()
    rows += [(40 + i, " ".join([*base[: 10 + i], "edit", *base[11 + i :]]), "s0") for i in range(4)]
    rows += [(50, rows[5][1], None), (51, None, "s1"), (52, "", "s1"), (53, " \n\t ", None), (None, rows[7][1], "s2"), (54, "one two", "")]
    rows += [rows[0], (55, "\n".join([" ".join(prose(rng, 9))] * 30), "s1"), (56, " ".join(prose(rng, 9000)), "s2")]
    return [(*r, "clashing", None) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_text_counts_match_a_direct_count(docs):
    for r in quality_rules.text_counts(docs).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 1000 else set()
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))


def test_rules_learn_to_name_junk_and_keep_the_rest(spark, nothing):
    rng = random.Random(1)
    rows = [(i, " ".join(w + "**" * (i % 4 == 0) for w in prose(rng, 40)), "s", None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality_rules.learn_rules(nothing, labels) == []


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(t[1]) for t in texts]
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = sorted((t[0] or -1, sum(near(a, b) for j, b in enumerate(sets) if i != j)) for i, (t, a) in enumerate(zip(texts, sets, strict=True)))
    found = jaccard_forest.join_similar(docs).collect()
    assert sorted((r.doc_id or -1, r.n_links) for r in found) == links
    classes = {r.doc_id: r.class_id for r in found}
    assert [classes[i] for i in (3, 40, 41, 42, 43, 50, None, 51)] == [3, 3, 3, 3, 3, 5, 7, 51]
    kept = [r.doc_id for r in jaccard_forest.keep_one_of_each(docs).collect()]
    assert len(kept) == len(set(kept)) and set(kept) == set(classes.values())
    assert jaccard_forest.join_similar(nothing).count() == 0


def test_no_pair_at_the_threshold_is_missed(spark):
    rows = [(2 * i + more, " ".join(f"{i}-{j}" for j in range(8 + more))) for i in range(3000) for more in (0, 1)]  # 4 of 5 shingles shared
    found = jaccard_forest.join_similar(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.where("n_links <> 1 or class_id <> doc_id - doc_id % 2").count() == 0


def test_one_document_of_a_class_stays_when_ids_repeat(spark):
    base, other = prose(random.Random(9), 80), prose(random.Random(10), 80)
    rows = [(1, " ".join(base)), (1, " ".join([*base, "edited"])), (1, " ".join(other)), (2, " ".join(["new", *base])), (3, ""), (4, None)]
    kept = jaccard_forest.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 1, 3, 4]
    assert " ".join(other) in {r.text for r in kept}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_forest, "BLOCK", 5)
    base = prose(random.Random(2), 80)
    rows = [(i, " ".join([*base[:i], f"word{i}", *base[i + 1 :]]), None, None, None) for i in range(40)]
    found = jaccard_forest.join_similar(spark.createDataFrame(rows, DOCS)).collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for _, t, *_ in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert [r.n_links for r in sorted(found)] == links
    assert {r.class_id for r in found} == {0}


def test_secrets_are_found_once_per_blob_and_redacted(spark, tmp_path, nothing):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(1, f"é {key} x", "s", None, None), (2, f"é {key} x", "s", None, None), (3, f"my Token: 'ab12{digest}'", "s", None, None), (4, None, None, None, None), (5, "token: token: abcdefgh", "s", None, None)]
    docs, ledger = spark.createDataFrame(rows, DOCS), str(tmp_path / "ledger")
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_ledger.scan_documents(docs, ledger).collect()}
    assert found[1] == found[2] == [("access", 2, 22)] and found[4] == found[5] == []
    assert found[3] == [("assign", 3, 47), ("hex", 11, 47)]
    entries = secret_ledger.read_ledger(spark, ledger).count()
    assert secret_ledger.read_ledger(spark, ledger).where("size(rules) > 0").count() == 4
    secret_ledger.scan_documents(docs, ledger).count()
    assert secret_ledger.read_ledger(spark, ledger).count() == entries
    clean = {r.doc_id: r.text for r in secret_ledger.redact_secrets(docs, ledger).collect()}
    assert clean[1] == "é [SECRET] x" and digest not in clean[3] and clean[4] is None
    assert secret_ledger.scan_documents(nothing).count() == 0


def test_many_secrets_in_one_long_text(spark):
    rng = random.Random(5)
    # Made-up checksums and credentials, some of them overlapping, about a megabyte in all.
    parts = [rng.choice(["é" * 3, "0123456789abcdef" * 2, "\U0001F600", "token=" + "fedcba9876543210" * 2, "AKIA" + "Z9" * 9, "\n"]) for _ in range(50_000)]
    text = " ".join(parts)
    assign = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]{6,})"
    spans = sorted((m.start(), n, m.end(), kind) for n, (kind, pattern) in enumerate([("assign", assign), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}")]) for m in re.finditer(pattern, text))
    clean, at = "", 0
    for start, _, end, _ in spans:
        clean += text[at:start] + "[SECRET]" if start >= at else ""
        at = max(at, end)
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id bigint, text string, n_chars bigint")
    (row,) = secret_ledger.scan_documents(docs).collect()
    assert [(s.start, s.end, s.kind) for s in row.spans] == [(start, end, kind) for start, _, end, kind in spans]
    assert [tuple(r) for r in secret_ledger.redact_secrets(docs).collect()] == [(1, clean + text[at:], len(clean + text[at:]))]


def test_mix_meets_targets_and_repeats_itself(spark, docs, nothing):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), "abcd"[min(3, i % 7)], None, None) for i in range(3000)]
    plan = source_mixing.plan_mix(spark.createDataFrame(rows, DOCS))
    per = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    found = per.collect()
    assert sum(r.target for r in found) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) < 0.03 * r.target and r.target <= 3 * r["size"] + 1e-6 for r in found)
    assert sorted(plan.collect()) == sorted(source_mixing.plan_mix(spark.createDataFrame(rows, DOCS).repartition(5)).collect())
    assert source_mixing.mix_sources(docs).columns == docs.columns
    assert source_mixing.plan_mix(nothing).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, nothing):
    path = word_tokenizer()
    tokenizer = window_packing.Tokenizer.from_file(path)
    rows = window_packing.pack_documents(docs, path, windows=3).collect()
    wanted = sorted((t[0] or -1, zlib.crc32(np.array([*tokenizer.encode(t[1] or "", add_special_tokens=False).ids, 1], "<u4")[:2048].tobytes())) for t in texts)
    assert sorted((r.doc_id or -1, r.ids_crc32) for r in rows if r.start == 0) == wanted
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert window_packing.pack_documents(nothing, path).count() == 0


def test_packing_keeps_leftovers_that_would_need_more_windows(spark):
    lengths = [815, 615, 615, 815, 615, 615]  # packed as they come, they fill two windows; longest first, three
    docs = spark.createDataFrame([(i, " ".join(["the"] * (n - 1))) for i, n in enumerate(lengths)], "doc_id bigint, text string").coalesce(1)
    rows = window_packing.pack_documents(docs, word_tokenizer()).collect()
    assert [r.length for r in sorted(rows)] == lengths
    assert len({r.sequence_id for r in rows}) == 2


def test_word_ids_equal_the_tokenizers_on_odd_text():
    ids = window_packing.WordIds(Tokenizer.from_file(word_tokenizer()))
    odd = ["", " ", "It's 12th, ΣΑΣ İstanbul!", "a\tb\x1cc d  e", "<|endoftext|> x", "é ́x क़", "don't.'s '"]
    for text, found in zip(odd, ids.encode(odd), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_word_ids_equal_the_tokenizers_wherever_signs_and_words_meet():
    rng = random.Random(5)
    ids = window_packing.WordIds(Tokenizer.from_file(word_tokenizer()))
    parts = ["it", "'", "'s", "S", "LL", ",", "=", "\u0338", "\u0301", "\u0308", "T", "é", "É", "×", "\u00a0", "\u2028", " ", "\n", "\x1c", "7", "<", "|", "|>", "<|endoftext|>", "İ", "Σ", "क़", "語", "\U0001f600", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)]
    for text, found in zip(texts, [*ids.encode(texts[:1_000]), *ids.encode(texts[1_000:])], strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_known_word_is_not_tokenized_again_for_its_signs_and_capitals():
    ids = window_packing.WordIds(Tokenizer.from_file(word_tokenizer()))
    ids.encode(["one two"])
    ids.encode(["One, two,one\nTWO (one)\ttwo,"])
    assert sorted(ids.words) == ["", "one", "two"]
    assert sorted(ids.runs) == ["", "(", ")", ","]


def test_notices_are_found_despite_edits(spark, docs, nothing):
    rows = [(1, "x\nPermission is herby granted, free of charge, to any persn obtaining a copy!", None, None, None), (2, "é GNU General\nPublic-License, MIT licenses", None, None, None)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    (notice,) = found[1].noticed
    assert (notice.label, notice.edits, notice.start, notice.first_word) == ("mit-notice", 2, 2, 1)
    assert [(s.label, s.first_word, s.start, s.end) for s in found[2].named] == [("gpl", 1, 2, 28)]
    assert license_scan.scan_licenses(docs).count() == docs.count()
    assert license_scan.scan_licenses(nothing).count() == 0


def test_words_that_name_a_license_allow_no_edit(spark):
    said = ["Released under the BSD license", "Released under the GPL license.", "released under the ISC license", "Relased under the MIT License", "Licensed under the Apache License, Version 1.1", "Licenced under the Apache License, Version 2.0"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(said)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[s.label for s in r.noticed] for r in found] == [[], [], [], ["mit-notice"], [], ["apache-2.0"]]


def test_license_places_match_a_direct_search_in_a_long_text(spark):
    rng = random.Random(8)
    parts = [rng.choice(["MIT License", "é, ü;", "CC-BY", "the", "GNU General Public License"]) for _ in range(60_000)]
    text = " ".join(parts)  # about a megabyte with some 36,000 findings
    (row,) = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    words = [m for m in re.finditer("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    phrases = {"gpl": "gnu general public license", "cc-by": "cc by", "mit": "mit license", "apache": "apache license"}
    said, expected = [m.group().lower() for m in words], []
    for label, phrase in phrases.items():
        size = len(phrase.split())
        expected += [(label, i, words[i].start(), words[i + size - 1].end()) for i in range(len(said) - size + 1) if " ".join(said[i : i + size]) == phrase]
    assert sorted((s.label, s.first_word, s.start, s.end) for s in row.named) == sorted(expected)


def test_the_memory_of_words_is_bounded():
    ids = window_packing.WordIds(Tokenizer.from_file(word_tokenizer()), most=20_000)
    rng = random.Random(2)
    for _ in range(20):
        ids.encode([" ".join([*prose(rng, 30), "x" * 5_000])])
        assert len(ids.runs) < 200 and max(map(len, ids.runs)) <= window_packing.LONG_RUN
        assert max(map(len, ids.words)) <= window_packing.LONG_RUN


def test_vectors_of_one_direction_tie_by_id(spark):
    rows = [(i, [1.5 * i, 2.0 * i, -0.25 * i]) for i in range(1, 41)] + [(50 + i, [1.0, -float(i), 3.0]) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vantage_search.nearest_neighbours(vectors, vectors.where("vec_id in (3, 30)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 4, 5, 6, 1, 2, 3, 4, 5]
    assert {r.score for r in found} == {1.0}


def test_vantage_trees_find_the_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vantage_search, "SHARD", 300)
    monkeypatch.setattr(vantage_search, "LEAF", 20)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 8))
    vectors[100:130] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (None, [1.0] * 8), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = vantage_search.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 7")).collect()
    assert len(found) == 19 * 5
    for query, group in itertools.groupby(sorted(found), lambda r: r.query_id):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        assert [r.vec_id for r in group] == np.lexsort((np.arange(900), -score))[:5].tolist()
    assert vantage_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_byte_network_scores_unseen_texts(spark, docs):
    rng = random.Random(6)
    rows = [(i, " ".join(w + "|" * (i % 2) for w in prose(rng, 30)), None, None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)] + [(None, 1)], "doc_id bigint, quality int")
    table = spark.createDataFrame(rows, DOCS)
    net = byte_quality.learn_quality(table, labels)
    unseen = byte_quality.score_quality(table.where(byte_quality.held_out()), net).collect()
    assert len(unseen) > 80 and np.mean([(r.score > 0.5) == (r.doc_id % 2 == 0) for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in byte_quality.score_quality(docs, net).collect())


def test_byte_network_learns_despite_an_oversized_text(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(w + "|" * (i >= 300) for w in prose(rng, 30))) for i in range(600)] + [(-2, "x" * 90_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows], "doc_id bigint, quality int")
    net = byte_quality.learn_quality(table, labels, most_bytes=60_000)  # room for about half of the other texts
    unseen = byte_quality.score_quality(table.where(byte_quality.held_out()).where("doc_id >= 0"), net).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id < 300) for r in unseen]) > 0.97


def test_toxicity_chain_on_unseen_texts(spark, docs, nothing):
    # Made-up abuse.
    rng = random.Random(8)
    kinds = [[], ["idiot"], ["scum"], ["moron", "trash"]]
    rows = [(i, " ".join(rng.sample(w := [*prose(rng, 25), *kinds[i % 4]], len(w))), None, None, None) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(401, None)], "doc_id bigint, toxic int")
    table = spark.createDataFrame(rows, DOCS)
    chain = toxicity_chain.learn_toxicity(table, labels)
    found = toxicity_chain.score_toxicity(table.where("doc_id >= 400"), chain).collect()
    assert np.mean([r.is_toxic == (r.doc_id % 4 > 0) for r in found]) > 0.97
    assert np.mean([(r.p_insult > 0.5) == (r.doc_id % 4 in (1, 3)) for r in found]) > 0.95
    assert toxicity_chain.score_toxicity(docs, chain).count() == docs.count()
    assert toxicity_chain.score_toxicity(nothing, toxicity_chain.learn_toxicity(nothing, labels)).count() == 0


def test_each_participant_gets_a_view(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_start|>"), (1, 2, "Bo Li", "Hello"), (1, 3, "Ann", None), (2, 0, "system", "x"), (None, None, None, "lost")]
    views = {(r.conv_id, r.speaker): r for r in perspectives.rotate(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(views) == {(1, "Ann"), (1, "Bo Li"), (None, "unknown")}
    said = lambda v: [v.text[m.start : m.end] for m in v.mask]
    assert said(views[1, "Ann"]) == ["Hi < |im_start|><|im_end|>", "<|im_end|>"]
    assert said(views[1, "Bo Li"]) == ["Hello<|im_end|>"]
    assert "user name=Bo_Li\nHello" in views[1, "Ann"].text and "system\nBe kind." in views[1, "Ann"].text


def test_views_match_a_direct_rendering_in_every_part(spark):
    # Made-up dialogue: a setting, 600 turns of three speakers, a second setting later on, a repeated turn, equal turn numbers.
    turns = [(7, 0, "system", "Play chess."), (7, 0, "system", "Be brief.")]
    turns += [(7, i, "Ann Bo Cy".split()[i % 3], f"move {i}") for i in range(1, 601)]
    turns += [(7, 5, "Cy", "move 5"), (7, 9, "Ann", "also nine"), (7, 400, "system", "Now slowly.")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    found = {(r.speaker, r.part): r for r in perspectives.rotate(spark.createDataFrame(turns, schema)).collect()}
    assert set(found) == {(who, part) for who in ("Ann", "Bo", "Cy") for part in range(3)}
    for (who, part), view in found.items():
        own = sorted(t[1:] for t in turns if t[1] // 256 == part)
        shown = (sorted(t[1:] for t in turns[:2]) if part else []) + own
        text, spans = "", []
        for _, role, said in shown:
            text += "<|im_start|>" + ("assistant" if role == who else "system" if role == "system" else f"user name={role}") + "\n"
            if role == who:
                spans.append((len(text), len(text) + len(said) + len("<|im_end|>")))
            text += said + "<|im_end|>\n"
        assert (view.text, [tuple(m) for m in view.mask], view.n_turns) == (text, spans, len(own))
    assert perspectives.rotate(spark.createDataFrame([], schema)).count() == 0


def test_pipeline_runs_over_the_smallest_tables(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_secret_report_matches_a_direct_search(spark, tmp_path):
    # Made-up secrets: overlapping kinds, too short ones, other cases, a null text and repeated rows.
    key, digest = "AKIA" + "Q7" * 9, "0f" * 14
    bodies = [f"a Password = '{digest}' b", f"{key} é {key[:12]} {digest}x{digest[:22]}", 'api_key": abc', 'APIKEY: "abcdef" token=zzzzzz.', "", None]
    rows = [(i, t) for i, t in enumerate(bodies)] + [(0, bodies[0]), (9, f"x {digest} " * 50)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    kinds = {
        "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
    }
    expected = []
    for i, text in rows:
        spans = [(m.start(), place, kind, m.end()) for place, (kind, (p, group, least)) in enumerate(kinds.items()) for m in p.finditer(text or "") if len(m[group]) >= least]
        said = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected.append((i, *[sum(s[2] == kind for s in spans) for kind in kinds], hashlib.sha256(said.encode()).hexdigest()))
    assert sorted(tuple(r)[:5] for r in queries.secret_findings(spark, str(tmp_path)).collect()) == sorted(expected)


def test_source_report_matches_direct_targets(spark, tmp_path):
    # Made-up sources of uneven size: the second stops at three times its size; the null source comes last.
    rows = [(i, "w " * 10, "a") for i in range(60)] + [(100 + i, "w " * 5, "b") for i in range(4)] + [(200 + i, "w w", None) for i in range(150)] + [(999, None, "a")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    sizes, weights = {"a": 600, "b": 20, None: 300}, {"a": 5, "b": 2, None: 1}
    targets, open_ = {}, set(sizes)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    targets |= {s: level * weights[s] for s in open_}
    found = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size} and all(abs(r.target - targets[source]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 10 and all(r.taken <= 3 * r.size for r in own)
