"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import string
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from tenantcut.llm import ngram_lm, segments
from tenantcut.llm.components import component_roots
from tenantcut.llm.exact_dedup import mark_copies
from tenantcut.llm.fingerprints import fingerprint_texts, within_radius
from tenantcut.llm.license_scan import scan_licenses
from tenantcut.llm.mixing import mix
from tenantcut.llm.near_dedup import linked_fingerprints, near_duplicates, simhash
from tenantcut.llm.ngram_lm import score_texts
from tenantcut.llm.packing import best_plan, pack
from tenantcut.llm.segments import WordEncoder
from tenantcut.llm.token_store import read_tokens, write_tokens
from tenantcut.llm.toxicity import maximal_segments, passages, train
from tenantcut.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, kept boolean, tokens int"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, other case, nulls, empty and very long ones, in rows with clashing column names."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t.upper() if t.isascii() else t.title() for t in texts[:20]] + texts[:10]
    texts += [None, "", " ", "É", "é", "one", "one two", "x " * 5000, *["the same text"] * 90]
    return [(i, t, rng.choice(["a", "a", "a", "b", None]), True, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts_keep_one_row(docs, rows, keep):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    found = {r.document.doc_id: r for r in mark_copies(docs, keep=keep).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (best, len(ids), i == best)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_keep_exactly_one(spark, docs):
    twice = docs.unionByName(docs)
    assert mark_copies(twice).where("kept").count() == mark_copies(docs).where("kept").count()


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    codes = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for b in base for _ in range(8)} | {0, 1, 1 << 63}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = linked_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 2)
    roots = {r.node: r.root for r in component_roots(links).collect()}

    def near(a: int, b: int) -> bool:
        return ((a ^ b) & (1 << 64) - 1).bit_count() <= 2

    groups = {c: {c} for c in signed}
    for a, b in itertools.combinations(signed, 2):
        if near(a, b) and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for c in groups[b]:
                groups[c] = groups[a]
    for a, b in itertools.combinations(signed, 2):
        assert (groups[a] is groups[b]) == (roots.get(a, a) == roots.get(b, b))


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert component_roots(links).select("root").distinct().count() == 1


def test_near_duplicates_of_odd_texts(docs, rows):
    found = {r.id: r for r in near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    empty = [i for i, text, *_ in rows if not (text or "").strip()]
    assert {found[i].fingerprint for i in empty} == {"0" * 16}
    assert {found[i].component_id for i in empty} == {min(empty)}
    assert all(int(r.fingerprint, 16) == simhash((rows[i][1] or "").encode(), 3) % (1 << 64) for i, r in found.items())


def test_words_are_encoded_as_in_whole_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(" \n\t\x1c\x85 ab1'.,\0́É") for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = WordEncoder(tokenizer(name), 2)
        got = [x.tolist() for ids, sizes in encoder.encode(texts) for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_repeated_words_outlast_rare_ones(monkeypatch, name):
    monkeypatch.setattr(segments, "REMEMBERED", 28)
    encoder = WordEncoder(tokenizer(name), 2)
    for i in range(20):  # made-up words, each in one text, between repeated ones
        text = f"The tall übrig word.%%% x{i}y, Rare{'abcdefghij'[i % 10] * i}!! it's (so)\nword### word <|endoftext|>. a_b {i}\u00a0 end"
        [(ids, sizes)] = encoder.encode([text, text, ""])
        expected = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert ids.tolist() == [*expected, *expected, 2] and sizes.tolist() == [len(expected)] * 2 + [1]
    encoder = WordEncoder(tokenizer(name), 2)
    for text in (" tall tall rare", " " + " ".join("abcdefghijklmnopqrstuvwxyz"), " end"):
        list(encoder.encode([text]))
    assert " end" in encoder.number and " rare" not in encoder.number and " tall" in encoder.number


def test_token_files_round_trip(spark, docs, rows):
    path = tempfile.mkdtemp(prefix="tokens-") + "/out"
    write_tokens(docs, path, tokenizer("word_bpe_49k.json"), 2)
    plain, start = WordEncoder(tokenizer("word_bpe_49k.json"), 2).tokenizer, 0
    for r in read_tokens(spark, path).orderBy("doc_id").collect():
        assert r.tokens == plain.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.tokens))
        start += r.n_tokens


def test_packing_loses_nothing_and_leaves_no_gaps(docs, rows):
    pieces = pack(docs, tokenizer(), 2, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == len(by_doc.setdefault(p.doc_id, []))
        assert p.length == len(p.tokens) == 64 or p.piece == 0
        by_doc[p.doc_id] += p.tokens
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    plain = WordEncoder(tokenizer(), 2).tokenizer
    assert by_doc == {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64
    assert len(by_sequence) <= math.ceil(sum(p.length for p in pieces) / 64) * 1.1 + 1


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = np.r_[0, rng.integers(0, 9, 32)]
        used = Counter()
        for lengths, times in best_plan(counts, 32):
            assert sum(lengths) <= 32
            for n in lengths:
                used[n] += times
        assert [used[n] for n in range(33)] == counts.tolist()


def test_mixing_keeps_every_document_and_meets_the_target(docs, rows):
    drawn = mix(docs, F.lit(10), max_repeats=2).select("document.doc_id", "document.source", "epoch").collect()
    assert {r.doc_id for r in drawn} == {i for i, *_ in rows}
    assert len({(r.doc_id, r.epoch) for r in drawn}) == len(drawn)
    assert max(Counter(r.doc_id for r in drawn).values()) == 2


def test_archives_round_trip_over_small_ranges(spark, docs, rows):
    pages = docs.selectExpr("doc_id AS page_id", "if(doc_id % 5 = 0, NULL, 'http://example.org/ a\\r\\nb') AS url", "text AS html")
    records = read_archives(write_archives(pages, "file://" + tempfile.mkdtemp(prefix="warc-")), split_bytes=700).collect()
    assert len(records) == len(rows)
    first = {}
    for i, text, *_ in rows:
        first.setdefault((text or "").encode(), i)
    for r in records:
        i = int(r.record_id.rpartition(":")[2])
        payload = (rows[i][1] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = len(payload) >= 100 and first[payload] != i
        assert (r.record_type == "revisit") == again
        assert r.refers_to == (f"urn:page:{first[payload]}" if again else None)
        assert again or bytes(r.payload) == payload


def test_maximal_segments_hold_the_best_one():
    rng = random.Random(2)
    for _ in range(200):
        weights = [rng.choice([-1.0, -0.5, 1.0, 2.0]) for _ in range(12)]
        found = maximal_segments(list(enumerate(weights)), 0.5)
        best = max(sum(weights[a:b]) for a in range(12) for b in range(a, 13))
        assert max((s for *_, s in found), default=0.0) == pytest.approx(best)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("mnopqr", k=5)) for _ in range(200)]

    def text(toxic: bool) -> str:  # "vile" and "nasty" stand for insults
        found = rng.choices(words, k=40)
        return " ".join([*found, *rng.choices(["vile", "nasty"], k=3)] if toxic else found)

    labelled = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = train(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"), "doc_id", "text")
    scored = passages(table.where("doc_id >= 600"), model, "text").select("row.toxic", "score").collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    assert all(r.score < 0.7 for r in passages(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model, "text").collect())


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "CC BY, cc-by and ccby", 2: "All rights. Reserved", 3: "published under the GNU General Public License", 4: None,
        5: "word " * 40 + "Released under the MIT License." + " word" * 40, 6: "all all rights reserved",
    }
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].n_words) == (2, 0, 2, 6)
    assert [found[i].base_labels for i in (2, 3, 4, 6)] == ["reserved", "gpl", "", "reserved"]
    assert (found[6].first_word, found[5].n_base, found[5].labels, found[4].n_words) == (1, 0, "mit", 0)


def test_language_model_base_scores_are_exact(docs, rows):
    learned = {i for i, *_ in rows if i % 5}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    counts = Counter(w for i in learned for w in tokens[i])
    every = sum(counts.values()) + len(counts) + 1
    for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect():
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / every) for w in tokens[r.doc_id]))
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert r.score < 0


def test_notices_get_the_licence_they_name(spark):
    texts = {
        "Released under the BSD license": "bsd",
        "Licensed under the MIT license": "mit",
        "Licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-NC-ND 4.0": "cc-by",
        "Licensed under the GNU Lesser General Public License": "gpl,lgpl",
        "Licensed under the GNU Affero General Public License": "agpl,gpl",
        "This work is licensed under the GNU General Public License version 2": "gpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in found} == texts


def test_a_near_copy_does_not_take_other_texts_of_its_id_along(spark):
    rows = [(1, "one two three four"), (2, "One two three four"), (2, "quite another text with words of its own")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[2]]


def test_word_pairs_seen_once_count(spark):
    table = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "b a d c")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(table, F.col("doc_id") == 1).collect()}
    assert found[2].base_score == pytest.approx(found[3].base_score)
    assert found[2].score > found[3].score + 1


def test_language_models_beyond_the_broadcast_limit_lose_no_pair(docs, monkeypatch):
    def scores() -> dict[int, float]:
        return {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}

    monkeypatch.setattr(ngram_lm, "PART_BITS", 1 << 8)
    whole = scores()
    monkeypatch.setattr(ngram_lm, "MAX_BITS", 1 << 10)
    monkeypatch.setattr(ngram_lm, "SCORE_TOKENS", 500)
    assert scores() == pytest.approx(whole)


def test_fingerprints_within_a_radius_equal_brute_force(spark, docs):
    prints = fingerprint_texts(docs, ["doc_id"], "text")
    assert prints.count() == docs.count()
    rng = random.Random(6)
    codes = [rng.getrandbits(128) for _ in range(15)]
    codes += [c ^ sum({1 << rng.randrange(128) for _ in range(rng.randint(1, 5))}) for c in codes for _ in range(4)]
    table = spark.createDataFrame([(f"{c:032x}",) for c in codes], "fingerprint string")
    found = {(int(r.fingerprint, 16), int(r.found, 16)) for r in within_radius(table, table, 3).collect()}
    assert found == {(a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 3}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [
        mark_copies(none), near_duplicates(none), mix(none, F.lit(1), max_repeats=2), pack(none, tokenizer(), 2),
        scan_licenses(none), score_texts(none, F.lit(True)), fingerprint_texts(none, ["doc_id"], "text"),
        read_archives(write_archives(none.selectExpr("doc_id AS page_id", "text AS url", "text AS html"), "file://" + tempfile.mkdtemp())),
        passages(none, train(none, none.selectExpr("doc_id", "tokens AS toxic"), "doc_id", "text"), "text"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
