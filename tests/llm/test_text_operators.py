"""Scores, tokens, leaks, links, licences and archives against brute force. All texts are made up for the tests."""

import base64
import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, vector_join, warc
from shoplens.llm.decontaminate import find_leaks, masks_for, without_leaks
from shoplens.llm.entropy_difference import score_entropy_difference
from shoplens.llm.license_scan import notices, scan_licenses
from shoplens.llm.line_quality import fit_line_quality
from shoplens.llm.shingle_join import band_plan, link_similar_texts
from shoplens.llm.vector_join import link_similar_vectors

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " \n\t ", "one", "é " * 3, "word " * 5000]


def prose(rnd, words):
    return [f"w{rnd.randrange(300)}" for _ in range(words)]


def components(size, links):
    label = list(range(size))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choice("  \n\t'strevmldS9é٣字 !?🙂½　") for _ in range(rnd.randrange(30))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string").selectExpr("*", "1 ids", "2 decoded")
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000, dtype=np.uint64)
    table = byte_bpe.PerfectHash(keys)
    assert (table.find(keys) == np.arange(5000)).all() and sorted(table.index.tolist()) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_similar_texts_match_brute_force(spark):
    rnd = random.Random(3)
    rows = list(ODD)
    for _ in range(12):
        base = prose(rnd, rnd.randrange(20, 90))
        for _ in range(rnd.randrange(1, 7)):
            words = list(base)
            for _ in range(rnd.randrange(3)):
                words[rnd.randrange(len(words))] = "new"
            rows.append(" ".join(words))
    rows += [rows[8], rows[8]]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    label = components(len(rows), links)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "'x' n_links", "0 n")
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in link_similar_texts(docs).collect()}
    assert got == {i: (label[i], sum(i in x for x in links), label[i] == i) for i in range(len(rows))}
    assert link_similar_texts(docs.limit(0)).count() == 0


def test_band_plans_reach_their_recall():
    for threshold in (0.3, 0.5, 0.8, 0.95):
        bands, rows = band_plan(threshold)
        assert 1 - (1 - threshold ** rows) ** bands >= 0.9999


def test_similar_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(4)
    base = rnd.standard_normal((30, 16))
    good = np.concatenate([base, base[:20] + 0.12 * rnd.standard_normal((20, 16)), 2 * base[:3], base[:3]])
    rows = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], *good.tolist()]
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    links = [(a + 7, b + 7) for a in range(len(good)) for b in range(a) if unit[a] @ unit[b] >= 0.9]
    label = components(len(rows), links)
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").selectExpr("*", "1 strip")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(vectors).collect()}
    assert got == {i: (sum(i in x for x in links), label[i]) for i in range(len(rows))}


def test_similar_vectors_are_found_across_cells(spark, monkeypatch):
    """Vectors in many tiles, most links right at the threshold: all of them are found, and none that isn't one."""
    monkeypatch.setattr(vector_join, "TILE", 32 * 150)
    monkeypatch.setattr(vector_join, "LARGE_TILE", 32 * 150)
    rnd = np.random.default_rng(5)
    base = rnd.standard_normal((500, 32))
    rows = np.concatenate([base, base[:300] + 0.45 * rnd.standard_normal((300, 32)), base[:1] + 0.1 * rnd.standard_normal((200, 32))])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in link_similar_vectors(vectors).orderBy("vec_id").collect()])
    assert (got == want).all()


def test_leaks_are_found_in_spite_of_replaced_words(spark):
    rnd = random.Random(5)
    items = [" ".join(prose(rnd, 20)) for _ in range(5)] + ["too short", None, ""]
    items.append(items[0])
    changed = items[1].split()
    changed[4] = changed[9] = changed[15] = "other"
    texts = ODD + [" ".join(prose(rnd, 60)) for _ in range(20)]
    texts += [f"start {items[0].upper()} end", " ".join(changed), " ".join(items[2].split()[:13]), " ".join(items[3].split()[:8])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 words", "1 seed")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, tests).collect()) == [(26, 0, 1, 20), (27, 1, 0, 17), (28, 2, 0, 13)]
    left = without_leaks(docs, tests)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(26), 29}
    assert find_leaks(docs, tests.limit(0)).count() == 0 and without_leaks(docs, tests.limit(0)).count() == 30


@pytest.mark.parametrize("least_words, share", [(12, 0.8), (9, 0.5), (12, 1.0), (20, 0.85)])
def test_no_allowed_change_of_words_escapes_all_masks(least_words, share):
    for size in range(1, 21):
        span = min(size, least_words) if size >= 7 else size
        spare = span - math.ceil(share * span) if size >= 7 else 0
        picks = [{at + i for i, c in enumerate(mask) if c == "1"} for mask in masks_for(size, least_words, share)
                 for at in range(span - len(mask) + 1)]
        assert all(any(p.isdisjoint(gone) for p in picks) for gone in itertools.combinations(range(span), spare))


def test_short_items_are_found(spark):
    items = ["who wrote it", "a b c d e f g", "h i j k l m n o p q"]
    texts = ["so who wrote it then", "who wrote that", "a b c X e f g", "a b X d X f g", "h i j X l m X o p q", "it", "who wrote it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 1, 3), (2, 1, 0, 6), (4, 2, 0, 8), (6, 0, 0, 3)]


def test_licences_are_read_or_inherited(spark):
    notice = {r.license: r.text for r in notices(spark).collect()}
    files = [("a/LICENSE", notice["Apache-2.0"]), ("a/b/c/x.py", "code\n"), ("a/b/y.py", f"code\n{notice['GPL-3.0']}\nmore"),
             ("a/b/d/LICENSE.txt", notice["CC-BY-4.0"]), ("a/b/d/z.py", None), ("q/w.py", "unlicensed words"), (None, "text")]
    out = scan_licenses(spark.createDataFrame(files, "path string, text string").selectExpr("*", "1 score", "2 k1", "3 k2"), notices(spark))
    assert {r.path: (r.license, r.license_from) for r in out.collect()} == {
        "a/LICENSE": ("Apache-2.0", "file"), "a/b/c/x.py": ("Apache-2.0", "a"), "a/b/y.py": ("GPL-3.0", "file"),
        "a/b/d/LICENSE.txt": ("CC-BY-4.0", "file"), "a/b/d/z.py": ("CC-BY-4.0", "a/b/d"), "q/w.py": (None, None), None: (None, None)}


def test_headers_and_licence_texts_are_known(spark):
    gpl = ["Copyright 2020 A. Author", "", "This program is free software: you can redistribute it and/or modify",
           "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    texts = {}
    for r in notices(spark).collect():
        texts[r.license] = max(texts.get(r.license, ""), r.text, key=len)
    files = [("a.py", "\n".join(f"# {x}" for x in gpl) + "\nimport os\n" + "x = os.sep\n" * 50), ("b.c", f"/*\n{texts['BSD-3-Clause']}*/\nint x;"),
             ("c.c", f"/*\n{texts['BSD-2-Clause']}*/\nint x;"), ("d.c", f"/*\n{texts['ISC']}*/\nint x;"),
             ("LICENSE", texts["MIT"]), ("p/LICENSE", "Ask the owner."), ("p/q/x.py", "code"), ("r/x.py", "code")]
    files += [(f"{k}/COPYING", texts[k].split("\n", 12)[-1]) for k in ("GPL-2.0", "GPL-3.0", "Apache-2.0", "MPL-2.0", "LGPL-2.1")]
    out = scan_licenses(spark.createDataFrame(files, "path string, text string"), notices(spark)).collect()
    assert {r.path: (r.license, r.license_from) for r in out} == {
        "a.py": ("GPL-3.0", "file"), "b.c": ("BSD-3-Clause", "file"), "c.c": ("BSD-2-Clause", "file"), "d.c": ("ISC", "file"),
        "LICENSE": ("MIT", "file"), "p/LICENSE": (None, "p"), "p/q/x.py": (None, "p"), "r/x.py": ("MIT", ""),
        **{f"{k}/COPYING": (k, "file") for k in ("GPL-2.0", "GPL-3.0", "Apache-2.0", "MPL-2.0", "LGPL-2.1")}}


def test_ordinary_words_beside_a_notice_weigh_little(spark):
    more = "see the file for more details about how to use and share this work with all others"
    files = [(f"d{i}/x.txt", f"{more} {i}") for i in range(300)] + [("y.txt", f"Licensed under the Apache License, Version 2.0; {more}.")]
    out = scan_licenses(spark.createDataFrame(files, "path string, text string"), notices(spark)).where("license is not null").collect()
    assert [(r.path, r.license) for r in out] == [("y.txt", "Apache-2.0")] and out[0].score > 0.8


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    html = [None, "", "<p>a</p>", "<p>é</p>", "<p>a</p>", "x" * 300_000, "<p>a</p>"]
    rows = [(i, f"http://www{i % 4}.shop.example/p/{i % 5}?q=1#top" if i % 6 else None, html[i % 7]) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages)
    got = {int(r.id): r for r in warc.read_captures(archive, warc.find_captures(archive, pages)).collect()}
    last = {}
    for i, _, h in rows:
        last[h or ""] = i
    assert len(got) == 60
    for i, _, h in rows:
        body, r, first = (h or "").encode(), got[i], last[h or ""]
        assert r.payload_bytes == len(body) and r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", str(first)))
        assert r.payload is None if i != first else bytes(r.payload) == body
    one = warc.find_captures(archive, pages.where("page_id = 7"))
    assert one.count() == sum(u == rows[7][1] for _, u, _ in rows)
    assert warc.find_captures(archive, spark.createDataFrame([("http://none.example/",)], "url string")).count() == 0


def test_urls_beside_a_hot_one_are_found(spark):
    hot = [f"http://h{k}.example/" for k in range(4)]
    urls = [hot[i % 4] if i % 8 else f"http://h{i // 8 % 4}.example/{i}" for i in range(1600)]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        archive = warc.write_archive(pages)
        assert all(sum(p[0] == warc.url_key(u) for p in archive.parts) >= 3 for u in hot)
        got = warc.read_captures(archive, warc.find_captures(archive, pages), payloads=False).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(int(r.id) for r in got) == list(range(1600))


@pytest.mark.parametrize("labelled", [True, False])
def test_quality_of_junk_is_low(spark, labelled):
    rnd = random.Random(6)
    rows = [("\n".join(" ".join(prose(rnd, 9)) + "." for _ in range(rnd.randrange(1, 9))), 1) for _ in range(120)]
    rows += [("\n".join(" ".join(w.upper() + "!!" for w in prose(rnd, 9)) for _ in range(rnd.randrange(1, 9))), 0) for _ in range(60)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([(t, g if labelled else None) for t, g in rows[:120]], "text string, good int")
    scored = fit_line_quality(table).score(spark.createDataFrame(rows[120:] + [(t, None) for t in ODD], "text string, good int")).collect()
    assert len(scored) == 66 and all(0 <= r.score <= 1 for r in scored)
    if labelled:
        assert all((r.score >= 0.5) == (r.good == 1) for r in scored if r.good is not None)


@pytest.mark.parametrize("share", [1e-6, 0.01, 1])
def test_target_texts_have_lower_scores(spark, share):
    rnd = random.Random(7)
    text = lambda low: " ".join(f"w{low + rnd.randrange(60)}" for _ in range(80))
    rows = [(text(0), True) for _ in range(40)] + [(text(40), False) for _ in range(80)]
    table = spark.createDataFrame(rows, "text string, target boolean")
    held_out = spark.createDataFrame([(text(0), 1) for _ in range(20)] + [(text(40), 0) for _ in range(20)] + [(t, None) for t in ODD + ODD],
                                     "text string, near int").selectExpr("*", "'x' word", "1 score", "2 n")
    score = lambda corpus: score_entropy_difference(held_out.withColumn("target", F.lit(None).cast("boolean")).unionByName(
        corpus, allowMissingColumns=True), share=share).where("target is null")
    out = score(table).collect()
    assert len(out) == 40 + 2 * len(ODD) and all(r.n_words == len((r.text or "").split()) for r in out)
    assert max(r.score for r in out if r.near == 1) < min(r.score for r in out if r.near == 0)
    assert all(r.score == 0 for r in out if not r.n_words)
    assert score(table.limit(0)).where("score <> 0").count() == 0


@pytest.mark.parametrize("share", [1e-6, 0.2, 1])
def test_losses_match_brute_force(spark, share):
    rows = [("a b a c a b", True), ("a b d e a c", False), ("b b a f", False), ("a b", True), (None, False), *[("b a a b", False)] * 70]
    table = spark.createDataFrame(rows, "text string, target boolean")
    split = [((t or "").split(), bool(g)) for t, g in rows]
    every = [w for words, _ in split for w in words]

    def loss(word, before, target):
        texts = [words for words, g in split if g == target]
        single = (sum(t.count(word) for t in texts) + 0.5) / (sum(map(len, texts)) + 0.5 * len({*every}))
        context = sum(x == before for t in texts for x in [None, *t][:len(t)])
        pair = sum(p == (before, word) for t in texts for p in zip([None, *t], t))
        return -np.log((pair + 100 * single) / (context + 100))

    more = spark.createDataFrame([("a b z c a", None), ("b a f b", None), ("d e a c d", None)], table.schema)
    scored = score_entropy_difference(table.unionByName(more), share=share).where("text is not null").collect()
    assert len(scored) == 77
    for r in scored:
        words = r.text.split()
        want = [loss(w, b, True) - loss(w, b, False) for b, w in zip([None, *words], words)]
        assert r.score == pytest.approx(np.mean(want), abs=1e-12)


def test_scores_of_repeated_long_and_missing_rows(spark):
    """Equal texts have equal scores wherever they stand, other columns may have any name, and an empty table gives none."""
    rows = [("a b c " * 400_000, True), *[("a b c", False)] * 300, *[("c b a", True)] * 300, (None, None), ("", True)]
    table = spark.createDataFrame(rows, "text string, target boolean").selectExpr("*", "1 bucket", "2 batch", "3 `of`", "4 size", "5 k1")
    out = score_entropy_difference(table.repartition(5)).collect()
    assert len(out) == len(rows) and len({(r.text, r.n_words, r.score) for r in out}) == 5
    assert {r.n_words for r in out} == {0, 3, 1_200_000} and {r.score for r in out if not r.n_words} == {0}
    assert out[0].asDict().keys() == {*table.columns, "n_words", "score"}
    assert score_entropy_difference(table.limit(0)).count() == 0
    assert link_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_long_words_with_equal_hashes_stay_apart(spark):
    """Two words made so that a polynomial hash can't tell them apart."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"ba": 257}
    docs = spark.createDataFrame([(w,) for w in words], "text string").coalesce(1)
    assert {bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()} == {*words}


def test_quality_is_learnt_from_whole_texts(spark):
    """Texts made for the test that differ only after their first seventy lines."""
    same = "A plain line of prose that any text may have.\n" * 70
    rows = [(same + ("#### @@@@ 0000\n" * 400 if k % 2 else "The river runs by the old town, and boats pass.\n" * 400), 1 - k % 2)
            for k in range(40)]
    scored = fit_line_quality(spark.createDataFrame(rows, "text string, good int")).score(spark.createDataFrame(rows[:2], "text string, good int"))
    assert {r.good: r.score > 0.5 for r in scored.collect()} == {1: True, 0: False}
