"""Token counts, collocations and the filter audit against plain Python."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece

from shoplens.llm import collocations, filter_audit, token_counts
from shoplens.llm.collocations import mine_collocations
from shoplens.llm.filter_audit import audit_orders, failure_counts, packed_outcomes
from shoplens.llm.token_counts import count_tokens, read_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(MODEL)


def odd_texts(pieces) -> list[str]:
    """Texts made for the test: random pieces, runs of blanks, unknown characters, unbroken and special strings."""
    r = random.Random(5)
    names = list(pieces)
    return (["", " ", "a", "\n\n", "<s>a</s><unk>", "▁a ▁", "é 漢字 ①Å", "\x00", "ab" * 3000, "x" + " " * 1000 + "y", "-" * 700]
            + [" " * k for k in range(1, 70)] + ["".join(r.choices(names, k=r.randint(1, 15))) for _ in range(800)]
            + ["".join(r.choices("aeinstgh ", k=r.randint(1, 250))) for _ in range(300)])


def test_token_counts_equal_the_library(spark, pieces):
    texts = odd_texts(pieces)
    expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)]
    rows = [(i, t, "k", 7) for i, t in enumerate(texts)] + [(-1, None, None, None), (0, texts[0], "k", 7)]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, __body string, n_tokens int").drop("__body"), pieces)
    got = out.collect()
    assert len(got) == len(rows) and out.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    for row in got:
        assert row.n_tokens == (expected[row.doc_id] if row.text is not None else 0), row
        assert row.n_bytes == len((row.text or "").encode())


def test_long_texts_are_counted_in_blocks(pieces, monkeypatch):
    import numpy as np

    monkeypatch.setattr(token_counts, "BLOCK", 64)
    text = " ".join(odd_texts(pieces)[:400])
    data = np.frombuffer((" " + text).encode(), np.uint8)
    got = token_counts.PieceCounter(pieces).count(data, np.array([0, 0, len(data), len(data)]))
    assert got.tolist() == [0, len(sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(text)), 0]


def test_no_texts_have_no_token_counts(spark, pieces):
    assert count_tokens(spark.createDataFrame([], "text string, pair int"), pieces).count() == 0


def plain_collocations(docs, least, longest, top, cover):
    """All phrases counted in one dictionary."""
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    kept = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    out = []
    for (lang, words), a in kept.items():
        inside = any(other == lang and len(w) > len(words) and 100 * b >= cover * a
                     and any(w[i:i + len(words)] == words for i in range(len(w) - len(words) + 1)) for (other, w), b in kept.items())
        if not inside:
            cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return rows


def phrase_docs() -> list[tuple]:
    """Random word lists made for the test, with repeated rows, nulls and odd characters."""
    r = random.Random(2)
    words = ["new", "New", "york", "the", "a", "b", "çà", "ÉA", "x\x00y", "a b"]
    docs = [(r.choice(["en", "fr", None, ""]), "".join(r.choice(words) + r.choice([" "] * 8 + ["\t", " ", ", ", "\n", "  ", "."])
                                                       for _ in range(r.randint(0, 60)))) for _ in range(150)]
    return docs + [("en", None), ("en", ""), ("de", " .. \n"), ("en", "one two three four five six " * 9)] + docs[:20]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_plain_counting(spark, monkeypatch, small):
    if small:  # tiny blocks, tables and tries, and first words that many phrases share
        for name, value in (("BLOCK", 50), ("BURST", 2), ("MOST", 30), ("SHARE", 20)):
            monkeypatch.setattr(collocations, name, value)
    docs = phrase_docs()
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    for cover, top in ((100, 2000), (60, 7)):
        got = [tuple(r) for r in mine_collocations(df, least=6, top=top, cover=cover).collect()]
        assert sorted(got) == sorted(plain_collocations(docs, 6, 5, top, cover)) and got


def test_collocations_of_nothing(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def plain_audit(docs, labels):
    """Every order applied to every document."""
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    fails = []
    for i, text, lang in docs:
        text = text or ""
        words = SPACES.findall(text)
        fails.append((lang or "", {c for c, f in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text), smallest[text] < i)) if f}, *labels.get(i, (0, 0))))
    rows = {}
    for part in {f[0] for f in fails}:
        own, removed = [f[1:] for f in fails if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, c in enumerate(order, 1):
                gone = [f for f in left if c in f[0]]
                left = [f for f in left if c not in f[0]]
                removed[c] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(c in f[0] for f in own) - len(gone), sum(f[0] == {c} for f in own),
                    sum(f[1] == 1 for f in gone), sum(f[2] == 1 for f in gone)]
        for key, row in rows.items():
            if key[0] == part:
                row.append(removed[key[1][key[2] - 1]])
    return rows


@pytest.mark.parametrize("block", [filter_audit.BLOCK, 100])
def test_filter_audit_equals_plain_orders(spark, monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK", block)
    r = random.Random(3)
    some = lambda n, pool: " ".join(r.choices(pool, k=n))
    many = [f"w{i}" for i in range(400)]
    texts = ([None, "", " \n ", "a", " ", "É" * 50, "A" * 3 + "b" * 97, "A" * 4 + "b" * 96] + [some(n, many) for n in (199, 200, 201, 300)]
             + [some(250, many[:20]), "\n" + some(220, many) + " ", some(230, many) + " #", some(300, ["UP", *many])])
    docs = [(i, r.choice(texts), r.choice(["en", "fr", None, ""])) for i in range(300)]
    r.shuffle(docs)
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 300, 2)}
    df = spark.createDataFrame([(*d, 5, 5) for d in docs], "doc_id long, text string, lang string, toxic int, count int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(x[0], x[1], x[2]): list(x[3:]) for x in audit_orders(failure_counts(df, marks)).collect()}
    assert got == plain_audit(docs, labels)


def test_filter_audit_of_repeated_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "t", "en"), (1, "t", "en"), (2, "t", "fr"), (None, "u", "fr"), (3, "u", "fr")],
                                 "doc_id long, text string, lang string")
    counts = {(r.part, r.fails, r.good, r.toxic): r.n for r in failure_counts(docs, labels).collect()}
    assert counts == {("en", 1, True, True): 2, ("fr", 17, False, False): 2, ("fr", 1, False, False): 1}
    assert audit_orders(failure_counts(docs.limit(0), labels)).count() == 0


def test_fields_hold_more_rows_than_any_table_has():
    packed = packed_outcomes("AB")
    total = (2**62) * packed[3] + (2**61) * packed[1]
    assert total < 1 << 8 * 8 * 2 * 2 * 4
    assert total & 2**64 - 1 == 0 and total >> 64 & 2**64 - 1 == 2**62 + 2**61  # order AB, step A: none kept, all removed
