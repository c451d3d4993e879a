"""Repeated byte strings and word passages against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import windows
from shoplens.llm.automaton import match_by_automaton, remove_repeated_passages
from shoplens.llm.suffix_order import match_by_suffix_order, remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed, rare=400):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["the", "of", "é", "ab"]) if rnd.random() < 0.3 else f"w{rnd.randrange(rare)}x"
    passage = [word() for _ in range(30)]
    base = [word() for _ in range(60)]
    rows = [None, "", " \n\t", "short one", "la " * 60, " x " * 3]
    for i in range(40):
        words = [word() for _ in range(rnd.randrange(80))]
        if i % 3 == 0:
            at = rnd.randrange(len(words) + 1)
            words[at:at] = passage[rnd.randrange(6):rnd.randrange(15, 31)]
        if i % 4 == 0:  # a near copy
            words = list(base)
            words[rnd.randrange(60)] = word()
        rows.append(rnd.choice([" ", "\n", "  "]).join(words))
    rows += [rows[7], rows[7], rows[9]]
    return list(enumerate(rows))


def removed(units_of, rows, length):
    """Per id: the units left and the number removed, by counting every window."""
    units = {i: units_of(t or "") for i, t in rows}
    seen = Counter(tuple(u[a:a + length]) for u in units.values() for a in range(len(u) - length + 1))
    out = {}
    for i, u in units.items():
        gone = set()
        for a in range(len(u) - length + 1):
            if seen[tuple(u[a:a + length])] > 1:
                gone.update(range(a, a + length))
        out[i] = ([x for k, x in enumerate(u) if k not in gone], len(gone))
    return out


@pytest.mark.parametrize("most", [2000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, monkeypatch, seed, most):
    monkeypatch.setattr(windows.with_repeats, "__defaults__", ("text", most))
    rows = corpus(seed)
    got = {r.i: (WORD.findall(r.kept), r.n_removed)
           for r in remove_repeated_passages(spark.createDataFrame(rows, "i long, text string"), length=12).collect()}
    assert got == removed(WORD.findall, rows, 12)


@pytest.mark.parametrize("most", [2000, 3])
@pytest.mark.parametrize("seed", [3, 4])
def test_bytes_match_brute_force(spark, monkeypatch, seed, most):
    monkeypatch.setattr(windows.with_repeats, "__defaults__", ("text", most))
    rows = corpus(seed)
    got = {r.i: (list(bytes(r.kept)), sum(x.b - x.a for x in r.removed))
           for r in remove_repeated_bytes(spark.createDataFrame(rows, "i long, text string"), length=50).collect()}
    assert got == removed(lambda t: t.encode(), rows, 50)


def test_tables_with_equal_rows_no_rows_and_clashing_names(spark):
    text = " ".join(f"v{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 5, 2)] * 2 + [(None, text + " end", 6, 3)],
                                 "doc_id long, text string, n long, anchor int")
    out = remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "kept", "n_words", "n_removed"]
    assert sorted((r.n_words, r.n_removed, r.kept) for r in out.collect()) == [(40, 40, "")] * 2 + [(41, 40, "end")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("match", [match_by_automaton, match_by_suffix_order])
def test_matchers_agree_with_counting(match):
    rnd = random.Random(5)
    rows = []
    for anchor in range(20):
        core = [rnd.choice("abcd") for _ in range(10)]
        for content in range(rnd.randrange(1, 7)):
            lead = rnd.randrange(6)
            word = ([rnd.choice("ab") for _ in range(lead)] + core + [rnd.choice("ab") for _ in range(rnd.randrange(4))])
            rows.append((anchor, content, 1, lead, len(word) - 11, word))
    rows = [r for r in rows if r[4] > 0]
    joined = [(*r[:5], (b" " if match is match_by_automaton else b"").join(x.encode() for x in r[5])) for r in rows]
    got = match(joined, 12)
    for r, spans in zip(rows, got):
        others = [q for q in rows if q[0] == r[0]]
        expected = {a for a in range(r[4]) if sum(
            q[5][b:b + 12] == r[5][a:a + 12] for q in others for b in range(q[4])
            if match is match_by_automaton or b - q[3] == a - r[3]) > 1}
        assert {a for s in spans for a in range(*s)} == expected


def test_extra_columns_may_have_any_name(spark):
    """Passages made for the test, in tables whose columns are named like helper columns."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, i, i, i, text) for i in range(2)], "k1 long, k2 long, n long, repeats long, text string")
    for cut in (remove_repeated_passages(docs), remove_repeated_bytes(docs, length=50)):
        assert sorted((r.k1, r.k2) for r in cut.collect()) == [(0, 0), (1, 1)]
