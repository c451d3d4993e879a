"""Show how document filters overlap, and what each would remove in any order.

A filter that runs late removes only what earlier ones have left, so its count
says little about its worth. Here every order of the filters is played at
once: a document matters only by the set of filters that it fails, and each
such set is mapped to one big integer whose fields hold what happens in every
step of every order. Adding up the integers of all documents plays all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.windows import text_chunks, utf8, word_bounds

FILTERS = "ABCDE"
COUNTS = ("words", "distinct", "capitals", "characters", "marks")
BLOCK = 1 << 22  # bytes of text handled at once
BLANK, MARK = np.zeros(256, bool), np.zeros(256, bool)
BLANK[[ord(c) for c in " \t\n\x0b\f\r"]] = True
MARK[[ord(c) for c in "#$%&*|"]] = True
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
WIDTH = 8  # bytes of a field, so that no count of rows can run into the next one


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its column ``body`` (UTF-8 bytes) in its place.

    These are ``words``, ``distinct`` words, ``capitals`` (A-Z),
    ``characters`` and ``marks``, the bytes that are one of ``#$%&*|``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("body"))
            found = [count_text(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in text_chunks(offsets, BLOCK)]
            columns = np.concatenate([np.zeros((len(COUNTS), 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], [*batch.schema.names[:-1], *COUNTS])

    rest = [c for c in docs.columns if c != "body"]
    fields = ", ".join(f"{c} {t}" for c, t in docs.select(*rest).dtypes)
    return docs.select(*rest, "body").mapInArrow(run, f"{fields}, {', '.join(f'{c} long' for c in COUNTS)}")


def count_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text, a row for each count. A text longer than a block must come alone."""
    out = np.zeros((len(COUNTS), len(offsets) - 1), np.int64)
    seen: set[bytes] = set()
    a = 0
    while a < len(data):
        b, size = len(data), BLOCK
        while len(offsets) == 2 and a + size < len(data):  # end the block after white space
            blank = np.flatnonzero(BLANK[data[a + size // 2:a + size]])
            if len(blank):
                b = a + size // 2 + int(blank[-1]) + 1
                break
            size *= 2
        part, at = data[a:b], np.minimum(offsets, b) - a if a == 0 else np.array([0, b - a])
        starts, ends, first = word_bounds(part, at)
        bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        coded = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(part[~BLANK[part]])]).dictionary_encode()
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        if a or b < len(data):
            seen.update(coded.dictionary.to_pylist())
            out[1] = len(seen)
        else:
            kinds = max(1, len(coded.dictionary))
            out[1] = np.bincount(np.unique(text * kinds + coded.indices.to_numpy()) // kinds, minlength=out.shape[1])
        out[0] += np.diff(first)
        for k, hit in ((2, (part >= 65) & (part <= 90)), (3, part & 0xC0 != 0x80), (4, MARK[part])):
            out[k] += np.diff(np.append(0, np.cumsum(hit))[at])
        a = b
    return out


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic, n): documents of a language by the set of filters that they fail, as bits.

    A (bit 1): under 200 words; B (2): under half of the words differ; C (4):
    over 3 % of the characters are capital letters A-Z; D (8): it holds one of
    ``#$%&*|``; E (16): a document with a smaller id has the same text.

    ``docs``: doc_id, text, lang; ``labels``: doc_id, quality, toxic. Other
    columns are ignored. A null text is empty, and a null language is the
    part ''. Of all copies of a text, those with its smallest id pass
    filter E; a null id is the smallest. A document without a label
    is neither good nor toxic; of several labels any 1 counts.

    All copies of a text fail the same other filters, so counting them gives
    E as well: no copies are gathered or joined with each other.
    """
    text = F.coalesce("text", F.lit(""))
    docs = text_counts(docs.select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
                                   F.unhex(F.sha2(text, 256)).alias("digest"), text.cast("binary").alias("body")))
    alone = ["words < 200", "100 * distinct < 50 * words", "100 * capitals > 3 * characters", "marks > 0"]
    docs = docs.withColumn("fails", F.expr(" + ".join(f"if({c}, {1 << k}, 0)" for k, c in enumerate(alone)))).drop(*COUNTS)
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    kind = ["part", "fails", "good", "toxic"]
    rows = docs.join(marks, "id", "left").fillna(False, ["good", "toxic"]).groupBy("digest", "id", *kind).count()
    texts = rows.groupBy("digest", *kind).agg(F.sum("count").alias("n"), F.min(F.struct("id", "count")).alias("first"))
    smallest = F.min("first").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.id").eqNullSafe(smallest["id"]), F.col("first.count")).otherwise(0)
    split = texts.withColumn("firsts", firsts).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("firsts").alias("n")),
        F.struct(F.lit(16).alias("copy"), (F.col("n") - F.col("firsts")).alias("n")))).alias("x"))
    return (split.where("x.n > 0").groupBy("part", (F.col("fails") + F.col("x.copy")).alias("fails"), "good", "toxic")
            .agg(F.sum("x.n").alias("n")))


def packed_outcomes(filters: str) -> list[int]:
    """For every set of failed filters, the big integer with its outcome of each step of each order.

    Fields follow each other by order, step and outcome, ``WIDTH`` bytes each.
    """
    packed = [0] * (1 << len(filters))
    for fails in range(len(packed)):
        field = 0
        for order in permutations(range(len(filters))):
            gone = False
            for k in order:
                hit = bool(fails >> k & 1)
                for true in (not gone and not hit, not gone and hit, gone and hit, fails == 1 << k):
                    packed[fails] |= true << 8 * WIDTH * field
                    field += 1
                gone |= hit
    return packed


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """A row for each part, order of the filters and step, from ``failure_counts``; a part needs no row for every set.

    ``kept``: documents left after the step; ``removed``: by it;
    ``redundant``: they fail its filter but went earlier; ``unique_fails``:
    they fail its filter alone; ``good_lost``, ``toxic_lost``: good and toxic
    ones among the removed; ``shapley``: what its filter removes, summed over
    all orders. A part is at most four rows for each set of filters, so one
    task can hold it. No counts give no rows.
    """
    packed = packed_outcomes(filters)
    orders = list(permutations(range(len(filters))))
    steps = np.array(orders).ravel()

    def unpack(total: int) -> np.ndarray:
        size = len(steps) * len(OUTCOMES)
        return np.frombuffer(total.to_bytes(size * WIDTH, "little"), "<i8").reshape(len(steps), -1)

    def play(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = {"all": 0, "good": 0, "toxic": 0}
        for fails, good, toxic, n in zip(*(rows[c].tolist() for c in ("fails", "good", "toxic", "n"))):
            for what, counts in (("all", True), ("good", good), ("toxic", toxic)):
                if counts:
                    total[what] += n * packed[fails]
        done = unpack(total["all"])
        removed = np.zeros(len(filters), np.int64)
        np.add.at(removed, steps, done[:, 1])
        return pd.DataFrame({
            "part": key[0], "filter_order": np.repeat(["".join(filters[k] for k in o) for o in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)), **dict(zip(OUTCOMES, done.T)),
            "good_lost": unpack(total["good"])[:, 1], "toxic_lost": unpack(total["toxic"])[:, 1], "shapley": removed[steps]})

    return counts.groupBy("part").applyInPandas(
        play, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
