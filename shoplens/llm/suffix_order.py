"""Remove long byte strings that occur more than once in a collection of texts.

Texts are cut into stretches that share an anchor (see ``windows``), and the
stretches of one anchor are laid side by side at that anchor: equal strings
then stand in equal columns. Their suffixes are ordered column by column,
from the last to the first. Each round reads one column from a file, inserts
one symbol of every stretch, and updates the order of all suffixes (a
Burrows-Wheeler transform of the collection, kept by column) and the common
prefix of neighbours. Where neighbours share ``length`` bytes or more, the
strings that start there are repeated.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.windows import ByteUnits, Kind, covered, utf8, with_repeats


def repeated_starts(groups: np.ndarray, columns: Iterator[np.ndarray], width: int, length: int):
    """(string, column) of all strings of ``length`` symbols that another string of its group has there too.

    ``groups``: the group of every string, ascending. ``columns``: symbols of
    all strings, last column first; 0 is no symbol and matches nothing.
    """
    size = len(groups)
    order = np.arange(size)
    common = np.zeros(size + 1, np.int32)  # with the neighbour before; the last entry stays 0
    slot = groups.astype(np.int64) * 257
    strings, places = [], []
    for at, symbols in zip(range(width - 1, -1, -1), columns):
        symbols = symbols[order]
        key = slot + symbols
        same = np.empty(size, bool)
        same[0] = False
        if (key[1:] >= key[:-1]).all():
            np.equal(key[1:], key[:-1], out=same[1:])
            common[:-1] += 1
        else:
            moved = np.argsort(key, kind="stable")
            key, symbols, order = key[moved], symbols[moved], order[moved]
            np.equal(key[1:], key[:-1], out=same[1:])
            j = np.flatnonzero(same)
            ranges = np.empty(2 * len(j), np.int64)
            ranges[::2], ranges[1::2] = moved[j - 1] + 1, moved[j] + 1
            fresh = np.zeros(size + 1, np.int32)
            if len(j):
                fresh[j] = np.minimum.reduceat(common, ranges)[::2] + 1
            common = fresh
        common[:-1][~same | (symbols == 0)] = 0
        common[-1] = 0
        long = common >= length
        hit = order[long[:-1] | long[1:]]
        if len(hit):
            strings.append(hit)
            places.append(np.full(len(hit), at))
    if not strings:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(strings), np.concatenate(places)


def match_by_suffix_order(rows: list[tuple], window: int) -> list[list[tuple[int, int]]]:
    """For every stretch (anchor, content, n, lead, windows, body), ranges of windows that others have too."""
    if len(rows) < 2:
        return [[] for _ in rows]
    groups = np.cumsum([0] + [a[0] != b[0] for a, b in zip(rows[1:], rows)])
    lead = max(r[3] for r in rows)
    width = lead + max(len(r[5]) - r[3] for r in rows)
    table = np.zeros((len(rows), width), np.int16)
    for i, r in enumerate(rows):
        table[i, lead - r[3]:lead - r[3] + len(r[5])] = np.frombuffer(r[5], np.uint8)
        table[i, lead - r[3]:lead - r[3] + len(r[5])] += 1
    with tempfile.TemporaryFile() as file:
        np.ascontiguousarray(table.T[::-1]).tofile(file)
        del table
        file.seek(0)
        columns = (np.frombuffer(file.read(2 * len(rows)), np.int16) for _ in range(width))
        string, place = repeated_starts(groups, columns, width, window)
    out: list[list[tuple[int, int]]] = [[] for _ in rows]
    if len(string):
        by = np.lexsort((place, string))
        string, place = string[by], place[by]
        cut = np.flatnonzero((np.diff(string) != 0) | (np.diff(place) != 1)) + 1
        for i, a, b in zip(string[np.append(0, cut)].tolist(), place[np.append(0, cut)].tolist(),
                           place[np.append(cut - 1, len(place) - 1)].tolist()):
            shift = lead - rows[i][3]
            out[i].append((a - shift, b - shift + 1))
    return out


def _cut_bytes(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("__body"))
            kept, spans = [], []
            for i, repeats in enumerate(batch.column("repeats").to_pylist()):
                body, runs = data[offsets[i]:offsets[i + 1]].tobytes(), covered(repeats, window)
                edges = [0, *(x for run in runs for x in run), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"a": a, "b": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in ("repeats", "__body")),
                 pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))],
                [*(c for c in batch.schema.names if c not in ("repeats", "__body")), "kept", "removed"])
    return cut


def remove_repeated_bytes(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte out that lies in a ``length``-byte string which also starts anywhere else.

    Texts are UTF-8 bytes, a null text is empty, and no string crosses from
    one row to the next. Strings may overlap and may repeat within one text;
    all of their copies go. Adds ``kept`` (the remaining bytes, which may
    break a character) and ``removed`` (ranges of removed bytes) to the
    columns of ``docs``; columns of these names are replaced. Equal rows are
    copies of each other.
    """
    docs = docs.drop("kept", "removed", "repeats")
    gram = lambda share: max(8, int(length * share))
    kind = Kind(ByteUnits(), length, (gram(0.16), gram(0.64), gram(0.88), length))
    found = with_repeats(docs, kind, match_by_suffix_order, text)
    found = found.withColumn("__body", F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"))
    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return found.mapInArrow(_cut_bytes(length), f"{fields}, kept binary, removed array<struct<a: int, b: int>>")
