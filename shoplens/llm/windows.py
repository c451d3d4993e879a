"""Find every window of a fixed length that occurs more than once in a collection of texts.

A text is a row of units (bytes or words). Comparing all windows would
shuffle a row per unit, so windows are first sorted by their *anchor*: the
leftmost of the window's k-unit grams with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a text
falls into short *stretches* of windows with one anchor.

1. Stretches whose anchor occurs once hold no repeated window and go.
2. A stretch whose whole content occurs twice is repeated throughout.
3. Different stretches with one anchor are compared by a matcher, which sees
   the stretches of one anchor together.
4. If more than ``most`` different stretches share an anchor (a passage that
   a large part of the texts contain), they are dealt again by longer grams.
   At the last level a gram is a whole window, where counting alone decides.

So no task ever gathers an unbounded group, and no window is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.scratch import stored

CHUNK = 1 << 20  # units handled at once by the vectorised steps


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column without nulls, and the offsets of its rows."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], (at - at[0]).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def gram_hashes(base: np.ndarray, span: int, k: int) -> np.ndarray:
    """Hashes of all k-unit grams, from hashes of all ``span``-unit grams, by doubling."""
    h = base
    while span < k:
        step = min(span, k - span)
        if len(h) <= step:
            return h[:0]
        h = mix(h[:-step] * np.uint64(0xD6E8FEB86659FD93) + h[step:])
        span += step
    return h


def sliding_min(v: np.ndarray, w: int) -> np.ndarray:
    """Minimum of every ``w`` neighbouring values."""
    n = len(v) - w + 1
    if n <= 0:
        return v[:0]
    if w == 1:
        return v
    rows = -(-len(v) // w)
    grid = np.full(rows * w, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(v)] = v
    grid = grid.reshape(rows, w)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    return np.minimum(ahead[:n], behind[w - 1:w - 1 + n])


class ByteUnits:
    """Texts as UTF-8 bytes."""

    def units(self, data: np.ndarray, offsets: np.ndarray):
        """Gram hashes with their span, unit offsets per text, and a function cutting units [a, b) out."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.lib.stride_tricks.as_strided(padded.view(), (len(data), 8), (1, 1))
        base = mix(np.ascontiguousarray(eight).view(np.uint64).ravel())
        view = memoryview(np.ascontiguousarray(data))
        return base, 8, offsets, lambda a, b: view[a:b]


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray):
    """Starts and ends of all words, and per text the number of words before it."""
    solid = ~_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = solid
    first = solid & ~before[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    first[edges] |= solid[edges]
    after = np.zeros(len(data), bool)
    after[:-1] = ~solid[1:] | first[1:]
    if len(data):
        after[-1] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(solid & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of bytes [start, end); equal runs have equal hashes."""
    factor = 0x100000001B3
    power = np.full(len(data) + 1, factor, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    undo = np.full(len(data) + 1, pow(factor, -1, 1 << 64), np.uint64)
    undo[0] = 1
    np.multiply.accumulate(undo, out=undo)
    return mix((total[ends] - total[starts]) * undo[starts] + (ends - starts).astype(np.uint64))


class WordUnits:
    """Texts as words, which are maximal runs without ASCII white space."""

    def units(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, per_text = word_bounds(data, offsets)
        joined, ends_in, starts_in = self._joined(data, starts, ends)
        return (run_hashes(data, starts, ends), 1, per_text,
                lambda a, b: joined[starts_in[a]:ends_in[b - 1]])

    @staticmethod
    def _joined(data, starts, ends):
        """All words with one space after each, so that equal word sequences have equal bytes."""
        sizes = ends - starts + 1
        ends_in = np.cumsum(sizes) - 1
        starts_in = ends_in - (ends - starts)
        out = np.full(int(sizes.sum()), 32, np.uint8)
        keep = np.ones(len(out), bool)
        keep[ends_in] = False
        out[keep] = data[~_SPACE[data]]
        return memoryview(out), ends_in.tolist(), starts_in.tolist()


@dataclass(frozen=True)
class Kind:
    """What a window is: its units, its length, and the gram length of each level, the last being the window."""

    units: ByteUnits | WordUnits
    window: int
    grams: tuple[int, ...]


def text_chunks(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes together; a longer text is a range of its own."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
        yield a, b
        a = b


def stretches(kind: Kind, k: int, base, span, per_text):
    """(first window, number of windows, anchor position, anchor hash) of all stretches, by unit position."""
    w = kind.window - k + 1
    h = gram_hashes(base, span, k)
    spot = np.arange(len(h), dtype=np.uint64)
    low = sliding_min((h & np.uint64(0xFFFFFFFF00000000)) | spot, w)
    if not len(low):
        e = np.zeros(0, np.int64)
        return e, e, e, e.astype(np.uint64)
    sizes = np.diff(per_text)
    end = np.repeat(per_text[1:], sizes)[:len(low)]
    at = np.flatnonzero(np.arange(len(low)) + kind.window <= end)
    anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    return at[first], count, anchor[first], h[anchor[first]]


STRETCH = "k1 long, k2 long, start int, windows int, lead int, anchor long, content long, n long"


def _find_stretches(kind: Kind, k: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("k1", "k2", "n")]
            for a, b in text_chunks(offsets):
                part = offsets[a:b + 1]
                base, span, per_text, cut = kind.units.units(data[part[0]:part[-1]], part - part[0])
                at, count, anchor, name = stretches(kind, k, base, span, per_text)
                if not len(at):
                    continue
                row = np.searchsorted(per_text, at, side="right") - 1
                content = np.frombuffer(b"".join([
                    hashlib.blake2b(cut(i, j), digest_size=8).digest()
                    for i, j in zip(at.tolist(), (at + count + kind.window - 1).tolist())]), np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[0][a + row]), pa.array(keys[1][a + row]),
                    pa.array((at - per_text[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array((anchor - at).astype(np.int32)), pa.array(name.view(np.int64)),
                    pa.array(content), pa.array(keys[2][a + row])],
                    ["k1", "k2", "start", "windows", "lead", "anchor", "content", "n"])
    return find


def _cut_stretches(kind: Kind) -> Callable:
    """The texts of the stretches that ``wanted`` lists for each row."""
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            wanted = batch.column("wanted")
            for a, b in text_chunks(offsets):
                part = offsets[a:b + 1]
                _, _, per_text, cut = kind.units.units(data[part[0]:part[-1]], part - part[0])
                rows = []
                for i, listed in enumerate(wanted[a:b].to_pylist()):
                    for x in listed:
                        at = int(per_text[i]) + x.pop("start")
                        rows.append(x | {"body": bytes(cut(at, at + x["windows"] + kind.window - 1))})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("anchor", pa.int64()), ("content", pa.int64()), ("n", pa.int64()), ("different", pa.int64()),
                    ("lead", pa.int32()), ("windows", pa.int32()), ("body", pa.binary())]))
    return cut_out


def _match_groups(kind: Kind, matcher: Callable) -> Callable:
    """Runs ``matcher`` on the stretches of whole anchors, several anchors at a time."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def solve(rows):
            out = {"anchor": [], "content": [], "spans": []}
            for (anchor, content, n, *_), spans in zip(rows, matcher(rows, kind.window)):
                if n == 1 and spans:
                    out["anchor"].append(anchor)
                    out["content"].append(content)
                    out["spans"].append([{"a": a, "b": b} for a, b in spans])
            return pa.RecordBatch.from_pydict(out, pa.schema([
                ("anchor", pa.int64()), ("content", pa.int64()),
                ("spans", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))]))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] == held[-1][:2]:
                    continue  # a repeated row was cut out twice
                if len(held) >= 4096 and row[0] != held[-1][0]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)
    return match


def _repeated(texts: DataFrame, kind: Kind, matcher: Callable, most: int, level: int) -> DataFrame:
    """(k1, k2, a, b): windows [a, b) of a text that occur elsewhere too. ``texts``: k1, k2, n, text."""
    last = level == len(kind.grams) - 1
    found = texts.mapInArrow(_find_stretches(kind, kind.grams[level]), STRETCH)
    busy = found.groupBy("anchor").agg(F.sum("n").alias("all")).where("all > 1").select("anchor")
    found = stored(found.join(busy, "anchor", "left_semi"), "stretches")
    unlike = found.groupBy("anchor", "content").agg(
        F.sum("n").alias("n"), F.min(F.struct("k1", "k2", "start", "lead", "windows")).alias("at"))
    whole = unlike.where("n > 1").select("anchor", "content", F.array(F.struct(
        F.lit(0).alias("a"), F.col("at.windows").alias("b"))).alias("spans"))
    if not last:
        groups = unlike.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
        wanted = (unlike.join(groups, "anchor").groupBy("at.k1", "at.k2")
                  .agg(F.collect_list(F.struct("at.start", "anchor", "content", "n", "different", "at.lead",
                                               "at.windows")).alias("wanted")))
        bodies = stored(texts.join(wanted, ["k1", "k2"]).select("text", "wanted").mapInArrow(
            _cut_stretches(kind), "anchor long, content long, n long, different long, lead int, windows int, "
                                  "body binary"), "bodies")
        small = (bodies.where(F.col("different") <= most).select("anchor", "content", "n", "lead", "windows", "body")
                 .repartition("anchor").sortWithinPartitions("anchor", "content")
                 .mapInArrow(_match_groups(kind, matcher),
                             "anchor long, content long, spans array<struct<a: int, b: int>>"))
        whole = whole.unionByName(small)
        large = bodies.where(F.col("different") > most)
        if not large.isEmpty():
            again = large.select(F.col("anchor").alias("k1"), F.col("content").alias("k2"), "n",
                                 F.col("body").alias("text")).dropDuplicates(["k1", "k2"])
            more = (_repeated(again, kind, matcher, most, level + 1)
                    .join(large.where("n = 1").select(F.col("anchor").alias("k1"), F.col("content").alias("k2"))
                          .distinct(), ["k1", "k2"], "left_semi"))
            whole = whole.unionByName(more.select(F.col("k1").alias("anchor"), F.col("k2").alias("content"),
                                                  F.array(F.struct("a", "b")).alias("spans")))
    return (found.join(whole, ["anchor", "content"]).select("k1", "k2", "start", F.explode("spans").alias("s"))
            .select("k1", "k2", (F.col("start") + F.col("s.a")).alias("a"), (F.col("start") + F.col("s.b")).alias("b")))


def with_repeats(docs: DataFrame, kind: Kind, matcher: Callable, text: str = "text", most: int = 2000) -> DataFrame:
    """``docs`` with a column ``repeats``: sorted ranges [a, b) of windows that also start anywhere else.

    A row is known by a hash of all its columns, so equal texts with
    different ids stay apart and no copied text becomes a hot key. Equal rows
    count as copies of each other. ``repeats`` is null where there are none,
    and replaces a column of that name.
    """
    docs = docs.drop("repeats")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.withColumns({"__k1": F.xxhash64(*columns), "__k2": F.xxhash64(F.lit(1), *columns)})
    texts = keyed.select(F.col("__k1").alias("k1"), F.col("__k2").alias("k2"), F.lit(1).cast("long").alias("n"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    spans = (_repeated(texts, kind, matcher, most, 0).groupBy("k1", "k2")
             .agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("repeats"))
             .withColumnsRenamed({"k1": "__k1", "k2": "__k2"}))
    return keyed.join(spans, ["__k1", "__k2"], "left").select(*columns, "repeats")


def covered(repeats, window: int) -> list[tuple[int, int]]:
    """Maximal runs of units that the windows [a, b) cover."""
    out: list[tuple[int, int]] = []
    for x in repeats or ():
        a, b = x["a"], x["b"] - 1 + window
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
