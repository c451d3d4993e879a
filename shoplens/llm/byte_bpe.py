"""Encode texts as byte-level BPE token ids, and decode ids back to bytes.

Texts are split into pre-tokens, which never merge with each other. A
pre-token that is in the vocabulary as a whole is found by a minimal perfect
hash, for a batch of texts at once. Others are merged pair by pair, lowest
rank first, with a heap over linked bytes; each worker remembers them.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import secrets
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.windows import run_hashes, text_chunks, utf8

LETTER, NUMBER, SPACE, OTHER, END = range(5)
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
LONG = 256  # bytes; longer than any token, so such pre-tokens are never looked up in the vocabulary
SECRET = secrets.token_bytes(16)
KEEP = 2_000_000  # merged pre-tokens that a worker remembers at most


def character_kinds() -> np.ndarray:
    """The kind of every code point; one past the last marks the end of a text."""
    kinds = np.full(0x110001, OTHER, np.uint8)
    for c in range(0x110000):
        major = unicodedata.category(chr(c))[0]
        if major == "L":
            kinds[c] = LETTER
        elif major == "N":
            kinds[c] = NUMBER
    kinds[WHITE] = SPACE
    kinds[0x110000] = END
    return kinds


def split_starts(kinds: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each character. ``points``: code points, with 0x110000 after each text.

    Pre-tokens are contractions ('s 't 're 've 'm 'll 'd), runs of letters, of
    numbers or of other marks, each with one space before it, and runs of
    white space without the last character that stands before a pre-token.
    """
    kind = kinds[points]
    start = np.ones(len(points), bool)
    start[1:] = kind[1:] != kind[:-1]
    space = kind == SPACE
    follows = np.zeros(len(points), bool)  # by something solid
    follows[:-1] = space[:-1] & (kind[1:] != SPACE) & (kind[1:] != END)
    start[follows] = True
    leads = follows & (points == 32)
    start[1:][leads[:-1]] = False
    mark = np.flatnonzero((points == 39) & start)
    for tail in CONTRACTIONS:
        hit = mark[mark + len(tail) < len(points)]
        for k, c in enumerate(tail, 1):
            hit = hit[points[hit + k] == ord(c)]
        start[hit + 1] = False
        start[hit + len(tail) + 1] |= kind[hit + len(tail) + 1] != SPACE
    return start


def word_keys(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of every pre-token [begin, end).

    Long ones with equal ``run_hashes`` can be made on purpose, so these get a
    cryptographic hash under a key of this process.
    """
    keys = run_hashes(data, begin, end)
    for i in np.flatnonzero(end - begin > LONG).tolist():
        digest = hashlib.blake2b(data[begin[i]:end[i]].tobytes(), digest_size=8, key=SECRET)
        keys[i] = int.from_bytes(digest.digest(), "little")
    return keys


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: every key has a slot of its own among ``len(keys)``."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.shift = np.zeros(max(1, size // 3), np.int64)
        self.keys, self.index = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        bucket = (keys % np.uint64(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        heads = np.searchsorted(bucket[order], np.arange(len(self.shift) + 1))
        free = np.ones(size, bool)
        for b in np.argsort(-np.diff(heads), kind="stable").tolist():
            own = order[heads[b]:heads[b + 1]]
            if len(own) == 0:
                break
            if len(own) == 1:  # what is left over, in order
                slot = np.array([self._next(free)])
                self.shift[b] = -1 - slot[0]
            else:
                d = np.arange(128)[:, None]
                while True:
                    slots = self._slots(keys[own], d)
                    fits = free[slots].all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                    if fits.any():
                        break
                    d = d + 128
                slot = slots[fits.argmax()]
                self.shift[b] = d[fits.argmax(), 0]
            free[slot] = False
            self.keys[slot], self.index[slot] = keys[own], own

    def _next(self, free: np.ndarray) -> int:
        at = getattr(self, "_at", 0)
        while not free[at]:
            at += 1
        self._at = at
        return at

    def _slots(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        x = (keys ^ (keys >> np.uint64(29))) + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x >> np.uint64(20)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ``keys`` in the list that this was made of, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        shift = self.shift[(keys % np.uint64(len(self.shift))).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, self._slots(keys, shift))
        return np.where(self.keys[slot] == keys, self.index[slot], -1)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost of equal ones."""
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    ends = after[:]  # end of the piece that starts here, 0 once it is part of another
    while heap:
        _, i, end = heapq.heappop(heap)
        j = ends[i]
        if not j or j >= size or ends[j] != end:
            continue
        ends[i], ends[j] = end, 0
        if end < size:
            before[end] = i
            if (r := ranks.get(word[i:ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(word[before[i]:end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    out, i = [], 0
    while i < size:
        out.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return out


class Encoder:
    """Encodes many texts at once. ``ranks``: the bytes of every token and its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        sizes = np.array([len(t) for t in tokens])
        ends = np.cumsum(sizes)
        keys = word_keys(np.frombuffer(b"".join(tokens), np.uint8), ends - sizes, ends)
        self.whole = PerfectHash(keys)
        self.ids = np.array([*ranks.values()], np.int32)
        self.kinds = character_kinds()
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pre-tokens."""
        self.known, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.merged = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin."""
        texts = data.tobytes().decode()
        points = np.frombuffer(texts.encode("utf-32-le"), np.uint32)
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.cumsum(width) - width
        edge = np.searchsorted(at, offsets)
        start = split_starts(self.kinds, np.insert(points, edge[1:], 0x110000))
        start = np.delete(start, edge[1:] + np.arange(len(edge) - 1))
        start[edge[:-1][edge[:-1] < len(start)]] = True
        begin = at[start]
        end = np.append(begin[1:], len(data))[:len(begin)]
        keys = word_keys(data, begin, end)
        token = self.whole.find(keys)
        miss = np.flatnonzero(token < 0)
        self._learn(data, keys[miss], begin[miss], end[miss])
        count = np.ones(len(keys), np.int64)
        place = np.searchsorted(self.known, keys[miss])
        count[miss] = self.count[place]
        ends = np.cumsum(count)
        ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        hit = token >= 0
        ids[(ends - count)[hit]] = self.ids[token[hit]]
        size, spot = self.count[place], (ends - count)[miss]
        step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        ids[np.repeat(spot, size) + step] = self.merged[np.repeat(self.first[place], size) + step]
        return ids, np.append(0, ends)[np.searchsorted(begin, offsets)]

    def _learn(self, data, keys, begin, end) -> None:
        keys, at = np.unique(keys, return_index=True)
        if len(self.known) + len(keys) > KEEP:
            self.forget()
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            new = self.known[place] != keys
            keys, at = keys[new], at[new]
        if not len(keys):
            return
        body, ranks = data.tobytes(), self.ranks
        found = [merge_bytes(body[a:b], ranks) for a, b in zip(begin[at].tolist(), end[at].tolist())]
        count = np.array([len(f) for f in found])
        first = len(self.merged) + np.cumsum(count) - count
        self.merged = np.concatenate([self.merged, np.array([i for f in found for i in f], np.int32)])
        spot = np.searchsorted(self.known, keys)
        self.known, self.first, self.count = (np.insert(a, spot, b) for a, b in (
            (self.known, keys), (self.first, first), (self.count, count)))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file (a line for each token: base64 bytes and rank)."""
    return {base64.b64decode(a): int(b) for a, b in (r.value.split() for r in spark.read.text(path).collect() if r.value)}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text, which replaces a column of that name.

    ``ranks`` must hold all single bytes. Strings of special tokens are
    ordinary text. A null or empty text has no ids.
    """
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value  # one per worker, with what it remembers
        for batch in batches:
            data, offsets = utf8(batch.column("__body"))
            parts, heads, total = [], [np.zeros(1, np.int64)], 0
            for a, b in text_chunks(offsets):
                ids, first = coder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                parts.append(ids)
                heads.append(first[1:] + total)
                total += len(ids)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(heads).astype(np.int32)),
                                             pa.array(np.concatenate(parts or [np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "ids"])

    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    return docs.withColumn("__body", body).mapInArrow(run, f"{fields}, ids array<int>")


def decode(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the token ids stand for, which replaces a column of that name.

    Null ids, and ids that no token has, raise an error; a null list is empty.
    """
    rows = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            out = [b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else ()))
                   for x in batch.column("__ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())],
                                             [*batch.schema.names[:-1], "decoded"])

    fields = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    return rows.withColumn("__ids", F.col(f"`{ids}`")).mapInArrow(run, f"{fields}, decoded binary")
