"""Score texts by cross-entropy difference: how much more a target domain's model expects them than a general one.

Two bigram models are counted over a corpus, one from the texts of the target
and one from all others. They are matched: one vocabulary, every word of the
corpus, and one way of smoothing. A text's score is the mean, over its words,
of target loss minus background loss; lower means closer to the target.

Every pair of neighbouring words is counted exactly, and no table of pairs is
ever stored. Texts are taken in batches. A batch sends each pair once to the
bucket of its word, with the texts that hold it. A bucket sees all pairs of
its words, so it can count them, work out their losses, and answer with sums
per text; these are added up where the batch comes together again.

No key is hot: words with at least a millionth of the corpus, a million at
most, are counted beforehand, and their pairs are dealt by both words. A pair
that is frequent within a batch goes to its bucket as one count, however many
texts hold it, and is answered by its loss.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.scratch import stored
from shoplens.llm.windows import mix, run_hashes, text_chunks, utf8, word_bounds

SMOOTH = 100.0  # words' worth of trust in single-word counts against pair counts
UNSEEN = 0.5  # added to the count of every word
START, END = 0, 1  # in place of the word before: the start of a text, and its end, which follows its last word
OFTEN = 64  # a pair with so many places in a batch is sent as a count; fits a byte below it
LOAD = 1_500_000  # words that a bucket is meant for
BATCH = 8 << 20  # bytes of text in a batch
REST, TARGET, NEITHER = 0, 1, 2  # what a text is counted for
PARTS = "bucket int, batch binary, parts array<binary>"


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Bytes and offsets of at most 16,384 texts, and their rows."""
    for whole in batches:
        for first in range(0, len(whole), 1 << 14):
            batch = whole.slice(first, 1 << 14)
            data, offsets = utf8(batch.column("text"))
            for a, b in text_chunks(offsets, BATCH):
                yield data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], batch.slice(a, b - a)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different words as ascending hashes, the place of each word among them, and words per text."""
    hashes, sizes = [], []
    for a, b in text_chunks(offsets):
        part = data[offsets[a]:offsets[b]]
        starts, ends, per_text = word_bounds(part, offsets[a:b + 1] - offsets[a])
        hashes.append(run_hashes(part, starts, ends))
        sizes.append(np.diff(per_text))
    words, places = np.unique(np.concatenate(hashes), return_inverse=True)
    return words, places, np.concatenate(sizes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, its places in texts of the rest and the target, and how many of them end a text; texts as a null word."""
    for data, offsets, rows in _batches(batches):
        words, places, sizes = _words(data, offsets)
        role = rows.column("role").to_numpy()
        count = lambda at, of: np.bincount(at * 3 + of, minlength=3 * len(words)).reshape(-1, 3)[:, :2]
        full = np.flatnonzero(sizes)
        table = np.hstack([count(places, np.repeat(role, sizes)), count(places[np.cumsum(sizes)[full] - 1], role[full])])
        table = np.vstack([table, [*np.bincount(role[full], minlength=3)[:2], 0, 0]])
        known = table.any(axis=1)
        names = pa.array(np.append(words, np.uint64(0)).view(np.int64), mask=np.arange(len(table)) == len(words))
        yield pa.RecordBatch.from_arrays([names.filter(pa.array(known)), *(pa.array(c) for c in table[known].T.astype(np.int64))],
                                         ["word", "rest", "target", "rest_last", "target_last"])


@dataclass(frozen=True)
class Corpus:
    """Sums over a corpus. ``words``: frequent words, ascending; ``counts``: theirs as (rest, target, rest_last, target_last)."""

    words: np.ndarray
    counts: np.ndarray
    total: tuple[float, float]  # words of the rest and of the target, smoothed
    texts: tuple[int, int]  # texts with words
    buckets: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and where those are."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return (self.words[at] == words) if len(self.words) else np.zeros(len(words), bool), at


def measure(texts: DataFrame, share: float) -> Corpus:
    """Count the words of ``texts`` (text, role); those with at least ``share`` of the corpus reach the driver, 1 / share at most."""
    names = ["rest", "target", "rest_last", "target_last"]
    words = stored(texts.mapInArrow(_count_words, "word long, rest long, target long, rest_last long, target_last long")
                   .groupBy("word").agg(*(F.sum(c).alias(c) for c in names)), "words")
    here = F.col("word").isNotNull()
    sums = words.agg(F.count("word"), *(F.coalesce(F.sum(F.when(some, F.col(c))), F.lit(0)) for some in (here, ~here)
                                        for c in names[:2])).first()
    size = sums[1] + sums[2]
    often = words.where(here & (F.col("rest") + F.col("target") >= max(share * size, 1))).toArrow()
    keys = often.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    counts = np.stack([often.column(c).to_numpy() for c in names], axis=1)[order]
    more = UNSEEN * max(sums[0], 1)
    return Corpus(keys[order], counts, (sums[1] + more, sums[2] + more), (sums[3], sums[4]), math.ceil((size + 1) / LOAD))


def _deal(shared):
    """A row for each bucket that a batch has pairs for, and one (bucket below 0) of what the batch keeps for the answers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus: Corpus = shared.value
        for data, offsets, rows in _batches(batches):
            words, places, sizes = _words(data, offsets)
            full = np.flatnonzero(sizes)
            ends = np.cumsum(sizes)
            before = np.append(START, places[:-1] + 2)[:len(places)]
            before[(ends - sizes)[full]] = START
            word, before = np.append(places, places[ends[full] - 1]), np.append(before, np.full(len(full), END))
            text = np.append(np.repeat(np.arange(len(sizes)), sizes), full)
            names = np.append(np.array([START, END], np.uint64), words >> np.uint64(16))
            route = words[word]
            split = corpus.find(words)[0][word]
            route[split] += names[before[split]] * np.uint64(0xD6E8FEB86659FD93)
            bucket = ((mix(route) >> np.uint64(33)) % np.uint64(corpus.buckets)).astype(np.int64)

            key = (bucket * len(words) + word) * len(names) + before
            order = np.argsort(key)
            heads = np.flatnonzero(np.diff(key[order], prepend=-1))
            first, text = order[heads], text[order].astype(np.uint16)
            pair = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
            role = rows.column("role").to_numpy()[text]
            counts = np.bincount(pair * 3 + role, minlength=3 * len(heads)).reshape(-1, 3)
            often = counts.sum(axis=1) >= OFTEN
            kept = often[pair]
            batch = hashlib.blake2b(data, digest_size=16, key=hashlib.blake2b(offsets.tobytes() + role.tobytes()).digest()).digest()
            yield _rows([(-1 - int.from_bytes(batch[:3], "big"), batch, [
                rows.column("of").to_numpy().tobytes(), rows.column("size").to_numpy().tobytes(), sizes.astype(np.int64).tobytes(),
                counts[often].sum(axis=1).astype(np.int64).tobytes(), text[kept].tobytes()])])

            word, before, bucket = word[first], names[before[first]], bucket[first]
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            places = np.append(heads, len(order))
            out = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                few, many = ~often[a:b], often[a:b]
                w = word[a:b][few]
                new = np.flatnonzero(np.diff(w, prepend=-1))
                at = slice(places[a], places[b])
                out.append((int(bucket[a]), batch, [
                    words[w[new]].tobytes(), np.diff(np.append(new, len(w))).astype(np.uint32).tobytes(),
                    np.ascontiguousarray(before[a:b][few]).view(np.uint8).reshape(-1, 8)[:, :6].tobytes(),
                    counts[a:b][few].astype(np.uint8).T.tobytes(), text[at][~kept[at]].tobytes(),
                    words[word[a:b][many]].tobytes(), before[a:b][many].tobytes(), counts[a:b][many].astype(np.int32).tobytes()]))
            for a in range(0, len(out), 512):
                yield _rows(out[a:a + 512])
    return run


def _rows(rows: list[tuple[int, bytes, list[bytes]]]) -> pa.RecordBatch:
    bucket, batch, parts = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(batch, pa.binary()), pa.array(parts, pa.list_(pa.binary()))],
                                      ["bucket", "batch", "parts"])


def _losses(corpus: Corpus, word: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Differences of losses of pairs, from what batches counted of them; a pair may come from many batches."""
    _, first, pair = np.unique(mix(word * np.uint64(0x9E3779B97F4A7C15) + before), return_index=True, return_inverse=True)
    rest, target = (np.bincount(pair, counts[:, c], len(first)) for c in (REST, TARGET))
    last = before[first] == END
    words, at = np.unique(word[first], return_inverse=True)
    alone = np.stack([np.bincount(at, n * some, len(words)) for some in (~last, last) for n in (rest, target)], axis=1)
    known, where = corpus.find(words)
    alone[known] = corpus.counts[where[known]]
    in_rest, in_target, rest_last, target_last = alone.T
    context = np.log((in_target - target_last + SMOOTH) / (in_rest - rest_last + SMOOTH))
    single = np.log((in_rest + UNSEEN) / (in_target + UNSEEN)) + context
    lift = lambda n, of, total: np.log1p(n * total / (SMOOTH * (of[at] + UNSEEN)))
    loss = single[at] + lift(rest, in_rest, corpus.total[0]) - lift(target, in_target, corpus.total[1])
    return np.where(last, -context[at], loss)[pair]


def _weigh(shared):
    """Answers of a bucket: per batch, texts with the sums of their losses, and the losses of frequent pairs."""
    def run(group: pa.Table) -> pa.Table:
        if group.column("bucket")[0].as_py() < 0:
            return group.select(["bucket", "batch", "parts"])
        word, before, counts, texts, sizes = [], [], [], [], []
        for parts in group.column("parts").to_pylist():
            few = np.frombuffer(parts[3], np.uint8).reshape(3, -1).T
            wide = np.zeros((len(few), 8), np.uint8)
            wide[:, :6] = np.frombuffer(parts[2], np.uint8).reshape(-1, 6)
            word += [np.repeat(np.frombuffer(parts[0], np.uint64), np.frombuffer(parts[1], np.uint32)), np.frombuffer(parts[5], np.uint64)]
            before += [wide.view(np.uint64).ravel(), np.frombuffer(parts[6], np.uint64)]
            counts += [few, np.frombuffer(parts[7], np.int32).reshape(-1, 3)]
            texts.append(np.frombuffer(parts[4], np.uint16))
            sizes.append((len(few), len(word[-1])))
        loss = _losses(shared.value, np.concatenate(word), np.concatenate(before), np.concatenate(counts))
        answers, at = [], 0
        for text, few, (n, more) in zip(texts, counts[::2], sizes):
            sums = np.bincount(text, np.repeat(loss[at:at + n], few.sum(axis=1, dtype=np.int64)))
            hit = np.flatnonzero(np.bincount(text))
            answers.append([hit.astype(np.uint16).tobytes(), sums[hit].tobytes(), loss[at + n:at + n + more].tobytes()])
            at += n + more
        return pa.table({"bucket": group.column("bucket"), "batch": group.column("batch"), "parts": pa.array(answers, pa.list_(pa.binary()))})
    return run


def _add_up(first: float, each: float):
    """Texts of a batch with their words and losses. Equal batches come together; one of them speaks for all."""
    def run(group: pa.Table) -> pa.Table:
        parts = dict(zip(group.column("bucket").to_pylist(), group.column("parts").to_pylist()))
        own = parts.pop(min(parts))
        of, size, n, places = (np.frombuffer(p, t) for p, t in zip(own, (np.int64, np.int32, np.int64, np.int64)))
        loss = first * (n > 0) + each * n
        answers = [parts[b] for b in sorted(parts)]
        for text, sums, _ in answers:
            loss[np.frombuffer(text, np.uint16)] += np.frombuffer(sums)
        often = np.frombuffer(b"".join(a[2] for a in answers))
        loss += np.bincount(np.frombuffer(own[4], np.uint16), np.repeat(often, places), len(n))
        return pa.table({"of": of, "size": size, "n": n, "loss": loss})
    return run


def score_entropy_difference(docs: DataFrame, text: str = "text", target: str = "target", share: float = 1e-6) -> DataFrame:
    """``docs`` with ``n_words`` and ``score``, which replace columns of these names.

    ``target`` is true for texts that the target's model learns from and false
    for those of the background; texts where it is null are only scored. A
    text without words (or a null) has score 0, as if both models expected it
    alike. Words with at least ``share`` of the corpus count as frequent.
    """
    docs = docs.drop("n_words", "score")
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    own = [F.xxhash64(body).alias("__of"), F.octet_length(body).alias("__size")]
    texts = docs.select(body.cast("binary").alias("text"), own[0].alias("of"), own[1].alias("size"),
                        F.coalesce(F.col(f"`{target}`").cast("int"), F.lit(NEITHER)).alias("role"))
    corpus = measure(texts.select("text", "role"), share)
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    first = math.log((corpus.texts[1] + SMOOTH) / (corpus.texts[0] + SMOOTH))
    each = math.log(corpus.total[1] / corpus.total[0])
    scores = (texts.mapInArrow(_deal(shared), PARTS).groupBy("bucket").applyInArrow(_weigh(shared), PARTS)
              .groupBy("batch").applyInArrow(_add_up(first, each), "of long, size int, n long, loss double")
              .groupBy(F.col("of").alias("__of"), F.col("size").alias("__size"))
              .agg(F.max("n").alias("n_words"), (F.max("loss") / F.greatest(F.max("n"), F.lit(1))).alias("score")))
    return docs.select("*", *own).join(scores, ["__of", "__size"]).select(
        *(F.col(f"`{c}`") for c in docs.columns), "n_words", "score")
