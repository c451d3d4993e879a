"""Score the quality of texts by labelling each of their lines good or bad.

A linear-chain conditional random field reads the lines of a text in order.
Each line is described by simple shares (capitals, symbols, repeated words,
...) of itself and of the lines before and after it. Forward-backward gives
each line's probability of being good; the text's score is their mean,
weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.windows import text_chunks, utf8, word_bounds

UPPER, LOWER, DIGIT, SYMBOL, OTHER = range(5)
_CLASS = np.full(256, SYMBOL, np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = UPPER, LOWER, DIGIT, LOWER
_CLASS[[9, 10, 11, 12, 13, 32]] = OTHER
OWN = 9  # features of a line itself
CHAIN = 256  # lines that are learnt from as one sequence


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines of the texts, and the first line of every text."""
    breaks = np.flatnonzero(data == 10)
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    edges = np.append(starts, len(data))
    code = _CLASS[data]

    def total(mask):
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums

    letters, symbols, weight = total(code <= DIGIT), total(code == SYMBOL), total(data)
    upper, digits = total(code == UPPER), total(code == DIGIT)
    begin, end, per_text = word_bounds(data, offsets)
    line = np.searchsorted(starts, begin, side="right") - 1
    per_line = lambda values: np.bincount(line, values, len(starts))
    words = np.maximum(per_line(None), 1)
    size = np.diff(edges)
    inked = np.maximum(letters[edges[1:]] - letters[edges[:-1]], 1)
    same = np.zeros(len(begin), bool)
    if len(begin):
        same[1:] = ((end - begin)[1:] == (end - begin)[:-1]) & (np.diff(weight[end] - weight[begin]) == 0)
        same[per_text[:-1][per_text[:-1] < len(begin)]] = False
    bare = letters[end] == letters[begin]
    tail = (symbols[end] - symbols[np.maximum(end - 2, begin)]) == 2
    out = np.stack([
        (upper[edges[1:]] - upper[edges[:-1]]) / inked, (digits[edges[1:]] - digits[edges[:-1]]) / inked,
        np.minimum((symbols[edges[1:]] - symbols[edges[:-1]]) / inked, 2), per_line(same) / words,
        per_line(bare) / words, per_line(tail) / words, np.minimum(size / words, 30) / 10,
        np.log1p(size) / 10, size < 2], axis=1)
    return out.astype(np.float32), size, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, followed by those of the lines before and after it in the same text, and by 1."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1)


def forward_backward(good: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line the probabilities of (bad, good), and the summed probabilities of all pairs of neighbours.

    ``good``: log-odds of each line alone; ``step``: log-potentials [from, to].
    """
    own = np.empty((len(good), 2))
    own[:, 1] = 1 / (1 + np.exp(-np.clip(good, -30, 30)))
    own[:, 0] = 1 - own[:, 1]
    move = np.exp(step - step.max())
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    head, sizes = first[:-1][order], sizes[order]
    ahead, behind = own.copy(), np.ones((len(good), 2))
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(1, longest):
        i = head[:live[t]] + t
        x = (ahead[i - 1] @ move) * own[i]
        ahead[i] = x / x.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        i = head[:live[t]] + t
        x = (behind[i] * own[i]) @ move.T
        behind[i - 1] = x / x.sum(axis=1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(axis=1, keepdims=True)
    later = np.ones(len(good), bool)
    later[first[:-1]] = False
    i = np.flatnonzero(later)
    pairs = ahead[i - 1][:, :, None] * move * (own[i] * behind[i])[:, None, :]
    return chance, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class LineQuality:
    """A fitted model: weights of the line features and log-potentials of neighbouring labels."""

    weights: np.ndarray
    step: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of a good line, per text."""
        own, size, first = line_features(data, offsets)
        good, _ = forward_backward(with_neighbours(own, first) @ self.weights, self.step, first)
        weight = size + 1.0
        return np.add.reduceat(good[:, 1] * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``score`` (0 to 1), which replaces a column of that name.

        A null text counts as empty; an empty text is one empty line. Equal
        texts get equal scores, whatever the other columns hold.
        """
        docs = docs.drop("score")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = utf8(batch.column("__body"))
                parts = [self.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                         for a, b in text_chunks(offsets)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(np.concatenate(parts or [np.zeros(0)]))],
                    [*batch.schema.names[:-1], "score"])

        fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
        body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
        return docs.withColumn("__body", body).mapInArrow(run, f"{fields}, score double")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = [line_features(data[a:b], np.array([0, b - a]))[0].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("good")], ["lines", "good"])


def fit_line_quality(texts: DataFrame, most: int = 4000, lines: int = 200_000, rounds: int = 200) -> LineQuality:
    """Learn from ``texts`` (text, good: 1 or 0), where every line takes the label of its text.

    Learns from whole texts: at most ``most`` rows, those with the smallest
    hash of their text, as long as they have no more than ``lines`` lines
    together; so what reaches the driver is bounded. Rows without a label are
    left out. Without any labelled row every text scores 0.5.
    """
    texts = texts.where("good is not null").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("good").cast("int").alias("good"))
    chosen = (texts.mapInArrow(_features, "lines binary, good int").withColumn("size", F.octet_length("lines"))
              .where(F.col("size") <= lines * OWN * 4).orderBy(F.xxhash64("lines"), "good").limit(most))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("lines"), "good").rowsBetween(Window.unboundedPreceding, 0))
    sample = chosen.withColumn("so_far", so_far).where(F.col("so_far") <= lines * OWN * 4).toArrow()
    width = 3 * OWN + 1
    weights, step = np.zeros(width), np.zeros((2, 2))
    if not sample.num_rows:
        return LineQuality(weights, step)
    own = [np.frombuffer(x, np.float32).reshape(-1, OWN) for x in sample.column("lines").to_pylist()]
    first = np.cumsum([0, *map(len, own)])
    x = with_neighbours(np.concatenate(own), first).astype(np.float64)
    labels = sample.column("good").to_numpy()
    truth = np.repeat(labels, np.diff(first))
    # A chain is at most CHAIN lines of a text, which keeps the number of steps small; neighbours' features are whole.
    chains = -(-np.diff(first) // CHAIN)
    labels = np.repeat(labels, chains)
    nth = np.arange(len(labels)) - np.repeat(np.cumsum(chains) - chains, chains)
    first = np.append(np.repeat(first[:-1], chains) + nth * CHAIN, first[-1])
    steps = np.zeros((2, 2))
    np.add.at(steps, (labels, labels), np.diff(first) - 1)
    # Adam on the mean log-likelihood with a small ridge.
    value, speed, spread = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for t in range(1, rounds + 1):
        chance, pairs = forward_backward(x @ value[:width], value[width:].reshape(2, 2), first)
        slope = np.concatenate([x.T @ (truth - chance[:, 1]), (steps - pairs).ravel()]) / len(x) - 1e-4 * value
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        value += 0.1 * speed / (1 - 0.9 ** t) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return LineQuality(value[:width], value[width:].reshape(2, 2))
