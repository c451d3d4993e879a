"""Remove long passages of words that occur more than once in a collection of texts.

A suffix automaton of reference text recognises every one of its substrings.
Texts stream through it word by word; the state reached tells how long the
text's current match is and how often that match occurs. Passages of at
least ``length`` words that occur again are cut out.

One automaton of a large corpus doesn't fit a machine, and sending many of
them to all tasks would read the corpus once for each. So the reference is
split by anchor (see ``windows``): two equal passages have the same anchor,
hence a task needs only the automaton of the stretches it has itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.windows import Kind, WordUnits, covered, utf8, with_repeats, word_bounds


class SuffixAutomaton:
    """All substrings of several word sequences, with the number of their occurrences."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.size = [0]
        self.count = [0]

    def add(self, words: list, times: int = 1) -> None:
        """Add a sequence that occurs ``times`` times."""
        follow, link, size, count = self.next, self.link, self.size, self.count
        last = 0
        for w in words:
            p = last
            q = follow[p].get(w)
            if q is not None and size[q] == size[p] + 1:
                last = q
            else:
                new = None
                if q is None:
                    new = len(size)
                    follow.append({})
                    size.append(size[p] + 1)
                    count.append(0)
                    link.append(0)
                    while p >= 0 and w not in follow[p]:
                        follow[p][w] = new
                        p = link[p]
                    q = follow[p][w] if p >= 0 else None
                if q is None:
                    last = new
                elif size[q] == size[p] + 1:
                    link[new] = q
                    last = new
                else:
                    twin = len(size)
                    follow.append(dict(follow[q]))
                    size.append(size[p] + 1)
                    count.append(0)
                    link.append(link[q])
                    link[q] = twin
                    while p >= 0 and follow[p].get(w) == q:
                        follow[p][w] = twin
                        p = link[p]
                    if new is None:
                        last = twin
                    else:
                        link[new] = twin
                        last = new
            count[last] += times

    def close(self) -> None:
        """Sum up occurrences; call once after the last ``add``."""
        for v in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.count[self.link[v]] += self.count[v]

    def repeated_ends(self, words: list, length: int) -> list[int]:
        """Ends (exclusive) of all passages of ``length`` words that occur at least twice."""
        follow, link, size, count = self.next, self.link, self.size, self.count
        v, matched, out = 0, 0, []
        for i, w in enumerate(words, 1):
            while v and w not in follow[v]:
                v = link[v]
                matched = size[v]
            if w in follow[v]:
                v = follow[v][w]
                matched += 1
            while v and size[link[v]] >= length:
                v = link[v]
                matched = size[v]
            if matched >= length and count[v] > 1:
                out.append(i)
        return out


def match_by_automaton(rows: list[tuple], window: int) -> list[list[tuple[int, int]]]:
    """For every stretch (anchor, content, n, lead, windows, body), ranges of windows that others have too."""
    out, i = [], 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        texts = [r[5].split(b" ") for r in rows[i:j]]
        machine = SuffixAutomaton()
        for words, r in zip(texts, rows[i:j]):
            machine.add(words, r[2])
        machine.close()
        for words in texts:
            spans: list[tuple[int, int]] = []
            for end in machine.repeated_ends(words, window):
                a = end - window
                if spans and spans[-1][1] == a:
                    spans[-1] = (spans[-1][0], a + 1)
                else:
                    spans.append((a, a + 1))
            out.append(spans)
        i = j
    return out


def _cut_words(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("__body"))
            left, total, gone = [], [], []
            for i, repeats in enumerate(batch.column("repeats").to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                starts, ends, _ = word_bounds(own, offsets[i:i + 2] - offsets[i])
                runs = covered(repeats, window)
                body, at, kept = own.tobytes(), 0, []
                for a, b in runs:
                    kept.append(body[at:starts[a]])
                    at = int(starts[b]) if b < len(starts) else len(body)
                kept.append(body[at:])
                left.append(b"".join(kept))
                total.append(len(starts))
                gone.append(sum(b - a for a, b in runs))
            names = [c for c in batch.schema.names if c not in ("repeats", "__body")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(left, pa.binary()).cast(pa.string()),
                 pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                [*names, "kept", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 35) -> DataFrame:
    """Cut every word out that lies in a passage of ``length`` words which also starts anywhere else.

    Words are maximal runs without ASCII white space and are compared
    unchanged; a null text has none. Passages may overlap and may repeat
    within one text; all of their copies go. Adds ``kept`` (the text without
    the removed words and the space after them), ``n_words`` and
    ``n_removed`` to the columns of ``docs``; columns of these names are
    replaced. Equal rows are copies of each other.
    """
    docs = docs.drop("kept", "n_words", "n_removed", "repeats")
    grams = tuple(sorted({min(length, max(1, round(length * x))) for x in (0.23, 0.7, 0.92, 1)}))
    found = with_repeats(docs, Kind(WordUnits(), length, grams), match_by_automaton, text)
    found = found.withColumn("__body", F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"))
    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return found.mapInArrow(_cut_words(length), f"{fields}, kept string, n_words long, n_removed long")
