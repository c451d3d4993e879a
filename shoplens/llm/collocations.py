"""Find phrases whose words stand together more often than chance.

Phrases are counted by length in three passes: words, pairs, longer ones. A
frequent phrase has only frequent parts, so each pass skips phrases with a
part that the pass before found rare. It knows frequent parts by a bitmap of
fixed size; a rare part that shares a bit costs time, but changes no count.

A task keeps its counts in a trie of word ids. Below the trie hang hash tables
of what follows; one that grows too large bursts into a table for each next
word. A full trie is written out as a run in the order of its phrases, and
Spark brings the runs together by the first words of a phrase and adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.scratch import stored
from shoplens.llm.windows import mix, run_hashes, utf8

BLOCK = 1 << 22  # bytes of text handled at once
BURST = 4096  # phrases in a hash table before it bursts
MOST = 1_500_000  # phrases that a task holds before it writes them out
BITS = 1 << 27  # of the bitmap of frequent parts: 16 MB
SHARE = 1000  # phrases beginning with a part that makes up more than 1/SHARE of all are dealt one by one

CUT, GAP = np.zeros(256, bool), np.zeros(256, bool)
CUT[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
GAP[[ord(c) for c in " \t"]] = True
GAP |= CUT
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Node(dict):
    """A place of the trie: the next word's id, as bytes, leads to a further node or a hash table."""


def as_bytes(phrases: np.ndarray) -> list[bytes]:
    """Each row of ids as bytes."""
    width = 4 * phrases.shape[1]
    return np.ascontiguousarray(phrases.astype(">u4")).view(f"V{width}").ravel().tolist() if width else [b""] * len(phrases)


class PhraseTrie:
    """Counts phrases of word ids. It begins as one hash table."""

    def __init__(self):
        self.root: dict = {}
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct phrases, a row of ids each, in which those with one first word follow each other."""
        counts = counts.tolist()
        if self.root.__class__ is not Node:
            self.root = self._merge(self.root, as_bytes(phrases), counts)
            return
        first = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1))
        rests, root = as_bytes(phrases[:, 1:]), self.root
        for head, a, b in zip(as_bytes(phrases[first, :1]), first.tolist(), [*first[1:].tolist(), len(phrases)]):
            root[head] = self._merge(root.get(head), rests[a:b], counts[a:b])

    def _merge(self, table: dict | None, rests: list[bytes], counts: list[int]) -> dict:
        """The table or node with the counts of further phrases, given without the words that lead to it."""
        if table.__class__ is Node:  # a phrase that ends here goes on as b""
            for rest, n in zip(rests, counts):
                table[rest[:4]] = self._merge(table.get(rest[:4]), [rest[4:]], [n])
            return table
        new = dict(zip(rests, counts))
        if table:
            self.size -= len(table)
            for rest in table.keys() & new.keys():
                new[rest] += table[rest]
            table.update(new)
        else:
            table = new
        self.size += len(table)
        return self._burst(table) if len(table) > BURST and len(rests[0]) > 4 else table

    @staticmethod
    def _burst(table: dict) -> Node:
        node = Node()
        for rest, n in table.items():
            node.setdefault(rest[:4], {})[rest[4:]] = n
        return node

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases of one length as rows of ids, and their counts; each length once for each depth of the trie."""
        found: dict[tuple[int, int], tuple[list, list, list, list]] = {}
        places = [(b"", self.root)]
        while places:
            head, table = places.pop()
            if table.__class__ is Node:
                places += [(head + word, below) for word, below in table.items()]
                continue
            sizes = set(map(len, table))
            for size in sizes:
                own = table if len(sizes) == 1 else {rest: n for rest, n in table.items() if len(rest) == size}
                heads, repeats, rests, counts = found.setdefault((len(head), size), ([], [], [], []))
                heads.append(head)
                repeats.append(len(own))
                rests.append(b"".join(own))
                counts += own.values()
        ids = lambda parts, size: np.frombuffer(b"".join(parts), ">u4").astype(np.int64).reshape(-1 if size else len(parts), size // 4)
        for (depth, size), (heads, repeats, rests, counts) in found.items():
            first = np.repeat(ids(heads, depth), repeats, axis=0)
            yield np.hstack([first, ids(rests, size) if size else first[:, :0]]), np.array(counts)


def join_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their first, second and further words."""
    out = words[0]
    for more in words[1:]:
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + more)
    return out


class Words:
    """The words of a block of texts.

    ``starts``: where they begin; ``piece``: words with one number have no
    punctuation or end of a text between them; ``kind``: the place of each
    word in ``names``, ``langs`` and ``hashes``, which hold each word of a
    language once.
    """

    def __init__(self, data: np.ndarray, texts: np.ndarray, langs: list[str], whole: bool):
        """``texts``: where texts begin, the first at or before 0; ``whole``: whether the last word has ended."""
        solid = np.zeros(len(data) + 2, np.int8)
        solid[1:-1] = ~GAP[data]
        change = np.diff(solid)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        inner = np.unique(texts[texts > 0])
        touching = inner[solid[inner] + solid[inner + 1] == 2]  # the text before ends with a word, and this begins with one
        if len(touching):
            starts, ends = np.sort(np.append(starts, touching)), np.sort(np.append(ends, touching))
        self.next = int(starts[-1]) if len(starts) else len(data)
        if not whole:
            starts, ends = starts[:-1], ends[:-1]
        self.starts = starts
        text = np.searchsorted(texts, starts, side="right") - 1
        self.piece = np.searchsorted(np.flatnonzero(CUT[data]), starts) + text
        bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds),
                                            pa.py_buffer(LOWER[data[solid[1:-1].view(bool)]])).dictionary_encode()
        names = coded.dictionary
        known, lang = np.unique(np.array(langs, object), return_inverse=True)
        used, self.kind = np.unique(lang[text] * max(1, len(names)) + coded.indices.to_numpy(), return_inverse=True)
        word, tongue = used % max(1, len(names)), used // max(1, len(names))
        self.names = names.take(pa.array(word)).to_pylist()
        self.langs = known[tongue].tolist()
        spelt, at = utf8(names)
        tongues, edge = utf8(pa.array(known, pa.string()))
        self.hashes = mix(run_hashes(spelt, at[:-1], at[1:])[word] + mix(run_hashes(tongues, edge[:-1], edge[1:]))[tongue])

    def part_hashes(self, size: int) -> np.ndarray:
        """A hash for the word, or for the pair of words, that begins at each word."""
        return join_hashes([self.hashes[self.kind[k:len(self.kind) - size + 1 + k]] for k in range(size)])


def phrase_runs(docs: DataFrame, sizes: tuple[int, ...], parts: bytes | None = None, heavy: np.ndarray | None = None) -> DataFrame:
    """(branch, lang, phrase, n): phrases of the given numbers of words, each counted once or a few times per task.

    ``docs``: lang and text without nulls. ``parts``: bitmap of the frequent
    words (for pairs) or pairs (for longer phrases); others are not counted.
    Phrases that begin with the same part have one ``branch``, but those of
    the ``heavy`` parts, given by their hashes, have each their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parts)
    longest, part = max(sizes), min(2, min(sizes) - 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, int]]:
        """Words of each block, and how many of them phrases may begin with."""
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            langs, a, size = batch.column("lang").to_pylist(), 0, BLOCK
            while a < len(data):
                b = min(a + size, len(data))
                low, high = np.searchsorted(offsets, a, side="right") - 1, np.searchsorted(offsets, b)
                words = Words(data[a:b], offsets[low:high] - a, langs[low:high], b == len(data))
                begin = len(words.starts)
                if b < len(data):
                    begin -= longest - 1  # what follows them lies in the next block
                    if begin <= 0:
                        size *= 2
                        continue
                    b = a + (int(words.starts[begin]) if longest > 1 else words.next)
                yield words, begin
                a, size = b, BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        ids: dict[tuple[str, str], int] = {}
        hashes: list[np.ndarray] = []  # of the words, in the order of their ids
        trie = PhraseTrie()
        for words, begin in blocks(batches):
            kind, piece = words.kind, words.piece
            number = np.full(len(words.names), -1, np.int64)
            good = np.ones(len(kind), bool)
            if bits is not None:
                spot = words.part_hashes(part) % np.uint64(BITS)
                good = (bits[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            for size in sizes:
                count = max(0, min(begin, len(kind) - size + 1))
                at = piece[:count] == piece[size - 1:size - 1 + count]
                for k in range(size - part + 1 if bits is not None else 0):
                    at &= good[k:k + count]
                at = np.flatnonzero(at)
                key = kind[at]
                for k in range(1, size):
                    if k > 1:
                        key = np.unique(key, return_inverse=True)[1]
                    key = key << 32 | kind[at + k]
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                phrases = kind[at[first][:, None] + np.arange(size)]
                new = np.unique(phrases)
                new, before = new[number[new] < 0], len(ids)
                number[new] = [ids.setdefault((words.langs[u], words.names[u]), len(ids)) for u in new.tolist()]
                hashes.append(words.hashes[new[number[new] >= before]])
                trie.add(number[phrases], counts)
                if trie.size > MOST:
                    yield from write(trie, ids, np.concatenate(hashes))
                    number[:], trie = -1, PhraseTrie()
                    ids.clear()
                    hashes.clear()
        if trie.size:
            yield from write(trie, ids, np.concatenate(hashes))

    def write(trie: PhraseTrie, ids: dict[tuple[str, str], int], hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        place = np.empty(len(ids), np.int64)
        place[sorted(range(len(ids)), key=[*ids].__getitem__)] = np.arange(len(ids))
        langs, names = (pa.array([x[k] for x in ids], pa.string()) for k in (0, 1))
        for phrases, counts in trie.phrases():
            order = np.lexsort(place[phrases].T[::-1])
            words = [hashes[c] for c in phrases.T]
            branch = join_hashes(words[:max(1, part)])
            if heavy is not None:
                branch = np.where(np.isin(branch, heavy), join_hashes(words), branch)
            branch = (branch >> np.uint64(33)).astype(np.int32)
            for a in range(0, len(order), 1 << 16):
                rows = phrases[order[a:a + (1 << 16)]]
                text = pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in rows.T), " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(branch[order[a:a + (1 << 16)]]), langs.take(pa.array(rows[:, 0])), text,
                     pa.array(counts[order[a:a + (1 << 16)]])], ["branch", "lang", "phrase", "n"])

    return docs.select("lang", "text").mapInArrow(run, "branch int, lang string, phrase string, n long")


def part_bitmap(parts: DataFrame, size: int) -> bytes:
    """A bitmap of the hashes of all words (``size`` 1) or pairs (2) in ``parts``: lang, phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = phrase_hashes([*zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")))], size)
            yield pa.RecordBatch.from_arrays([pa.array((found % np.uint64(BITS)).astype(np.int64))], ["bit"])

    # Spark joins the bits of a bucket in 4,096 bytes, so no more than BITS reach the driver.
    rows = (parts.select("lang", "phrase").mapInArrow(run, "bit long")
            .groupBy(F.floor(F.col("bit") / 32768).alias("bucket")).agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")))
    out = bytearray(BITS // 8)
    for row in rows.toLocalIterator():
        out[row.bucket * 4096:(row.bucket + 1) * 4096] = row.bits
    return bytes(out)


def merge_runs(runs: DataFrame) -> DataFrame:
    """(lang, phrase, n): the runs of all tasks added up, where phrases of one branch meet."""
    return runs.repartition("branch").groupBy("branch", "lang", "phrase").agg(F.sum("n").alias("n")).drop("branch")


def phrase_hashes(phrases: list[tuple[str, str]], size: int) -> np.ndarray:
    """The hashes of some (lang, phrase) of ``size`` words."""
    if not phrases:
        return np.zeros(0, np.uint64)
    data, offsets = utf8(pa.array([p for _, p in phrases], pa.string()))
    return Words(data, offsets[:-1], [lang for lang, _ in phrases], True).part_hashes(size)[::size]


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``least`` occurrences or more, and the number of all words per lang."""
    words = stored(merge_runs(phrase_runs(docs, (1,))), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = [words.where(F.col("n") >= least)]
    for sizes in [(2,), tuple(range(3, longest + 1))][:max(0, longest - 1)]:
        parts, size = found[-1], sizes[0] - 1
        total = parts.agg(F.sum("n")).first()[0] or 0
        heavy = parts.where(F.col("n") * SHARE > total).select("lang", "phrase").collect()  # fewer than SHARE
        runs = phrase_runs(docs, sizes, part_bitmap(parts, size), phrase_hashes([*map(tuple, heavy)], size))
        found.append(stored(merge_runs(runs).where(F.col("n") >= least), "phrases"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out, totals


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, cover: int = 100) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs``: text and lang; other columns are ignored. Letters A-Z are
    lowered, punctuation ``.,;:!?`` and line ends part phrases, and blanks
    part words. A phrase of 2 to ``longest`` words with a >= ``least``
    occurrences is cut in two where its parts, with l and r occurrences among
    the n words of the language, explain it best: ``score`` is the least
    ``floor(1000 a n / (l r))``, of equal ones that of the first cut. Phrases
    within a longer one that has at least ``cover`` % of their occurrences are
    dropped. Ties in score go by a, then by the bytes of the phrase.

    A null text is empty and a null language is 'und'. Repeated rows count
    each time. Languages without frequent phrases have no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known, totals = frequent_phrases(docs, least, longest)
    known = known.withColumn("size", F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1)
    phrases = known.where("size > 1")

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang"))
    # 1000 a has at most 19 digits and the others 18, so the products fit the 38 digits of a decimal.
    number = lambda c, digits: c.cast(f"decimal({digits},0)")
    cuts = cuts.withColumns({"above": number(number(F.col("n"), 18) * 1000, 19) * number(F.col("total"), 18),
                             "below": number(F.col("l"), 18) * number(F.col("r"), 18)})
    best = cuts.groupBy("lang", "phrase", "size", "n", "total").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    # Parts of a phrase occur at least as often as it does, so comparing with phrases one word longer is enough.
    longer = (phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = best.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < cover * F.col("n"), F.lit(True)))
    order = [F.desc("cut.score"), F.desc("n"), F.asc("phrase")]
    some = alone.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(256)))  # so that no task sorts a whole language
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
