"""Count the tokens of texts under a piece vocabulary, without making the tokens.

The vocabulary merges neighbouring pieces, the best-scored pair first. A text
falls into *stretches* that never merge with each other, because no piece
holds the two characters at their border. The different stretches of a block
lie in one ragged array, and in each round every stretch merges all places of
its best pair at once. Only the number of pieces left is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.byte_bpe import merge_bytes
from shoplens.llm.windows import utf8

BLOCK = 1 << 22  # bytes of text handled at once
LONG = 256  # characters from which a stretch is merged by a heap, as rounds would each pass over all of it
SPACE = "▁"
NONE = np.iinfo(np.int32).max


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model file and their scores, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in kept}
    probe = "  ".join(p for p in pieces if len(p) == 1 and p != SPACE) + " \n "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or model.id_to_piece(model.encode("\n")[-1]) != "<0x0A>":
        raise ValueError("only models that keep the text as it is and fall back to bytes are supported")
    return pieces


class PieceCounter:
    """Counts the pieces of texts. ``scores``: every piece and its score; all characters of pieces must be pieces too."""

    def __init__(self, scores: dict[str, float]):
        names = list(scores)
        number = {p: i for i, p in enumerate(names)}
        value = np.array([*scores.values()])
        place = np.searchsorted(np.unique(-value), -value).astype(np.int32)  # best score first, equal scores alike
        pairs = sorted((number[p[:k]] * len(names) + number[p[k:]], i) for p, i in number.items()
                       for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.size, self.ranks = len(names), dict(zip(names, place.tolist()))
        self.pair, self.into = np.array([p for p, _ in pairs], np.int64), np.array([i for _, i in pairs], np.int64)
        self.rank = place[self.into]
        # After such a piece is made, a pair with it can come before other places of the same piece.
        self.single = np.zeros(len(names), bool)
        for part in (self.pair // len(names), self.pair % len(names)):
            self.single[part[self.rank <= place[part]]] = True
        ranks, repeats = np.unique(place[np.unique(self.into)], return_counts=True)
        self.single |= np.isin(place, ranks[repeats > 1])

        self.symbol = np.full(0x110000, -1, np.int32)  # the piece of a character, or minus its bytes
        self.symbol[0x80:], self.symbol[0x800:], self.symbol[0x10000:] = -2, -3, -4
        self.kind = np.zeros(0x110000, np.int16)  # characters of longer pieces, numbered from 1
        inside = sorted({c for p in names if len(p) > 1 for c in p})
        self.kind[[ord(c) for c in inside]] = np.arange(1, len(inside) + 1)
        singles = [p for p in names if len(p) == 1]
        self.symbol[[ord(p) for p in singles]] = [number[p] for p in singles]
        for table in (self.symbol, self.kind):
            table[ord(" ")] = table[ord(SPACE)]
        self.near = np.zeros((len(inside) + 1, len(inside) + 1), bool)  # characters that follow each other in a piece
        for p in names:
            kinds = self.kind[[ord(c) for c in p]]
            self.near[kinds[:-1], kinds[1:]] = True

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of pieces of each text. ``data``: UTF-8 bytes of all texts; ``offsets``: where each begins."""
        total, a = np.zeros(len(offsets) - 1, np.int64), 0
        size = BLOCK
        while a < len(data):
            b = min(a + size, len(data))
            while b < len(data) and data[b] & 0xC0 == 0x80:
                b += 1
            starts = self._stretches(data[a:b], offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a)
            if b < len(data):
                if len(starts) == 1:  # one stretch fills the block, so look further
                    size *= 2
                    continue
                starts, b = starts[:-1], a + int(starts[-1])  # the last stretch may go on
            counts = self._pieces(data[a:b], np.append(starts, b - a))
            text = np.searchsorted(offsets, starts + a, side="right") - 1
            total += np.bincount(text, counts, len(total)).astype(np.int64)
            a, size = b, BLOCK
        return total

    def _stretches(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where stretches begin; ``texts``: where texts begin."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind = self.kind[points]
        starts = np.ones(len(points), bool)
        starts[1:] = ~self.near[kind[:-1], kind[1:]]
        at = np.flatnonzero(data & 0xC0 != 0x80)
        starts[np.searchsorted(at, texts)] = True
        return at[starts]

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of pieces of every stretch; equal ones are merged once."""
        rows = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
        coded = rows.dictionary_encode()
        body, first = utf8(coded.dictionary)
        points = np.frombuffer(body.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.searchsorted(np.flatnonzero(body & 0xC0 != 0x80), first)
        symbols, sizes = self.symbol[points], np.diff(first)
        counts = np.where(sizes == 1, np.maximum(1, -symbols[first[:-1]]), 0)
        for i in np.flatnonzero(sizes > LONG).tolist():
            counts[i] = len(merge_bytes(coded.dictionary[i].as_py().replace(" ", SPACE), self.ranks))
        short = (sizes > 1) & (sizes <= LONG)
        counts[short] = self.merge(symbols[np.repeat(short, sizes)], sizes[short])
        return counts[coded.indices.to_numpy()]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many pieces are left of each sequence. ``symbols``: the pieces of all sequences, one after the other."""
        left = sizes.copy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        rank, into = self._look_up(symbols, row, np.arange(len(symbols)))
        while len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            length = np.diff(np.append(first, len(row)))
            best = np.minimum.reduceat(rank, first)
            place = np.flatnonzero((rank == np.repeat(best, length)) & (rank < NONE))
            run = np.flatnonzero(np.diff(place, prepend=-2) != 1)  # overlapping places: every second one merges
            odd = (np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % 2 == 1
            again = np.diff(row[place], prepend=-1) == 0
            place = place[~odd & ~(again & self.single[into[place]])]
            symbols[place] = into[place]
            np.subtract.at(left, row[place], 1)
            keep = np.repeat(best < NONE, length)
            keep[place + 1] = False
            moved = np.zeros(len(row), bool)
            moved[place] = True
            moved[place[place > 0] - 1] = True
            symbols, row, rank, into, moved = (x[keep] for x in (symbols, row, rank, into, moved))
            at = np.flatnonzero(moved)
            rank[at], into[at] = self._look_up(symbols, row, at)
        return left

    def _look_up(self, symbols: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that begin at the places ``at``."""
        rank, into = np.full(len(at), NONE, np.int32), np.zeros(len(at), np.int64)
        inner = np.flatnonzero(at + 1 < len(row))
        inner = inner[row[at[inner]] == row[at[inner] + 1]]
        pair = symbols[at[inner]].astype(np.int64) * self.size + symbols[at[inner] + 1]
        spot = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        hit = self.pair[spot] == pair
        rank[inner[hit]], into[inner[hit]] = self.rank[spot[hit]], self.into[spot[hit]]
        return rank, into


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of the whole text, which replace columns of these names.

    Strings of special tokens are ordinary text, and a character without a
    piece counts a token for each of its bytes. A null or empty text has
    neither bytes nor tokens. Rows are handled one by one, so copies and
    extra columns change nothing. Texts of any length are worked through in
    blocks.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    docs = docs.withColumn("__body", F.when(body != "", F.concat(F.lit(" "), body)).otherwise("").cast("binary"))
    docs = docs.drop("n_bytes", "n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("__body")
            data, offsets = utf8(batch.column(at))
            size = np.diff(offsets)
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), pa.array(size - (size > 0)), pa.array(shared.value.count(data, offsets))],
                [*(batch.schema.names[i] for i in rest), "n_bytes", "n_tokens"])

    fields = "".join(f"`{c}` {t}, " for c, t in docs.dtypes if c != "__body")
    return docs.mapInArrow(run, f"{fields}n_bytes long, n_tokens long")
