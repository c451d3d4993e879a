"""Link texts whose sets of word n-grams are alike, by banded MinHash signatures.

1. Each text is reduced to a hash of its n-gram set and to band hashes of a
   MinHash signature. Texts with equal sets form a class and count as one.
2. Band hashes are shuffled; classes that share one may be alike.
3. Such classes are compared on their full n-gram sets, each pair once. They
   meet by connected candidates; only where very many candidates hang
   together do they meet band by band.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pairing import Links, components_of, deal_pairs
from shoplens.llm.scratch import stored
from shoplens.llm.windows import gram_hashes, run_hashes, text_chunks, utf8, word_bounds
from shoplens.operators.components import connected_components

TOGETHER = 20_000  # candidates that hang together and are compared as one group
TILE_ROWS, TILE_BYTES = 1500, 8 << 20


def band_plan(threshold: float, recall: float = 0.9999, bands: int = 24) -> tuple[int, int]:
    """(bands, rows per band): the longest bands that find a pair at ``threshold`` with probability ``recall``.

    ``bands`` is the most bands that are worth their shuffle; a plan always
    reaches the recall, if need be with one row per band and more bands.
    """
    best = None
    for rows in range(1, 33):
        chance = threshold ** rows
        need = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if best is None or need <= bands:
            best = (need, rows)
    return best


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``words``-grams of each text; a shorter text is one gram, one without words none."""
    starts, ends, per_text = word_bounds(data, offsets)
    base = run_hashes(data, starts, ends)
    grams = gram_hashes(base, 1, words)
    return [np.unique(grams[a:b - words + 1]) if b - a >= words else gram_hashes(base[a:b], 1, b - a)[:b > a]
            for a, b in zip(per_text[:-1].tolist(), per_text[1:].tolist())]


def _sign(words: int, bands: int, rows: int):
    rnd = np.random.default_rng(11)
    factors = rnd.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("__body"))
            nodes, marks = [], []
            for a, b in text_chunks(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                full = [s for s in sets if len(s)]
                low = np.empty((len(full), len(factors)), np.uint64)
                if full:
                    joined, heads = np.concatenate(full), np.cumsum([0, *map(len, full)])[:-1]
                    for k, f in enumerate(factors):
                        low[:, k] = np.minimum.reduceat(joined * f, heads)
                band = np.zeros((len(full), bands), np.uint64)
                for k in range(rows):
                    band = gram_mix(band, low[:, k::rows])
                signed = iter(band.view(np.int64).tolist())
                nodes += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                marks += [next(signed) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(nodes, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
                [*batch.schema.names[:-1], "__node", "__bands"])
    return run


def gram_mix(h: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Fold one more value into 64-bit hashes."""
    h = (h ^ value) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of any two sets."""
    size = len(sets)
    value, owner = np.concatenate(sets), np.repeat(np.arange(size), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    run = np.cumsum(np.diff(value, prepend=value[:1]) != 0)
    held = np.bincount(run)[run]
    out = np.zeros((size, size), np.float32)
    few = (held > 1) & (held <= 16)
    r, o = run[few], owner[few]
    cells = [o[:-s][r[s:] == r[:-s]] * size + o[s:][r[s:] == r[:-s]] for s in range(1, 16) if s < len(r)]
    if cells:
        out += np.bincount(np.concatenate(cells), minlength=size * size).reshape(size, size)
        out += out.T.copy()
    r, o = run[held > 16], owner[held > 16]
    r = np.cumsum(np.diff(r, prepend=r[:1]) != 0)
    for a in range(0, int(r[-1]) + 1 if len(r) else 0, 4096):
        i = slice(*np.searchsorted(r, [a, a + 4096]))
        holds = np.zeros((size, 4096), np.float32)
        holds[o[i], r[i] - a] = 1
        out += holds @ holds.T
    return out


def _verify(words: int, threshold: float):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        data, offsets = utf8(cell.column("text").chunk(0))
        sets = shingle_sets(data, offsets, words)
        sizes = np.array([len(s) for s in sets], float)
        common = shared_counts(sets).astype(float)
        alike = np.triu(common / (sizes[:, None] + sizes - common) >= threshold, 1)
        tile = cell.column("tile").to_numpy()
        if cell.column("a")[0] != cell.column("b")[0]:
            alike &= tile[:, None] != tile
        earlier = cell.column("level")[0].as_py()
        if earlier:  # a pair counts in the first band that it shares
            bands = np.array(cell.column("bands").to_pylist())[:, :earlier]
            for k in range(earlier):
                alike &= bands[:, k, None] != bands[:, k]
        links = Links(cell.column("n").to_numpy())
        links.add(*np.nonzero(alike))
        node = cell.column("node").chunk(0)
        return pa.table({"node": node, "links": links.total, "reach": node.take(pa.array(links.label))})
    return run


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                       threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``kept``, which replace columns of these names.

    Two rows are linked if the Jaccard similarity of their sets of
    ``words``-word grams is at least ``threshold``; words are runs without
    ASCII white space, compared unchanged, and a shorter text is one gram.
    ``class_id`` is the smallest ``key`` that links lead to, the row's own
    included; ``n_links`` counts rows linked directly; ``kept`` marks one row
    of each class, that of the smallest key (null keys come last). A text
    without words (or a null) links with nothing. Equal rows are copies.
    """
    docs = docs.drop("class_id", "n_links", "kept")
    bands, rows = band_plan(threshold, recall)
    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    signed = stored(
        docs.withColumns({"__row": F.monotonically_increasing_id(), "__body": body})
        .mapInArrow(_sign(words, bands, rows), f"{fields}, __row long, __node binary, __bands array<long>"), "signed")
    first = F.min(F.struct(F.col(f"`{key}`").isNull().alias("none"), F.col(f"`{key}`").alias("id"), F.col("__row").alias("row")))
    classes = stored(signed.where("__node is not null").groupBy(F.col("__node").alias("node")).agg(
        F.count(F.lit(1)).alias("n"), first.alias("first"), F.first("__bands").alias("bands")), "classes")

    marks = classes.select("node", F.posexplode("bands").alias("level", "band"))
    busy = (marks.groupBy("level", "band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"))
            .where("n > 1").drop("n"))
    met = stored(marks.join(busy, ["level", "band"]), "met")
    near = stored(connected_components(met.select("node"), met.select(F.col("node").alias("u"), F.col("low").alias("v"))),
                  "near")
    large = near.groupBy("component").count().where(F.col("count") > TOGETHER).select("component")
    by_band = (met.join(near.join(large, "component", "left_semi"), "node")
               .select("node", F.col("band").cast("string").cast("binary").alias("set"), "level"))
    groups = (near.join(large, "component", "left_anti")
              .select("node", F.col("component").alias("set"), F.lit(0).alias("level")).unionByName(by_band))
    bodies = signed.select(F.col("__row").alias("row"), F.coalesce(f"`{text}`", F.lit("")).cast("binary").alias("text"))
    compared = (groups.join(classes.select("node", "n", F.col("first.row").alias("row"), "bands"), "node")
                .join(bodies, "row").drop("row"))
    load = F.greatest(F.lit(1 / TILE_ROWS), F.length("text") / TILE_BYTES)
    found = stored(deal_pairs(stored(compared, "compared"), ["set", "level"], "node", load).groupBy("set", "level", "a", "b")
                   .applyInArrow(_verify(words, threshold), "node binary, links long, reach binary"), "found")

    linked = components_of(classes.select("node"), found).join(classes.select("node", "n", "first"), "node")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    result = stored(linked.join(heads, "component").select(
        F.col("node").alias("__node"), F.col("head.id").alias("class_id"), F.col("head.row").alias("__head"),
        (F.col("links") + F.col("n") - 1).alias("n_links")), "linked")
    return (signed.drop("__bands").join(result, "__node", "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns),
                    F.when(F.col("__node").isNull(), F.col(f"`{key}`")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("__head") == F.col("__row"), F.lit(True)).alias("kept")))
