"""Link all pairs of vectors of small angle, without leaving any out.

Vectors are dealt into tiles of bounded size, and every two tiles meet in one
task, which compares all their pairs by matrix products in single precision.
These only rule pairs out or in where their rounding can't matter; all others
are decided in double precision on the vectors as they were given.

The comparisons grow with the square of the number of different vectors: at an
angle this wide, cells that find every link hold a large share of all vectors,
so they save nothing. Memory stays bounded, and tasks are independent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pairing import Links, components_of, deal_pairs
from shoplens.llm.scratch import stored

TILE = 1 << 20  # numbers in a tile of few vectors
LARGE_TILE = 1 << 22  # and of many, which are sent to fewer tasks then


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a hash of each vector that can link, and its numbers scaled by a power of two."""
    for batch in batches:
        nodes, bodies = [], []
        for v in batch.column("__vector"):
            v = np.zeros(0) if not v.is_valid else v.values.to_numpy(zero_copy_only=False).astype(float)
            top = np.abs(v).max(initial=0.0)
            fit = np.isfinite(top) and top > 0
            nodes.append(hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest() if fit else None)
            v = np.ldexp(v, -int(np.frexp(top)[1])) if fit else v
            short = v.astype(np.float32)
            bodies.append(None if not fit else b"f" + short.tobytes() if (short == v).all() else b"d" + v.tobytes())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(nodes, pa.binary()), pa.array(bodies, pa.binary()),
             pa.array([0 if b is None else (len(b) - 1) // (4 if b[:1] == b"f" else 8) for b in bodies], pa.int32())],
            [*batch.schema.names[:-1], "__node", "__body", "__size"])


def _numbers(bodies: list[bytes], size: int) -> np.ndarray:
    return np.array([np.frombuffer(b, np.float32 if b[:1] == b"f" else float, offset=1) for b in bodies], float).reshape(-1, size)


def _link(least: float):
    def run(group: pa.Table) -> pa.Table:
        size, first, second = (group.column(c)[0].as_py() for c in ("size", "a", "b"))
        group = group.sort_by("tile")
        tile = group.column("tile").to_numpy()
        v = _numbers(group.column("body").to_pylist(), size)
        norm = np.sqrt((v * v).sum(axis=1))
        c = (v / norm[:, None]).astype(np.float32)
        doubt = (size + 8) * 2.0 ** -23  # more than single precision can be off by
        links = Links(group.column("n").to_numpy())
        split = int(np.searchsorted(tile, second)) if first != second else 0
        for a in range(0, split or len(v), 128):
            stop = min(a + 128, split or len(v))
            start = split or a
            near = c[a:stop] @ c[start:].T
            i, j = np.nonzero(near >= least - doubt)
            close = near[i, j]
            i, j = i + a, j + start
            keep = i < j
            i, j, close = i[keep], j[keep], close[keep]
            good = close > least + doubt
            open_ = np.flatnonzero(~good)
            for s in range(0, len(open_), 1 << 16):
                at = open_[s:s + (1 << 16)]
                p, q = i[at], j[at]
                good[at] = (v[p] * v[q]).sum(axis=1) / (norm[p] * norm[q]) >= least
            links.add(i[good], j[good])
        linked = links.total > 0
        node = group.column("node").combine_chunks()
        return pa.table({"node": node.filter(pa.array(linked)), "links": links.total[linked],
                         "reach": node.take(pa.array(links.label[linked]))})
    return run


def link_similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``rows`` with ``n_links`` and ``component_id``, which replace columns of these names.

    Rows are linked if the cosine of their vectors, in double precision, is at
    least ``least``; equal vectors count as one while comparing.
    ``n_links`` counts the other rows linked directly and ``component_id`` is
    the smallest ``key`` that links lead to, the row's own included. A vector
    that is null, zero or holds null or non-finite numbers links with nothing,
    and vectors of different sizes don't link.
    """
    rows = rows.drop("n_links", "component_id")
    fields = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    named = stored(rows.withColumn("__vector", F.col(f"`{vector}`"))
                   .mapInArrow(_name, f"{fields}, __node binary, __body binary, __size int"), "vectors")
    fit = named.where("__node is not null")
    classes = stored(fit.groupBy(F.col("__node").alias("node")).agg(
        F.count(F.lit(1)).alias("n"), F.min(f"`{key}`").alias("id"), F.first("__body").alias("body"), F.first("__size").alias("size")),
        "classes")
    numbers = classes.agg(F.sum("size")).first()[0] or 0
    tile = min(max(TILE, numbers // 16), max(TILE, LARGE_TILE))
    dealt = deal_pairs(classes.select("node", "n", "body", "size"), ["size"], "node", F.col("size") / tile)
    tiles = numbers // tile + 1
    dealt = dealt.repartition(tiles * (tiles + 1) // 2, "size", "a", "b")  # small in bytes, but not in work
    found = stored(dealt.groupBy("size", "a", "b").applyInArrow(_link(least), "node binary, links long, reach binary"), "found")
    linked = components_of(classes.select("node"), found).join(classes.select("node", "n", "id"), "node")
    heads = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    result = stored(linked.join(heads, "component").select(
        F.col("node").alias("__node"), (F.col("links") + F.col("n") - 1).alias("n_links"), "component_id"), "linked")
    return (named.drop("__body", "__size").join(result, "__node", "left")
            .select(*(F.col(f"`{c}`") for c in rows.columns), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("__node").isNull(), F.col(f"`{key}`")).otherwise(F.col("component_id")).alias("component_id")))
