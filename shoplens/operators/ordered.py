"""Ordered scans within a key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. ``ordered_scan`` partitions by ``(key, bucket)`` instead, where the
bucket is a coarse function of the ordering (normally the calendar date of a
timestamp). Each bucket is scanned on its own; a small per-bucket summary --
row count, first row, last row, last non-null value -- is then scanned per
key in bucket order, which is cheap because a key has at most one summary row
per bucket. Joining the summaries back supplies each bucket with what came
before it. The result is exactly what a single ordered scan per key gives.

The input is read and shuffled once: rows and summaries come from the same
exchange. Spark shares it only if both sides ask for the same columns, so a row
travels as one struct that is taken apart behind the exchange. Select the
columns that you need before the scan, not after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__os_bucket"


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column, *, seq: str | None = None,
                 prev: Mapping[str, str] | None = None,
                 next: Mapping[str, str] | None = None,
                 carry: Mapping[str, str] | None = None) -> DataFrame:
    """Add positional columns computed over rows ordered within ``keys``.

    Parameters
    ----------
    keys:   partition columns; must not be NULL.
    order:  ascending sort columns (NULLs first); together with ``keys`` they
            should identify a row, otherwise ties are broken arbitrarily.
    bucket: a non-NULL expression that never decreases along ``order``, such
            as ``to_date(event_time)`` when ``order`` starts with event_time.
    seq:    name of a 1-based position column.
    prev:   ``{output: column}`` -- the column's value on the previous row.
    next:   ``{output: column}`` -- the column's value on the next row.
    carry:  ``{output: column}`` -- the last non-NULL value of the column
            among strictly earlier rows.
    """
    prev, nxt, carry = dict(prev or {}), dict(next or {}), dict(carry or {})
    row = F.col("__os_row")

    def picked(columns: Mapping[str, str]) -> Column:
        return F.struct(*[row[c].alias(o) for o, c in columns.items()])

    pk = [f"__os_key{i}" for i in range(len(keys))]
    d = df.select(*[F.col(k).alias(o) for o, k in zip(pk, keys)], bucket.alias(_B),
                  F.struct(*[F.col(c) for c in df.columns]).alias("__os_row"))
    for c in (*pk, _B):
        d = d.where(F.col(c).isNotNull())  # the join below asks for it, but would push the filter down one side only
    # Always true, but Spark can't tell, so it takes whole rows from the exchange on both sides.
    d = d.repartition(*pk, _B).withColumn("__os_row", F.when(F.spark_partition_id() >= 0, row))
    w_in = Window.partitionBy(*pk, _B).orderBy(*[row[c].asc_nulls_first() for c in order])
    before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    ordkey = F.struct(*[row[c] for c in order])

    # Within a bucket, then of the whole bucket, then what the buckets before or after it hand over.
    inner: dict[str, Column] = {}
    whole: dict[str, Column] = {"__os_n": F.count(row)}
    w_b = Window.partitionBy(*pk).orderBy(_B)
    w_b_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    handoff: dict[str, Column] = {}
    final: dict[str, Column] = {}
    if seq:
        inner["__os_rn"] = F.row_number().over(w_in)
        handoff["__os_offset"] = F.coalesce(F.sum("__os_n").over(w_b_before), F.lit(0))
        final[seq] = (F.col("__os_offset") + F.col("__os_rn")).cast("long")
    if prev:
        inner["__os_prev_in"] = F.lag(picked(prev)).over(w_in)
        whole["__os_last"] = F.max_by(picked(prev), ordkey)
        handoff["__os_prev_b"] = F.lag("__os_last").over(w_b)
        final |= {o: F.coalesce("__os_prev_in", "__os_prev_b")[o] for o in prev}
    if nxt:
        inner["__os_next_in"] = F.lead(picked(nxt)).over(w_in)
        whole["__os_first"] = F.min_by(picked(nxt), ordkey)
        handoff["__os_next_b"] = F.lead("__os_first").over(w_b)
        final |= {o: F.coalesce("__os_next_in", "__os_next_b")[o] for o in nxt}
    for o, c in carry.items():
        inner[f"__os_carry_in_{o}"] = F.last(row[c], ignorenulls=True).over(before)
        whole[f"__os_last_{o}"] = F.max_by(row[c], F.when(row[c].isNotNull(), ordkey))
        handoff[f"__os_carry_b_{o}"] = F.last(f"__os_last_{o}", ignorenulls=True).over(w_b_before)
        final[o] = F.coalesce(f"__os_carry_in_{o}", f"__os_carry_b_{o}")

    summary = d.groupBy(*pk, _B).agg(*[v.alias(k) for k, v in whole.items()])
    summary = summary.select(*pk, _B, *[v.alias(k) for k, v in handoff.items()])
    both = d.withColumns(inner).join(summary, [*pk, _B])
    return both.select(*[row[c].alias(c) for c in df.columns if c not in final], *[v.alias(k) for k, v in final.items()])
