"""Removal of repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_id(df: DataFrame, columns: Sequence[str] | None = None,
                   key: str = "id") -> DataFrame:
    """Keep one row per ``key``, projecting ``columns`` (plus the key) first.

    Rows that share a key are exact copies in the shop tables (at-least-once
    delivery), so one row per key is the same as one row per distinct
    projected row. ``distinct`` on the projection plans as a hash aggregate
    with map-side combining, where de-duplicating on the key alone would
    need a sort-based ``first`` for every other column. Projecting first
    keeps the shuffle as narrow as the caller's need.
    """
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        df = df.select(*cols)
    return df.distinct()
