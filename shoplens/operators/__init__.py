"""Reusable DataFrame operators.

Each operator is a composition of built-in Spark operations. The ones that
walk rows in order (``ordered_scan`` and the operators built on it) split
every key by a calendar bucket, so a single hot key -- a crawler session, a
best-selling item, a heavy buyer -- is spread over many tasks instead of
landing in one.
"""
from shoplens.operators.components import connected_components
from shoplens.operators.dedup import distinct_by_id
from shoplens.operators.ordered import ordered_scan

__all__ = [
    "connected_components",
    "distinct_by_id",
    "ordered_scan",
]
