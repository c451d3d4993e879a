"""Small building blocks shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import clean_name
from shoplens.operators.dedup import distinct_by_id


def distinct_lines(lines: DataFrame, columns=("order_id", "item_id", "price")) -> DataFrame:
    """Order lines with repeated deliveries (same line id) kept once."""
    return distinct_by_id(lines, list(columns))


def distinct_events(events: DataFrame, columns=None) -> DataFrame:
    """Clickstream rows with repeated deliveries (same event id) kept once."""
    return distinct_by_id(events, list(columns) if columns is not None else None)


def named(events: DataFrame, *names: str) -> DataFrame:
    """Events whose trimmed, lower-cased name is one of ``names``."""
    return events.where(clean_name("event_name").isin(*names))


def line_totals_per_order(lines: DataFrame) -> DataFrame:
    """``(order_id, order_total, line_count)``; NULL prices are skipped in the total."""
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("order_total"),
        F.count(F.lit(1)).alias("line_count"))
