"""Readers for the shop tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` under ``table_dir``: ``<dir>/<name>.parquet``."""
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


class ShopTables:
    """Lazy accessors for the six shop tables of one folder.

    With ``start`` and/or ``end`` (ISO dates, both included) the activity
    tables are limited to that date range: clickstream events by event
    date, orders by order date and order lines to those orders. The change
    log keeps everything up to ``end``, because the value in force on an
    order may have been set long before ``start``; reports on the changes
    themselves apply ``in_range`` to their result. Accounts and the
    catalogue are reference data and stay whole.
    """

    def __init__(self, spark: SparkSession, table_dir: str, start: str | None = None,
                 end: str | None = None):
        self.spark = spark
        self.table_dir = table_dir
        self.start = start
        self.end = end

    @property
    def source(self) -> str:
        """A name for these tables, which tells date ranges apart."""
        return f"{self.table_dir}?{self.start or ''}..{self.end or ''}" if self.start or self.end else self.table_dir

    def in_range(self, df: DataFrame, ts: str, since_start: bool = True) -> DataFrame:
        """Rows of ``df`` whose time ``ts`` is in the date range; also earlier ones without ``since_start``."""
        d = F.to_date(F.col(ts))
        if self.start and since_start:
            df = df.where(d >= F.lit(self.start).cast("date"))
        if self.end:
            df = df.where(d <= F.lit(self.end).cast("date"))
        return df

    def _read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.table_dir, name)
        if not (self.start or self.end):
            return df
        if name == "web_events":
            return self.in_range(df, "event_time")
        if name == "purchases":
            return self.in_range(df, "created_timestamp")
        if name == "item_field_history":
            return self.in_range(df, "changed_timestamp", since_start=False)
        if name == "line_items":
            orders = self.in_range(read_table(self.spark, self.table_dir, "purchases"), "created_timestamp")
            return df.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        return df

    @property
    def users(self) -> DataFrame:
        return self._read("users")

    @property
    def items(self) -> DataFrame:
        return self._read("catalog_items")

    @property
    def purchases(self) -> DataFrame:
        return self._read("purchases")

    @property
    def lines(self) -> DataFrame:
        return self._read("line_items")

    @property
    def events(self) -> DataFrame:
        return self._read("web_events")

    @property
    def history(self) -> DataFrame:
        return self._read("item_field_history")
