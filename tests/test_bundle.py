"""The report bundle over a date range."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from shoplens import bundle, jobs
from shoplens.functions.numbers import parse_decimal, parses_as_decimal
from shoplens.functions.text import email_domain


def test_reports_of_a_month_equal_the_month_of_full_reports(spark, sf001, tmp_path):
    names = ("price_at_order", "availability_at_order", "list_price_changes", "session_timeline", "orders_per_day")
    out = bundle.write_shop_reports(spark, sf001, str(tmp_path), "2024-09-01", "2024-09-30", names).collect()
    assert [r.report for r in out] == list(names)
    for r in out:
        assert r.rows == spark.read.parquet(r.path).count() > 0
    orders = spark.read.parquet(os.path.join(sf001, "purchases.parquet")).where(
        F.to_date("created_timestamp").between("2024-09-01", "2024-09-30")).select(F.col("id").alias("order_id"))
    for name in ("price_at_order", "availability_at_order"):
        full = getattr(jobs, name)(spark, sf001).join(orders, "order_id", "left_semi")
        part = spark.read.parquet(str(tmp_path / name)).select(*full.columns)
        assert part.exceptAll(full).count() == full.exceptAll(part).count() == 0
    changes = jobs.list_price_changes(spark, sf001).where(F.to_date("changed_timestamp").between("2024-09-01", "2024-09-30"))
    part = spark.read.parquet(str(tmp_path / "list_price_changes")).select(*changes.columns)
    assert part.exceptAll(changes).count() == changes.exceptAll(part).count() == 0


def test_stored_tables_can_be_reports_of_a_date_range(spark, data_root, tmp_path):
    names = ("item_versions", "merge_duplicate_accounts", "customer_event_table", "current_item_state")
    out = bundle.write_shop_reports(spark, os.path.join(data_root, "odd"), str(tmp_path), "2024-09-01", "2024-09-30", names).collect()
    assert [r.report for r in out] == list(names) and all(r.rows > 0 for r in out)
    days = spark.read.parquet(str(tmp_path / "customer_event_table")).agg(F.min("event_date"), F.max("event_date")).first()
    assert "2024-09-01" <= str(days[0]) <= str(days[1]) <= "2024-09-30"


def test_reports_are_written_at_the_same_time(spark, sf001, tmp_path, monkeypatch):
    """Each report waits until the other one has begun, too."""
    both = threading.Barrier(2)
    for name in ("event_names", "orders_per_day"):
        monkeypatch.setattr(jobs, name, lambda spark, tables: both.wait(60) is not None and spark.range(3))
    out = bundle.write_shop_reports(spark, sf001, str(tmp_path), reports=("event_names", "orders_per_day")).collect()
    assert [(r.report, r.rows) for r in out] == [("event_names", 3), ("orders_per_day", 3)]


def test_bundle_names_every_batch_analysis_once():
    assert len({*bundle.REPORTS}) == len(bundle.REPORTS)
    assert all(callable(getattr(jobs, name)) for name in bundle.REPORTS)


@pytest.mark.parametrize(("text", "parses"), [("12.50", True), (" 7 ", True), ("12345678901234.00", False), ("12,50", False), (None, None)])
def test_prices_that_do_not_fit_do_not_parse(spark, text, parses):
    row = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t").alias("v"), parses_as_decimal("t").alias("ok")).first()
    assert row.ok is parses and (row.v is not None) == bool(parses)


def test_addresses_are_trimmed_of_all_white_space(spark):
    row = spark.createDataFrame([("\t Ann@Shop.example \r\n",)], "e string").select(email_domain("e").alias("d")).first()
    assert row.d == "shop.example"
