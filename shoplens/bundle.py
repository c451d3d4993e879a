"""Run every batch analysis for a date range and write each to its own folder."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens import jobs
from shoplens.sources.tables import ShopTables
from shoplens.workspace import shared_dir

AT_ONCE = 6  # reports that share the cluster, so that one's last tasks and planning don't leave it idle

# Batch analyses written by the bundle; jobs that write their own tables or run streams are separate.
REPORTS = (
    "item_categories", "items_in_category", "avg_price_by_category", "price_buckets",
    "never_purchased_items", "locale_counts", "email_domains", "external_users", "new_user_signups",
    "buyer_share", "top_repeat_buyers", "reorder_frequency", "signup_to_first_order",
    "revenue_by_language", "orders_per_day", "avg_items_per_order", "order_value_per_user",
    "category_sales", "item_purchase_counts", "category_daily_revenue", "guest_order_share_daily",
    "repeat_purchase_gaps", "monthly_order_cohorts", "event_names", "event_counts", "event_user_counts",
    "event_time_range", "session_profile", "view_event_reconciliation", "event_log_quality_daily",
    "bot_session_detection", "event_transition_counts", "referential_integrity_report", "viewer_share",
    "daily_item_views", "distinct_viewers", "event_calendar", "rolling_distinct_viewers",
    "monthly_distinct_viewers", "viewers_by_locale", "weekly_active_users", "user_cohorts",
    "next_day_retention", "cohort_retention", "session_login_times", "login_success_rate",
    "login_success_by_week", "login_success_by_day", "view_to_cart_daily", "view_to_cart_average",
    "view_to_cart_rolling", "checkout_funnel_daily", "cart_abandonment_daily", "availability_at_order",
    "price_at_order", "line_price_audit", "field_change_audit", "list_price_changes",
    "current_item_state", "staff_edit_activity", "editor_attributed_item_views",
    "editor_attributed_item_conversion", "item_conversion", "item_performance_summary",
    "user_activity_summary", "user_sessions_by_gap", "top_viewed_items_daily",
    "session_timeline", "session_user_backfill", "shared_session_account_groups", "sample_sessions",
    "approx_daily_distinct_viewers", "approx_rolling_distinct_viewers", "approx_session_length_quantiles",
    "approx_top_viewed_items", "session_funnel_by_locale", "item_price_elasticity", "abandoned_cart_items",
    "category_funnel_daily", "session_exit_items", "hourly_traffic_profile", "price_band_conversion",
    "first_view_to_order_days", "order_volume_forecast", "return_propensity_model", "purchase_propensity_model",
    "arrival_lateness_profile", "attribute_orders_to_sessions", "bought_together_items", "out_of_stock_demand",
    "segmented_viewer_report", "view_to_cart_by_user", "own_calendar_report", "item_versions",
    "merge_duplicate_accounts", "customer_event_table", "recommend_items",
)


def write_shop_reports(spark: SparkSession, table_dir: str, target_dir: str, start: str | None = None,
                       end: str | None = None, reports=REPORTS) -> DataFrame:
    """Write each analysis over the tables limited to ``start``..``end`` to ``target_dir/<name>``.

    Every report is one distributed write, and a few are written at once.
    Returns one row per report with its folder and row count.
    """
    tables = ShopTables(spark, table_dir, start, end)
    shared_dir(spark)  # set once, before reports ask for it at the same time

    def write(name: str) -> tuple[str, str, int]:
        out = os.path.join(target_dir, name)
        getattr(jobs, name)(spark, tables).write.mode("overwrite").parquet(out)
        return name, out, spark.read.parquet(out).count()  # from file footers

    with ThreadPoolExecutor(AT_ONCE) as pool:
        rows = list(pool.map(write, reports))
    return spark.createDataFrame(rows, "report string, path string, rows long")
