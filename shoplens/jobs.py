"""One entry point per analysis: ``job(spark, table_dir) -> DataFrame``.

Each reads the shop tables it needs from ``table_dir`` (Parquet files named
after the tables) and returns the analysis as a lazy DataFrame. Jobs that
write tables or run streams keep them under the session's shared checkpoint
folder (see ``shoplens.workspace``), in a folder stable per job and input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    approximate,
    catalog,
    conversion,
    customers,
    demand,
    dimensions,
    engagement,
    event_log,
    funnels,
    history,
    journeys,
    merchandising,
    orders,
    quality,
    reporting,
    retention,
)
from shoplens.sources.snapshots import write_version
from shoplens.sources.tables import ShopTables, table_path
from shoplens.workspace import job_dir, shared_dir


def _t(spark: SparkSession, table_dir) -> ShopTables:
    """Tables of a folder; an already configured ``ShopTables`` (such as a date range) passes through."""
    return table_dir if isinstance(table_dir, ShopTables) else ShopTables(spark, table_dir)


# Catalogue -----------------------------------------------------------------

def item_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.item_categories(_t(spark, table_dir).items)


def items_in_category(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.items_in_category(_t(spark, table_dir).items)


def avg_price_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.avg_price_by_category(_t(spark, table_dir).items)


def price_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.price_buckets(_t(spark, table_dir).items)


def never_purchased_items(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return catalog.never_purchased_items(t.items, t.lines)


# Accounts ------------------------------------------------------------------

def locale_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return customers.locale_counts(_t(spark, table_dir).users)


def email_domains(spark: SparkSession, table_dir: str) -> DataFrame:
    return customers.email_domains(_t(spark, table_dir).users)


def external_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return customers.external_users(_t(spark, table_dir).users)


def new_user_signups(spark: SparkSession, table_dir: str) -> DataFrame:
    return customers.new_user_signups(_t(spark, table_dir).users)


def buyer_share(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return customers.buyer_share(t.users, t.purchases)


def top_repeat_buyers(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return customers.top_repeat_buyers(t.users, t.purchases)


def reorder_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return customers.reorder_frequency(t.users, t.purchases)


def signup_to_first_order(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return customers.signup_to_first_order(t.users, t.purchases)


def revenue_by_language(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return customers.revenue_by_language(t.users, t.purchases, t.lines)


# Orders --------------------------------------------------------------------

def orders_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.orders_per_day(_t(spark, table_dir).purchases)


def avg_items_per_order(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return orders.avg_items_per_order(t.purchases, t.lines)


def order_value_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return orders.order_value_per_user(t.purchases, t.lines)


def category_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return orders.category_sales(t.lines, t.items)


def item_purchase_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return orders.item_purchase_counts(t.lines, t.items)


def category_daily_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return orders.category_daily_revenue(t.purchases, t.lines, t.items)


def guest_order_share_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.guest_order_share_daily(_t(spark, table_dir).purchases)


def repeat_purchase_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.repeat_purchase_gaps(_t(spark, table_dir).purchases)


def monthly_order_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.monthly_order_cohorts(_t(spark, table_dir).purchases)


def denormalize_line_items(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    target = job_dir(spark, "denormalized_line_items", t.source)
    return reporting.denormalize_line_items(t.lines, t.items, target)


def load_shop_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    target = job_dir(spark, "shop_tables", table_dir)
    return reporting.load_shop_tables(spark, table_dir, target)


def attribute_orders_to_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return demand.attribute_orders_to_sessions(t.purchases, t.lines, t.events)


def bought_together_items(spark: SparkSession, table_dir: str) -> DataFrame:
    return demand.bought_together_items(_t(spark, table_dir).lines)


def out_of_stock_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return demand.out_of_stock_demand(t.history, t.events)


# Stored dimensions ---------------------------------------------------------

def item_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return write_version(dimensions.item_versions(t.items, t.history), job_dir(spark, "item_versions", t.source))


def merge_duplicate_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    accounts = write_version(dimensions.account_customers(t.users), job_dir(spark, "account_customers", t.source))
    return dimensions.merge_duplicate_accounts(accounts, t.users, t.purchases, t.lines)


def customer_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return write_version(dimensions.customer_events(t.events, t.users),
                                  job_dir(spark, "customer_events", t.source), partition="event_date")


# Event log -----------------------------------------------------------------

def event_names(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_names(_t(spark, table_dir).events)


def event_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_counts(_t(spark, table_dir).events)


def event_user_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_user_counts(_t(spark, table_dir).events)


def event_time_range(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_time_range(_t(spark, table_dir).events)


def session_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.session_timeline(_t(spark, table_dir).events)


def session_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.session_profile(_t(spark, table_dir).events)


def view_event_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.view_event_reconciliation(_t(spark, table_dir).events)


def event_log_quality_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_log_quality_daily(_t(spark, table_dir).events)


def bot_session_detection(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.bot_session_detection(_t(spark, table_dir).events)


def session_user_backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.session_user_backfill(_t(spark, table_dir).events)


def hourly_traffic_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.hourly_traffic_profile(_t(spark, table_dir).events)


def arrival_lateness_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.arrival_lateness_profile(_t(spark, table_dir).events)


def event_transition_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.event_transition_counts(_t(spark, table_dir).events)


def sample_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_log.sample_sessions(_t(spark, table_dir).events)


def quarantine_web_events(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming.ingest import quarantined_web_events
    return quarantined_web_events(spark, table_path(table_dir, "web_events"),
                                  job_dir(spark, "web_event_ingest", table_dir))


def referential_integrity_report(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return quality.referential_integrity_report(t.users, t.items, t.purchases, t.lines, t.events, t.history)


# Engagement and retention --------------------------------------------------

def viewer_share(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return engagement.viewer_share(t.events, t.users)


def daily_item_views(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return engagement.daily_item_views(t.events, t.users)


def distinct_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.distinct_viewers(_t(spark, table_dir).events)


def event_calendar(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.operators.calendar import event_calendar as calendar
    return calendar(_t(spark, table_dir).events, "event_time")


def rolling_distinct_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.rolling_distinct_viewers(_t(spark, table_dir).events)


def monthly_distinct_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.monthly_distinct_viewers(_t(spark, table_dir).events)


def viewers_by_locale(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return engagement.viewers_by_locale(t.events, t.users)


def own_calendar_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.own_calendar_report(_t(spark, table_dir).events)


def segmented_viewer_report(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return engagement.segmented_viewer_report(t.events, t.users)


def weekly_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.weekly_active_users(_t(spark, table_dir).events)


def user_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    return retention.user_cohorts(_t(spark, table_dir).events)


def next_day_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return retention.next_day_retention(_t(spark, table_dir).events)


def cohort_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return retention.cohort_retention(_t(spark, table_dir).events)


def approx_daily_distinct_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.approx_daily_distinct_viewers(_t(spark, table_dir).events)


def approx_rolling_distinct_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    return engagement.approx_rolling_distinct_viewers(_t(spark, table_dir).events)


def approx_session_length_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return approximate.approx_session_length_quantiles(_t(spark, table_dir).events)


def approx_top_viewed_items(spark: SparkSession, table_dir: str) -> DataFrame:
    return approximate.approx_top_viewed_items(_t(spark, table_dir).events)


def top_viewed_items_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return approximate.top_viewed_items_daily(_t(spark, table_dir).events)


# Funnels -------------------------------------------------------------------

def session_login_times(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.session_login_times(_t(spark, table_dir).events)


def login_success_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.login_success_rate(_t(spark, table_dir).events)


def login_success_by_week(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.login_success_by_week(_t(spark, table_dir).events)


def login_success_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.login_success_by_day(_t(spark, table_dir).events)


def view_to_cart_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.view_to_cart_daily(_t(spark, table_dir).events)


def view_to_cart_by_user(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.view_to_cart_by_user(_t(spark, table_dir).events)


def view_to_cart_average(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.view_to_cart_average(_t(spark, table_dir).events)


def view_to_cart_rolling(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.view_to_cart_rolling(_t(spark, table_dir).events)


def checkout_funnel_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.checkout_funnel_daily(_t(spark, table_dir).events)


def cart_abandonment_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    return funnels.cart_abandonment_daily(_t(spark, table_dir).events)


def session_funnel_by_locale(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return funnels.session_funnel_by_locale(t.events, t.users)


def abandoned_cart_items(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.abandoned_cart_items(t.events, t.items)


def session_exit_items(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.session_exit_items(t.events, t.items)


def price_band_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.price_band_conversion(t.events, t.items, t.purchases, t.lines)


def first_view_to_order_days(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.first_view_to_order_days(t.events, t.items, t.purchases, t.lines)


def category_funnel_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.category_funnel_daily(t.events, t.items, t.purchases, t.lines)


# Change log ----------------------------------------------------------------

def availability_at_order(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return history.availability_at_order(t.purchases, t.lines, t.history)


def price_at_order(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return history.price_at_order(t.purchases, t.lines, t.history)


def line_price_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return history.line_price_audit(t.purchases, t.lines, t.history)


def field_change_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return t.in_range(history.field_change_audit(t.history), "changed_timestamp")


def list_price_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return t.in_range(history.list_price_changes(t.history), "changed_timestamp")


def item_price_elasticity(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return merchandising.item_price_elasticity(t.history, t.purchases, t.lines)


def current_item_state(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return write_version(history.current_item_state(t.items, t.history), job_dir(spark, "current_items", t.source))


def staff_edit_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return history.staff_edit_activity(t.in_range(t.history, "changed_timestamp"))


# Conversion and profiles ---------------------------------------------------

def editor_attributed_item_views(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return conversion.editor_attributed_item_views(t.events, t.users, t.history)


def editor_attributed_item_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return conversion.editor_attributed_item_conversion(t.lines, t.items, t.events, t.users, t.history)


def item_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return conversion.item_conversion(t.lines, t.items, t.events)


def item_performance_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return conversion.item_performance_summary(t.items, t.events, t.lines)


def user_activity_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir)
    return conversion.user_activity_summary(t.users, t.events, t.purchases, t.lines)


# Journeys ------------------------------------------------------------------

def user_sessions_by_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    return journeys.user_sessions_by_gap(_t(spark, table_dir).events)


def shared_session_account_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    shared_dir(spark)  # the component search checkpoints each round
    return journeys.shared_session_account_groups(_t(spark, table_dir).events)


# Streams -------------------------------------------------------------------

def ingest_web_events(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming.ingest import ingest_web_events as ingest
    return ingest(spark, table_path(table_dir, "web_events"), job_dir(spark, "web_event_ingest", table_dir))


def stream_event_counts_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming import reports
    return reports.stream_event_counts_hourly(spark, table_path(table_dir, "web_events"),
                                              job_dir(spark, "stream_event_counts_hourly", table_dir))


def stream_item_views_sliding(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming import reports
    return reports.stream_item_views_sliding(spark, table_path(table_dir, "web_events"),
                                             job_dir(spark, "stream_item_views_sliding", table_dir))


def stream_user_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming import stateful
    return stateful.stream_user_sessions(spark, table_path(table_dir, "web_events"),
                                         job_dir(spark, "stream_user_sessions", table_dir))


def stream_login_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming import stateful
    return stateful.stream_login_funnel(spark, table_path(table_dir, "web_events"),
                                        job_dir(spark, "stream_login_funnel", table_dir))


def daily_metrics_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.streaming.metrics import refresh_daily_metrics
    return refresh_daily_metrics(spark, table_path(table_dir, "web_events"), table_path(table_dir, "purchases"),
                                 table_path(table_dir, "line_items"),
                                 job_dir(spark, "daily_metrics", table_dir))


def shop_report_bundle(spark: SparkSession, table_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    from shoplens.bundle import write_shop_reports
    job = f"shop_reports/{start or 'first'}_{end or 'last'}"
    return write_shop_reports(spark, table_dir, job_dir(spark, job, table_dir), start, end)


# Models --------------------------------------------------------------------

def order_volume_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.models.forecast import order_volume_forecast as forecast
    return forecast(_t(spark, table_dir).purchases)


def return_propensity_model(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.models.propensity import return_propensity
    t = _t(spark, table_dir)
    shared_dir(spark)
    return return_propensity(t.events, t.purchases, t.users)


def purchase_propensity_model(spark: SparkSession, table_dir: str) -> DataFrame:
    from shoplens.models.propensity import purchase_propensity
    t = _t(spark, table_dir)
    shared_dir(spark)
    return purchase_propensity(t.events, t.items)


def recommend_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten new items per buyer; how many were bought in the held-out orders is stored beside them, in ``hits``."""
    from shoplens.models import recommend
    t = _t(spark, table_dir)
    folder = job_dir(spark, "recommended_items", t.source)  # also sets the folder for checkpoints
    earlier, held_out = recommend.split_orders(t.purchases, t.lines)
    listed = write_version(recommend.recommend_items(earlier, t.items), f"{folder}/items")
    popular = recommend.popular_items(earlier, t.items)
    write_version(recommend.count_hits(listed, held_out, "score").unionByName(
        recommend.count_hits(popular, held_out, "popularity")), f"{folder}/hits")
    return listed
