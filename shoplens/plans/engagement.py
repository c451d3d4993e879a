"""Viewing analyses: viewer shares, daily views and trailing distinct viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import sunday_week_start
from shoplens.functions.numbers import rounded_ratio
from shoplens.functions.text import STAFF_DOMAIN, clean_name, is_customer_address, is_suffix_customer_address
from shoplens.operators.calendar import event_calendar
from shoplens.operators.trailing import covered_days, trailing_distinct
from shoplens.operators.windows import sum_over_windows
from shoplens.plans.common import distinct_events, named


def view_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, view date) of view_item events; anonymous views keep a NULL user."""
    return named(events, "view_item").select("user_id", F.to_date("event_time").alias("d")).distinct()


def viewer_share(events: DataFrame, users: DataFrame, staff: str = STAFF_DOMAIN) -> DataFrame:
    """Percent of active customers (any event) that viewed an item, to 2 places."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.max(F.when(clean_name("event_name") == "view_item", 1).otherwise(0)).alias("viewed")))
    customers = users.where(is_customer_address("email_address", staff)).select(F.col("id").alias("user_id"))
    active = per_user.join(customers, "user_id", "left_semi")
    agg = active.agg(F.count(F.lit(1)).alias("n"), F.sum("viewed").alias("v"))
    return agg.select(rounded_ratio("v", "n", places=2, scale=100).alias("percent_user_view_item"))


def daily_item_views(events: DataFrame, users: DataFrame, staff: str = STAFF_DOMAIN) -> DataFrame:
    """View events (not viewers) of customers per day, staff dropped by address suffix.

    Views are counted per (user, day) before meeting the accounts, so a
    heavy viewer contributes one row per day to the join.
    """
    v = distinct_events(named(events, "view_item").where(F.col("user_id").isNotNull()),
                        ["user_id", "event_time"])
    per_user_day = v.groupBy("user_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"))
    customers = users.where(is_suffix_customer_address("email_address", staff)).select(F.col("id").alias("user_id"))
    kept = per_user_day.join(customers, "user_id", "left_semi")
    return kept.groupBy("event_date").agg(F.sum("n").cast("long").alias("item_viewed"))


def distinct_viewers(events: DataFrame) -> DataFrame:
    """Distinct accounts that ever logged a view_item event, staff included; one row."""
    return named(events, "view_item").agg(F.countDistinct("user_id").alias("user_view_item"))


def rolling_distinct_viewers(events: DataFrame, days: int = 7, out: str = "total_user_view_item",
                             calendar: DataFrame | None = None) -> DataFrame:
    """Distinct viewers over the trailing ``days`` for each calendar day of the log.

    Report days are the log's calendar days whose window holds a view;
    windows with only anonymous views report 0. A ``calendar`` of windows
    (``ds``, ``day_before``) takes the place of these days, and adds its
    ``day_before`` to the rows: views dated after it and up to ``ds`` count.
    """
    vd = view_days(events)
    if calendar is not None:
        return sum_over_windows(calendar, vd, vd.select("d").distinct(), entity="user_id", sums=(), out=out)
    cal = event_calendar(events, "event_time").select("ds")
    counts = trailing_distinct(vd.where(F.col("user_id").isNotNull()), entity="user_id",
                               day="d", days=days, out=out)
    report = covered_days(vd, "d", days).join(cal, "ds", "left_semi")
    return (report.join(counts, "ds", "left")
            .select("ds", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)))


def monthly_distinct_viewers(events: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Distinct viewers over the trailing 30 days for each calendar day, or over the windows of a ``calendar``."""
    return rolling_distinct_viewers(events, days=30, calendar=calendar)


def viewers_by_locale(events: DataFrame, users: DataFrame, days: int = 7) -> DataFrame:
    """Trailing-window distinct viewers per calendar day and account locale."""
    vd = view_days(events).where(F.col("user_id").isNotNull())
    u = users.select(F.col("id").alias("user_id"), "locale")
    with_locale = vd.join(u, "user_id")
    counts = trailing_distinct(with_locale, entity="user_id", day="d", days=days,
                               group=["locale"], out="total_user_view_item")
    cal = event_calendar(events, "event_time").select("ds")
    return counts.join(cal, "ds", "left_semi").select("ds", "locale", "total_user_view_item")


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct signed-in users and viewers per Sunday-first week."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy(sunday_week_start("event_time").alias("week_start"), "user_id")
                .agg(F.max(F.when(clean_name("event_name") == "view_item", 1).otherwise(0)).alias("viewed")))
    return per_user.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("viewed").cast("long").alias("viewers"))


def approx_daily_distinct_viewers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing accounts per day (about 1% error)."""
    v = named(events, "view_item").where(F.col("user_id").isNotNull())
    return v.groupBy(F.to_date("event_time").alias("view_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_viewers"))


def approx_rolling_distinct_viewers(events: DataFrame, days: int = 7, lg_k: int = 14) -> DataFrame:
    """Trailing-window distinct viewers from daily HLL sketches merged per window.

    One sketch per day (a few kilobytes) is built from the views where they
    are read, so no view is shuffled; anonymous views add nothing to it. Each
    report day unions the sketches of its window. Sketches are mergeable, so
    a day's sketch can be stored and reused as the log grows.
    """
    sketches = named(events, "view_item").groupBy(F.to_date("event_time").alias("d")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    spread = sketches.select(F.explode(F.sequence("d", F.date_add("d", days - 1))).alias("ds"), "sk")
    merged = spread.groupBy("ds").agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("long").alias("approx_total_user_view_item"))
    return merged.join(event_calendar(events, "event_time").select("ds"), "ds", "left_semi")


def month_ends(events: DataFrame) -> DataFrame:
    """A report calendar (ds, day_before) of the last day of each month of the log and that of the month before."""
    months = event_calendar(events, "event_time").select(F.last_day("ds").alias("ds")).distinct()
    return months.select("ds", F.date_sub(F.trunc("ds", "month"), 1).alias("day_before"))


def segmented_viewer_report(events: DataFrame, users: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Distinct viewing accounts per report day, split by language and by month of sign-up.

    ``calendar`` lists report days ``ds``, each with a ``day_before``: views
    dated after that and up to ``ds`` count, so windows may overlap or leave
    gaps. By default there is one for each month.
    """
    calendar = month_ends(events) if calendar is None else calendar.select("ds", "day_before").distinct()
    days = calendar.where("day_before < ds").select("ds", "day_before", F.explode(
        F.sequence(F.date_add("day_before", 1), "ds")).alias("d"))
    seen = view_days(events).where("user_id is not null").join(days, "d").select("ds", "day_before", "user_id").distinct()
    segments = users.select(F.col("id").alias("user_id"), F.explode(F.create_map(
        F.lit("language"), F.substring_index("locale", "_", 1),
        F.lit("signup_month"), F.date_format("created_timestamp", "yyyy-MM"))).alias("segment_by", "segment"))
    return seen.join(segments, "user_id").groupBy("ds", "segment_by", "segment").agg(F.count_distinct("user_id").alias("viewers"))
