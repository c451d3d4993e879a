"""Clickstream audits: event names, sessions and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import EVENT_NAMES, clean_name
from shoplens.operators.ordered import ordered_scan
from shoplens.plans.common import distinct_events


def event_names(events: DataFrame) -> DataFrame:
    """Distinct event names exactly as logged; case and spaces matter, NULL is one row."""
    return events.select("event_name").distinct()


def event_counts(events: DataFrame) -> DataFrame:
    """Events per name as logged, repeated deliveries once."""
    return (distinct_events(events, ["event_name"]).groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("rowz")))


def event_user_counts(events: DataFrame) -> DataFrame:
    """Distinct signed-in users per name as logged; names logged anonymously get 0."""
    return events.groupBy("event_name").agg(F.countDistinct("user_id").alias("users"))


def event_time_range(events: DataFrame) -> DataFrame:
    """Earliest and latest event time; one row, NULLs for an empty log."""
    return events.agg(F.min("event_time").alias("min_event_time"),
                      F.max("event_time").alias("max_event_time"))


def session_timeline(events: DataFrame) -> DataFrame:
    """Events of each session in time order (ties by id), numbered from 1.

    Events without a session are left out. The numbering splits each
    session by day, so a crawler session that spans the whole log is spread
    over as many tasks as it has days.
    """
    e = distinct_events(events, ["user_id", "session_id", "event_name", "event_time", "item_id"]) \
        .where(F.col("session_id").isNotNull())
    s = ordered_scan(e, keys=["session_id"], order=["event_time", "id"],
                     bucket=F.date_trunc("hour", "event_time"), seq="seq")
    return s.select("session_id", "seq", "id", "user_id", "event_name", "event_time", "item_id")


def session_profile(events: DataFrame) -> DataFrame:
    """Per session (NULL is one): events, distinct cleaned names and three 0/1 flags."""
    e = distinct_events(events, ["session_id", "event_name"]).withColumn("n", clean_name("event_name"))

    def flag(name: str):
        return F.max(F.when(F.col("n") == name, 1).otherwise(0)).cast("int")

    return e.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("n").alias("unique_events"),
        flag("login_success").alias("logged_in"),
        flag("item_view").alias("saw_item_view"),
        flag("view_item").alias("saw_view_item"))


def view_event_reconciliation(events: DataFrame) -> DataFrame:
    """Per day: how the two view names differ in volume, anonymity and co-occurrence.

    Events are first reduced to one row per (day, session) with counts and
    flags, so the crawler session costs one row per day in the final step.
    """
    e = (distinct_events(events, ["user_id", "session_id", "event_name", "event_time"])
         .withColumn("n", clean_name("event_name"))
         .where(F.col("n").isin("view_item", "item_view")))
    vi = F.col("n") == "view_item"
    iv = F.col("n") == "item_view"
    anon = F.col("user_id").isNull()
    per_session = e.groupBy(F.to_date("event_time").alias("event_date"), "session_id").agg(
        F.count_if(vi).alias("vi"), F.count_if(iv).alias("iv"),
        F.count_if(vi & anon).alias("via"), F.count_if(iv & anon).alias("iva"))
    both = F.col("session_id").isNotNull() & (F.col("vi") > 0) & (F.col("iv") > 0)
    return per_session.groupBy("event_date").agg(
        F.sum("vi").cast("long").alias("view_item_events"),
        F.sum("iv").cast("long").alias("item_view_events"),
        F.sum("via").cast("long").alias("view_item_anonymous"),
        F.sum("iva").cast("long").alias("item_view_anonymous"),
        F.count_if(both).alias("sessions_with_both"))


def event_log_quality_daily(events: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per day of arrival: stored rows, repeats, late and early rows, bad names, missing sessions."""
    late = F.col("received_time") > F.col("event_time") + F.make_dt_interval(mins=F.lit(late_after_minutes))
    bad = F.col("event_name").isNull() | ~F.col("event_name").isin(*EVENT_NAMES)
    per_id = events.groupBy(F.to_date("received_time").alias("received_date"), "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("received_time") < F.col("event_time")).alias("early"),
        F.count_if(bad).alias("bad"),
        F.count_if(F.col("session_id").isNull()).alias("nosess"))
    return per_id.groupBy("received_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("late").cast("long").alias("late_rows"),
        F.sum("early").cast("long").alias("early_rows"),
        F.sum("bad").cast("long").alias("bad_name_rows"),
        F.sum("nosess").cast("long").alias("null_session_rows"))


def bot_session_detection(events: DataFrame, max_events: int = 500,
                          max_per_minute: int = 30) -> DataFrame:
    """Sessions beyond human browsing: too many events, or too many in one minute.

    Per-minute counts are an aggregation, not a window, so a crawler session
    is combined map-side before any shuffle.
    """
    e = distinct_events(events, ["session_id", "event_time"]).where(F.col("session_id").isNotNull())
    per_minute = e.groupBy("session_id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
    per_session = per_minute.groupBy("session_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.max("n").cast("long").alias("peak_minute_events"),
        F.datediff(F.to_date(F.max("hi")), F.to_date(F.min("lo"))).alias("span_days"))
    flagged = per_session.where((F.col("events") > max_events) | (F.col("peak_minute_events") > max_per_minute))
    return flagged.withColumn("reason", F.when(F.col("events") > max_events, "volume").otherwise("pace"))


def session_hours(events: DataFrame) -> DataFrame:
    """(session_id, hour, session_account): the only account signed in during a session, for each hour that it has events.

    Joining events on session and hour spreads a session that holds a large
    share of the log over many keys.
    """
    per_hour = (events.where(F.col("session_id").isNotNull())
                .groupBy("session_id", F.date_trunc("hour", "event_time").alias("hour"))
                .agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi")))
    w = Window.partitionBy("session_id")
    lo, hi = F.min("lo").over(w), F.max("hi").over(w)
    return per_hour.select("session_id", "hour", F.when(lo == hi, lo).alias("session_account"))


def session_user_backfill(events: DataFrame) -> DataFrame:
    """Every event with its user, or the session's only signed-in account when anonymous."""
    e = distinct_events(events, ["session_id", "user_id", "event_time"]).withColumn("hour", F.date_trunc("hour", "event_time"))
    out = e.join(session_hours(events), ["session_id", "hour"], "left")
    resolved = F.coalesce("user_id", "session_account")
    return out.select("id", "session_id", "user_id", resolved.alias("resolved_user_id"),
                      (F.col("user_id").isNull() & resolved.isNotNull()).alias("backfilled"))


def arrival_lateness_profile(events: DataFrame) -> DataFrame:
    """Per day of arrival, quantiles and maximum of the seconds from an event to its arrival; negative if it came early.

    A quantile is a lateness that occurs; its rank is off by at most 0.01 % of
    the day's events, so days of a few thousand events are exact.
    """
    e = distinct_events(events, ["event_time", "received_time"]).select(
        F.to_date("received_time").alias("received_date"),
        F.expr("cast(cast(received_time - event_time as interval second) as decimal(18, 6))").cast("double").alias("late"))
    # A hair below each share, so that floating-point noise never lifts a whole rank to the next.
    shares = [q - 1e-12 for q in (0.5, 0.9, 0.99, 0.999)]
    q = e.groupBy("received_date").agg(F.count(F.lit(1)).alias("events"), F.percentile_approx("late", shares, 50_000).alias("q"),
                                       F.max("late").alias("max_lateness"))
    return q.select("received_date", "events", *(F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99", "p999"))),
                    "max_lateness")


def event_transition_counts(events: DataFrame) -> DataFrame:
    """How often one cleaned event name directly follows another within a session."""
    e = (distinct_events(events, ["session_id", "event_name", "event_time"])
         .where(F.col("session_id").isNotNull() & F.col("event_name").isNotNull())
         .withColumn("n", clean_name("event_name")))
    s = ordered_scan(e, keys=["session_id"], order=["event_time", "id"],
                     bucket=F.date_trunc("hour", "event_time"), prev={"from_event": "n"})
    steps = s.where(F.col("from_event").isNotNull()).select("session_id", "from_event", F.col("n").alias("to_event"))
    per_session = steps.groupBy("from_event", "to_event", "session_id").agg(F.count(F.lit(1)).alias("t"))
    return per_session.groupBy("from_event", "to_event").agg(
        F.sum("t").cast("long").alias("transitions"), F.count(F.lit(1)).alias("sessions"))


def sample_sessions(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All events of a reproducible uniform sample of sessions.

    A session is kept when a 64-bit hash of its id (and the seed) falls below
    ``fraction`` of the hash range: the choice depends on the id alone, so
    reruns and re-partitioning agree, and no session is ever split.
    """
    h = F.xxhash64(F.col("session_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    e = distinct_events(events, ["user_id", "session_id", "event_name", "event_time", "item_id", "received_time"])
    return e.where(F.col("session_id").isNotNull() & (u < F.lit(fraction)))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday .. 7 = Saturday) and hour of event time: events,
    sessions, signed-in accounts and the dates that had traffic in that hour.

    Repeated deliveries count once. The distinct counts are one aggregation
    that Spark combines map-side per (weekday, hour, value), so a session or
    account holding a large share of the log shrinks to one row per task
    before the shuffle; the result has at most 168 rows.
    """
    e = distinct_events(events, ["session_id", "user_id", "event_time"])
    return e.groupBy(F.dayofweek("event_time").alias("day_of_week"), F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("signed_in_users"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"))
