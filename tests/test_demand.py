"""Item versions, outages, merged accounts, order sessions, report calendars and recommendations.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from shoplens.plans import  engagement, event_log
from shoplens.sources.schemas import SCHEMAS


def t(day, hour=0, second=0, micro=0):
    return dt.datetime(2024, 3, day, hour, 0, second, micro)


def table(spark, name, rows):
    """Rows given as dicts of the columns that matter."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def change(item, field, value, at):
    return {"record_id": item, "field_name": field, "new_value": value, "changed_timestamp": at}


def test_viewers_on_a_calendar_with_overlap_and_gap(spark):
    events = table(spark, "web_events", [
        {"id": i, "user_id": u, "event_name": "view_item", "event_time": t(d)} for i, (u, d) in enumerate(
            [(1, 1), (1, 2), (2, 3), (3, 5), (9, 2)])])
    users = table(spark, "users", [{"id": 1, "locale": "en_US"}, {"id": 2, "locale": "en"}, {"id": 3, "created_timestamp": t(1)}])
    calendar = spark.createDataFrame([(t(b).date(), t(a).date()) for a, b in [(1, 3), (2, 3 + 1), (5, 6), (7, 6)]], "ds date, day_before date")
    got = sorted(map(tuple, engagement.segmented_viewer_report(events, users, calendar).collect()), key=str)
    third, fourth = t(3).date(), t(4).date()
    assert got == sorted([(third, "language", "en", 2), (third, "signup_month", None, 2),
                          (fourth, "language", "en", 1), (fourth, "signup_month", None, 1)], key=str)


def test_lateness_is_negative_for_early_arrivals(spark):
    events = table(spark, "web_events", [{"id": 1, "event_time": t(2, 1), "received_time": t(2, 0, 59, 500_000)},
                                         {"id": 2, "event_time": t(1), "received_time": t(2)}])
    assert [tuple(r)[1:] for r in event_log.arrival_lateness_profile(events).collect()] == [
        (2, -3540.5, 86400.0, 86400.0, 86400.0, 86400.0)]
