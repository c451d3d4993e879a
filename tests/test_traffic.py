"""Traffic by weekday and hour.

All rows here are made up for the tests.
"""

import datetime as dt

from shoplens.plans import event_log

EVENTS = ("id long, user_id long, session_id long, event_name string, event_time timestamp_ntz, "
          "item_id long, received_time timestamp_ntz")


def test_hourly_traffic_profile(spark):
    mon = dt.datetime(2024, 3, 4, 10, 15)      # a Monday
    next_mon = dt.datetime(2024, 3, 11, 10, 45)
    sun = dt.datetime(2024, 3, 10, 23, 59, 59)  # a Sunday
    rows = [
        (1, 7, 100, "view_item", mon, 5, mon),
        (1, 7, 100, "view_item", mon, 5, mon),        # repeated delivery counts once
        (2, None, 100, "add_to_cart", mon, 5, mon),
        (3, 8, None, "login_start", next_mon, None, next_mon),
        (4, None, 200, "item_view", sun, 5, sun),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    got = {(r.day_of_week, r.hour): tuple(r)[2:] for r in event_log.hourly_traffic_profile(events).collect()}
    assert got == {(2, 10): (3, 1, 2, 2), (1, 23): (1, 1, 0, 1)}
