"""Hand-built inputs with known answers for the trickiest rules.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import  engagement

D = dt.date(2024, 3, 4)
T = dt.datetime(2024, 3, 4, 10, 0, 0)
EVENTS = ("id long, user_id long, session_id long, event_name string, event_time timestamp_ntz, "
          "item_id long, received_time timestamp_ntz")
USERS = "id long, email_address string, locale string, created_timestamp timestamp_ntz"


def ev(spark, rows):
    full = [(i, u, s, n, t, item, t) for i, (u, s, n, t, item) in enumerate(rows)]
    return spark.createDataFrame(full, EVENTS)


def day(n, h=10, m=0, s=0):
    return dt.datetime(2024, 3, 4 + n, h, m, s)


def test_rolling_viewers_window(spark):
    # User 1 views on d1 and d2, user 2 on d1; other events stretch the calendar to d10.
    events = ev(spark, [(1, 1, "view_item", day(0), 9), (1, 1, "view_item", day(1), 9),
                        (2, 2, "view_item", day(0), 9), (3, 3, "add_to_cart", day(9), 9)])
    got = {r.ds: r.total_user_view_item for r in engagement.rolling_distinct_viewers(events).collect()}
    want = {D + dt.timedelta(days=k): 2 for k in range(7)}
    want[D + dt.timedelta(days=7)] = 1
    assert got == want


def test_exact_half_rounding(spark):
    from shoplens.functions.numbers import rounded_ratio
    df = spark.createDataFrame([(23, 40), (29, 200), (1, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", places=2)).collect()]
    assert got == [0.58, 0.15, None, 0.13]
