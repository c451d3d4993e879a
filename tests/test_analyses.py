"""Analyses without a SQL statement, checked by brute force, round trips and invariants."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import engagement, event_log
from shoplens.sources.tables import ShopTables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_sample_sessions_keeps_whole_sessions(spark, data_root):
    events = ShopTables(spark, os.path.join(data_root, "sf0.01")).events
    sample = event_log.sample_sessions(events, fraction=0.1)
    kept = sample.select("session_id").distinct()
    n = events.where("session_id is not null").select("session_id").distinct().count()
    k = kept.count()
    assert abs(k - 0.1 * n) <= 3 * (n * 0.1 * 0.9) ** 0.5
    whole = events.dropDuplicates(["id"]).join(kept, "session_id")
    assert whole.count() == sample.count()
    assert sorted(map(tuple, event_log.sample_sessions(events, fraction=0.1).collect())) == \
        sorted(map(tuple, sample.collect()))


def test_approximations_within_bounds(spark, data_root):
    events = ShopTables(spark, os.path.join(data_root, "sf0.01")).events
    exact = {r[0]: r[1] for r in events.where("lower(trim(event_name)) = 'view_item' and user_id is not null")
             .groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    approx = dict(engagement.approx_daily_distinct_viewers(events).collect())
    assert approx.keys() == exact.keys()
    for d, v in exact.items():
        assert abs(approx[d] - v) <= max(0.05 * v, 5 if v < 100 else 0)
    rolling = dict(engagement.rolling_distinct_viewers(events).collect())
    approx_rolling = dict(engagement.approx_rolling_distinct_viewers(events).collect())
    assert approx_rolling.keys() == rolling.keys()
    for d, v in rolling.items():
        assert abs(approx_rolling[d] - v) <= 0.05 * v


def test_models_produce_scores(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    f = jobs.order_volume_forecast(spark, d).collect()
    assert len(f) == 28 and all(r.lower <= r.predicted_orders <= r.upper for r in f)
    r = jobs.return_propensity_model(spark, d)
    stats = r.agg(F.min("return_probability"), F.max("return_probability"), F.max("holdout_auc")).first()
    assert 0 <= stats[0] <= stats[1] <= 1 and stats[2] > 0.5
    p = jobs.purchase_propensity_model(spark, d)
    assert p.where("cart_probability < 0 or cart_probability > 1").count() == 0 < p.count()


def test_sketches_of_anonymous_days_are_empty(spark):
    day = lambda k: datetime.datetime(2024, 3, k, 12)
    events = spark.createDataFrame([(None, "view_item", day(1)), (5, "view_item", day(4)), (5, "view_item", day(4)), (6, "view_item", day(5)),
                                    (7, "add_to_cart", day(9))], "user_id long, event_name string, event_time timestamp_ntz")
    got = {r.ds.day: r[1] for r in engagement.approx_rolling_distinct_viewers(events, days=2).collect()}
    assert got == {1: 0, 2: 0, 4: 1, 5: 2, 6: 1}


def test_weekly_login_funnel_reads_the_log_twice_at_most(spark, data_root):
    df = jobs.login_success_by_week(spark, os.path.join(data_root, "sf0.01"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 2
