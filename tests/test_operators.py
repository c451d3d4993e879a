"""Operators against brute-force versions on small tables built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import (
    connected_components,
    ordered_scan,
)

T0 = dt.datetime(2024, 12, 30, 22, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_ordered_scan_matches_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice([1, 1, 1, 2, 3])  # key 1 is hot and spans many days
        rows.append((i, key, ts(rng.randint(0, 60 * 24 * 5)), rng.choice([None, "a", "b"])))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v string")
    got = ordered_scan(df, keys=["k"], order=["t", "id"], bucket=F.to_date("t"), seq="seq",
                       prev={"p": "id"}, next={"n": "id"}, carry={"c": "v"})
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.row_number().over(w).alias("seq"), F.lag("id").over(w).alias("p"),
        F.lead("id").over(w).alias("n"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("c"))
    assert sorted(got.select("id", "seq", "p", "n", "c").collect()) == sorted(want.collect())


@pytest.mark.parametrize("job, scans", [("session_timeline", 1), ("event_transition_counts", 1), ("login_success_by_week", 1),
                                        ("field_change_audit", 1), ("availability_at_order", 3)])
def test_ordered_scans_read_their_input_once(spark, sf001, job, scans):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as large tables meet
    try:
        df = getattr(jobs, job)(spark, sf001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan parquet") == scans
    assert plan.count("ReusedExchange") == 1


def test_connected_components_chains(spark):
    # A chain 1-2-3-4, a pair 7-9 and an isolated node 5.
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (9, 7)], "u long, v long")
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 7, 9)], "node long")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 7: 7, 9: 7}
