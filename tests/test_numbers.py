"""Rounded ratios against exact fractions."""

import random
from fractions import Fraction

import pytest

from shoplens.functions.numbers import rounded_ratio


def expected(n, d, places, scale):
    x = Fraction(n * scale * 10 ** places, d)
    units = (2 * abs(x.numerator) + x.denominator) // (2 * x.denominator)
    return (units if x >= 0 else -units) / 10 ** places


@pytest.mark.parametrize("places, scale", [(2, 1), (2, 100), (4, 1), (6, 1)])
def test_ratios_are_rounded_once(spark, places, scale):
    rnd = random.Random(places)
    pairs = [(50, 101), (4733, 10067), (1, 8), (-1, 8), (1, -8), (0, 5), (5, 1000), (10 ** 12, 3)]
    pairs += [(rnd.randrange(-10 ** 6, 10 ** 6), rnd.randrange(1, 10 ** rnd.randrange(1, 8))) for _ in range(3000)]
    got = spark.createDataFrame(pairs, "n long, d long").select("n", "d", rounded_ratio("n", "d", places, scale).alias("r"))
    assert all(r.r == pytest.approx(expected(r.n, r.d, places, scale), abs=1e-9) for r in got.collect())


def test_known_near_ties(spark):
    row = spark.range(1).selectExpr("50L a", "101L b", "4733L c", "10067L d", "0L z").select(
        rounded_ratio("a", "b", 4), rounded_ratio("c", "d", 2, 100), rounded_ratio("a", "z")).first()
    assert tuple(row) == (0.495, 47.01, None)
