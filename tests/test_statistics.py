"""Correlation, lag and regression jobs: hand-checked p-values and agreement with reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from pricelens.functions.stats import t_test_p_value
from pricelens.operators import stats


@pytest.mark.parametrize("r, n, p", [(0.5, 3, 0.666667), (0.5, 4, 0.5), (0.5, 12, 0.097855), (1.0, 10, 0.0),
                                     (0.0, 20, 1.0), (-0.5, 12, 0.097855), (None, 10, None), (0.5, 2, None)])
def test_p_value_series(spark, r, n, p):
    df = spark.createDataFrame([(r, n)], "r double, n bigint")
    got = df.select(t_test_p_value(F.col("r"), F.col("n")).alias("p")).first()["p"]
    if p is None:
        assert got is None
    else:
        assert math.isclose(got, p, abs_tol=1e-6)


def test_p_value_large_n_matches_normal_tail(spark):
    # With many pairs the t distribution is close to the normal one.
    df = spark.createDataFrame([(0.05, 2002)], "r double, n bigint")
    got = df.select(t_test_p_value(F.col("r"), F.col("n")).alias("p")).first()["p"]
    t = 0.05 * math.sqrt(2000 / (1 - 0.0025))
    assert math.isclose(got, math.erfc(t / math.sqrt(2)), rel_tol=1e-2)


def test_constant_column_gives_null_r(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "x double, y double")
    row = stats.pearson_test(df, "x", "y").first()
    assert row["n"] == 10 and row["r"] is None and row["p"] is None and row["significant"] is None


def test_row_lag_stretches_over_missing_month_and_calendar_lag_does_not(spark):
    import datetime as dt
    rows = [(dt.date(2020, 1, 15), 1.0, 10.0), (dt.date(2020, 2, 15), 2.0, 20.0), (dt.date(2020, 4, 15), 4.0, 40.0)]
    s = spark.createDataFrame(rows, "d date, x double, y double")
    by_row = {(r["lag"], r["d"]): r["x_lag"] for r in stats.lag_pairs(s, "d", "x", "y", [1]).collect()}
    assert by_row[(1, dt.date(2020, 4, 15))] == 2.0
    by_cal = {(r["lag"], r["d"]): r["x_lag"] for r in stats.lag_pairs(s, "d", "x", "y", [1], calendar=True).collect()}
    assert (1, dt.date(2020, 4, 15)) not in by_cal and by_cal[(1, dt.date(2020, 2, 15))] == 1.0


def test_regression_recovers_a_planted_line(spark):
    df = spark.createDataFrame([(float(x), 3.0 + 2.0 * x) for x in range(20)], "x double, y double") \
        .withColumn("g", F.lit(1))
    row = stats.lagged_regression(df, "x", "y", ["g"]).first()
    assert math.isclose(row["slope"], 2.0) and math.isclose(row["intercept"], 3.0) and math.isclose(row["r2"], 1.0)


@pytest.fixture(scope="module")
def duck(sf):
    return duck_for(sf)


def test_small_p_values_keep_their_digits(spark):
    """Compare with the finite series in exact fractions, and with the leading term of an odd one."""
    from math import pi

    from pyspark.sql import functions as F

    from pricelens.functions.stats import t_test_p_value

    def even(r, v):  # the finite tail polynomial, evaluated in exact fractions
        from fractions import Fraction
        r = Fraction(r)
        c, term, total = 1 - r * r, Fraction(1), Fraction(1)
        for j in range(1, v // 2):
            term *= c * Fraction(2 * j - 1, 2 * j)
            total += term
        return float(1 - r * total)

    cases = [(0.5, 4), (0.99999, 4), (0.9999, 6), (0.75, 42), (0.875, 102), (0.96875, 62)]
    rows = spark.createDataFrame(cases, "r double, n int").select("r", "n", t_test_p_value(F.col("r"), F.col("n")).alias("p")).collect()
    for row in rows:
        assert abs(row.p / even(row.r, row.n - 2) - 1) < 1e-6, row
    odd = spark.createDataFrame([(0.9999999, 5)], "r double, n int").select(t_test_p_value(F.col("r"), F.col("n"))).first()[0]
    x = 1 - 0.9999999 ** 2
    assert abs(odd / (4 / (3 * pi) * x ** 1.5) - 1) < 1e-5
