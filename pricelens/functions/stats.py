"""Statistical expressions that run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson's r with n pairs, from Student's t with n - 2 degrees of freedom.

    Uses the exact finite series for the t distribution (Abramowitz and Stegun
    26.7.3 and 26.7.4) with ``sin(theta) = |r|`` and ``cos(theta)^2 = 1 - r^2``.
    NULL when r is NULL or n < 3; 0 when |r| = 1.  The series has about
    (n - 2) / 2 terms, so apply it to aggregated series, not to raw rows.
    """
    v = (n - 2).cast("int")
    a = F.least(F.abs(r), F.lit(1.0))
    c = 1 - a * a
    empty = F.array().cast("array<int>")

    def series(count: Column, ratio) -> Column:
        idx = F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(empty)
        init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

        def step(acc, j):
            term = acc["term"] * ratio(j) * c
            return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

        return F.aggregate(idx, init, step, lambda acc: acc["total"])

    # Even v: A = |r| * (1 + 1/2 c + (1*3)/(2*4) c^2 + ...), v/2 terms.
    even = a * series((v / 2 - 1).cast("int"), lambda j: (2 * j - 1) / (2 * j))
    # Odd v: A = 2/pi * (theta + |r| sqrt(c) (1 + 2/3 c + (2*4)/(3*5) c^2 + ...)), (v-1)/2 terms.
    odd_series = series(((v - 3) / 2).cast("int"), lambda j: (2 * j) / (2 * j + 1))
    odd = (2 / math.pi) * (F.asin(a) + F.when(v > 1, a * F.sqrt(c) * odd_series).otherwise(F.lit(0.0)))
    within = F.when(v % 2 == 0, even).otherwise(odd)
    # Far out in the tail 1 - A has no digits left; there the tail's own series has positive terms only:
    # p = x^h |r| / (h B(h, 1/2)) * (1 + (h+1/2)/(h+1) x + ...) with h = v/2 and x = 1 - r^2.
    half = v / 2
    steps = F.when(v > 2, F.sequence(F.lit(1), ((v - 1) / 2).cast("int"))).otherwise(empty)
    start = F.when(v % 2 == 0, c / 2).otherwise(2 * F.sqrt(c) / math.pi)
    low = F.when(v % 2 == 0, F.lit(1.0)).otherwise(F.lit(0.5))
    lead = F.aggregate(steps, start, lambda acc, j: acc * c * (low + j - 0.5) / (low + j))
    more = F.aggregate(F.sequence(F.lit(0), 4 * v + 60), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
                       lambda acc, j: F.struct((acc["term"] * c * (half + 0.5 + j) / (half + 1 + j)).alias("term"),
                                               (acc["total"] + acc["term"] * c * (half + 0.5 + j) / (half + 1 + j)).alias("total")),
                       lambda acc: acc["total"])
    p = F.when(within > 0.9999, lead * a * more).otherwise(F.greatest(F.least(1 - within, F.lit(1.0)), F.lit(0.0)))
    return F.when(r.isNotNull() & (n >= 3), F.when(a >= 1, F.lit(0.0)).otherwise(p))
