"""Correlation tests, lag pairing and least-squares lines over many series at once.

Series are small (one row per period and group), so every operator here is a
grouped aggregate or a window partitioned by the series keys; the p-value is a
native expression evaluated once per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.stats import t_test_p_value


def pearson_test(pairs: DataFrame, x: str, y: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Pearson r, two-sided p-value and ``significant`` (p < alpha) per group, over complete pairs.

    r and p are NULL for fewer than three pairs or a constant column.
    """
    complete = pairs.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"),
            F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy")]
    g = complete.groupBy(*by).agg(*aggs) if by else complete.agg(*aggs)
    raw = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    r = F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    out = g.withColumn("r", r)
    out = out.withColumn("p", t_test_p_value(F.col("r"), F.col("n")))
    return out.select(*by, F.col("n").cast("bigint"), "r", "p", (F.col("p") < alpha).alias("significant"))


def lag_pairs(series: DataFrame, order: str, x: str, y: str, lags: Sequence[int], by: Sequence[str] = (),
              calendar: bool = False) -> DataFrame:
    """Pair ``x`` k steps earlier with ``y`` for each lag k: ``(by..., lag, order, x_lag, y)``.

    Row lags count series rows (a missing month stretches the lag); calendar
    lags pair a row with the rows whose month is exactly k months earlier.
    Each row emits one shifted copy per lag and an equi-join matches them, so
    the work is linear in rows times lags.
    """
    lag_arr = F.array(*[F.lit(int(k)) for k in lags])
    if calendar:
        base = series.withColumn("_slot", F.trunc(order, "MM"))
        shifted = base.select(*by, F.explode(lag_arr).alias("lag"), "_slot", F.col(x).alias("x_lag")) \
            .withColumn("_slot", F.add_months("_slot", F.col("lag")))
    else:
        w = Window.partitionBy(*by).orderBy(order)
        base = series.withColumn("_slot", F.row_number().over(w))
        shifted = base.select(*by, F.explode(lag_arr).alias("lag"), "_slot", F.col(x).alias("x_lag")) \
            .withColumn("_slot", F.col("_slot") + F.col("lag"))
    target = base.select(*by, "_slot", order, F.col(y).alias("y"))
    return shifted.join(target, [*by, "_slot"], "inner").drop("_slot")


def lag_correlation(series: DataFrame, order: str, x: str, y: str, lags: Sequence[int] = range(7),
                    by: Sequence[str] = (), calendar: bool = False) -> DataFrame:
    """Pearson test of ``x`` k steps earlier against ``y`` for each lag; every lag gets a row."""
    pairs = lag_pairs(series, order, x, y, lags, by, calendar)
    tested = pearson_test(pairs, "x_lag", "y", [*by, "lag"])
    lag_arr = F.array(*[F.lit(int(k)) for k in lags])
    if by:
        all_lags = series.select(*by).distinct().select(*by, F.explode(lag_arr).alias("lag"))
    else:
        all_lags = series.sparkSession.createDataFrame([(int(k),) for k in lags], "lag int")
    out = all_lags.join(tested, [*by, "lag"], "left")
    return out.select(*by, F.col("lag").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "r", "p", "significant")


def lagged_regression(pairs: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope and intercept of y on x with n and in-sample R squared, per group.

    slope is NULL for fewer than two pairs or a constant x; r2 is NULL when y
    is constant or the slope is NULL.
    """
    complete = pairs.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_vx"),
            F.var_pop(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")]
    g = complete.groupBy(*by).agg(*aggs) if by else complete.agg(*aggs)
    slope = F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("_cov") / F.col("_vx"))
    g = g.withColumn("slope", slope)
    g = g.withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    r2 = F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0),
                F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")))
    return g.select(*by, F.col("n").cast("bigint"), "slope", "intercept", r2.alias("r2"))


def regression_fit(pairs: DataFrame, coefs: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fitted values of each pair from its group's line, with the group's r2 and mean absolute error.

    ``by`` names the series keys shared by pairs and coefficients (at least one).
    """
    good = coefs.filter(F.col("slope").isNotNull()).select(*by, "slope", "intercept", "r2")
    fitted = pairs.join(good, list(by), "inner").withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))
    return fitted.withColumn("mae", F.avg(F.abs(F.col(y) - F.col("fitted"))).over(Window.partitionBy(*by)))
