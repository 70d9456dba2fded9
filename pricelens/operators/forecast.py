"""Seasonal trend forecasts for many series at once.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), in its
multiplicative form: ``y = g(t) * (1 + s(t) + beta * x) + noise`` with a
piecewise-linear trend ``g`` whose slope changes at up to 25 changepoints in
the first 80% of the history (Laplace prior, scale 0.3), a yearly Fourier
seasonality of order 5 for series of two years or more (normal prior, scale 10;
monthly data cannot tell more harmonics apart) and optional standardized
regressors (normal prior, scale 10).  The MAP fit alternates penalized least
squares for the trend and for the multiplicative terms, with iteratively
reweighted ridge penalties standing in for the Laplace prior.  Intervals are
quantiles of simulated futures: new changepoints drawn at the historical rate
with Laplace slope changes, plus Gaussian observation noise.

Spark groups the series by key and fits each one in an Arrow-batched Python
worker (``applyInPandas``); a series is small (one row per period), so every
group fits in one task and the groups run in parallel.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_DAYS = 365.25
SEASON_DAYS = 690  # from the first month of a year to the last of the next

# Ship this module's code with the grouped fit, so Python workers need only
# NumPy and pandas, not this package.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


@dataclass(frozen=True)
class ForecastSpec:
    horizon: int = 12
    changepoint_prior: float = 0.3
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    yearly_order: int = 5
    seasonality_prior: float = 10.0
    regressor_prior: float = 10.0
    interval_width: float = 0.95
    samples: int = 1000
    iterations: int = 30


def _days(ds: pd.Series) -> np.ndarray:
    stamps = pd.to_datetime(pd.Series(ds)).astype("datetime64[ns]").to_numpy().astype("int64")
    return (stamps // 10**9) / 86400.0


def _fourier(days: np.ndarray, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        angle = 2 * np.pi * n * days / YEAR_DAYS
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _hinge(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    return np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))


def _ridge(X: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    Xw = X * w[:, None]
    lhs = Xw.T @ X + np.diag(penalty)
    return np.linalg.solve(lhs, Xw.T @ y)


def fit_predict(ds: pd.Series, y: pd.Series, x: np.ndarray | None, future_ds: pd.Series, future_x: np.ndarray | None,
                spec: ForecastSpec, seed: int) -> pd.DataFrame:
    """Fit one series and predict its history and future dates."""
    hist_days = _days(ds)
    day0 = hist_days.min()
    span = max(hist_days.max() - day0, 1.0)
    t = (hist_days - day0) / span
    y_arr = np.asarray(y, dtype=float)
    scale = float(np.max(np.abs(y_arr))) or 1.0
    ys = y_arr / scale
    n = len(ys)

    n_hist = int(np.floor(n * spec.changepoint_range))
    n_cp = max(0, min(spec.n_changepoints, n_hist - 1))
    cps = t[np.round(np.linspace(0, n_hist - 1, n_cp + 1)).astype(int)[1:]] if n_cp > 0 else np.zeros(0)

    # Within less than two years a season cannot be told from a change of trend.
    order = spec.yearly_order if hist_days.max() - day0 >= SEASON_DAYS else 0
    seas = _fourier(hist_days, order)
    if x is not None and x.shape[1]:
        mu, sd = x.mean(axis=0), x.std(axis=0)
        sd = np.where(sd > 0, sd, 1.0)
        xs = (x - mu) / sd
    else:
        mu = sd = None
        xs = np.zeros((n, 0))
    mult = np.column_stack([seas, xs])
    mult_pen = np.r_[np.full(seas.shape[1], 1.0 / spec.seasonality_prior ** 2),
                     np.full(xs.shape[1], 1.0 / spec.regressor_prior ** 2)]

    trend_X = np.column_stack([t, np.ones(n), _hinge(t, cps)])
    beta = np.zeros(mult.shape[1])
    theta = np.zeros(trend_X.shape[1])
    sigma2 = max(np.var(ys), 1e-6)
    for _ in range(spec.iterations):
        factor = 1.0 + mult @ beta
        factor = np.where(np.abs(factor) < 1e-3, 1e-3, factor)
        delta = theta[2:]
        pen = np.r_[sigma2 / 25.0, sigma2 / 25.0, sigma2 / (spec.changepoint_prior * (np.abs(delta) + 1e-4))]
        theta = _ridge(trend_X, ys / factor, factor ** 2, pen)
        g = trend_X @ theta
        if mult.shape[1]:
            beta = _ridge(g[:, None] * mult, ys - g, np.ones(n), sigma2 * mult_pen + 1e-9)
        resid = ys - g * (1.0 + mult @ beta)
        sigma2 = max(float(np.mean(resid ** 2)), 1e-8)

    fut_days = _days(future_ds)
    all_days = np.r_[hist_days, fut_days]
    t_all = (all_days - day0) / span
    seas_all = _fourier(all_days, order)
    if mu is not None:
        xf = future_x if future_x is not None and len(fut_days) else np.zeros((0, xs.shape[1]))
        xs_all = np.vstack([xs, (xf - mu) / sd]) if len(fut_days) else xs
    else:
        xs_all = np.zeros((len(all_days), 0))
    g_all = np.column_stack([t_all, np.ones(len(t_all)), _hinge(t_all, cps)]) @ theta
    yearly = seas_all @ beta[:seas.shape[1]]
    extra = xs_all @ beta[seas.shape[1]:] if xs_all.shape[1] else np.zeros(len(all_days))
    yhat = g_all * (1.0 + yearly + extra)

    rng = np.random.default_rng(seed)
    delta = theta[2:]
    mean_delta = float(np.mean(np.abs(delta))) + 1e-8 if len(delta) else 1e-8
    k, m = theta[0], theta[1]
    # Future trend paths: new changepoints at the historical rate over the
    # forecast span, with Laplace slope changes, all samples drawn at once.
    future_span = max(t_all.max() - 1.0, 0.0)
    rate = max(len(cps), 1) * future_span
    counts = rng.poisson(rate, spec.samples) if future_span > 0 else np.zeros(spec.samples, dtype=int)
    width = int(counts.max()) if len(counts) else 0
    sims = np.repeat(g_all[None, :], spec.samples, axis=0)
    if width:
        new_cps = rng.uniform(1.0, t_all.max(), (spec.samples, width))
        new_delta = rng.laplace(0.0, mean_delta, (spec.samples, width)) * (np.arange(width)[None, :] < counts[:, None])
        sims = sims + np.einsum("sk,skt->st", new_delta, np.maximum(t_all[None, None, :] - new_cps[:, :, None], 0.0))
    sims = sims * (1.0 + yearly + extra)[None, :] + rng.normal(0.0, np.sqrt(sigma2), (spec.samples, len(t_all)))
    lo_q, hi_q = (1 - spec.interval_width) / 2, (1 + spec.interval_width) / 2
    lower, upper = np.quantile(sims, [lo_q, hi_q], axis=0)

    n_fut = len(fut_days)
    return pd.DataFrame({
        "ds": list(pd.to_datetime(ds).dt.date) + list(pd.to_datetime(future_ds).dt.date),
        "y": list(y_arr) + [np.nan] * n_fut,
        "is_future": [False] * n + [True] * n_fut,
        "yhat": yhat * scale, "yhat_lower": lower * scale, "yhat_upper": upper * scale,
        "trend": g_all * scale, "yearly": yearly, "regressor_effect": extra,
        "k": k, "m": m,
    })


def _month_starts_after(last: pd.Timestamp, horizon: int) -> pd.Series:
    first = (last + pd.offsets.MonthBegin(1)).normalize()
    return pd.Series(pd.date_range(first, periods=horizon, freq="MS"))


def stable_seed(key: Sequence) -> int:
    return zlib.crc32("|".join("" if k is None else str(k) for k in key).encode())


def forecast_schema(by: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    fields = [T.StructField(name, typ, True) for name, typ in by]
    fields += [T.StructField("ds", T.DateType(), False), T.StructField("y", T.DoubleType(), True),
               T.StructField("is_future", T.BooleanType(), False), T.StructField("yhat", T.DoubleType(), True),
               T.StructField("yhat_lower", T.DoubleType(), True), T.StructField("yhat_upper", T.DoubleType(), True),
               T.StructField("trend", T.DoubleType(), True), T.StructField("yearly", T.DoubleType(), True),
               T.StructField("regressor_effect", T.DoubleType(), True)]
    return T.StructType(fields)


def forecast(series: DataFrame, by: Sequence[str] = (), ds: str = "ds", y: str = "y",
             regressors: Sequence[str] = (), spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Fit every series (one per ``by`` key) and return history and future predictions.

    Rows with a NULL target, or a NULL regressor when regressors are used, are
    left out of the fit.  Future dates are the ``horizon`` month starts after
    the last date; the future value of each regressor is its last observed
    value.  A series of one point keeps that row, without a forecast.
    """
    by = list(by)
    key_types = [(k, series.schema[k].dataType) for k in by]
    schema = forecast_schema(key_types)
    cols = [*by, ds, y, *regressors]
    rows = series.select(*cols).filter(F.col(ds).isNotNull() & F.col(y).isNotNull())
    for r in regressors:
        rows = rows.filter(F.col(r).isNotNull())
    regs = list(regressors)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ds).reset_index(drop=True)
        key = [pdf[k].iloc[0] for k in by]
        if len(pdf) < 2:
            row = dict(zip(by, key)) | {"ds": pdf[ds].iloc[0], "y": pdf[y].iloc[0], "is_future": False}
            return pd.DataFrame([row], columns=[f.name for f in schema.fields])
        x = pdf[regs].to_numpy(dtype=float) if regs else None
        future = _month_starts_after(pd.Timestamp(pdf[ds].iloc[-1]), spec.horizon)
        fx = np.repeat(x[-1:], len(future), axis=0) if regs else None
        out = fit_predict(pdf[ds], pdf[y], x, future, fx, spec, stable_seed(key))
        for k, v in zip(by, key):
            out.insert(0, k, v)
        return out[[f.name for f in schema.fields]]

    if not by:
        rows = rows.withColumn("_all", F.lit(1))
        return rows.groupBy("_all").applyInPandas(lambda pdf: fit_group(pdf.drop(columns=["_all"])), schema)
    # Series input is small in bytes but each fit costs CPU, so spread the series
    # over at least as many partitions as cores; an explicit partition count is
    # kept by adaptive execution instead of being coalesced into a few tasks.
    spark = series.sparkSession
    parts = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(parts, *by).groupBy(*by).applyInPandas(fit_group, schema)


def forecast_summary(fc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per forecast: last actual date and value, mean ``yhat`` over future dates, and their change.

    Series without a forecast are left out.
    """
    hist = F.when(~F.col("is_future") & F.col("y").isNotNull(), F.struct("ds", "y"))
    aggs = [F.max(hist).alias("_last"), F.avg(F.when(F.col("is_future"), F.col("yhat"))).alias("future_mean"),
            F.count(F.when(F.col("is_future"), 1)).alias("future_months")]
    g = fc.groupBy(*by).agg(*aggs) if by else fc.agg(*aggs)
    return g.filter(F.col("future_months") > 0).select(*by, F.col("_last.ds").alias("last_actual_date"), F.col("_last.y").alias("last_actual"),
                    "future_mean", F.col("future_months").cast("bigint"),
                    F.when(F.col("_last.y") != 0, (F.col("future_mean") / F.col("_last.y") - 1) * 100)
                    .alias("pct_change"))


def backtest(series: DataFrame, regressors: Mapping[str, Sequence[str]], spec: ForecastSpec = ForecastSpec(),
             min_points: int = 12, months: int = 12) -> DataFrame:
    """Forecast the months after each year's end from what was known then, and compare with what came.

    ``series`` has one row per date: ``ds``, ``y`` and the regressors.  ``regressors`` names the models and
    what each one uses beside the dates.  Cutoffs are the last date of every year with ``min_points`` rows up to
    it and one in the ``months`` after it.  A fit sees no row after its cutoff, and the last known regressor
    is held.  A model with fewer than ``min_points`` usable rows has NULL forecasts.
    """
    used = list(dict.fromkeys(r for names in regressors.values() for r in names))
    rows = series.select("ds", "y", *used).filter("ds is not null and y is not null")
    cutoffs = rows.groupBy(F.year("ds").alias("year")).agg(F.max("ds").alias("cutoff"))
    last = cutoffs.agg(F.max("year")).first()[0]
    # A date matters to the cutoffs of its own year, all later ones, and the one before.
    years = F.sequence(F.year("ds") - 1, F.greatest(F.year("ds"), F.lit(last)))
    fits = (rows.withColumn("year", F.explode(years)).join(cutoffs, "year").filter(F.col("ds") <= F.add_months("cutoff", months))
            .withColumn("model", F.explode(F.array(*[F.lit(m) for m in regressors]))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds")
        model, cutoff = rows["model"].iloc[0], rows["cutoff"].iloc[0]
        names = list(regressors[model])
        known, later = rows[rows.ds <= cutoff], rows[rows.ds > cutoff]
        if len(known) < min_points or later.empty:
            return pd.DataFrame(columns=["model", "cutoff", "ds", "actual", "last_actual", "forecast", "abs_error"])
        usable, forecast_values = known.dropna(subset=names), np.full(len(later), np.nan)
        if len(usable) >= min_points:
            x = usable[names].to_numpy(float)
            fitted = fit_predict(usable["ds"], usable["y"], x if names else None, later["ds"],
                                 np.repeat(x[-1:], len(later), axis=0) if names else None, spec, 0)
            forecast_values = fitted.loc[fitted.is_future, "yhat"].to_numpy()
        return pd.DataFrame({"model": model, "cutoff": cutoff, "ds": later["ds"], "actual": later["y"], "last_actual": known["y"].iloc[-1],
                             "forecast": forecast_values, "abs_error": np.abs(forecast_values - later["y"].to_numpy())})

    return fits.groupBy("model", "cutoff").applyInPandas(
        compare, "model string, cutoff date, ds date, actual double, last_actual double, forecast double, abs_error double")
