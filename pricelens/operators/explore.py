"""Exploratory aggregates: profiles, group means, pivots, extremes, changes, ranks, top-k.

All of these reduce fact rows with grouped aggregation first (partial
aggregation on the map side), so a hot region or commodity never gathers its
rows in one task; windows and top-k then run on the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.money import pct_change
from pricelens.sources.storage import ensure_checkpoint_dir


def dataset_profile(df: DataFrame, date: str, distinct_cols: Mapping[str, str], range_col: str,
                    range_names: tuple[str, str] = ("min_price", "max_price")) -> DataFrame:
    """Row count, date range, exact distinct counts of non-NULL values and a value range, in one row."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    aggs += [F.count_distinct(F.col(c)).alias(name) for name, c in distinct_cols.items()]
    aggs += [F.min(range_col).alias(range_names[0]), F.max(range_col).alias(range_names[1])]
    return df.agg(*aggs)


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count and percentage per column, from one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_rows"))
                      for i, c in enumerate(cols)])
    long = counts.select("__n", F.inline(pairs))
    return long.select("column_name", F.col("null_rows").cast("bigint"),
                       F.when(F.col("__n") > 0, F.col("null_rows") * 100.0 / F.col("__n")).alias("null_pct"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)`` of the sorted non-NULL values.

    Distributed: values are first reduced to a histogram of distinct values
    (a repeated value becomes one row however hot it is), the histogram is
    range-partitioned and each partition computes running counts; small
    per-partition totals give each partition's offset.  The two order
    statistics around each position are then picked out by a join against the
    handful of target positions.  Returns ``(column_name, prob, value)``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    hist = _long_values(df, cols).filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored with its partition numbers: range bounds are sampled, so a second evaluation could number rows differently.
    ranged = hist.repartitionByRange(parts, "column_name", "value").withColumn("pid", F.spark_partition_id()).checkpoint()
    w_in = Window.partitionBy("pid", "column_name").orderBy("value") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumn("cum_in", F.sum("cnt").over(w_in))
    totals = ranged.groupBy("pid", "column_name").agg(F.sum("cnt").alias("part_total"))
    w_off = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("part_total").over(w_off), F.lit(0))) \
        .withColumn("n", F.sum("part_total").over(Window.partitionBy("column_name")))
    positioned = running.join(F.broadcast(offsets.select("pid", "column_name", "offset", "n")),
                              ["pid", "column_name"]) \
        .select("column_name", "value", "n",
                (F.col("offset") + F.col("cum_in") - F.col("cnt")).alias("start"),
                (F.col("offset") + F.col("cum_in")).alias("stop"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = offsets.select("column_name", "n").distinct() \
        .select("column_name", "n", F.explode(prob_arr).alias("prob")) \
        .withColumn("pos", F.col("prob") * (F.col("n") - 1)) \
        .select("column_name", "prob", "pos",
                F.explode(F.array(F.floor("pos").alias("k"), F.ceil("pos").alias("k"))).alias("k")) \
        .withColumn("side", F.when(F.col("k") == F.floor("pos"), F.lit("lo")).otherwise(F.lit("hi"))) \
        .distinct()
    hits = positioned.join(F.broadcast(targets), "column_name") \
        .filter((F.col("k") >= F.col("start")) & (F.col("k") < F.col("stop")))
    picked = hits.groupBy("column_name", "prob", "pos").agg(
        F.max(F.when(F.col("k") == F.floor("pos"), F.col("value"))).alias("lo"),
        F.max(F.when(F.col("k") == F.ceil("pos"), F.col("value"))).alias("hi"))
    frac = F.col("pos") - F.floor("pos")
    return picked.select("column_name", "prob", (F.col("lo") + frac * (F.col("hi") - F.col("lo"))).alias("value"))


def describe_numeric(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column (non-NULL values)."""
    long = _long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    q = exact_quantiles(df, cols, probs)
    wide = q.groupBy("column_name").pivot("prob", [float(p) for p in probs]).agg(F.first("value"))
    for p in probs:
        wide = wide.withColumnRenamed(str(float(p)), f"q{int(round(p * 100))}")
    out = names.join(moments, "column_name", "left").join(wide, "column_name", "left")
    qcols = [f"q{int(round(p * 100))}" for p in probs]
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std",
                      "min", *qcols, "max")


def group_mean(df: DataFrame, keys: Sequence[str], value: str, mean_name: str, count_name: str = "n_rows") -> DataFrame:
    """Mean of ``value`` and row count per group, NULL group keys dropped."""
    rows = df
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def compare_to_group_average(means: DataFrame, value: str, avg_name: str = "national_avg",
                             flag: str = "above") -> DataFrame:
    """Add the unweighted mean of the group means and flag groups strictly above it.

    ``means`` holds one row per group, so the overall window runs on the
    aggregated rows only.
    """
    w = Window.partitionBy()
    return means.withColumn(avg_name, F.avg(value).over(w)).withColumn(flag, F.col(value) > F.col(avg_name))


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: Sequence) -> DataFrame:
    """Mean matrix with one column per listed ``values`` of ``col``; empty cells are NULL."""
    return df.filter(F.col(row).isNotNull()).groupBy(row).pivot(col, list(values)).agg(F.avg(value))


def group_extremes(means: DataFrame, key: str, value: str) -> DataFrame:
    """Highest and lowest group by mean, ties to the key first in ascending order, and the spread."""
    hi = F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k")))
    lo = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    out = means.filter(F.col(value).isNotNull()).agg(hi.alias("hi"), lo.alias("lo"))
    return out.select(F.col("hi.k").alias("highest_region"), (-F.col("hi.neg")).alias("highest_mean"),
                      F.col("lo.k").alias("lowest_region"), F.col("lo.v").alias("lowest_mean"),
                      ((-F.col("hi.neg")) - F.col("lo.v")).alias("spread"))


def period_change(df: DataFrame, value: str, year: Column, start: int, end: int,
                  by: Sequence[str] = ()) -> DataFrame:
    """Percentage change between the means of two years, per group; rows weigh equally.

    For a mean of period means, pass already-averaged rows (one per period).
    """
    aggs = [F.avg(F.when(year == start, F.col(value))).alias("start_mean"),
            F.avg(F.when(year == end, F.col(value))).alias("end_mean")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.withColumn("pct_change", pct_change("end_mean", "start_mean"))


def endpoint_change(series: DataFrame, period: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """First and last value of a series by period, their percentage change and the value range."""
    rows = series.filter(F.col(value).isNotNull())
    aggs = [F.min(period).alias("first_date"), F.min_by(value, period).alias("first_rate"),
            F.max(period).alias("last_date"), F.max_by(value, period).alias("last_rate"),
            F.min(value).alias("min_rate"), F.max(value).alias("max_rate")]
    out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return out.select(*by, "first_date", "first_rate", "last_date", "last_rate",
                      pct_change("last_rate", "first_rate").alias("pct_change"), "min_rate", "max_rate")


def volatility(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sample deviation per group (NULL for a single row) with consecutive ranks, largest first."""
    per = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("price_std"), F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.col("price_std").desc_nulls_last(), F.col(key).asc())
    return per.withColumn("volatility_rank", F.row_number().over(w).cast("int"))


def require_min_periods(series: DataFrame, by: Sequence[str], n: int = 12, count_name: str = "months") -> DataFrame:
    """Keep only groups with at least ``n`` series points; the count is kept as ``count_name``."""
    w = Window.partitionBy(*by)
    return series.withColumn(count_name, F.count(F.lit(1)).over(w)).filter(F.col(count_name) >= n)


def period_series(df: DataFrame, period: str, mean_of: str, first_of: str | None, by: Sequence[str] = (),
                  names: tuple[str, str, str] = ("avg_price_php", "fx_rate", "n_rows")) -> DataFrame:
    """One row per (group,) period: mean of ``mean_of``, smallest non-NULL ``first_of``, row count."""
    aggs = [F.avg(mean_of).alias(names[0])]
    if first_of is not None:
        aggs.append(F.min(first_of).alias(names[1]))
    aggs.append(F.count(F.lit(1)).alias(names[2]))
    return df.filter(F.col(period).isNotNull()).groupBy(*by, period).agg(*aggs)


def top_bottom_groups(means: DataFrame, key: str, value: str, k: int = 3) -> DataFrame:
    """The k largest and k smallest groups by value, ranked, ties to the key ascending."""
    rows = means.filter(F.col(value).isNotNull())
    top = rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())))
    bottom = rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).asc(), F.col(key).asc())))
    return top.filter(F.col("rank") <= k).select(F.lit("top").alias("side"), F.col("rank").cast("int"), key, value) \
        .unionByName(bottom.filter(F.col("rank") <= k)
                     .select(F.lit("bottom").alias("side"), F.col("rank").cast("int"), key, value))


def top_groups_by_magnitude(means: DataFrame, key: str, value: str, k: int = 5) -> DataFrame:
    """The k groups with the largest absolute value (taken after averaging), ties to the key ascending."""
    return means.filter(F.col(value).isNotNull()).orderBy(F.abs(value).desc(), F.col(key).asc()).limit(k)


def trend_of_top_groups(rows: DataFrame, means: DataFrame, key: str, period: str, value: str, k: int = 5,
                        mean_name: str = "mean_gap") -> DataFrame:
    """Mean per (period, group) for only the k groups of largest absolute mean."""
    chosen = top_groups_by_magnitude(means, key, mean_name, k).select(key)
    picked = rows.join(F.broadcast(chosen), key, "left_semi")
    return group_mean(picked, [period, key], value, mean_name)


def group_premium(df: DataFrame, key: str, a: str, b: str, value: str) -> DataFrame:
    """Percentage by which the mean of group ``a`` exceeds that of group ``b``."""
    out = df.agg(F.avg(F.when(F.col(key) == a, F.col(value))).alias("mean_a"),
                 F.avg(F.when(F.col(key) == b, F.col(value))).alias("mean_b"))
    return out.select(F.lit(a).alias("group_a"), F.lit(b).alias("group_b"), "mean_a", "mean_b",
                      pct_change("mean_a", "mean_b").alias("premium_pct"))


def sort_rows(df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()) -> DataFrame:
    """Order rows by ``keys``; NULLs last, keys in ``descending`` largest first."""
    order = [F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def preview_rows(df: DataFrame, order: str, n: int = 5, tail: bool = False) -> DataFrame:
    """The first ``n`` rows by ``order``, or the last ``n`` when ``tail`` (a top-k, not a full sort)."""
    col = F.col(order).desc_nulls_last() if tail else F.col(order).asc_nulls_last()
    return df.orderBy(col).limit(n)
