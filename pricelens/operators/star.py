"""Star-schema operators: dimensions, period lookups, key attachment, appends, calendars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.keys import surrogate_key


def build_dimension(df: DataFrame, attrs: Sequence[str], key_name: str, key_cols: Sequence[str],
                    required: Sequence[str] = (), extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct attribute tuples with the required columns non-NULL, plus a hashed surrogate key.

    The key hashes ``key_cols`` only, so attributes beyond the key (a second
    category, a second coordinate pair) give several rows sharing one key;
    uniqueness checks report that.
    """
    base = df.select(*attrs)
    for c in required:
        base = base.filter(F.col(c).isNotNull())
    base = base.distinct()
    cols = [surrogate_key(*key_cols).alias(key_name), *[F.col(a) for a in attrs]]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return base.select(*cols)


def union_members(frames: Sequence[tuple[DataFrame, Sequence[str]]], col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` over several frames, each with its own excluded values."""
    parts = []
    for frame, exclude in frames:
        part = frame.select(col).filter(F.col(col).isNotNull())
        if exclude:
            part = part.filter(~F.col(col).isin(list(exclude)))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def index_by_period(index: DataFrame, keys: Sequence[str], value: str, description: str,
                    contains: str | None = "FOOD", code_col: str | None = None, code: str | None = None,
                    require_not_null: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the index series per period key.

    Series are chosen by ``upper(description)`` containing ``contains`` (so
    ``NON-FOOD`` and ``SEAFOOD`` count), or by an exact ``code`` in ``code_col``.
    Returns the keys, ``avg_<value>`` and the number of rows averaged, ``series``.
    """
    rows = index
    if code is not None and code_col is not None:
        rows = rows.filter(F.col(code_col) == code)
    elif contains is not None:
        rows = rows.filter(F.upper(F.col(description)).contains(contains))
    for c in require_not_null:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.groupBy(*keys).agg(F.avg(value).alias("avg_value"), F.count(F.lit(1)).alias("series"))


def lookup_join(fact: DataFrame, lookup: DataFrame, on: Mapping[str, str], take: Mapping[str, str],
                broadcast: bool = False) -> DataFrame:
    """Left-join lookup columns onto the fact with plain equality (NULL matches nothing).

    ``on`` maps fact columns to lookup columns, ``take`` maps lookup columns to
    the names they get on the fact.  A key with several lookup rows multiplies
    the fact row, as a left join does.  ``broadcast`` is for lookups whose size
    is bounded by construction (one row per calendar month, say); other lookups
    are left to the planner, which broadcasts them when their measured size is
    under the threshold and shuffles both sides otherwise.
    """
    renamed = lookup.select(*[F.col(lk).alias(f"__k{i}") for i, lk in enumerate(on.values())],
                            *[F.col(src).alias(dst) for src, dst in take.items()])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for i, fk in enumerate(on.keys()):
        c = fact[fk] == renamed[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = fact.join(renamed, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(on))])


def append_missing_periods(history: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose period key the history lacks (first write wins).

    ``new`` must already hold one row per key.  The history is the bounded
    side (one row per period), so it is broadcast.
    """
    known = history.select(*keys)
    for k in keys:
        known = known.filter(F.col(k).isNotNull())
    present = F.broadcast(known.distinct())
    return new.join(present, list(keys), "left_anti")


def month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Every calendar month from the earliest to the latest date, with row counts per month.

    Row counts are aggregated per month first (partial aggregation), so only
    one row per month meets the calendar.
    """
    per_month = df.filter(F.col(date_col).isNotNull()) \
        .groupBy(F.trunc(date_col, "MM").alias("month_date")).agg(F.count(F.lit(1)).alias("price_rows"))
    bounds = per_month.agg(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_date"))
    out = calendar.join(per_month, "month_date", "left")
    return out.select("month_date", F.year("month_date").cast("int").alias("year"),
                      F.month("month_date").cast("int").alias("month"),
                      F.coalesce("price_rows", F.lit(0)).cast("bigint").alias("price_rows"),
                      (F.coalesce("price_rows", F.lit(0)) > 0).alias("observed"))


def align_series(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pair two series on their period (and key) columns; periods missing from either side drop out."""
    return a.join(b, list(on), "inner")


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates; a column missing from a batch is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
