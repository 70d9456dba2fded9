"""Row cleaning: column names, junk rows, safe casts, validity filters, lineage, dedupe."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import parse_iso_date, parse_number


def normalized_names(names: Sequence[str], case: str = "upper", strip: str = "") -> list[str]:
    """Column names with leading ``strip`` characters removed, space, ``-`` and ``.`` as ``_``, in ``case``.

    Raises when two names collide.
    """
    out = []
    for name in names:
        n = name.lstrip(strip) if strip else name
        n = re.sub(r"[ .-]", "_", n)
        n = n.upper() if case == "upper" else n.lower() if case == "lower" else n
        out.append(n)
    dupes = {n for n in out if out.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after normalizing: {sorted(dupes)}")
    return out


def normalize_columns(df: DataFrame, case: str = "upper", strip: str = "") -> DataFrame:
    """Rename a DataFrame's columns with ``normalized_names``."""
    return df.toDF(*normalized_names(df.columns, case, strip))


def drop_junk_rows(df: DataFrame, col: str, starts_with: Sequence[str] = (), contains: Sequence[str] = (),
                   equals: Sequence[str] = (), drop_null: bool = False) -> DataFrame:
    """Drop rows whose ``col`` starts with, contains or equals a junk marker (NULL-safe)."""
    c = F.col(col)
    junk = F.lit(False)
    for s in starts_with:
        junk = junk | F.coalesce(c.startswith(s), F.lit(False))
    for s in contains:
        junk = junk | F.coalesce(c.contains(s), F.lit(False))
    if equals:
        junk = junk | F.coalesce(c.isin(list(equals)), F.lit(False))
    if drop_null:
        junk = junk | c.isNull()
    return df.filter(~junk)


def safe_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``date`` (ISO), ``double`` (finite decimal text) or any Spark type; bad values become NULL."""
    out = df
    for name, typ in types.items():
        if typ == "date":
            expr = parse_iso_date(name)
        elif typ == "double":
            expr = parse_number(name)
        else:
            expr = F.col(name).try_cast(typ)
        out = out.withColumn(name, expr)
    return out


def filter_valid(df: DataFrame, not_null: Sequence[str] = (), positive: Sequence[str] = (),
                 exclude: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Keep rows with the required values, positive measures and no excluded values."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in positive:
        cond = cond & (F.col(c) > 0)
    for c, values in (exclude or {}).items():
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(list(values))
    return df.filter(cond)


def slice_rows(df: DataFrame, since: Mapping[str, int] | None = None, equals: Mapping[str, object] | None = None,
               not_null: Sequence[str] = ()) -> DataFrame:
    """Analysis slices: ``col >= value``, ``col == value`` and non-NULL columns."""
    cond = F.lit(True)
    for c, v in (since or {}).items():
        cond = cond & (F.col(c) >= F.lit(v))
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def run_timestamp(run_ts: datetime | None = None) -> Column:
    """The ``created_at`` value of a run: the given time, or the query's current timestamp."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def add_lineage(df: DataFrame, source: str | None = None, run_ts: datetime | None = None,
                file_column: str | None = None) -> DataFrame:
    """Stamp the source tag, the scanned file name and ``created_at``."""
    out = df
    if file_column:
        out = out.withColumn(file_column, F.col("_metadata.file_name"))
    if source is not None:
        out = out.withColumn("source", F.lit(source))
    return out.withColumn("created_at", run_timestamp(run_ts))


def dedupe_rows(df: DataFrame, keys: Sequence[str], keep: Sequence[str], count_as: str = "rows_in_group") -> DataFrame:
    """One row per key (NULLs equal), with the group size and the ``keep`` columns of one member row.

    Runs as a plain aggregation: partial aggregation on the map side collapses
    repeated rows before the shuffle, so a hot key never gathers its rows in
    one task.  The kept values all come from the same row (the smallest by the
    ``keep`` columns).
    """
    picked = F.min(F.struct(*[F.col(c) for c in keep])).alias("_kept")
    out = df.groupBy(*keys).agg(picked, F.count(F.lit(1)).alias(count_as))
    return out.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in keep], count_as)


def split_rejected(rows: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """The rows that no rule rejects, and the others with the ``reason`` of the first rule that applies.

    A rule whose condition is NULL does not apply, so every row is in exactly one of the two.
    """
    reason = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in rules])
    return rows.filter(reason.isNull()), rows.withColumn("reason", reason).filter("reason is not null")
