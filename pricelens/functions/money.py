"""Currency conversion and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_currency(amount: Column | str, rate: Column | str, fallback: Column | str) -> Column:
    """Amount divided by the rate; the fallback when the rate is NULL or 0."""
    r = _col(rate)
    return F.when(r.isNull() | (r == 0), _col(fallback)).otherwise(F.try_divide(_col(amount), r))


def price_to_index_ratio(price: Column | str, index: Column | str, scale: int = 4) -> Column:
    """``round(price / index * 100, scale)`` (half up) when the index is above 0, else NULL."""
    i = _col(index)
    return F.when(i > 0, F.round(_col(price) / i * 100, scale))


def pct_change(end: Column | str, start: Column | str) -> Column:
    """``(end / start - 1) * 100``; NULL when either is NULL or start is 0."""
    s = _col(start)
    return F.when(s != 0, (_col(end) / s - 1) * 100)
