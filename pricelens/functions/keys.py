"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.presets import SURROGATE_NULL


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``, NULL parts written as a sentinel.

    The format is kept as is for compatibility with keys already issued, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` hash alike; uniqueness checks catch that.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
