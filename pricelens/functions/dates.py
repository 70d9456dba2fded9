"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "MM")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, month start and labels such as ``Jan`` and ``Jan 2018``."""
    d = _col(c)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_start": month_start(d),
        "month_abbr": F.date_format(d, "MMM"),
        "month_label": F.date_format(d, "MMM yyyy"),
    }


def calendar_labels(year: Column | str, month: Column | str) -> dict[str, Column]:
    """Full English month name and ``Q1`` to ``Q4`` for a (year, month) pair."""
    d = F.make_date(_col(year), _col(month), F.lit(1))
    return {
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
    }


def month_count(date: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def first_of_month(month: Column | str) -> Column:
    """The first day of a month given as ``month_count``."""
    month = _col(month)
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
