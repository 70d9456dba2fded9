"""Spreadsheet cross-tabs as cell tables: header resolution, fill-down and unpivot.

A workbook arrives as one row per cell ``(source_file, row_idx, col_idx, text)``.
Header rows say which (year, month) each column holds, and the label column is
written only where it changes.  Both become windows partitioned by file and
ordered by position, so the work spreads over files and each file's window is
bounded by the sheet size; the values are then attached with equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import parse_number, trim_whitespace

_FILE = "source_file"


def resolve_column_headers(cells: DataFrame, year_row: int = 2, month_row: int = 3,
                           skip_months: Sequence[str] = ("", "None", "Ave")) -> DataFrame:
    """Map each column to (year, month).

    The year of column c is the nearest ``year_row`` cell at or left of c whose
    trimmed text is all digits; the month is the trimmed ``month_row`` text.
    Columns before the first year, or whose month is missing or in
    ``skip_months``, are left out.  Returns ``(source_file, col_idx, year, month)``.
    """
    head = cells.filter(F.col("row_idx").isin(year_row, month_row)).select(
        _FILE, "col_idx", "row_idx", trim_whitespace("cell_text").alias("text"))
    by_col = head.groupBy(_FILE, "col_idx").agg(
        F.max(F.when((F.col("row_idx") == year_row) & F.col("text").rlike("^[0-9]+$"),
                     F.col("text").cast("int"))).alias("year_here"),
        F.max(F.when(F.col("row_idx") == month_row, F.col("text"))).alias("month"))
    w = Window.partitionBy(_FILE).orderBy("col_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = by_col.withColumn("year", F.last("year_here", ignorenulls=True).over(w))
    return carried.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                          & ~F.col("month").isin(list(skip_months))).select(_FILE, "col_idx", "year", "month")


def fill_down(df: DataFrame, value: str, by: Sequence[str] = (_FILE,), order: str = "row_idx") -> DataFrame:
    """Carry the last non-NULL ``value`` down the rows, restarting for each ``by`` group (each file)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def unpivot_crosstab(cells: DataFrame, first_data_row: int = 4, label_col: int = 0, series_col: int = 1,
                     year_row: int = 2, month_row: int = 3,
                     skip_series_equal: Sequence[str] = ("", "None", "Jan"),
                     skip_series_containing: Sequence[str] = ("Consumer Price Index",)) -> DataFrame:
    """Wide index sheet to long records ``(region, commodity, year, month, cpi_value, source_file)``.

    One record per mapped cell of a kept data row whose text parses as a number.
    The region label is filled down first (label-only rows count), then rows
    with a missing or header-like series cell are dropped.
    """
    data = cells.filter(F.col("row_idx") >= first_data_row)
    headers = resolve_column_headers(cells, year_row, month_row)

    labels = data.filter(F.col("col_idx") == label_col) \
        .select(_FILE, "row_idx", trim_whitespace("cell_text").alias("region")) \
        .filter(F.col("region").isNotNull() & (F.col("region") != ""))
    series = data.filter(F.col("col_idx") == series_col) \
        .select(_FILE, "row_idx", trim_whitespace("cell_text").alias("commodity"))
    keep = F.col("commodity").isNotNull() & ~F.col("commodity").isin(list(skip_series_equal))
    for text in skip_series_containing:
        keep = keep & ~F.col("commodity").contains(text)
    rows = fill_down(series.join(labels, [_FILE, "row_idx"], "full"), "region").filter(keep)

    values = data \
        .select(_FILE, "row_idx", "col_idx", parse_number("cell_text").alias("cpi_value")) \
        .filter(F.col("cpi_value").isNotNull())
    # Well compressed cells look small enough to send to every task, which would then leave the join to the few tasks
    # that hold headers and labels.
    out = (values.join(headers.hint("shuffle_hash"), [_FILE, "col_idx"], "inner")
           .join(rows.hint("shuffle_hash"), [_FILE, "row_idx"], "inner"))
    return out.select("region", "commodity", F.col("year").cast("int").alias("year"), "month",
                      "cpi_value", _FILE)
