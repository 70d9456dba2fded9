"""A tiny landed dataset that passes every data check (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pricelens.sources.tables import LANDED_SCHEMAS


def price_line(file, line, date, region, market, commodity, unit, value, category="cereals and tubers",
               lat="14.5", lon="121.0"):
    return (file, line, date, region, "Province A", market, lat, lon, category, commodity, unit, "Retail",
            value, "1.0")


def tag_line(file):
    return (file, 2, "#date", "#adm1+name", "#adm2+name", "#loc+market+name", "#geo+lat", "#geo+lon",
            "#item+type", "#item+name", "#item+unit", "#item+price+type", "#value", "#value+usd")


def index_cells(file="cpi_test.xlsx"):
    cells = [(file, "CPI", True, 0, 0, "s", "Index title"), (file, "CPI", True, 2, 2, "n", "2020"),
             (file, "CPI", True, 3, 2, "s", "Jan"), (file, "CPI", True, 3, 3, "s", "Feb"),
             (file, "CPI", True, 3, 4, "s", "Ave"),
             (file, "CPI", True, 4, 0, "s", "NCR - National Capital Region"),
             (file, "CPI", True, 4, 1, "s", "01.1 - FOOD"), (file, "CPI", True, 4, 2, "n", "100.0"),
             (file, "CPI", True, 4, 3, "n", "102.0"), (file, "CPI", True, 4, 4, "n", "101.0"),
             (file, "Notes", False, 0, 0, "s", "notes")]
    return cells


def write_landed(spark, root, price_rows, cells=None, history=None, quotes=None):
    os.makedirs(root, exist_ok=True)
    history = history if history is not None else [
        (dt.date(2020, 1, 1), 2020, 1, "Jan", 50.0, 21, "bsp_historical_file")]
    quotes = quotes if quotes is not None else [
        (1, dt.datetime(2020, 2, 3, 10, 0), '{"usd": {"php": 51.23456}}'),
        (2, dt.datetime(2020, 2, 9, 10, 0), '{"usd": {"php": 60.0}}')]
    data = {"price_rows": price_rows, "sheet_cells": cells if cells is not None else index_cells(),
            "fx_history": history, "fx_quotes": quotes}
    for name, rows in data.items():
        spark.createDataFrame(rows, LANDED_SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root


def clean_prices():
    f1, f2 = "food_prices_202001_000.csv", "food_prices_202002_000.csv"
    return [tag_line(f1),
            price_line(f1, 3, "2020-01-15", "National Capital Region", "Market A", "Rice", "KG", "40"),
            price_line(f1, 4, "2020-01-15", "National Capital Region", "Market A", "Corn", "KG", "30"),
            tag_line(f2),
            price_line(f2, 3, "2020-02-15", "National Capital Region", "Market A", "Rice", "KG", "42"),
            # a late observation for January, delivered in February
            price_line(f2, 4, "2020-01-15", "National Capital Region", "Market A", "Rice", "KG", "41")]
