"""Sources and sinks: workbook decoding, tagged CSV, typed tables and survey loading."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, duck_for
from pricelens.operators.clean import normalized_names
from pricelens.plans import layers
from pricelens.plans.reference_sql import reference_sql
from pricelens.sources.tables import read_landed
from pricelens.sources.workbook import read_workbook_cells
from xlsx_writer import write_xlsx


def test_decodes_cell_kinds_and_active_sheet(spark, scratch):
    folder = os.path.join(scratch, "xlsx_kinds")
    os.makedirs(folder, exist_ok=True)
    cells = [(0, 0, "s", "Name"), (0, 1, "s", "When"), (1, 0, "s", "Rice & <corn>"), (1, 1, "d", "2023-01-21"),
             (2, 0, "n", "15.5"), (2, 1, "b", "1"), (30, 27, "n", "7")]
    write_xlsx(os.path.join(folder, "book.xlsx"), [("Notes", [(0, 0, "s", "note")]), ("Data", cells)], active=1)
    write_xlsx(os.path.join(folder, "inline.xlsx"), [("S", [(0, 0, "s", "x")])], inline=True)
    got = read_workbook_cells(spark, folder).collect()
    book = {(r["sheet_name"], r["row_idx"], r["col_idx"]): (r["is_active"], r["cell_type"], r["cell_text"])
            for r in got if r["source_file"] == "book.xlsx"}
    assert book[("Data", 1, 0)] == (True, "s", "Rice & <corn>")
    assert book[("Data", 1, 1)] == (True, "d", "2023-01-21")
    assert book[("Data", 2, 1)] == (True, "b", "1")
    assert book[("Data", 30, 27)] == (True, "n", "7")
    assert book[("Notes", 0, 0)] == (False, "s", "note")
    assert [(r["cell_type"], r["cell_text"]) for r in got if r["source_file"] == "inline.xlsx"] == [("s", "x")]
    with pytest.raises(FileNotFoundError):
        read_workbook_cells(spark, folder, glob="cpi_*.xlsx")


def test_index_workbooks_round_trip_through_xlsx(spark, small, scratch):
    folder = os.path.join(scratch, "xlsx_round_trip")
    os.makedirs(folder, exist_ok=True)
    landed = read_landed(spark, small, "sheet_cells")
    per_file = defaultdict(lambda: defaultdict(list))
    active = {}
    for r in landed.collect():
        per_file[r["source_file"]][r["sheet_name"]].append((r["row_idx"], r["col_idx"], r["cell_type"], r["cell_text"]))
        if r["is_active"]:
            active[r["source_file"]] = r["sheet_name"]
    for file, sheets in per_file.items():
        names = sorted(sheets)
        write_xlsx(os.path.join(folder, file), [(n, sheets[n]) for n in names], active=names.index(active[file]))
    decoded = read_workbook_cells(spark, folder)
    cols = ["source_file", "sheet_name", "is_active", "row_idx", "col_idx", "cell_type", "cell_text"]
    assert sorted(map(tuple, decoded.select(*cols).collect())) == sorted(map(tuple, landed.select(*cols).collect()))
    assert_same_rows(layers.bronze_index(decoded), duck_for(small), reference_sql("bronze_index"))


def test_normalized_names_collide():
    assert normalized_names(["#date", "#item+name"], "upper", "#") == ["DATE", "ITEM+NAME"]
    assert normalized_names(["Unit Price", "Stall-No"], "lower") == ["unit_price", "stall_no"]
    with pytest.raises(ValueError):
        normalized_names(["a b", "a-b"], "lower")
