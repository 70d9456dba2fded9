"""Spreadsheet workbooks: decode XLSX files into cell rows, and turn plain sheets into tables.

Decoding runs on the executors: ``binaryFile`` lists and reads the matching
files and ``mapInPandas`` unzips each one with the standard library, so
workbooks decode in parallel.  A workbook cannot be split between tasks; its
sheets are parsed as streams, so memory holds its packed bytes, its shared texts
and some rows at a time.
Every later step works on the cell table with ordinary DataFrame operations.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.tables import SHEET_CELLS_SCHEMA

# Ship this module's code with the decoding function, so Python workers need
# only the standard library and pandas, not this package.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = f"{{{_NS['m']}}}"
_R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
CELLS_AT_ONCE = 100_000
_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> tuple[int, int]:
    m = re.match(r"([A-Z]+)(\d+)", ref)
    letters, digits = m.group(1), m.group(2)
    col = 0
    for ch in letters:
        col = col * 26 + (ord(ch) - 64)
    return int(digits) - 1, col - 1


def _unescape(text: str) -> str:
    """Characters that XML cannot hold are written as ``_x000D_``."""
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(node) -> str:
    return _unescape("".join(t.text or "" for t in node.iter(_MAIN + "t")))


def _elements(stream, tag: str, inside: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of an XML stream one by one; ``inside``, which holds them, is emptied after each."""
    holder = None
    for event, element in ET.iterparse(stream, ("start", "end")):
        if event == "start" and element.tag == _MAIN + inside:
            holder = element
        elif event == "end" and element.tag == _MAIN + tag:
            yield element
            holder.clear()


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", stripped, re.IGNORECASE)) and not re.fullmatch(r"[#0.,%E+\- ]*", stripped)


def decode_workbook(name: str, content: bytes) -> Iterator[tuple]:
    """All non-empty cells of every sheet: (file, sheet, is_active, row, col, type, text)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    view = wb.find("m:bookViews/m:workbookView", _NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in _elements(zf.open("xl/sharedStrings.xml"), "si", "sst")]
    date_styles: set[int] = set()
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in styles.findall("m:numFmts/m:numFmt", _NS)}
        xfs = styles.find("m:cellXfs", _NS)
        for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                date_styles.add(i)
    for pos, sheet in enumerate(wb.findall("m:sheets/m:sheet", _NS)):
        target = targets[sheet.get(_R_ID)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        for c in (c for row in _elements(zf.open(path), "row", "sheetData") for c in row.iter(_MAIN + "c")):
            row, col = _col_index(c.get("r"))
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                text, ctype = (_text(node) if node is not None else ""), "s"
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                text, ctype = shared[int(v.text)], "s"
            elif kind in ("str", "e"):
                text, ctype = _unescape(v.text), "s"
            elif kind == "b":
                text, ctype = v.text, "b"
            elif kind == "d":
                text, ctype = v.text[:10], "d"
            elif int(c.get("s", "0")) in date_styles:
                text, ctype = (_EPOCH + dt.timedelta(days=float(v.text))).date().isoformat(), "d"
            else:
                text, ctype = v.text, "n"
            if text == "" and ctype == "s":
                continue
            yield name, sheet.get("name"), pos == active, row, col, ctype, text


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in SHEET_CELLS_SCHEMA.fields]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells = decode_workbook(unquote(posixpath.basename(path)), bytes(content))
            while rows := list(islice(cells, CELLS_AT_ONCE)):
                out = pd.DataFrame(rows, columns=cols)
                yield out.astype({"row_idx": "int32", "col_idx": "int32", "is_active": "bool"})


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``path`` matching ``glob`` into one row per non-empty cell.

    Raises ``FileNotFoundError`` when no file matches.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path).select("path", "content")
    if files.select("path").limit(1).isEmpty():
        raise FileNotFoundError(f"no workbook matching {glob} under {path}")
    return files.mapInPandas(_decode_batches, SHEET_CELLS_SCHEMA)


# ---------------------------------------------------------------- plain sheets

def _is_integral(text):
    d = text.try_cast("double")
    return d.isNotNull() & (d == F.floor(d))


def infer_column_types(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Column names from the header row and a SQL type per column from its values, per workbook.

    A column is ``INT`` when every record has a whole number, ``DECIMAL(15,2)``
    when every present value is a number (or the column is empty), ``DATE``
    when every present value is a date, ``VARCHAR(100)`` when every record has
    a boolean, and ``VARCHAR(50)`` otherwise.  Returns
    ``(source_file, col_idx, column_name, sql_type, non_null)``.
    """
    header = cells.filter(F.col("row_idx") == header_row) \
        .select("source_file", "col_idx", F.col("cell_text").alias("column_name"))
    body = cells.filter(F.col("row_idx") > header_row)
    records = body.groupBy("source_file").agg(F.count_distinct("row_idx").alias("records"))
    stats = body.groupBy("source_file", "col_idx").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.count_if(F.col("cell_type") == "n").alias("numbers"),
        F.count_if((F.col("cell_type") == "n") & _is_integral(F.col("cell_text"))).alias("integers"),
        F.count_if(F.col("cell_type") == "d").alias("dates"),
        F.count_if(F.col("cell_type") == "b").alias("booleans"))
    typed = header.join(records, "source_file", "left").join(stats, ["source_file", "col_idx"], "left") \
        .fillna(0, ["non_null", "numbers", "integers", "dates", "booleans", "records"])
    n, rec = F.col("non_null"), F.col("records")
    sql_type = (F.when((n == 0), F.lit("DECIMAL(15,2)"))
                .when((F.col("integers") == n) & (n == rec), F.lit("INT"))
                .when(F.col("numbers") == n, F.lit("DECIMAL(15,2)"))
                .when(F.col("dates") == n, F.lit("DATE"))
                .when((F.col("booleans") == n) & (n == rec), F.lit("VARCHAR(100)"))
                .otherwise(F.lit("VARCHAR(50)")))
    return typed.select("source_file", F.col("col_idx").cast("int"), "column_name", sql_type.alias("sql_type"),
                        F.col("non_null").cast("bigint"))


def _typed(raw: Column, sql_type: str, name: str) -> Column:
    """A cell's text as a value of its column's type; a value that does not fit stops the job."""
    if sql_type == "INT":  # whole numbers may be written as 5.0
        number = raw.try_cast("decimal(38,10)")
        value = F.when(number == number.try_cast("bigint"), number.try_cast("bigint"))
    elif sql_type == "DECIMAL(15,2)":
        value = raw.try_cast("decimal(15,2)")
    elif sql_type == "DATE":
        value = F.try_to_date(raw, "yyyy-MM-dd")
    else:
        return raw
    misfit = F.raise_error(F.concat(F.lit(f"{name}: no {sql_type} can hold "), raw))
    return F.when(raw.isNotNull() & value.isNull(), misfit).otherwise(value)


def read_workbook_table(cells: DataFrame, types: list[tuple[int, str, str]], header_row: int = 0) -> DataFrame:
    """One plain sheet as a table: one row per record, its position ``row_idx`` and a typed column per header cell.

    ``cells`` are those of one sheet.  ``types`` lists ``(col_idx, name, sql_type)`` with names that differ;
    missing and empty cells are NULL.  Texts are kept whole and booleans are ``1`` and ``0``.
    """
    body = cells.filter((F.col("row_idx") > header_row) & (F.col("cell_text") != ""))
    wide = body.groupBy("row_idx").pivot("col_idx", [c for c, _, _ in types]).agg(F.first("cell_text"))
    return wide.select("row_idx", *[_typed(F.col(f"`{c}`"), sql_type, name).alias(name) for c, name, sql_type in types])
