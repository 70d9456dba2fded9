"""A minimal XLSX writer for tests: shared strings, numbers, booleans, date-styled serials, inline strings."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _ref(row: int, col: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row + 1}"


def write_xlsx(path: str, sheets: list[tuple[str, list[tuple[int, int, str, str]]]], active: int = 0,
               inline: bool = False) -> None:
    """``sheets`` is [(name, [(row, col, type, text)])] with types s, n, b, d (ISO date)."""
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for _, cells in sheets:
        rows: dict[int, list[str]] = {}
        for row, col, kind, text in sorted(cells):
            r = _ref(row, col)
            if kind == "s" and inline:
                xml = f'<c r="{r}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            elif kind == "s":
                if text not in index:
                    index[text] = len(strings)
                    strings.append(text)
                xml = f'<c r="{r}" t="s"><v>{index[text]}</v></c>'
            elif kind == "b":
                xml = f'<c r="{r}" t="b"><v>{text}</v></c>'
            elif kind == "d":
                serial = (dt.date.fromisoformat(text) - dt.date(1899, 12, 30)).days
                xml = f'<c r="{r}" s="1"><v>{serial}</v></c>'
            else:
                xml = f'<c r="{r}"><v>{text}</v></c>'
            rows.setdefault(row, []).append(xml)
        body = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        sheet_xml.append(f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>')
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    wb_sheets = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                        for i, (n, _) in enumerate(sheets))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{_REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(sheets)))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><bookViews>'
                    f'<workbookView activeTab="{active}"/></bookViews><sheets>{wb_sheets}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                    f'</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                    f'<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
