"""Reference SQL (DuckDB dialect) stating what the pipeline's tables and reports return.

Each ``sql/<name>.sql`` file defines one relation over the landed tables
(``price_rows``, ``sheet_cells``, ``fx_history``, ``fx_quotes``) and the
relations named on its ``-- needs:`` line.  ``reference_sql(name)`` returns one
self-contained statement: the needed relations as a WITH chain in dependency
order, then the relation itself.  Tests run these statements in DuckDB and
compare the results with the Spark plans.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line[len("-- needs:"):].split(",") if n.strip())
        elif not line.startswith("--"):
            body_lines.append(line)
    return needs, "\n".join(body_lines).strip().rstrip(";")


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
    seen.setdefault(name, None)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing relation ``name`` from the landed tables."""
    order: dict[str, None] = {}
    _order(name, order)
    deps = [n for n in order if n != name]
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"


# DuckDB column types of the landed tables, for planning statements without data.
_LANDED_DDL = {
    "price_rows": "source_file VARCHAR, line_no BIGINT, obs_date VARCHAR, adm1_name VARCHAR, adm2_name VARCHAR, "
                  "market_name VARCHAR, geo_lat VARCHAR, geo_lon VARCHAR, item_type VARCHAR, item_name VARCHAR, "
                  "item_unit VARCHAR, item_price_type VARCHAR, value VARCHAR, value_usd VARCHAR",
    "sheet_cells": "source_file VARCHAR, sheet_name VARCHAR, is_active BOOLEAN, row_idx INTEGER, col_idx INTEGER, "
                   "cell_type VARCHAR, cell_text VARCHAR",
    "fx_history": "month_date DATE, year INTEGER, month INTEGER, month_name VARCHAR, usd_php_rate DOUBLE, "
                  "num_trading_days INTEGER, source VARCHAR",
    "fx_quotes": "quote_id BIGINT, fetched_at TIMESTAMP, payload VARCHAR",
}


def stable_reference_sql(name: str, decimals: int = 10) -> str:
    """``reference_sql(name)`` with its double columns rounded as stable report output rounds them."""
    import duckdb

    sql = reference_sql(name)
    con = duckdb.connect()
    for table, ddl in _LANDED_DDL.items():
        con.sql(f"CREATE TABLE {table} ({ddl})")
    described = con.sql(f"DESCRIBE {sql}").fetchall()
    con.close()
    doubles = [row[0] for row in described if row[1] == "DOUBLE"]
    if not doubles:
        return sql
    replaced = ", ".join(f'round("{c}", {decimals}) AS "{c}"' for c in doubles)
    return f"SELECT * REPLACE ({replaced}) FROM (\n{sql}\n) AS stable_result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
