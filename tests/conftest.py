"""Shared fixtures: one local Spark session, the test-data folder, DuckDB over the landed tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED = ["price_rows", "sheet_cells", "fx_history", "fx_quotes"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pricelens-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[*]")
               .appName("pricelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, Decimal):
        v = float(v)
    return v


def _split(row):
    exact = tuple(("nan" if isinstance(v, float) and math.isnan(v) else None) if isinstance(v, float) else v
                  for v in row)
    floats = tuple(v for v in row if isinstance(v, float) and not math.isnan(v))
    return exact, floats


def _groups(rows):
    out = defaultdict(list)
    for r in rows:
        exact, floats = _split(tuple(_plain(v) for v in r))
        out[exact].append(floats)
    return {k: sorted(v) for k, v in out.items()}


def _close(a, b, rel):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def assert_same_rows(spark_df, con, sql: str, cols=None, rel: float = 1e-7):
    """Multiset equality of a Spark result and a DuckDB statement; floats compared with a tolerance."""
    cols = cols or [c for c in spark_df.columns if c != "created_at"]
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    rel_ = con.sql(sql)
    names = rel_.columns
    idx = [names.index(c) for c in cols]
    want_rows = [tuple(r[i] for i in idx) for r in rel_.fetchall()]
    got, want = _groups(got_rows), _groups(want_rows)
    problems = []
    for key in set(got) | set(want):
        a, b = got.get(key, []), want.get(key, [])
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append((key, a[:3], b[:3]))
    if problems:
        raise AssertionError(f"rows differ on {cols} ({len(got_rows)} spark rows, {len(want_rows)} sql rows):\n"
                             + "\n".join(f" key={k} spark={a} sql={b}" for k, a, b in problems[:6]))
