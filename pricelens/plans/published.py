"""The published tables of a dataset, each built once per input and code version when it is first read.

Reports, statistics, checks and forecasts read the stored silver and gold
tables, as a data team's analyses read the tables the monthly job publishes.
A build fingerprint (input file sizes and modification times, plus a hash of
this library's code) is stored beside the tables; when it no longer matches,
the tables that are read are rebuilt from the landed inputs.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from datetime import datetime, timezone
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import layers
from pricelens.plans.layers import FACT_COLUMNS, PriceModel
from pricelens.plans.rates import rate_history
from pricelens.sources.storage import Warehouse, list_names, path_exists, write_table
from pricelens.sources.tables import Landed, landed_path

log = logging.getLogger(__name__)

FACT_PARTITIONS = ["price_year", "price_month"]

# Builds this application has already found current: (application, namespace) -> (fingerprint, folder).
_VERIFIED: dict[tuple[str, str], tuple[str, str]] = {}
# One table at a time per process, so jobs run from several threads of one
# application never write the same table twice.
_BUILD_LOCK = threading.RLock()

# Stored table name -> (layer, name) in the warehouse.
TABLES = {
    "bronze_prices": ("bronze", "prices"),
    "bronze_index": ("bronze", "index"),
    "silver_prices": ("silver", "prices"),
    "silver_index": ("silver", "index"),
    "silver_rates": ("silver", "rates"),
    "dim_region": ("gold", "dim_region"),
    "dim_commodity": ("gold", "dim_commodity"),
    "dim_market": ("gold", "dim_market"),
    "dim_date": ("gold", "dim_date"),
    "fact_prices": ("gold", "fact_prices"),
}


def _code_hash() -> str:
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for p in sorted(root.rglob("*")):
        if p.suffix in (".py", ".sql") and "__pycache__" not in p.parts:
            h.update(p.relative_to(root).as_posix().encode())
            h.update(p.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Sizes and modification times of the landed files, and the library code hash."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in ("price_rows", "sheet_cells", "fx_history", "fx_quotes"):
        path = jvm.org.apache.hadoop.fs.Path(landed_path(sf_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    entries.sort()
    return hashlib.sha1(json.dumps([entries, _code_hash()]).encode()).hexdigest()


def _read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return rows[0][0] if rows else None


def _write_marker(spark: SparkSession, path: str, value: str) -> None:
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def new_build_id() -> str:
    return f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def current_build(spark: SparkSession, wh: Warehouse) -> tuple[str, str] | None:
    """(fingerprint, build folder) of the dataset's current published build, or None."""
    value = _read_marker(spark, wh.path("_build", "current"))
    if not value or " " not in value:
        return None
    fingerprint, build_id = value.split(" ", 1)
    return fingerprint, wh.path("builds", build_id)


def publish_build(spark: SparkSession, wh: Warehouse, fingerprint: str, build_id: str) -> None:
    """Make a build folder the dataset's current one; tables that it lacks are written when they are first read."""
    _write_marker(spark, wh.path("_build", "current"), f"{fingerprint} {build_id}")
    _VERIFIED.pop((spark.sparkContext.applicationId, wh.root), None)


def write_layers(model: PriceModel, wh: Warehouse) -> dict[str, int]:
    """Write every bronze, silver and gold table of the model in dependency order; rows per table.

    Each layer is read back from storage before the next one is built, so the
    dimensions and the fact read the stored silver tables instead of repeating
    the cleaning work.
    """
    spark = model.landed.price_rows.sparkSession
    counts: dict[str, int] = {}

    def put(table: str, df: DataFrame, partition_by=None) -> DataFrame:
        layer, name = TABLES[table]
        path = wh.path(layer, name)
        counts[table] = write_table(df, path, partition_by=partition_by)
        return spark.read.schema(df.schema).parquet(path)

    bronze_prices = put("bronze_prices", model.bronze_prices)
    bronze_index = put("bronze_index", model.bronze_index)
    prices = put("silver_prices", layers.silver_prices(bronze_prices, model.run_ts))
    index = put("silver_index", layers.silver_index(bronze_index, model.index_rules, model.run_ts))
    rates = put("silver_rates", model.silver_rates)
    regions = put("dim_region", layers.dim_region(prices, index, model.run_ts))
    commodities = put("dim_commodity", layers.dim_commodity(prices, model.run_ts))
    markets = put("dim_market", layers.dim_market(prices, model.run_ts))
    dates = put("dim_date", layers.dim_date(prices, model.run_ts))
    fact = layers.fact_prices(prices, regions, commodities, markets, dates, layers.regional_food_index(index),
                              rates, model.run_ts)
    put("fact_prices", fact, partition_by=FACT_PARTITIONS)
    return counts


class PublishedModel(PriceModel):
    """A ``PriceModel`` whose silver and gold layers are the stored tables of the dataset's current build.

    A table is written when it is first read, with the tables it is made from, so a
    report on rates never waits for prices.  Each write has its own folder and counts
    once it has committed, so readers always see complete tables and concurrent
    writers never overwrite each other.
    """

    def __init__(self, spark: SparkSession, sf_dir: str, **kw):
        super().__init__(Landed.read(spark, sf_dir), **kw)
        self.spark = spark
        self.sf_dir = sf_dir
        self.warehouse = Warehouse.for_source(spark, sf_dir)
        self.build = Warehouse(self._current_folder())

    def _current_folder(self) -> str:
        want = f"{input_fingerprint(self.spark, self.sf_dir)}-{self.index_rules}"
        seen = (self.spark.sparkContext.applicationId, self.warehouse.root)
        known = _VERIFIED.get(seen)
        if known and known[0] == want:
            return known[1]
        with _BUILD_LOCK:
            current = current_build(self.spark, self.warehouse)
            if not current or current[0] != want:
                build_id = new_build_id()
                publish_build(self.spark, self.warehouse, want, build_id)
                current = want, self.warehouse.path("builds", build_id)
            _VERIFIED[seen] = current
            return current[1]

    def _plan(self, table: str) -> DataFrame:
        """What a table holds, made from the stored tables below it."""
        if table == "silver_prices":
            return layers.silver_prices(self.bronze_prices, self.run_ts)
        if table == "silver_index":
            return layers.silver_index(self.bronze_index, self.index_rules, self.run_ts)
        if table == "silver_rates":
            return layers.silver_rates(rate_history(self.spark, self.sf_dir), self.run_ts)
        if table == "dim_region":
            return layers.dim_region(self.silver_prices, self.silver_index, self.run_ts)
        if table == "fact_prices":
            return layers.fact_prices(self.silver_prices, self.dim_region, self.dim_commodity, self.dim_market,
                                      self.dim_date, self.food_index, self.silver_rates, self.run_ts)
        return getattr(layers, table)(self.silver_prices, self.run_ts)

    def _written(self, path: str) -> str | None:
        """The folder of a committed write of the table at ``path``."""
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return path
        return next((f"{path}/{v}" for v in sorted(list_names(self.spark, path))
                     if path_exists(self.spark, f"{path}/{v}/_SUCCESS")), None)

    def _stored(self, table: str) -> DataFrame:
        path = self.build.path(*TABLES[table])
        with _BUILD_LOCK:
            found = self._written(path)
            if found is None:
                found = f"{path}/{new_build_id()}"
                log.info("building published table %s", found)
                write_table(self._plan(table), found, partition_by=FACT_PARTITIONS if table == "fact_prices" else None)
        return self.spark.read.parquet(found)

    @cached_property
    def silver_prices(self) -> DataFrame:
        return self._stored("silver_prices")

    @cached_property
    def silver_index(self) -> DataFrame:
        return self._stored("silver_index")

    @cached_property
    def silver_rates(self) -> DataFrame:
        return self._stored("silver_rates")

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._stored("dim_region")

    @cached_property
    def dim_commodity(self) -> DataFrame:
        return self._stored("dim_commodity")

    @cached_property
    def dim_market(self) -> DataFrame:
        return self._stored("dim_market")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored("fact_prices").select(*FACT_COLUMNS)


def published(spark: SparkSession, sf_dir: str) -> PublishedModel:
    return PublishedModel(spark, sf_dir)
