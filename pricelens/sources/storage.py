"""Table storage: where layers live, replacing and appending tables, counting rows written.

Tables are Parquet directories under a warehouse root.  The root comes from the
session setting ``spark.pricelens.warehouse`` when present, else Spark's own
``spark.sql.warehouse.dir``; on a cluster both name shared storage.  Each input
dataset gets its own namespace, so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.pricelens.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def namespace_for(source_dir: str) -> str:
    """A stable folder name for one input dataset: its base name plus a short hash of its path."""
    clean = source_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "root"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


class Warehouse:
    """Paths of the bronze, silver and gold tables of one dataset."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(f"{warehouse_root(spark)}/pricelens/{namespace_for(source_dir)}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                dynamic_partitions: bool = False) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is taken with an ``Observation`` during the write, so it costs no
    second pass.  Partitioned writes are rebalanced by AQE on the partition
    columns, which splits hot partitions and merges small ones into few files.
    ``dynamic_partitions`` replaces only the partitions present in ``df``.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_df = observed
    if partition_by:
        writer_df = observed.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one under the shared warehouse root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a rejected staging release)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
