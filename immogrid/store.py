"""Stored tables that are replaced whole, never in part, and never deleted.

A stored table is a folder ``<root>/<name>/`` holding one sub-folder per
write, ``run-<UTC stamp>-<random>``. Spark's file committer writes ``_SUCCESS``
only once every task of the job has committed, so a folder with that marker is
complete and a folder without it is the remains of a stopped job. Readers take
the newest complete write. Replacing a table therefore never exposes a half
written table, and no path handed to the library is ever removed; old writes
are left for the operator to expire.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .session import shared_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def number_stored_rows(stored: DataFrame, id_col: str) -> DataFrame:
    """Rows as read from Parquet files with dense ids from 1, by file and place in it.

    Only the files' row counts are read for it. There is a count for each file, whose list the
    driver holds for any read, so they are broadcast. Every later read finds the same ids.
    """
    file, place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.select(file).groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return stored.select("*", file, place).join(F.broadcast(files), "_file") \
        .select((F.col("_before") + F.col("_place") + 1).alias(id_col), *stored.columns)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/tables").rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str | None:
        """Newest complete write of ``name``, or None."""
        for folder in reversed(list_dirs(self.spark, self.table_dir(name))):
            if folder.rsplit("/", 1)[-1].startswith("run-") and path_exists(self.spark, f"{folder}/_SUCCESS"):
                return folder
        return None

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new complete version of ``name``; return its folder."""
        folder = f"{self.table_dir(name)}/run-{new_run_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def read(self, name: str) -> DataFrame:
        folder = self.latest(name)
        if folder is None:
            raise FileNotFoundError(f"no complete stored table {name!r} under {self.root}")
        return self.spark.read.option("basePath", folder).parquet(folder)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new ``name`` and return the stored rows."""
        folder = self.write(df, name, partition_by)
        return self.spark.read.option("basePath", folder).parquet(folder)
