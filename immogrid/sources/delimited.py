"""Delimited text files whose headers differ, aligned by header name.

A plain multi-file CSV read aligns columns by position, so files that list
their columns in another order (or omit some) would mix values up. Here the
files are grouped by header line (one small read per file), each group is read
with its own all-string schema in header order, and the groups are unioned by
name, absent columns becoming NULL. Each group is one distributed CSV scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .files import first_line, glob_files
from .tables import MUTATION_COLUMNS


def scan_csv_by_name(spark: SparkSession, pattern: str, sep: str = "|",
                     columns: list[str] | None = None, file_col: str | None = "source_file") -> DataFrame:
    """All files matching ``pattern``: columns in ``columns`` order, all strings, empty fields NULL.

    ``file_col`` is always the file's name. Quotes are plain text.
    """
    columns = columns or MUTATION_COLUMNS
    files = glob_files(spark, pattern)
    if not files:
        raise FileNotFoundError(pattern)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        header = tuple(h.strip() for h in first_line(spark, path).split(sep))
        groups.setdefault(header, []).append(path)
    parts = []
    for header, paths in groups.items():
        schema = StructType([StructField(h, StringType()) for h in header])
        df = (spark.read.option("header", "true").option("sep", sep).option("enforceSchema", "true")
              .option("mode", "PERMISSIVE").option("quote", "").option("escape", "").schema(schema).csv(paths))
        if file_col:
            df = df.withColumn(file_col, F.col("_metadata.file_name"))
        parts.append(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                 for c in columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
