"""Delimited files inside ZIP archives, read without unpacking to disk.

One row per archive path is spread over as many partitions as there are
archives, so every archive is read by one task. The task opens the archive
through Arrow's file system layer (any URI Arrow can open), streams each
member through Arrow's CSV reader and yields record batches of strings; no
member is ever written out or held whole in memory.
"""

from __future__ import annotations

import os
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session_ship import ensure_shipped
from .files import glob_files
from .tables import MUTATION_COLUMNS


def _open_input(uri: str):
    from pyarrow import fs as pafs

    from ..session import local_path
    plain = local_path(uri)
    if plain is not None:
        return pafs.LocalFileSystem().open_input_file(plain)
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _member_batches(raw, name: str, columns: list[str], sep: str, file_col: str | None,
                    block_size: int = 1 << 22):
    import pyarrow.csv as pacsv
    read_opts = pacsv.ReadOptions(block_size=block_size)
    parse_opts = pacsv.ParseOptions(delimiter=sep, quote_char=False)
    # every column stays text; an empty field is NULL
    convert = pacsv.ConvertOptions(column_types={c: pa.string() for c in columns}, strings_can_be_null=True,
                                   null_values=[""], quoted_strings_can_be_null=True)
    reader = pacsv.open_csv(pa.PythonFile(raw, mode="r"), read_options=read_opts, parse_options=parse_opts,
                            convert_options=convert)
    for batch in reader:
        n = batch.num_rows
        arrays = []
        for c in columns:
            if c == file_col:
                arrays.append(pa.array([name] * n, pa.string()))
            elif c in batch.schema.names:
                arrays.append(batch.column(c).cast(pa.string()))
            else:
                arrays.append(pa.nulls(n, pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, names=columns)


def _read_archives(columns: list[str], sep: str, file_col: str | None):
    def run(batches):
        for b in batches:
            for uri in b.column(0).to_pylist():
                with _open_input(uri) as f, zipfile.ZipFile(f) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        with zf.open(info) as raw:
                            yield from _member_batches(raw, os.path.basename(info.filename), columns, sep,
                                                       file_col)
    return run


def scan_zipped_csv(spark: SparkSession, pattern: str, sep: str = "|", columns: list[str] | None = None,
                    file_col: str | None = "source_file") -> DataFrame:
    """Rows of every delimited member of every archive matching ``pattern``, all strings.

    ``file_col`` is always the member's name.
    """
    ensure_shipped(spark)
    columns = columns or MUTATION_COLUMNS
    paths = glob_files(spark, pattern)
    if not paths:
        raise FileNotFoundError(pattern)
    # one partition per archive: a range of ids split evenly, each id naming one path
    listing = spark.range(0, len(paths), 1, numPartitions=len(paths)).select(
        F.element_at(F.array(*[F.lit(p) for p in paths]), (F.col("id") + 1).cast("int")).alias("path"))
    schema = StructType([StructField(c, StringType()) for c in columns])
    return listing.mapInArrow(_read_archives(columns, sep, file_col), schema)
