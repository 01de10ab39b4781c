"""Reading the text tables, and intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return the written rows.

    This cuts the lineage: a lost executor costs a read of these files, not a new run of ``df``.
    """
    folder = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own that every read finds again.

    Ids can be null or repeated, so a row that is looked up again needs a key that can't. Rows of
    a stored table are numbered by their file and their place in it. The list of files is
    broadcast; the driver holds it for any read anyway. Other rows are stored first.
    """
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:  # not as read from files
        return numbered(stored(docs, "rows"))
    files = rows.select("_file").distinct().select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_number"))
    return rows.join(F.broadcast(files), "_file") \
        .select(*docs.columns, F.shiftleft("_number", 36).bitwiseOR(F.col("_place")).alias("_row"))


def ascii_lower(text: Column) -> Column:
    """``A-Z`` in lower case, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def documents_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id`` and ``text`` (null: empty), whatever else ``docs`` holds under these names."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
