"""Groups of documents with the same text, combined in three steps so that no group is hot.

Each task first reduces its own copies to one row, the tasks' rows are merged by salt, and the
salts' winners are merged once more. Digests only spread the work: the full text is part of the
grouping key at every step, so texts are equal only if all their characters are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import ascii_lower, documents_of


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are compared with ``A-Z`` lower-cased; null is the empty text. Of equal texts the row
    with the largest id stays. Rows that share both id and text count one by one in group_size
    and share one fate; a null id stays only if its whole group has none.
    """
    rows = documents_of(docs, id_col, text_col).select("id", ascii_lower(F.col("text")).alias("text")) \
        .withColumns({"digest": F.sha2("text", 256), "salt": F.spark_partition_id() % salts})
    by_salt = rows.groupBy("digest", "text", "salt").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    groups = by_salt.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size")) \
        .where("size > 1").select("digest", F.xxhash64("text").alias("check"), "keep_id", "size")
    copies = rows.select("id", "digest", F.xxhash64("text").alias("check"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return copies.join(groups, ["digest", "check"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.col("digest").alias("text_sha256"))
