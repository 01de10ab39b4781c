"""Lines that many documents share, found by hash and returned as keep bitmaps, not as text.

Line hashes are range-partitioned and sorted by hash, document and position, so that a line held
by a third of the corpus spreads over many tasks, and the first occurrence in each document is
the first row met. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import ascii_lower, documents_of, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: white space stripped at both ends, ``A-Z`` lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 1,
                 min_documents: int = 10) -> DataFrame:
    """Documents that lose lines: id, check (hash of the text) and keep, the bitmap of kept lines.

    A key of at least ``min_chars`` characters found in at least ``min_documents`` documents loses
    all its lines. ``keep`` maps a word number ``w`` to the bits of the lines ``64 w`` to
    ``64 w + 63``; a word whose lines all stay is left out. Rows with equal id and text are one
    document. Null or empty text is one empty line, which never counts.
    """
    lines = documents_of(docs, id_col, text_col) \
        .select("id", F.xxhash64("text").alias("check"), F.posexplode(F.split("text", "\n")).alias("at", "line")) \
        .select("id", "check", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    lines = stored(lines.select("id", "check", "at", F.xxhash64("key").alias("h1"),
                                F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    in_document = Window.partitionBy("h1", "h2", "id", "check").orderBy("at")
    firsts = lines.repartitionByRange("h1", "h2", "id", "check").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    common = firsts.groupBy("h1", "h2").count().where(F.col("count") >= min_documents)
    dropped = lines.join(common, ["h1", "h2"], "left_semi")
    words = dropped.groupBy("id", "check", F.expr("at div 64").cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
    return words.groupBy("id", "check").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with the common lines taken out of the text, and n_lines and n_dropped added.

    The other lines stay as they are, joined by a line feed. Columns of ``docs`` that are named
    like the added ones are replaced.
    """
    maps = keep_bitmaps(docs, id_col, text_col, **rules).select(
        F.col("id").alias("_id"), F.col("check").alias("_check"), F.col("keep").alias("_keep"))
    text = F.coalesce(docs[text_col], F.lit(""))
    joined = docs.join(maps, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_check")), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: F.expr("1L") == F.getbit(
        F.coalesce(F.try_element_at(F.col("_keep"), F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), i % 64))
    own = [docs[c] for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    out = joined.select(*own, F.size(lines).cast("long").alias("n_lines"),
                        F.when(F.col("_keep").isNull(), lines).otherwise(kept).alias("_kept"))
    return out.select(*[c for c in out.columns if c != "_kept"], F.array_join("_kept", "\n").alias(text_col),
                      (F.col("n_lines") - F.size("_kept")).alias("n_dropped"))
