"""From raw documents to a training mix: each stage keeps, cleans or orders what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immogrid.llm.decontamination import find_leaks
from immogrid.llm.line_dedup import drop_common_lines
from immogrid.llm.mixing import mix_sources
from immogrid.llm.near_dedup import near_duplicates
from immogrid.llm.queries import TOXIC_FROM, toxicity_model
from immogrid.llm.tables import numbered, read, stored
from immogrid.llm.toxicity import toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels in ``sf_dir``, doesn't reject."""
    return docs.where(toxicity(F.col("text"), toxicity_model(spark, sf_dir)) < TOXIC_FROM)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; n_chars follows the text."""
    cleaned = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near copies (80 % of shingles in common).

    A document without an id is kept only if its whole group has none.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, "_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``sf_dir``."""
    rows = numbered(docs)
    leaks = find_leaks(rows, read(spark, sf_dir, "benchmark"), "_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix of sources (slot, at), in that order."""
    rows = numbered(docs)
    places = mix_sources(rows, "_row").select("_row", "slot", "at")
    return rows.join(places, "_row").select(*docs.columns, "slot", "at").orderBy("slot", "at")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_common_lines),
    ("near-dedup", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored and read by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
