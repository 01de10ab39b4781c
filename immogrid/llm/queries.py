"""Jobs over a folder of text tables: each reads whole tables and returns one row per decision."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .chat import canonical_turns, format_chat, gather_turns, read_chat, trained_text
from .decontamination import find_leaks
from .exact_dedup import exact_duplicates
from .language_id import identify_language, learn_profiles
from .line_dedup import drop_common_lines
from .mixing import mix_sources
from .near_dedup import near_duplicates
from .secrets import KINDS, find_secrets, learn_formats
from .tables import read
from .toxicity import Model, fit_toxicity, toxicity
from .url_filter import Rule, judge_urls
from .warc import read_archives, write_archives


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    return exact_duplicates(read(spark, folder, "documents"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its lines, those dropped as common to ten documents or more, and a digest of the rest."""
    return drop_common_lines(read(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies (85 % of shingles in common) that it belongs to."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix where sources weigh the square root of their size."""
    return mix_sources(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report what reading them back finds."""
    pages = read(spark, folder, "pages")
    files = write_archives(pages, f"{shared_dir(spark)}/llm/warc-{uuid.uuid4().hex}")
    return read_archives(files).where("last").select(
        F.col("id").cast(pages.schema["page_id"].dataType).alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))


def fold(parts: int) -> Column:
    """The part of the documents that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside a held-out quarter."""
    docs = read(spark, folder, "documents")
    found = identify_language(docs, learn_profiles(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how many words differ."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


#: Sites allowed or blocked by hand.
SITE_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the site rules or by what follows from them."""
    return judge_urls(read(spark, folder, "pages"), SITE_RULES)


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def toxicity_model(spark: SparkSession, folder: str) -> Model:
    """Learned from the labels outside a held-out third."""
    return fit_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels").where(fold(3) != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    scored = read(spark, folder, "documents").select("doc_id", toxicity(F.col("text"), toxicity_model(spark, folder)).alias("score"))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (a row per turn) as training texts, and report digests of what reading them back finds."""
    chats = gather_turns(conversations, "conv_id", "turn", "role", "text")
    chats = chats.select("conv_id", canonical_turns(chats).alias("turns"))
    text, mask = format_chat(F.col("turns"))
    chats = chats.select("conv_id", text.alias("formatted"), mask.alias("mask")) \
        .select("*", read_chat(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("mask")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: those of the patterns, counted and as a digest, and all with those that look like them."""
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, learn_formats(docs))
    matched = F.filter("spans", lambda s: s["matched"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
