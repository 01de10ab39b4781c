"""Verdicts on page addresses: a list of host and path rules, and rules mined from what it decides.

FP-growth finds combinations of address parts (host labels, path segments, query names) that go
with one verdict. Those with enough support and confidence judge the addresses that no listed
rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import ascii_lower

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/?#``, in lower case, and then up to ``?#``; else empty."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule whose host is ``host`` or above it and whose path begins ``path``."""
    rules = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in rules]
    pick = lambda value: F.coalesce(*[F.when(fit, value(r)) for fit, r in zip(fits, rules)], F.lit(None).cast("string"))
    return pick(lambda r: r.host + r.path), pick(lambda r: r.verdict)


def address_parts(url: Column, host: Column, path: Column) -> Column:
    """Distinct parts of an address: each host label, path segment and query name, marked by kind."""
    marked = lambda parts, kind: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(kind), p))
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    return F.array_distinct(F.concat(marked(F.split(host, r"\."), "host:"), marked(F.split(path, "/"), "path:"),
                                     marked(F.transform(query, lambda q: F.substring_index(q, "=", 1)), "query:")))


def inseparable_parts(labelled: DataFrame, min_support: float) -> DataFrame:
    """part, stands_for: each frequent part and the least of those that occur in exactly the same rows.

    Rows are compared by their number and by sums of two hashes of them. A row has a bounded number
    of frequent parts on average, so there are at most that many / ``min_support`` of them at any size.
    """
    digest = lambda seed: F.xxhash64(F.lit(seed), F.array_sort("parts")).cast("decimal(38,0)")
    rows = labelled.select(F.explode("parts").alias("part"), digest(0).alias("a"), digest(1).alias("b"))
    least = labelled.count() * min_support
    seen = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("n") >= least)
    together = seen.groupBy("n", "a", "b").agg(F.min("part").alias("stands_for"), F.collect_list("part").alias("part"))
    return together.select(F.explode("part").alias("part"), "stands_for")


def merge_parts(parts: Column, stands_for: dict[str, str]) -> Column:
    """The parts that ``stands_for`` knows, each replaced by the one that stands for it, sorted and distinct."""
    if not stands_for:
        return F.array().cast("array<string>")
    known = F.map_from_arrays(F.array(*map(F.lit, stands_for)), F.array(*map(F.lit, stands_for.values())))
    return F.array_sort(F.array_distinct(F.filter(F.transform(parts, lambda p: F.try_element_at(known, p)), lambda p: p.isNotNull())))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """parts, verdict, confidence of the part combinations that go with a verdict.

    ``labelled`` has columns parts and verdict. ``min_support`` is the share of its rows that
    hold the combination and the verdict. The combinations double with every part that rows have
    in common, so parts that never occur apart should be merged before.
    """
    marked = labelled.select(F.concat("parts", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    return model.associationRules.where(F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda p: p.startswith("="))) \
        .select(F.col("antecedent").alias("parts"), F.substr(F.col("consequent")[0], F.lit(2)).alias("verdict"), "confidence")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", default: str = ALLOW,
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule (null if none fits), verdict.

    Addresses that no listed rule fits get the verdict of the most confident mined rule whose
    parts they all have; block wins a tie, and ``default`` stands where none fits. Null and
    addresses without ``://`` have an empty host and path.
    """
    host, path = host_and_path(pages[url_col])
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(rules, F.col("host"), F.col("path"))
    rows = rows.withColumns({"rule": rule, "listed": verdict, "parts": address_parts(F.col("url"), F.col("host"), F.col("path"))})
    labelled = rows.where("listed IS NOT NULL").select("parts", F.col("listed").alias("verdict"))
    # any of several parts that never occur apart would make the same rules, so one stands for all and no rule is lost
    stands_for = {r["part"]: r["stands_for"] for r in inseparable_parts(labelled, min_support).collect()}
    merged = labelled.withColumn("parts", merge_parts(F.col("parts"), stands_for))
    mined = mine_rules(merged, min_support, min_confidence).withColumn("rule", F.monotonically_increasing_id()).persist()
    ruling = {r[0] for r in mined.select(F.explode("parts")).distinct().collect()}
    rows = rows.withColumn("known", merge_parts(F.col("parts"), {part: chief for part, chief in stands_for.items() if chief in ruling}))
    kinds = rows.where("listed IS NULL AND size(known) > 0").select("known").distinct()
    index = mined.select("rule", "verdict", "confidence", F.size("parts").alias("parts"), F.explode("parts").alias("part"))
    fits = kinds.select("known", F.explode("known").alias("part")).join(index, "part") \
        .groupBy("known", "rule", "verdict", "confidence", "parts").count().where("count = parts")
    judged = fits.groupBy("known").agg(F.max(F.struct("confidence", "verdict"))["verdict"].alias("mined"))
    return rows.join(judged, "known", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("listed", "mined", F.lit(default)).alias("verdict"))
