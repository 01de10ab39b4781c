"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent runs of one to three letters, most frequent first. A
text gets the language whose profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped

RANKS = 300
UNKNOWN = "und"
#: Characters counted at a time; longer texts are counted in pieces.
PIECE_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _count(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers, and how often each occurs. A word's ends count as a blank."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    start = 0
    while start < len(text):
        stop = len(text) if len(text) - start <= PIECE_CHARS else text.find(" ", start + PIECE_CHARS) % (len(text) + 1)
        c = np.frombuffer(f" {text[start:stop].lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letter = _letters()[c]
        c[~letter] = 32
        two = c[:-1] << 21 | c[1:]
        three = c[:-2] << 42 | two[1:]
        found, n = np.unique(np.concatenate([c[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]]), return_counts=True)
        if start:
            grams, at = np.unique(np.concatenate([grams, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        else:
            grams, counts = found, n
        start = stop
    return grams, counts


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts per million of each n-gram, summed over the texts of a batch by language."""
    for batch in batches:
        langs, texts = (batch.column(k).to_pylist() for k in (0, 1))
        for lang in sorted(set(langs)):
            found = [_count(t) for t, own in zip(texts, langs) if own == lang]
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            if len(grams):
                parts = np.bincount(at, np.concatenate([np.round(1e6 * n / max(n.sum(), 1)) for _, n in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(parts)], names=["lang", "gram", "parts"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", ranks: int = RANKS) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, counted over all rows with a text and a language.

    Each text weighs the same, however long. Only the profiles reach the driver: ``ranks`` numbers
    for each language named in ``docs``.
    """
    ensure_shipped(docs.sparkSession)
    rows = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counted = rows.mapInArrow(_learn, "lang string, gram long, parts long").groupBy("lang", "gram").agg(F.sum("parts").alias("parts"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("parts"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("rank", rank).where(F.col("rank") <= ranks).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, list[int]], ranks: int) -> Iterator[pa.RecordBatch]:
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *(np.array(profiles[x], np.int64) for x in langs)]))
    places = np.full((len(langs), len(known) + 1), -1, np.int64)
    for k, lang in enumerate(langs):
        places[k, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))
    for batch in batches:
        names, scores = [], []
        for text in batch.column(1).to_pylist():
            grams, counts = _count(text or "")
            if not len(grams) or not langs:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            top = np.argsort(-counts, kind="stable")[:ranks]
            at = np.minimum(np.searchsorted(known, grams[top]), len(known) - 1)
            place = np.where(known[at] == grams[top], places[:, at], -1)
            away = np.where(place < 0, ranks, np.abs(place - np.arange(len(top)))).sum(axis=1)
            best = int(np.argmin(away))
            names.append(langs[best])
            scores.append(float(np.clip(1 - away[best] / (ranks * len(top)), 0, 1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         names=["id", "lang_pred", "score"])


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text",
                      ranks: int = RANKS) -> DataFrame:
    """One row per row of ``docs``: id, lang_pred, score (1: ranked exactly as the profile, 0: nothing in common).

    A null text, one without letters, or any text when no profile was learned, is ``und`` with
    score 0. Of equally distant languages the first by name is taken.
    """
    ensure_shipped(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_predict, profiles=profiles, ranks=ranks), f"id {kind}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)
