"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text is a mixture: a known share of it is toxic too. The non-negative
positive-unlabelled risk takes that share out of the unlabelled texts' loss and never lets the
rest fall below zero, which is where a flexible model would begin to overfit. Features are words
and their beginnings; a logistic classifier is trained on them with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from .tables import documents_of, stored
from .words import hashed_words

#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 6)
#: Most texts of each kind that a model is trained on, and most features that it has.
SAMPLE, FEATURES = 10_000, 3000


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets and feature hashes (repeats and all) for runs of texts."""
    for found in hashed_words(column, BEGINNINGS):
        each = np.concatenate([found.hashes[None], found.prefixes]).T.ravel()
        yield found.first, found.offsets * (1 + len(BEGINNINGS)), each


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text."""
    for batch in batches:
        for first, offsets, each in _features(batch.column(1)):
            sets = [np.unique(each[i:j]).view(np.int64) for i, j in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["toxic", "features"])


def train(toxic: np.ndarray, rows: np.ndarray, columns: np.ndarray, width: int, prior: float, steps: int = 400,
          rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk by Adam.

    ``toxic`` marks the confirmed texts; ``rows`` and ``columns`` say which text has which feature.
    """
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[columns], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z) * share
        rest = as_clean[~toxic].sum() - prior * as_clean[toxic].sum()
        if rest >= 0:
            slope = np.where(toxic, prior * (chance - 1) - prior * chance, chance) * share
        else:
            slope = np.where(toxic, prior * chance, -chance) * share
        down = np.append(np.bincount(columns, slope[rows], width), slope.sum())
        down[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * down, 0.999 * square + 0.001 * down ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample: int = SAMPLE) -> Model:
    """Learn from the texts of ``docs`` and the labels of 1 in ``labels``; labels of 0 only tell the toxic share.

    At most about ``sample`` confirmed and as many unlabelled texts are drawn by the hash of their
    id, whole. Without any confirmed text, the model gives every text the score 0.
    """
    ensure_shipped(docs.sparkSession)
    labels = labels.select(labels[id_col].alias("id"), labels[label_col].alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    known, confirmed = labels.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).first()
    if not confirmed:
        return Model(np.empty(0, np.uint64), np.empty(0), -30.0)
    docs = documents_of(docs, id_col, text_col)
    drawn = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_000)) < int(1_000_000 * min(1, sample / max(n, 1)))
    toxic = docs.join(F.broadcast(labels.where(F.col("toxic") == 1).where(drawn(confirmed, 1)).select("id").distinct()), "id")
    texts = toxic.select(F.lit(True).alias("toxic"), "text").union(docs.where(drawn(docs.count(), 2)).select(F.lit(False), "text"))
    sampled = stored(texts.mapInArrow(_distinct, "toxic boolean, features array<long>"), "features")

    sizes = {r["toxic"]: r["count"] for r in sampled.groupBy("toxic").count().collect()}
    share = lambda own: F.sum((F.col("toxic") == F.lit(own)).cast("double")) / max(sizes.get(own, 0), 1)
    lift = F.col("confirmed") - F.sqrt(F.col("confirmed") / max(sizes.get(True, 0), 1)) - 1.5 * F.col("all")
    chosen = sampled.select("toxic", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(share(True).alias("confirmed"), share(False).alias("all")).where(lift > 0).orderBy(F.desc(lift), "feature").limit(FEATURES)
    chosen = np.sort(np.array([r[0] for r in chosen.select("feature").collect()], np.int64).view(np.uint64))
    having = sampled.select("toxic", F.array_intersect("features", F.lit(chosen.view(np.int64).tolist()).cast("array<long>")).alias("own")) \
        .groupBy("toxic", "own").count().collect() if len(chosen) else []
    marks = np.repeat([r["toxic"] for r in having], [r["count"] for r in having]).astype(bool)
    own = [np.searchsorted(chosen, np.array(r["own"], np.int64).view(np.uint64)) for r in having for _ in range(r["count"])]
    rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
    prior = min(max(confirmed / known, 1e-3), 0.5)
    columns = np.concatenate([np.empty(0, np.int64), *own]).astype(np.int64)
    return Model(chosen, *train(marks, rows, columns, len(chosen), prior))


def toxicity(text: Column, model: Model) -> Column:
    """The chance from 0 to 1 that a whole text is toxic; null and empty texts get that of a text without features."""
    maybe = np.zeros(1 << 16, bool)
    maybe[model.features >> np.uint64(48)] = True

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), model.bias)
        for first, offsets, each in _features(texts) if len(model.features) else ():
            at = np.flatnonzero(maybe[each >> np.uint64(48)])
            place = np.minimum(np.searchsorted(model.features, each[at]), len(model.features) - 1)
            hit = model.features[place] == each[at]
            row = np.searchsorted(offsets, at[hit], "right") - 1
            pairs = np.unique(row * len(model.features) + place[hit])
            scores[first: first + len(offsets) - 1] += np.bincount(
                pairs // len(model.features), model.weights[pairs % len(model.features)], len(offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))
    ensure_shipped()
    return score(text)
