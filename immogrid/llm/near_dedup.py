"""Near-duplicate documents by MinHash signatures, bands, full comparison and components.

1. Documents with equal shingle sets are one class, and its least id stands for it.
2. Classes that agree in one band of the signature share a bucket. Every member of a bucket is
   compared with the bucket's least id; links between them join classes into components.
   Signatures rule out most pairs; the shingles of both whole texts decide the rest.
3. In buckets that still hold several components, the members outside the pivot's component are
   compared with all others, block by block. So a bucket of n close copies costs n comparisons,
   and no link is lost to a cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session_ship import ensure_shipped
from .components import connected_components
from .tables import documents_of, stored
from .words import hashed_words, mix, shingles

#: 24 bands of 6 minima miss a pair of similarity 0.85 about once in 90,000, one of 0.8 once in 1,500.
BANDS, ROWS = 24, 6
#: Members of a bucket that are compared with one another at a time.
BLOCK = 512
#: Shingles that a block's members are compared by at a time.
COLUMNS = 2048

_random = np.random.default_rng(71)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _sign(batches: Iterator[pa.RecordBatch], size: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Number of distinct shingles, a 128-bit digest of their set, and the signature of each text."""
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            runs, offsets = shingles(words.hashes, words.offsets, size)
            docs = len(offsets) - 1
            full = np.flatnonzero(np.diff(offsets))
            counts, digest = np.zeros(docs, np.int64), np.zeros((2, docs), np.uint64)
            minima = np.zeros((docs, BANDS * ROWS), np.uint32)
            if len(full):
                starts = offsets[full]
                for i in full:
                    runs[offsets[i]:offsets[i + 1]].sort()
                new = np.concatenate([[True], runs[1:] != runs[:-1]])
                new[starts] = True
                counts[full] = np.add.reduceat(new.astype(np.int64), starts)
                digest[0, full] = np.add.reduceat(np.where(new, mix(runs), np.uint64(0)), starts)
                digest[1, full] = np.add.reduceat(np.where(new, mix(runs + np.uint64(1)), np.uint64(0)), starts)
                short = (runs >> np.uint64(32)).astype(np.uint32)
                for k in range(BANDS * ROWS):
                    minima[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(words.first, docs), pa.array(counts), *map(pa.array, digest.view(np.int64)),
                pa.array([x.tobytes() for x in minima], pa.binary())], schema=schema)


def _estimate(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs a, b whose signatures agree enough."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for k in (2, 3))
        yield batch.filter(pa.array((left == right).mean(axis=1) >= least)).select([0, 1])


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for words in hashed_words(column):
        runs, offsets = shingles(words.hashes, words.offsets, size)
        yield from (np.unique(runs[i:j]) for i, j in zip(offsets, offsets[1:]))


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs a, b whose full shingle sets have 100 * common >= percent * union."""
    for batch in batches:
        linked = []
        for left, right in zip(_sets(batch.column(2), size), _sets(batch.column(3), size)):
            common = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(common > 0 and 100 * common >= percent * (len(left) + len(right) - common))
        yield batch.filter(pa.array(linked, pa.bool_())).select([0, 1])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, each run whole."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        values = np.stack([table.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for i, j in zip([0, *cuts], cuts):
            yield table.slice(i, j - i)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each left set shares with each right set."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    column, rows = (np.cumsum(shared) - 1)[column[shared[column]]], rows[shared[column]]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        i, j = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[rows[i:j], column[i:j] - start] = 1
        total += holds[left] @ holds[right].T
    return total


def _compare_blocks(batches: Iterator[pa.RecordBatch], size: int, percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Links between a left and a right row of each group whose components differ."""
    for group in _groups(batches, ["key", "i", "j"]):
        ids, text = group.column("id").combine_chunks(), group.column("text").combine_chunks()
        part = group.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
        left = group.column("left").to_numpy()
        left, right = np.flatnonzero(left), np.flatnonzero(~left)
        sets = list(_sets(text, size))
        common, sizes = _common(sets, left, right), np.array([len(x) for x in sets])
        linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        a, b = np.nonzero(linked & (part[left][:, None] != part[right]))
        if len(a):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(left[a])), ids.take(pa.array(right[b]))], schema=schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    size: int = 5) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Words are runs of non-space characters with ``A-Z`` lower-cased, shingles runs of ``size``
    words; a shorter text is one shingle. Documents are linked if their shingle sets share at
    least ``percent`` % of their union (80 or more, for which the bands are made), and
    component_id is the least id that links reach. Null, empty and blank texts have no shingles
    and no links. Ids should be unique and not null: a repeated id stands for its texts alike,
    and rows without an id are never linked to others.
    """
    ensure_shipped(docs.sparkSession)
    docs = documents_of(docs, id_col, text_col)
    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5
    kind = docs.schema["id"].dataType
    out = T.StructType([T.StructField("id", kind), *(T.StructField(n, T.LongType()) for n in ("n", "s1", "s2")),
                        T.StructField("signature", T.BinaryType())])
    signed = stored(docs.mapInArrow(partial(_sign, size=size, schema=to_arrow_schema(out)), out), "signatures")

    classes = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy("s1", "s2", "n", "signature")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    width = 4 * ROWS
    buckets = classes.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", 1 + k * width, width)) for k in range(BANDS)])).alias("key"))
    pivots = stored(buckets.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("members"))
                    .where("members > 1"), "buckets")
    members = stored(buckets.join(pivots, "key"), "members")
    # joined by shuffle at every size: the ids grow with the corpus and are soon too many to broadcast
    shared = members.select("id").distinct().hint("merge")
    texts = stored(docs.join(shared, "id", "left_semi"), "texts").dropDuplicates(["id"])
    pair = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    signs = classes.select("id", "signature")
    pairs = members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct() \
        .join(signs.toDF("a", "sa"), "a").join(signs.toDF("b", "sb"), "b").select("a", "b", "sa", "sb") \
        .mapInArrow(partial(_estimate, least=least), pair)
    links = stored(pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")
                   .mapInArrow(partial(_confirm, size=size, percent=percent), pair), "confirmed")
    parts = connected_components(links, "a", "b")

    placed = members.where("members > 2").join(parts.toDF("id", "part"), "id", "left") \
        .withColumn("part", F.coalesce("part", "id"))
    mixed = placed.groupBy("key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.max("members").alias("members"),
        F.max(F.when(F.col("id") == F.col("pivot"), F.col("part"))).alias("pivot_part")).where("low != high")
    placed = placed.drop("members").join(mixed, "key").where("id != pivot")
    away = F.col("part") != F.col("pivot_part")
    outside = placed.groupBy("key").agg(F.count(F.when(away, 1)).alias("outside"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    placed = placed.join(outside, "key").withColumns({"rows": blocks("outside"), "columns": blocks("members")})
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = placed.where(away).select("key", own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("left"), "id", "part") \
        .union(placed.select("key", every("rows").alias("i"), own("columns").alias("j"), F.lit(False), "id", "part"))
    more = stored(sides.join(texts, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(
        partial(_compare_blocks, size=size, percent=percent, schema=to_arrow_schema(pair)), pair).distinct(), "confirmed")
    if not more.isEmpty():
        parts = connected_components(links.union(more), "a", "b")

    found = classes.join(parts.toDF("id", "part"), "id", "left").where("copies > 1 OR part IS NOT NULL") \
        .select("s1", "s2", "n", F.coalesce("part", "id").alias("part"))
    component = F.coalesce(F.when(F.col("id").isNotNull(), F.col("part")), F.col("id"))
    return signed.drop("signature").join(found, ["s1", "s2", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
