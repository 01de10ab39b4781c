"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole-number vectors, computed as matrix products in a residue
number system: the components are reduced modulo a few small primes, so that float32 products of
them have no rounding, and the remainders of a score give the score (Chinese remainder theorem).
Anchors are compared with all rows block by block. Only the best few rows of a block leave it, so
no pair of rows is ever listed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from .tables import stored

#: The largest primes whose remainders, at most (p - 1) / 2 from zero, have products that float32
#: adds up exactly over WIDTH components.
PRIMES, WIDTH = (1021, 1019, 1013, 1009, 997), 64
#: Anchors and rows of a block. Scores times BLOCK must fit 63 bits, hence the largest score.
BLOCK, LARGEST = 8192, 2**48
#: Anchors of a block that are compared at a time.
STRIP = 256
FOUND = "id long, nth int, found long, score long"


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((vectors + half) % prime - half).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray, primes: tuple[int, ...] = PRIMES) -> np.ndarray:
    """``left @ right.T`` for whole numbers, exact if no product exceeds half the product of ``primes``."""
    total, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        a, b = _residues(left, prime), _residues(right, prime)
        rest = np.zeros(total.shape, np.int64)
        for k in range(0, left.shape[1], WIDTH):
            rest += (a[:, k:k + WIDTH] @ b[:, k:k + WIDTH].T).astype(np.int64)
        total += modulus * ((rest - total) * pow(modulus, -1, prime) % prime)
        modulus *= prime
    total[total > modulus // 2] -= modulus
    return total


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best_of_block(block: pa.Table, width: int, primes: tuple[int, ...], percent: tuple[int, int] | None, best: int,
                   schema: pa.Schema) -> pa.Table:
    """The best rows of the block for each anchor: those of its label, or for each of its positives those of
    other labels whose score lies between the shares ``percent`` of the positive's."""
    block = block.sort_by("id")
    labels = block.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    ids, anchor = block.column("id").to_numpy(), block.column("anchor").to_numpy()
    vectors = _matrix(block.column("vector"), width)
    queries, rows = np.flatnonzero(anchor), np.flatnonzero(~anchor)
    sizes = np.nan_to_num(block.column("positives").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)).astype(int)
    positives = _matrix(block.column("positives"), int(sizes.max(initial=0)))
    earlier, out = len(rows) - np.arange(len(rows)), []
    for start in range(0, len(queries) if len(rows) else 0, STRIP):
        own = queries[start:start + STRIP]
        scores = exact_products(vectors[own], vectors[rows], primes)
        fits = ((labels[own][:, None] == labels[rows]) == (percent is None)) & (ids[own][:, None] != ids[rows])
        places = scores * (BLOCK * 2) + earlier  # in order of score and then id, without ties
        for nth in range(positives.shape[1]):
            inside = fits & (nth < sizes[own])[:, None]
            if percent:
                least, most = (positives[own, nth][:, None] * p for p in percent)
                inside &= (100 * scores >= least) & (100 * scores <= most)
            ranked = np.where(inside, places, np.iinfo(np.int64).min)
            first = np.argpartition(ranked, -best, axis=1)[:, -best:] if best < len(rows) else np.broadcast_to(np.arange(len(rows)), ranked.shape)
            query, place = np.nonzero(np.take_along_axis(inside, first, axis=1))
            row = first[query, place]
            out.append((ids[own][query], np.full(len(query), nth), ids[rows][row], scores[query, row]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 4
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _best_rows(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], best: int, **rules) -> DataFrame:
    """What ``_best_of_block`` finds, over all blocks: id, nth (of the positives), found, score, rank."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    blocks = [n // BLOCK + 1 for n in counts]
    own = lambda k: F.pmod(F.xxhash64("id"), F.lit(blocks[k])).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(blocks[k] - 1)))
    sides = anchors.select(own(0).alias("i"), every(1).alias("j"), F.lit(True).alias("anchor"), "id", "label", "vector", "positives") \
        .union(rows.select(every(0).alias("i"), own(1).alias("j"), F.lit(False), "id", "label", "vector", F.lit(None).cast("array<long>")))
    task = partial(_best_of_block, best=best, schema=to_arrow_schema(StructType.fromDDL(FOUND)), **rules)
    order = Window.partitionBy("id", "nth").orderBy(F.desc("score"), "found")
    return sides.groupBy("i", "j").applyInArrow(lambda block: task(block), FOUND) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A component x counts as the whole number ``floor(scale * x)``. The positives of an anchor (a
    row for which ``anchor`` holds) are its best ``positives`` other rows of the same label. For
    each, the best ``negatives`` rows of other labels are returned whose score is between
    ``least_percent`` and ``most_percent`` percent of the positive's; rank counts them from 1.
    Higher scores come first, then smaller ids. Where there are fewer rows, all are taken.

    Ids are whole numbers. Rows without an id or label, and those whose vector is null or has a null
    or non-finite component, take no part. Of rows that share an id, the one with the least label
    and vector does. A shorter vector counts as filled up with zeros, and so scores 0 if it is
    empty. Scores beyond 2**48 raise an error.
    """
    ensure_shipped(vectors.sparkSession)
    real = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"), vectors[vector_col].alias("vector"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", real)) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, chosen, width, largest = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(length)).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"scores can reach {largest:.0f}, which is more than {LARGEST}")
    primes = next(PRIMES[:k] for k in range(1, len(PRIMES) + 1) if np.prod(PRIMES[:k], dtype=object) > 2 * (largest or 0) + 2)
    rules = {"width": width or 0, "primes": primes}

    anchors = rows.where("anchor")
    best = _best_rows(anchors.withColumn("positives", F.array(F.lit(0).cast("long"))), rows, (chosen, count), positives, percent=None, **rules)
    best = stored(best.select("id", (F.col("rank") - 1).alias("nth"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    own = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score")))["positive_score"].alias("positives"))
    found = _best_rows(anchors.join(own, "id"), rows, (chosen, count), negatives, percent=(least_percent, most_percent), **rules)
    return found.join(best, ["id", "nth"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
