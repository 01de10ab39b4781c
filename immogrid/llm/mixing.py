"""Interleaving of sources by target weight, with less than one block of deviation.

Each source is cut into blocks of equal text length. In an ideal mix all sources flow at once, each
as fast as its weight, and when one runs out the others share its part by weight. If the ideal mix
gives block i of a source between the times s and e, counted in blocks of all sources, the block
may start at slot ``floor(s)`` and must be placed before ``ceil(e)``; taking the earliest deadline
among the released blocks keeps every source within one block of the ideal mix at each slot (a
proportionally fair, or Pfair, schedule). Weights are never rounded, so nothing adds up over time.

Only one task runs the schedule, from the sizes of the sources alone. Its work has a bound: blocks
grow with the corpus beyond BLOCKS of them.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, count as numbers, islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped

#: Documents of a source that are put in order together.
SHARD_DOCUMENTS = 50_000
#: Most whole blocks of a mix; each source may have one more that isn't full.
BLOCKS = 1 << 22
#: Weight of a source that isn't named, where the named ones weigh 1 together.
UNNAMED = 0.001
_EXACT = 1e-6  # times this close to a slot's edge are on it


def earliest_deadline_first(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """Source and block of each slot in turn, for sources of so many ``blocks``."""
    order = sorted(range(len(blocks)), key=lambda k: blocks[k] / weights[k])
    ends = [blocks[k] / weights[k] for k in order]  # when a source has run out, in text per weight
    used_up = [0, *accumulate(blocks[k] for k in order)]
    flowing = [*accumulate((weights[k] for k in reversed(order)), initial=0.0)][::-1]

    def given(source: int, n: int) -> float:
        """Blocks of all sources that the ideal mix has given when it has given ``n`` of this one."""
        time = n / weights[source]
        over = bisect_right(ends, time)
        return used_up[over] + flowing[over] * time

    coming = [(0, source, 0) for source, n in enumerate(blocks) if n]
    waiting: list[tuple[int, int, int]] = []
    for slot in numbers():
        while coming and (coming[0][0] <= slot or not waiting):
            _, source, block = heapq.heappop(coming)
            heapq.heappush(waiting, (math.ceil(given(source, block + 1) - _EXACT), source, block))
        if not waiting:
            return
        _, source, block = heapq.heappop(waiting)
        yield source, block
        if block + 1 < blocks[source]:
            heapq.heappush(coming, (math.floor(given(source, block + 1) + _EXACT), source, block + 1))


def _schedule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slot of every block of the sources in all ``batches``."""
    sources = pd.concat([pd.DataFrame({"source": [], "blocks": [], "weight": []}), *batches]).sort_values("source")
    names, slots = sources["source"].to_numpy(), earliest_deadline_first(sources["blocks"].astype(int).tolist(), sources["weight"].tolist())
    slot = 0
    while own := list(islice(slots, 100_000)):
        which, block = zip(*own)
        yield pd.DataFrame({"source": names[list(which)], "block": block, "slot": range(slot, slot + len(own))})
        slot += len(own)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: dict[str, float] | None = None, temperature: float = 0.5, slots: int = 1000,
                block_chars: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: id, source, slot, at. Sorted by the last two, it is the mix.

    ``weights`` maps sources to their share of the text; one that isn't named, or has no weight,
    weighs a thousandth of all named ones. Without weights, a source of n characters weighs
    ``n ** temperature``. Every row is placed once: when a source has run out, the others share
    its slots by weight. Null is a source of its own, named the empty text. A text counts at
    least one character, and one longer than a block takes the time of the blocks it fills.
    Blocks have ``block_chars`` characters, or fewer if the text would not fill ``slots`` of them,
    so that weights also hold in a small corpus, or more if it would fill over BLOCKS.
    """
    ensure_shipped(docs.sparkSession)
    size = F.greatest(F.length(F.coalesce(docs[text_col], F.lit(""))), F.lit(1)).cast("long")
    count, chars = docs.agg(F.count("*"), F.sum(size)).first()
    shards = math.ceil(count / SHARD_DOCUMENTS) or 1
    block_chars = max(1, min(block_chars, (chars or 0) // slots), (chars or 0) // BLOCKS)
    rows = docs.withColumn("_source", F.coalesce(docs[source_col].cast("string"), F.lit("")))
    rows = rows.select(docs[id_col].alias("id"), F.col("_source").alias("source"), size.alias("size")) \
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    sizes = rows.groupBy("source", "shard").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(1)), "id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(starts, ["source", "shard"]) \
        .select("id", "source", (F.col("at") + F.col("start")).alias("at")) \
        .withColumn("block", F.floor(F.col("at") / block_chars))

    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        named = {k: float(w) / sum(weights.values()) for k, w in weights.items() if w > 0}
        own = F.try_element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), F.col("source")) if named else F.lit(None)
        weight = F.coalesce(own, F.lit(UNNAMED))
    schedule = totals.select("source", F.ceil(F.col("size") / block_chars).alias("blocks"), weight.alias("weight")) \
        .coalesce(1).mapInPandas(_schedule, "source string, block long, slot long")
    return placed.join(schedule, ["source", "block"]).select(F.col("id").alias(id_col), "source", "slot", "at")
