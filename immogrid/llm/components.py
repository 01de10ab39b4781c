"""Connected components of a graph too large for one machine, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return both.join(least, "node").where("next > node") \
        .select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and component (the least node that it reaches) for every node with a link to another.

    Each pass stores its links in the shared folder; only their number and a checksum reach the
    driver, to see that a pass changed nothing. Links with a null end and loops are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct()
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
