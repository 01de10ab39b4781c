"""A Merkle manifest of a dataset: one root digest, and for every row a witness that the root covers it.

Rows of a group are the leaves of its tree, the groups' roots those of the tree above. A task
appends the leaves of an aligned block from left to right. Each append closes the subtrees that it
completes: the two halves of a closed subtree are each other's siblings, so the root of one is
added to the witnesses of the other. What is left open is a witness for the leaves so far. The
roots of the blocks are then appended in the same way, and so on up to the root, so neither a task
nor the driver ever holds a whole tree.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session_ship import ensure_shipped
from .tables import stored

#: A block has two to the power of this many leaves, unless asked otherwise.
HEIGHT = 12
#: Steps of a witness from the leaf upwards: the sibling's digest, or none for a last node without one.
WITNESS = "array<struct<before:binary,after:binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row: each value as its length in bytes, a colon and its text; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _node(*parts: bytes) -> bytes:
    """Digest of the hex texts of up to two digests."""
    return sha256(b"".join(p.hex().encode() for p in parts)).digest()


def grow(leaves: list[bytes], top: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """Root of a tree of height ``top`` over ``leaves``, and the witness of each leaf."""
    witnesses: list[list[tuple[bytes, bytes]]] = [[] for _ in leaves]
    open_trees: list[tuple[int, int, bytes]] = []  # height, first leaf and root, from left to right

    def extend(first: int, end: int, before: bytes, after: bytes) -> None:
        for own in witnesses[first:end]:
            own.append((before, after))

    def append(height: int, first: int, end: int, root: bytes) -> None:
        while open_trees and open_trees[-1][0] == height:
            _, start, left = open_trees.pop()
            extend(start, first, b"", root)
            extend(first, end, left, b"")
            height, first, root = height + 1, start, _node(left, root)
        open_trees.append((height, first, root))

    for n, leaf in enumerate(leaves):
        append(0, n, n + 1, leaf)
    while open_trees[-1][0] < top:  # the last node of a level has no sibling
        height, first, root = open_trees.pop()
        extend(first, len(leaves), b"", b"")
        append(height + 1, first, len(leaves), _node(root))
    return open_trees[0][2], witnesses


def _grow_block(block: pa.Table, height: int, schema: pa.Schema) -> pa.Table:
    """Add ``steps`` and ``root`` to the nodes of a block; it ends below the height of a full one only if it is a whole tree."""
    block = block.sort_by("at")
    size = block.column("size")[0].as_py()
    root, witnesses = grow(block.column("node").to_pylist(), (size - 1).bit_length() if size <= 1 << height else height)
    steps = [[{"before": a, "after": b} for a, b in own] for own in witnesses]
    return pa.Table.from_arrays([*block.columns, pa.array(steps, schema.field("steps").type), pa.array([root] * len(steps), pa.binary())],
                                schema=schema)


def _climb(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (tree, at, size of the tree, node, and any others) with their witness and root: steps, root."""
    kind = T.StructType(nodes.schema.fields + T.StructType.fromDDL(f"steps {WITNESS}, root binary").fields)
    task = partial(_grow_block, height=height, schema=to_arrow_schema(kind))
    block = F.shiftright("at", height)
    grown = stored(nodes.groupBy("tree", block).applyInArrow(lambda rows: task(rows), kind), "witnesses")
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1 << height:
        return grown
    blocks = grown.groupBy("tree", block.alias("at")).agg(F.first("size").alias("size"), F.first("root").alias("node"))
    above = _climb(blocks.withColumn("size", F.shiftright(F.col("size") + ((1 << height) - 1), height)), height)
    above = above.select("tree", F.col("at").alias("block"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return grown.withColumn("block", block).join(above, ["tree", "block"]) \
        .select(*nodes.columns, F.concat("steps", "more").alias("steps"), F.col("top").alias("root"))


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with their place from 0 in the order of ``keys``, counted part by part."""
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("part", part).join(parts, "part").withColumn("place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)) \
        .drop("part", "before")


def build_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                   height: int = HEIGHT) -> DataFrame:
    """``rows`` with subroot (of the group's tree), root (of all, both hex) and witness.

    ``leaf_col`` holds each row's digest in hex, such as ``row_digest`` makes. The leaves of a
    group ascend by id and then digest, the groups by name, null first in both. While a tree has
    several nodes, each two neighbours become one, and a last one alone too. Other columns are
    carried along, so keep them small; those named like the added ones are replaced. Rows without
    a digest take no part and are left out. A task grows blocks of two to the power of ``height`` leaves.
    """
    ensure_shipped(rows.sparkSession)
    leaves = stored(rows.where(rows[leaf_col].isNotNull()).select(
        F.struct(*[rows[c] for c in rows.columns]).alias("row"), rows[group_col].alias("group"), rows[id_col].alias("id"),
        F.unhex(rows[leaf_col]).alias("node")), "leaves")
    leaves = _in_order(leaves, "group", "id", "node")
    groups = _in_order(leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")), "first") \
        .select("group", "first", "size", F.col("place").alias("tree"))
    own = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])) \
        .select("tree", (F.col("place") - F.col("first")).alias("at"), "size", "node", "row")
    trees = _climb(own, height)
    subroots = trees.groupBy("tree").agg(F.first("root").alias("node"))
    top = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                 F.lit(groups.count()).cast("long").alias("size"), "node"), height)
    top = top.select(F.col("at").alias("tree"), F.col("steps").alias("more"), F.col("root").alias("top"))
    text = lambda digest: F.lower(F.hex(digest))
    return trees.join(top, "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "witness")],
        text("root").alias("subroot"), text("top").alias("root"), F.concat("steps", "more").alias("witness"))


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root (hex) that ``leaf`` has by its witness; a changed row gives another than the manifest's."""
    text = lambda digest: F.lower(F.hex(digest))
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(text(step["before"]), node, text(step["after"])), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 (hex) of all siblings in a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.lower(F.concat(F.hex(step["before"]), F.hex(step["after"])))), ""), 256)
