"""Polygons cut along a grid of squares, by halving, and clipped to hexagons.

A polygon is cut in two between the grid's columns or rows, each half again, and so on until each
piece lies in one square. So the work on an outline grows with its length times the depth of the
halving, not with its length times its squares, and no square holds more of the outline than what
lies in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as S

from ..session_ship import ensure_shipped
from . import types as T
from .polygons import geoms_to_arrow, parts_from_arrow, points_of, relative_offsets

_PIECES = S.ArrayType(S.StructType([S.StructField("column", S.LongType()), S.StructField("row", S.LongType()), S.StructField("rings", T.PART)]))


def clip_ring(ring: np.ndarray, axis: int, side: int, at: float) -> np.ndarray:
    """The part of a closed ring whose coordinate is at most ``at`` (side 1) or at least ``at`` (side -1)."""
    away = (ring[:, axis] - at) * side
    inside = away <= 0
    if inside.all() or not inside.any():
        return ring if inside.all() else ring[:0]
    crosses = inside[1:] != inside[:-1]
    span = np.where(crosses, away[:-1] - away[1:], 1.0)
    cut = ring[:-1] + (away[:-1] / span)[:, None] * (ring[1:] - ring[:-1])
    cut[:, axis] = at
    kept = np.stack([cut, ring[1:]], axis=1)[np.stack([crosses, inside[1:]], axis=1)]
    return np.concatenate([kept, kept[:1]])


def cut_part(rings: list[np.ndarray], size: float, x0: float, y0: float, margin: float) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Column, row and rings of the piece of a part (shell first) in each square that it meets."""
    if not rings or len(rings[0]) < 4:
        return
    origin = np.array([x0, y0])
    low, high = (np.floor((edge - origin) / size).astype(int) for edge in (rings[0].min(axis=0) - margin, rings[0].max(axis=0) + margin))
    waiting = [(low.tolist(), high.tolist(), rings)]
    while waiting:
        low, high, rings = waiting.pop()
        axis = int(high[1] - low[1] > high[0] - low[0])
        if low == high:
            yield low[0], low[1], rings
            continue
        middle = (low[axis] + high[axis]) // 2
        edge = origin[axis] + (middle + 1) * size
        for side in (1, -1):
            own = [clip_ring(ring, axis, side, edge + side * margin) for ring in rings]
            if len(own[0]) >= 4:
                ends = list(high if side == 1 else low)
                ends[axis] = middle if side == 1 else middle + 1
                waiting.append((low, ends, [own[0], *(r for r in own[1:] if len(r) >= 4)]) if side == 1
                               else (ends, high, [own[0], *(r for r in own[1:] if len(r) >= 4)]))


def _cut_array(parts: pa.Array, size: pa.Array, x0: pa.Array, y0: pa.Array, margin: pa.Array) -> pa.Array:
    numbers = [a.to_numpy(zero_copy_only=False).tolist() for a in (size, x0, y0, margin)]
    found = [list(cut_part(rings or [], *row)) for rings, *row in zip(parts_from_arrow(parts), *numbers)]
    pieces = geoms_to_arrow([[rings for _, _, rings in own] for own in found])
    squares = [pa.array([piece[k] for own in found for piece in own], pa.int64()) for k in (0, 1)]
    return pa.ListArray.from_arrays(pieces.offsets, pa.StructArray.from_arrays([*squares, pieces.values], names=["column", "row", "rings"]))


_cut_udf = F.arrow_udf(_cut_array, _PIECES)


def cut_to_squares(rows: DataFrame, part: str, size: Column | float, x0: float = 0.0, y0: float = 0.0, margin: Column | float = 0.0) -> DataFrame:
    """One row per row and square that its polygon part meets: the other columns, column, row, rings.

    Squares have sides of ``size`` and a corner at (x0, y0). Pieces reach ``margin`` beyond their
    square on each side where the polygon does, so that within the square they have no edges but
    the polygon's own. A part without an outline gives no row.
    """
    ensure_shipped()
    double = lambda v: (v if isinstance(v, Column) else F.lit(v)).cast("double")
    return rows.select(*[c for c in rows.columns if c != part],
                       F.inline(_cut_udf(F.col(part), double(size), double(x0), double(y0), double(margin))))


def _clip_all(xy: np.ndarray, ring: np.ndarray, normal: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Many closed rings, each clipped to the points within ``reach`` along its own ``normal``.

    ``xy`` holds the points of all rings in a row, ``ring`` the number of each point's ring.
    """
    away = xy[:, 0] * normal[ring, 0] + xy[:, 1] * normal[ring, 1] - reach[ring]
    end = np.flatnonzero(ring[1:] == ring[:-1]) + 1
    before, after = away[end - 1], away[end]
    crosses, stays = (before <= 0) != (after <= 0), after <= 0
    share = before / np.where(crosses, before - after, 1.0)
    cut = xy[end - 1] + share[:, None] * (xy[end] - xy[end - 1])
    kept = np.stack([crosses, stays], axis=1)
    xy, ring = np.stack([cut, xy[end]], axis=1)[kept], np.repeat(ring[end], kept.sum(axis=1))
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    closed = np.insert(np.arange(len(ring)), np.append(first[1:], len(ring))[:len(first)], first)
    return xy[closed], ring[closed]


def _hexagon_array(parts: pa.Array, x: pa.Array, y: pa.Array, reach: pa.Array, turn: pa.Array) -> pa.Array:
    x, y, reach, turn = (a.to_numpy(zero_copy_only=False) for a in (x, y, reach, turn))
    rings = parts.flatten()
    sizes = np.diff(relative_offsets(parts))
    row = np.repeat(np.arange(len(parts)), sizes)
    shell = np.arange(len(row)) == np.repeat(np.cumsum(sizes) - sizes, sizes)
    ring = np.repeat(np.arange(len(row)), np.diff(relative_offsets(rings)))
    xy = np.column_stack(points_of(rings.flatten())) - np.column_stack([x, y])[row[ring]]
    for side in range(6):
        angle = turn[row] + side * np.pi / 3
        xy, ring = _clip_all(xy, ring, np.column_stack([np.cos(angle), np.sin(angle)]), reach[row])
    # relative to a ring's first point, so that no precision is lost far from the centre
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    own = xy - np.repeat(xy[first], np.diff(np.append(first, len(ring))), axis=0)
    end = np.flatnonzero(ring[1:] == ring[:-1]) + 1
    twice = own[end - 1, 0] * own[end, 1] - own[end, 0] * own[end - 1, 1]
    areas = np.abs(np.bincount(ring[end], twice, len(row)) / 2)
    return pa.array(np.bincount(row, np.where(shell, areas, -areas), len(parts)), pa.float64())


_hexagon_udf = F.arrow_udf(_hexagon_array, S.DoubleType())


def area_in_hexagon(part: Column, x: Column, y: Column, reach: Column, turn: Column) -> Column:
    """Area that a polygon part (shell first, holes out) shares with the hexagon around (x, y).

    ``reach`` is the distance from its centre to its sides, ``turn`` the direction of one of them.
    """
    ensure_shipped()
    return _hexagon_udf(part, x, y, reach, turn)


def bin_of(x: str, y: str, size: float) -> tuple[Column, Column]:
    """column and row of the square that holds a point."""
    return tuple(F.floor(F.col(c) / F.lit(float(size))).cast("long").alias(name) for c, name in ((x, "column"), (y, "row")))


def cut_to_bins(rows: DataFrame, geom: str, size: float) -> DataFrame:
    """``rows`` by the squares that each part of their geometry meets, ready for ``point_strictly_inside``.

    Pieces reach a tenth of a square beyond it, so a point of the square lies on an edge of the
    piece only if it lies on one of the polygon.
    """
    others = [c for c in rows.columns if c != geom]
    return cut_to_squares(rows.select(*others, F.explode(geom).alias("_part")), "_part", size, margin=size / 10)
