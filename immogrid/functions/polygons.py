"""Per-polygon routines that need loops: validity, simplification, repair.

They run on Arrow batches inside Spark tasks (``arrow_udf``). Coordinates are
moved between Arrow and NumPy through offset arrays; the loops are over rings
and segments of one polygon, never over rows of a table. Only segments whose
boxes meet are tested against each other, in blocks of bounded size, so an
outline of hundreds of thousands of vertices takes seconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from . import types as T
from .wkb import geometries_to_arrow

#: Pairs of segments that are tested at a time.
PAIRS = 2_000_000
#: Rings of at most so many points are worked on many at a time, all those of a size together.
SMALL_RING = 32
#: The same for simplification, which compares each point with each pair around it.
SMALL_OUTLINE = 12


# ----------------------------------------------------------------- arrow <-> numpy

def relative_offsets(list_arr: pa.Array) -> np.ndarray:
    off = list_arr.offsets.to_numpy()
    return off - off[0]


def points_of(struct_arr: pa.Array):
    fields = struct_arr.flatten()
    return (fields[0].to_numpy(zero_copy_only=False).astype(float),
            fields[1].to_numpy(zero_copy_only=False).astype(float))


def parts_from_arrow(arr: pa.Array):
    """ListArray of parts (list of rings) to a list of (list of (n,2) arrays) or None."""
    rings = arr.flatten()
    pts = rings.flatten()
    xy = np.column_stack(points_of(pts))
    part_off = relative_offsets(arr)
    ring_off = relative_offsets(rings)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for k in range(len(arr)):
        if not valid[k]:
            out.append(None)
            continue
        rs = []
        for r in range(part_off[k], part_off[k + 1]):
            a, b = ring_off[r], ring_off[r + 1]
            rs.append(xy[a:b])
        out.append(rs)
    return out


def geoms_from_arrow(arr: pa.Array):
    """ListArray of geometries (list of parts) to nested Python lists of (n,2) arrays."""
    parts = arr.flatten()
    part_list = parts_from_arrow(parts)
    off = relative_offsets(arr)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return [part_list[off[k]:off[k + 1]] if valid[k] else None for k in range(len(arr))]


def _to_flat(ring: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ring, dtype=float).reshape(-1)


def geoms_to_arrow(geoms) -> pa.Array:
    return geometries_to_arrow([None if g is None else [[_to_flat(r) for r in part] for part in g]
                                for g in geoms])


# ----------------------------------------------------------------- validity

def _signed_area(ring: np.ndarray) -> float:
    if len(ring) < 3:
        return 0.0
    x = ring[:, 0] - ring[0, 0]
    y = ring[:, 1] - ring[0, 1]
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2)


def part_area(rings) -> float:
    if not rings:
        return 0.0
    return abs(_signed_area(rings[0])) - sum(abs(_signed_area(r)) for r in rings[1:])


def _segments(rings):
    segs = []
    for ring in rings:
        if len(ring) >= 2:
            s = np.concatenate([ring[:-1], ring[1:]], axis=1)
            keep = (s[:, 0] != s[:, 2]) | (s[:, 1] != s[:, 3])
            segs.append(s[keep])
    return np.concatenate(segs) if segs else np.zeros((0, 4))


def _near_pairs(segs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs i < j of segments whose boxes meet; a pair may come more than once.

    Segments are dealt to horizontal strips, as many as leave two or three copies of each on
    average, and sorted by their left end there, so each meets only those that begin before it ends.
    """
    known = np.flatnonzero(np.isfinite(segs).all(axis=1))
    n, segs = len(known), segs[known]
    if n < 2:
        return
    left, right = np.minimum(segs[:, 0], segs[:, 2]), np.maximum(segs[:, 0], segs[:, 2])
    low, high = np.minimum(segs[:, 1], segs[:, 3]), np.maximum(segs[:, 1], segs[:, 3])
    base, extent = low.min(), high.max() - low.min()
    strips = max(1, int(n * extent / max((high - low).sum(), extent))) if extent > 0 else 1
    strip_of = lambda y: np.minimum((y - base) / (extent or 1) * strips, strips - 1).astype(np.int64)
    first = strip_of(low)
    copies = strip_of(high) - first + 1
    own = np.repeat(np.arange(n), copies)
    strip = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(copies) - copies, copies)
    ends = np.sort(left)
    key = strip * (n + 1) + np.searchsorted(ends, left)[own]
    order = np.argsort(key, kind="stable")
    key, own, strip = key[order], own[order], strip[order]
    later = np.searchsorted(key, strip * (n + 1) + np.searchsorted(ends, right, "right")[own]) - np.arange(len(own)) - 1
    total, begin = np.cumsum(later), 0
    while begin < len(own):
        end = max(begin + 1, int(np.searchsorted(total, PAIRS + (total[begin - 1] if begin else 0), "right")))
        many = later[begin:end]
        i = np.repeat(np.arange(begin, end), many)
        j = own[i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(many) - many, many)]
        i = own[i]
        meet = (low[i] <= high[j]) & (low[j] <= high[i])
        i, j = known[i[meet]], known[j[meet]]
        yield np.minimum(i, j), np.maximum(i, j)
        begin = end


def _sides(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """On which side of segment a the ends of b lie, and on which side of b those of a, pair by pair."""
    def side(s, x, y):
        return np.sign((s[:, 2] - s[:, 0]) * (y - s[:, 1]) - (s[:, 3] - s[:, 1]) * (x - s[:, 0]))
    return side(a, b[:, 0], b[:, 1]), side(a, b[:, 2], b[:, 3]), side(b, a[:, 0], a[:, 1]), side(b, a[:, 2], a[:, 3])


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether segments cross properly or share a stretch of positive length, pair by pair."""
    o1, o2, o3, o4 = _sides(a, b)
    found = (o1 * o2 < 0) & (o3 * o4 < 0)
    line = np.flatnonzero((o1 == 0) & (o2 == 0))
    a, b = a[line], b[line]
    # on one line, the stretch is measured along the axis that the first segment follows most
    axis = (np.abs(a[:, 2] - a[:, 0]) < np.abs(a[:, 3] - a[:, 1])).astype(int)
    rows = np.arange(len(a))
    (a0, a1), (b0, b1) = ((np.minimum(s[rows, axis], s[rows, axis + 2]), np.maximum(s[rows, axis], s[rows, axis + 2])) for s in (a, b))
    found[line] |= np.minimum(a1, b1) > np.maximum(a0, b0)
    return found


def _self_overlap(segs: np.ndarray) -> bool:
    """Whether two segments cross properly or share a stretch of positive length."""
    return any(_overlap(segs[i], segs[j]).any() for i, j in _near_pairs(segs))


def _point_in_ring(px: float, py: float, ring: np.ndarray) -> bool:
    x0, y0 = ring[:-1, 0], ring[:-1, 1]
    x1, y1 = ring[1:, 0], ring[1:, 1]
    cross = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.sum(cross & (px < xi)) % 2 == 1)


def part_is_valid(rings) -> bool:
    """Closed rings of four or more points, no crossing or overlapping edges, holes inside."""
    if rings is None or len(rings) == 0:
        return False
    for ring in rings:
        if len(ring) < 4 or not np.array_equal(ring[0], ring[-1]):
            return False
        if not np.all(np.isfinite(ring)):
            return False
    segs = _segments(rings)
    if len(segs) < 3:
        return False
    if _self_overlap(segs):
        return False
    shell = rings[0]
    for hole in rings[1:]:
        if not any(_point_in_ring(float(p[0]), float(p[1]), shell) for p in hole[:-1]):
            return False
    return True


def _alike(parts: list, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parts of one ring of 4 to ``most`` points: their places in the list and rings, stacked by number of points."""
    sizes = np.array([len(p[0]) if p is not None and len(p) == 1 else 0 for p in parts], int)
    for n in np.unique(sizes[(sizes >= 4) & (sizes <= most)]).tolist():
        own, step = np.flatnonzero(sizes == n), PAIRS // n ** 2
        for rows in (own[at:at + step] for at in range(0, len(own), step)):
            yield rows, np.stack([parts[k][0] for k in rows.tolist()])


def _rings_are_valid(rings: np.ndarray) -> np.ndarray:
    """``part_is_valid`` for many parts of one ring each, all of the same number of points."""
    ends = np.concatenate([rings[:, :-1], rings[:, 1:]], axis=2)
    long = (ends[..., :2] != ends[..., 2:]).any(axis=2)
    valid = (rings[:, 0] == rings[:, -1]).all(axis=1) & np.isfinite(rings).all(axis=(1, 2)) & (long.sum(axis=1) >= 3)
    low, high = np.minimum(ends[..., :2], ends[..., 2:]), np.maximum(ends[..., :2], ends[..., 2:])
    i, j = np.triu_indices(ends.shape[1], 1)
    meet = valid[:, None] & long[:, i] & long[:, j] & (low[:, i] <= high[:, j]).all(axis=2) & (low[:, j] <= high[:, i]).all(axis=2)
    part, pair = np.nonzero(meet)
    valid[part[_overlap(ends[part, i[pair]], ends[part, j[pair]])]] = False
    return valid


def parts_are_valid(parts: list) -> np.ndarray:
    """``part_is_valid`` of each part."""
    valid, known = np.zeros(len(parts), bool), np.zeros(len(parts), bool)
    for rows, rings in _alike(parts, SMALL_RING):
        valid[rows], known[rows] = _rings_are_valid(rings), True
    for k in np.flatnonzero(~known).tolist():
        valid[k] = part_is_valid(parts[k])
    return valid


def _valid_array(arr: pa.Array) -> pa.Array:
    return pa.array(parts_are_valid(parts_from_arrow(arr)), pa.bool_())


_valid_udf = F.arrow_udf(_valid_array, T.BOOLEAN)


def is_valid_part(part: Column) -> Column:
    """Whether one part (list of rings, shell first) is a valid polygon."""
    ensure_shipped()
    return _valid_udf(part)


# ----------------------------------------------------------------- simplification

def _dp_open(pts: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker keep-mask of an open polyline (both ends kept)."""
    n = len(pts)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        p, q = pts[a], pts[b]
        seg = pts[a + 1:b]
        d = q - p
        # to the segment, not to its endless line: a spur that doubles back is far from it
        along = np.clip((seg - p) @ d / (d @ d), 0, 1) if d.any() else np.zeros(len(seg))
        off = seg - p - along[:, None] * d
        dist = np.hypot(off[:, 0], off[:, 1])
        k = int(np.argmax(dist))
        if dist[k] > tol:
            m = a + 1 + k
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return keep


def simplify_ring(ring: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker on a closed ring; output vertices are input vertices."""
    if len(ring) <= 4 or tol <= 0:
        return ring
    far = int(np.argmax(np.hypot(ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1])))
    if far == 0:
        return ring
    k1 = _dp_open(ring[:far + 1], tol)
    k2 = _dp_open(ring[far:], tol)
    keep = np.concatenate([k1, k2[1:]])
    out = ring[keep]
    return out if len(out) >= 4 else ring


def simplify_parts(parts, tol: float):
    """Simplify each part, keeping a part's original rings if the result would be invalid."""
    if parts is None:
        return None
    out = []
    for rings in parts:
        simple = [simplify_ring(r, tol) for r in rings]
        if any(len(a) != len(b) for a, b in zip(simple, rings)):
            if part_is_valid(rings) and not part_is_valid(simple):
                simple = rings
        out.append(simple)
    return out


def _needs_all_points(rings: np.ndarray, tol: np.ndarray) -> np.ndarray:
    """Whether no point can be left out of each of many rings, since every shortcut misses one by more than ``tol``."""
    needed, last = np.ones(len(rings), bool), rings.shape[1] - 1
    for a, b in ((a, b) for a in range(last) for b in range(a + 2, last + 1) if b - a < last):
        between, d = rings[:, a + 1:b] - rings[:, a, None], (rings[:, b] - rings[:, a])[:, None]
        length = (d * d).sum(axis=2)
        off = between - np.clip((between * d).sum(axis=2) / np.where(length > 0, length, 1), 0, 1)[..., None] * d
        # a hair more than the tolerance, so that rounding decides nothing here
        needed &= np.hypot(off[..., 0], off[..., 1]).max(axis=1) > tol * (1 + 1e-9)
    return needed


def _whole(geoms: list, found: np.ndarray) -> list[bool]:
    """Whether all parts of each geometry are among the ``found`` of all parts in a row."""
    ends = np.cumsum([len(g or ()) for g in geoms], dtype=int)
    total = np.concatenate([[0], np.cumsum(found)])
    return [bool(g) and total[end] - total[end - len(g)] == len(g) for g, end in zip(geoms, ends.tolist())]


def _simplify_array(geoms: pa.Array, tol: pa.Array) -> pa.Array:
    tols = tol.to_numpy(zero_copy_only=False).astype(float)
    gs = geoms_from_arrow(geoms)
    parts = [p for g in gs for p in g or ()]
    own, same = np.repeat(tols, [len(g or ()) for g in gs]), np.zeros(len(parts), bool)
    for rows, rings in _alike(parts, SMALL_OUTLINE):
        same[rows] = _needs_all_points(rings, own[rows])
    return geoms_to_arrow([g if whole else simplify_parts(g, float(t)) for g, t, whole in zip(gs, tols, _whole(gs, same))])


_simplify_udf = F.arrow_udf(_simplify_array, T.GEOMETRY)


def simplify(geom: Column, tolerance) -> Column:
    """Topology-preserving Douglas-Peucker with a tolerance in coordinate units."""
    ensure_shipped()
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    return _simplify_udf(geom, tol.cast("double"))


# ----------------------------------------------------------------- repair

def _clean_ring(ring: np.ndarray) -> np.ndarray:
    if len(ring) == 0:
        return ring
    if not np.array_equal(ring[0], ring[-1]):
        ring = np.vstack([ring, ring[:1]])
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    return ring[keep]


def _crossings(ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of edges that cross properly, one row each, and where along either edge (0 to 1) they do."""
    n = len(ring) - 1
    pairs = [np.zeros((0, 2), np.int64)]
    if n >= 4:
        segs = np.concatenate([ring[:-1], ring[1:]], axis=1)
        for i, j in _near_pairs(segs):
            o1, o2, o3, o4 = _sides(segs[i], segs[j])
            # edges that follow one another only share an end, whatever rounding says
            proper = (o1 * o2 < 0) & (o3 * o4 < 0) & (j - i > 1) & (j - i < n - 1)
            pairs.append(np.column_stack([i[proper], j[proper]]))
    edges = np.unique(np.concatenate(pairs), axis=0)
    i, j = edges.T
    p, r = ring[i], ring[j]
    d, e = ring[i + 1] - p, ring[j + 1] - r
    wedge = lambda a, b: a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
    return edges, np.clip(np.column_stack([wedge(r - p, e), wedge(r - p, d)]) / wedge(d, e)[:, None], 0, 1)


def _split_ring(ring: np.ndarray) -> list[np.ndarray]:
    """The ring cut at its self-crossings, so that no piece crosses itself.

    All crossings are found at once. A walk along the ring then passes each of them twice, and what
    lies between is a piece of its own, unless an earlier piece took the first passage away.
    """
    edges, along = _crossings(ring)
    if not len(edges):
        return [ring]
    i = edges[:, 0]
    spots = ring[i] + along[:, :1] * (ring[i + 1] - ring[i])
    points = np.concatenate([ring, spots, spots])
    crossing = np.concatenate([np.full(len(ring), -1), np.arange(len(edges)), np.arange(len(edges))])
    order = np.lexsort([np.concatenate([np.full(len(ring), -1.0), along.T.ravel()]), np.concatenate([np.arange(len(ring)), edges.T.ravel()])])
    pieces, path, passed, cut = [], [], {}, np.zeros(len(edges) + 1, bool)
    cut[-1] = True  # the ring's own points
    corners = lambda part: points[[at for at in part if cut[crossing[at]]]]
    for at, k in zip(order.tolist(), crossing[order].tolist()):
        begin = passed.setdefault(k, len(path)) if k >= 0 else len(path)
        if begin < len(path) and crossing[path[begin]] == k:
            cut[k] = True
            pieces.append(corners([*path[begin:], at]))
            del path[begin + 1:]
        else:
            path.append(at)
    return [*pieces, corners(path)]


def repair_parts(parts):
    """Close rings, drop repeated vertices and collapsed rings, split self-crossing shells.

    Returns (parts, valid) where valid flags whether every resulting part is valid; a polygon
    of which nothing is left is not.
    """
    if parts is None:
        return None, False
    out = []
    for rings in parts:
        rings = [_clean_ring(r) for r in rings]
        if not rings or len(rings[0]) < 4:
            continue
        # split before testing for collapse: a bow tie's signed area is zero
        shells = [s for s in _split_ring(rings[0]) if len(s) >= 4 and abs(_signed_area(s)) > 0]
        if not shells:
            continue
        holes = [h for h in rings[1:] if len(h) >= 4 and abs(_signed_area(h)) > 0]
        # each hole goes with the smallest piece around it, or the largest if none is
        shells.sort(key=lambda r: abs(_signed_area(r)))
        pieces = [[s] for s in shells]
        for hole in holes:
            x, y = hole[:-1].mean(axis=0)
            next((p for p in pieces if _point_in_ring(x, y, p[0])), pieces[-1]).append(hole)
        out += pieces[::-1]
    valid = all(part_is_valid(p) for p in out) and (bool(out) or not parts)
    return out, valid


def _is_sound(rings: np.ndarray) -> np.ndarray:
    """Whether there is nothing to repair in each of many parts of one ring: valid, no repeated vertex, some area."""
    x, y = np.moveaxis(rings - rings[:, :1], 2, 0)
    area = (x[:, :-1] * y[:, 1:] - x[:, 1:] * y[:, :-1]).sum(axis=1)
    return _rings_are_valid(rings) & (rings[:, 1:] != rings[:, :-1]).any(axis=2).all(axis=1) & (area != 0)


def _repair_array(geoms: pa.Array) -> pa.Array:
    gs = geoms_from_arrow(geoms)
    parts = [p for g in gs for p in g or ()]
    sound = np.zeros(len(parts), bool)
    for rows, rings in _alike(parts, SMALL_RING):
        sound[rows] = _is_sound(rings)
    res = [(g, True) if whole else repair_parts(g) for g, whole in zip(gs, _whole(gs, sound))]
    g_arr = geoms_to_arrow([r[0] for r in res])
    v_arr = pa.array([r[1] for r in res], pa.bool_())
    return pa.StructArray.from_arrays([g_arr, v_arr], names=["geom", "valid"])


_repair_udf = F.arrow_udf(_repair_array, T.REPAIRED)


def repair(geom: Column) -> Column:
    """``struct<geom, valid>``: the repaired geometry and whether it is now valid."""
    ensure_shipped()
    return _repair_udf(geom)


# ----------------------------------------------------------------- intersection test

def _closed_segments_meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether any segment of ``a`` meets any of ``b`` (touching counts)."""
    def within(segs, box):
        """The segments whose boxes reach into the box around ``box``."""
        (x0, y0), (x1, y1) = box.reshape(-1, 2).min(axis=0), box.reshape(-1, 2).max(axis=0)
        return segs[(np.maximum(segs[:, 0], segs[:, 2]) >= x0) & (np.minimum(segs[:, 0], segs[:, 2]) <= x1)
                    & (np.maximum(segs[:, 1], segs[:, 3]) >= y0) & (np.minimum(segs[:, 1], segs[:, 3]) <= y1)]
    if len(a) and len(b):
        a = within(a, b)
    if len(a) and len(b):
        b = within(b, a)
    if not len(a) or not len(b):
        return False
    segs = np.concatenate([a, b])
    for i, j in _near_pairs(segs):
        mixed = (i < len(a)) & (j >= len(a))
        o1, o2, o3, o4 = _sides(segs[i[mixed]], segs[j[mixed]])
        # boxes meet already, which decides for segments on one line
        if ((o1 * o2 <= 0) & (o3 * o4 <= 0)).any():
            return True
    return False


def _point_in_part(px: float, py: float, rings) -> bool:
    if not rings or len(rings[0]) < 4:
        return False
    if not _point_in_ring(px, py, rings[0]):
        return False
    return not any(len(h) >= 4 and _point_in_ring(px, py, h) for h in rings[1:])


def _bbox(rings):
    pts = np.concatenate([r for r in rings if len(r)]) if rings else np.zeros((0, 2))
    if len(pts) == 0:
        return None
    return pts[:, 0].min(), pts[:, 0].max(), pts[:, 1].min(), pts[:, 1].max()


def geometries_intersect(ga, gb) -> bool:
    """Polygon-polygon intersection where touching counts."""
    if not ga or not gb:
        return False
    for pa_ in ga:
        ba = _bbox(pa_)
        if ba is None:
            continue
        for pb_ in gb:
            bb = _bbox(pb_)
            if bb is None or ba[1] < bb[0] or bb[1] < ba[0] or ba[3] < bb[2] or bb[3] < ba[2]:
                continue
            if _closed_segments_meet(_segments(pa_), _segments(pb_)):
                return True
            if len(pa_[0]) and _point_in_part(float(pa_[0][0, 0]), float(pa_[0][0, 1]), pb_):
                return True
            if len(pb_[0]) and _point_in_part(float(pb_[0][0, 0]), float(pb_[0][0, 1]), pa_):
                return True
    return False


def _intersects_array(a: pa.Array, b: pa.Array) -> pa.Array:
    ga = geoms_from_arrow(a)
    gb = geoms_from_arrow(b)
    return pa.array([geometries_intersect(x, y) for x, y in zip(ga, gb)], pa.bool_())


_intersects_udf = F.arrow_udf(_intersects_array, T.BOOLEAN)


def intersects(a: Column, b: Column) -> Column:
    """Whether two polygonal geometries share a point (touching counts)."""
    ensure_shipped()
    return _intersects_udf(a, b)
