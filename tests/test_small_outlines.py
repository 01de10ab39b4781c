"""Outlines of few points, which are tested, repaired and simplified many at a time."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from immogrid.functions import polygons


def _outlines(n: int) -> list:
    """Made-up outlines on a coarse grid, so that many cross, touch or repeat themselves; some are open, doubled, holed or null."""
    rng = np.random.default_rng(7)
    out = [None, []]
    for k in range(n):
        ring = rng.integers(0, 7, (int(rng.integers(2, 14)), 2)).astype(float)
        ring = ring if k % 11 == 0 else np.vstack([ring, ring[:1]])
        square = np.array([[0, 0], [9, 0], [9, 9], [0, 9], [0, 0]], float) + 20
        out.append([[ring]] + [[square]] * (k % 3 == 0) + [[square, square / 4 + 18]] * (k % 7 == 0))
    return out


def _same(got, want) -> bool:
    return got.equals(polygons.geoms_to_arrow(want))


def test_many_at_a_time_equals_one_by_one():
    geoms = _outlines(1200)
    arrow = polygons.geoms_to_arrow(geoms)
    parts = [p for g in geoms for p in g or ()]
    valid = [polygons.part_is_valid(p) for p in parts]
    assert polygons.parts_are_valid(parts).tolist() == valid and 200 < sum(valid) < len(valid) - 200
    repaired, want = polygons._repair_array(arrow), [polygons.repair_parts(g) for g in geoms]
    assert repaired.field("valid").to_pylist() == [v for _, v in want] and _same(repaired.field("geom"), [g for g, _ in want])
    for tol in (0.0, 0.4, 1.0, 3.0):
        simple = polygons._simplify_array(arrow, pa.array([tol] * len(geoms)))
        assert _same(simple, [polygons.simplify_parts(g, tol) for g in geoms])


def test_small_outlines_cost_little():
    square = np.array([[0, 0], [9, 0], [9, 9], [0, 9], [0, 0]], float)
    arrow = polygons.geoms_to_arrow([[[square + k]] for k in range(5000)])
    one_by_one = time.process_time()
    for k in range(500):
        polygons.repair_parts([[square + k]])
    middle = time.process_time()
    polygons._repair_array(arrow)
    assert time.process_time() - middle < middle - one_by_one
