"""Projections, WKB, polygon measures, validity, simplification and spatial predicates."""

from __future__ import annotations

import math
import random
import struct
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from immogrid.functions import polygons
from immogrid.functions.geometry import geometry_area, point_strictly_inside, representative_point
from immogrid.functions.projection import (lambert93_to_lonlat, lonlat_to_lambert93, lonlat_to_mercator,
                                           reproject)
from immogrid.functions.types import GEOMETRY
from immogrid.operators.areas import semi_join_intersects
from immogrid.operators.shapes import measure_lonlat_areas, usable_parts


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def geom_df(spark, rows):
    return spark.createDataFrame([(k, g) for k, g in rows], f"id string, geom {GEOMETRY.simpleString()}")


def test_lambert93_examples(spark):
    df = spark.createDataFrame([(3.0, 46.5), (2.35, 47.0)], "lon double, lat double")
    x, y = lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0].x == pytest.approx(700000, abs=1e-6) and got[0].y == pytest.approx(6600000, abs=1e-6)
    assert got[1].x == pytest.approx(650609.336, abs=1e-3) and got[1].y == pytest.approx(6655734.147, abs=1e-3)
    mx, my = lonlat_to_mercator(F.col("lon"), F.col("lat"))
    m = df.select(mx.alias("x"), my.alias("y")).collect()[1]
    assert m.x == pytest.approx(261600.803, abs=1e-3) and m.y == pytest.approx(5942074.072, abs=1e-3)


def test_lambert93_round_trip_within_a_millimetre(spark):
    df = spark.range(2000).select((F.rand(3) * 1_000_000 + 100_000).alias("x"),
                                  (F.rand(4) * 1_100_000 + 6_050_000).alias("y"))
    lon, lat = lambert93_to_lonlat(F.col("x"), F.col("y"))
    back = df.select("x", "y", lon.alias("lon"), lat.alias("lat"))
    bx, by = lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    err = back.select(F.max(F.greatest(F.abs(bx - F.col("x")), F.abs(by - F.col("y"))))).first()[0]
    assert err < 1e-3


def _wkb_polygon(rings_, order="<"):
    flag = 1 if order == "<" else 0
    out = bytes([flag]) + struct.pack(order + "II", 3, len(rings_))
    for r in rings_:
        out += struct.pack(order + "I", len(r)) + b"".join(struct.pack(order + "dd", *p) for p in r)
    return out


def test_area_with_hole_and_u_shape_inside_point(spark):
    holed = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((2, 2), (4, 2), (4, 4), (2, 4), (2, 2))]]
    u_shape = [[ring((0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9), (0, 0))]]
    df = geom_df(spark, [("holed", holed), ("u", u_shape)])
    out = df.select("id", geometry_area(F.col("geom")).alias("a"), representative_point(F.col("geom")).alias("p"))
    got = {r.id: r for r in out.collect()}
    assert got["holed"].a == pytest.approx(96.0)
    assert got["u"].a == pytest.approx(63.0)
    p = got["u"].p
    # the centroid of the U lies in its notch; the inside point must not
    inside = df.where(F.col("id") == "u").select(
        point_strictly_inside(F.col("geom"), F.lit(p.x), F.lit(p.y)).alias("ok")).first().ok
    assert inside and p.x == pytest.approx(1.5)


def test_point_on_edge_is_out(spark):
    sq = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))]]
    df = geom_df(spark, [("a", sq)])
    pts = [(5.0, 5.0, True), (10.0, 5.0, False), (0.0, 0.0, False), (11.0, 5.0, False)]
    for x, y, want in pts:
        got = df.select(point_strictly_inside(F.col("geom"), F.lit(x), F.lit(y))).first()[0]
        assert got == want, (x, y)


def test_validity_rules():
    bow = [np.array([(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)], float)]
    square = [np.array([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], float)]
    open_ring = [np.array([(0, 0), (10, 0), (10, 10), (0, 10)], float)]
    hole_out = square + [np.array([(20, 20), (21, 20), (21, 21), (20, 20)], float)]
    assert not polygons.part_is_valid(bow)
    assert polygons.part_is_valid(square)
    assert not polygons.part_is_valid(open_ring)
    assert not polygons.part_is_valid(hole_out)


def test_simplify_keeps_a_spur_that_doubles_back():
    spur = np.array([(0, 0), (10, 0), (40, 0.2), (10, 0.4), (10, 10), (0, 10), (0, 0)], float)
    kept = polygons.simplify_ring(spur, 1.0)
    assert (40, 0.2) in {tuple(p) for p in kept.tolist()}


def test_repair_splits_every_crossing_and_places_holes():
    up = [(k, (-1) ** k) for k in range(42)]
    ring_ = np.array(up + [(x, -y) for x, y in up[::-1]] + up[:1], float)
    parts, valid = polygons.repair_parts([[ring_]])
    assert valid and len(parts) == 42  # 41 crossings
    bow = np.array([(0, 0), (10, 10), (10, 0), (0, 12), (0, 0)], float)
    hole = np.array([(8, 4), (9, 4), (9, 5), (8, 4)], float)
    parts, valid = polygons.repair_parts([[bow, hole]])
    assert valid and [len(p) for p in parts] == [1, 2]
    assert polygons.repair_parts([[np.array([(0, 0), (5, 0), (0, 0)], float)]]) == ([], False)


def test_usable_parts_drop_bow_tie_and_sliver(spark):
    df = geom_df(spark, [
        ("square", [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))]]),
        ("bow", [[ring((0, 0), (10, 10), (10, 0), (0, 10), (0, 0))]]),
        ("sliver", [[ring((0, 0), (1.2, 0), (1.2, 0.6), (0, 0.6), (0, 0))]]),
    ])
    kept = {r.id for r in usable_parts(df).collect()}
    assert kept == {"square"}


def test_simplify_keeps_input_vertices_and_validity():
    t = np.linspace(0, 2 * math.pi, 200, endpoint=False)
    pts = np.column_stack([100 * np.cos(t) + 0.3 * np.sin(7 * t), 100 * np.sin(t)])
    r = np.vstack([pts, pts[:1]])
    out = polygons.simplify_ring(r, 1.0)
    assert len(out) < len(r) and np.array_equal(out[0], out[-1])
    assert {tuple(p) for p in out} <= {tuple(p) for p in r}
    assert polygons.part_is_valid([out])


def test_repair_splits_bow_tie():
    bow = [[np.array([(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)], float)]]
    parts, valid = polygons.repair_parts(bow)
    assert valid and len(parts) == 2
    assert sum(abs(polygons._signed_area(p[0])) for p in parts) == pytest.approx(50.0)


def test_semi_join_intersects_matches_brute_force(spark):
    mask = geom_df(spark, [("m", [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))]])]).select("geom")
    rows = [("inside", [[ring((2, 2), (3, 2), (3, 3), (2, 2))]]),
            ("touch", [[ring((10, 0), (12, 0), (12, 5), (10, 5), (10, 0))]]),
            ("away", [[ring((20, 20), (22, 20), (22, 22), (20, 20))]]),
            ("around", [[ring((-5, -5), (15, -5), (15, 15), (-5, 15), (-5, -5))]]),
            ("inside", [[ring((2, 2), (3, 2), (3, 3), (2, 2))]])]
    left = geom_df(spark, rows)
    got = sorted(r.id for r in semi_join_intersects(left, mask).collect())
    assert got == ["around", "inside", "inside", "touch"]


def split_one_by_one(ring):
    """The ring cut at its first self-crossing, and the two halves likewise."""
    for i in range(len(ring) - 1):
        for j in range(i + 2, len(ring) - 1):
            (p, q), (r, t) = ring[i:i + 2], ring[j:j + 2]
            d, e = q - p, t - r
            det = d[0] * e[1] - d[1] * e[0]
            if det and (i or j < len(ring) - 2):
                u, v = ((r[0] - p[0]) * e[1] - (r[1] - p[1]) * e[0]) / det, ((r[0] - p[0]) * d[1] - (r[1] - p[1]) * d[0]) / det
                if 1e-9 < u < 1 - 1e-9 and 1e-9 < v < 1 - 1e-9:
                    x = (p + u * d)[None]
                    return split_one_by_one(np.concatenate([x, ring[i + 1:j + 1], x])) + split_one_by_one(np.concatenate([ring[:i + 1], x, ring[j + 1:]]))
    return [ring]


def test_crossings_split_as_one_by_one():
    r = np.random.default_rng(5)
    measures = lambda pieces: sorted((round(polygons.part_area([p]), 6), len(p)) for p in pieces)
    for corners in [4, 5, 6, 8, 12, 20] * 8:
        ring = r.uniform(0, 100, (corners, 2))
        ring = np.concatenate([ring, ring[:1]])
        assert measures(polygons._split_ring(ring)) == measures(split_one_by_one(ring))


def test_a_thousand_crossings():
    x = np.arange(1001.0)
    there, back = np.column_stack([x, x % 2]), np.column_stack([x, (x + 1) % 2])[::-1]
    start = time.monotonic()
    parts, valid = polygons.repair_parts([[np.concatenate([there, back, there[:1]])]])
    assert valid and len(parts) == 1001 and time.monotonic() - start < 5
    assert sum(map(polygons.part_area, parts)) == pytest.approx(500)


def test_areas_that_meet_are_found_by_bins(spark):
    """As with whole outlines: notched areas, holes, and areas that only touch, across many bins."""
    r = random.Random(4)

    def star(x, y, radius, corners):
        reach = [radius * r.uniform(0.2, 1) for _ in range(corners)]
        out = [(x + d * math.cos(2 * math.pi * k / corners), y + d * math.sin(2 * math.pi * k / corners)) for k, d in enumerate(reach)]
        return ring(*out, out[0])

    square = lambda x, y, side: ring((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))
    masks = [[[star(5, 5, 4, 30)]], [[square(20, 0, 6), square(21, 1, 4)]], [[square(-9, -9, 1)], [square(-6, -9, 1)]]]
    areas = [[[star(r.uniform(-10, 28), r.uniform(-10, 12), r.uniform(0.2, 3), 12)]] for _ in range(150)]
    areas += [[[square(22, 2, 1)]], [[square(20.25, 0.25, 0.5)]], [[square(26, 6, 1)]], [[square(-8, -9, 2)]], [[square(-50, -50, 100)]], [], None, [[]]]
    left = geom_df(spark, [(str(k), g) for k, g in enumerate(areas)])
    mask = geom_df(spark, [("m", g) for g in [*masks, None, []]]).select("geom")
    want = left.crossJoin(mask.select(F.col("geom").alias("other"))).where(polygons.intersects(F.col("geom"), F.col("other"))).select("id").distinct()
    want = sorted(x.id for x in want.collect())
    assert sorted(x.id for x in semi_join_intersects(left, mask).collect()) == want and 20 < len(want) < 130
    assert {"151", "152", "153", "154"} <= set(want) and "150" not in want


def test_ground_area_of_a_degree_box(spark):
    box = [[ring((2, 46), (3, 46), (3, 47), (2, 47), (2, 46))]]
    got = measure_lonlat_areas(geom_df(spark, [("b", box)])).first().area_m2
    # exact ellipsoidal area between two meridians and two parallels (authalic latitude formula)
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))
    want = a * a / 2 * math.radians(1) * (q(math.radians(47)) - q(math.radians(46)))
    assert got == pytest.approx(want, rel=1e-9)


def test_reproject_structure_unchanged(spark):
    g = [[ring((700000, 6600000), (700100, 6600000), (700100, 6600100), (700000, 6600000))]]
    out = geom_df(spark, [("a", g)]).select(reproject(F.col("geom"), 2154, 4326).alias("g")).first().g
    assert len(out) == 1 and len(out[0][0]) == 4
    assert out[0][0][0].x == pytest.approx(3.0) and out[0][0][0].y == pytest.approx(46.5)


def test_semi_join_finds_each_row_once_whatever_the_bins(spark):
    mask = geom_df(spark, [("m1", [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))]]),
                           ("m2", [[ring((30, 30), (40, 30), (40, 40), (30, 40), (30, 30))]])]).select("geom")
    rows = [("inside", [[ring((2, 2), (3, 2), (3, 3), (2, 2))]]),
            ("touch", [[ring((10, 0), (12, 0), (12, 5), (10, 5), (10, 0))]]),
            ("away", [[ring((20, 20), (22, 20), (22, 22), (20, 20))]]),
            ("both", [[ring((5, 5), (35, 5), (35, 35), (5, 35), (5, 5))]]),
            ("inside", [[ring((2, 2), (3, 2), (3, 3), (2, 2))]]), ("none", None), ("empty", [])]
    left = geom_df(spark, rows)
    for size in (1.0, 7.0, 100.0):
        got = sorted(r.id for r in semi_join_intersects(left, mask, bin_size=size).collect())
        assert got == ["both", "inside", "inside", "touch"]


def test_near_segments_are_all_pairs_whose_boxes_meet():
    rng = np.random.default_rng(5)
    for n, span, size in ((2, 5, 5), (60, 20, 3), (200, 50, 40), (100, 6, 0), (150, 1, 30)):
        start = rng.integers(0, [span, 20], (n, 2))
        segs = np.concatenate([start, start + rng.integers(-size, size + 1, (n, 2))], axis=1).astype(float)
        low, high = np.minimum(segs[:, :2], segs[:, 2:]), np.maximum(segs[:, :2], segs[:, 2:])
        want = {(i, j) for i in range(n) for j in range(i + 1, n) if (low[i] <= high[j]).all() and (low[j] <= high[i]).all()}
        got = {pair for i, j in polygons._near_pairs(segs) for pair in zip(i.tolist(), j.tolist())}
        assert got == want


def test_long_outlines_are_checked_in_seconds():
    t = np.linspace(0, 2 * np.pi, 200_001)
    outline = np.column_stack([np.cos(t), np.sin(t)]) * (1 + 0.01 * np.sin(5000 * t))[:, None]
    outline[-1] = outline[0]
    began = time.monotonic()
    assert polygons.part_is_valid([outline])
    outline[[70_000, 150_000]] = outline[[150_000, 70_000]]
    assert not polygons.part_is_valid([outline])
    assert time.monotonic() - began < 30
