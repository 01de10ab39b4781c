"""Polygons cut along squares: nothing lost, nothing copied, and points judged as by the whole outline."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immogrid.functions import types as T
from immogrid.functions.cutting import area_in_hexagon, bin_of, cut_part, cut_to_bins
from immogrid.functions.geometry import point_strictly_inside
from immogrid.functions.polygons import part_area


def star(r, x, y, radius, points, least=0.3):
    """A closed ring around (x, y) with many notches."""
    reach = [radius * r.uniform(least, 1) for _ in range(points)]
    out = [(x + d * math.cos(2 * math.pi * k / points), y + d * math.sin(2 * math.pi * k / points)) for k, d in enumerate(reach)]
    return out + out[:1]


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def test_pieces_add_up():
    r = random.Random(1)
    for points in (5, 40, 20_000):
        rings = [np.array(star(r, 3.3, -7.1, 50, points, 0.3 if points < 100 else 0.9999)), np.array(square(3, -8, 2))]
        pieces = list(cut_part(rings, 4.0, 1.0, -2.0, 0.0))
        assert len({(i, j) for i, j, _ in pieces}) == len(pieces)
        assert math.isclose(sum(part_area(p) for _, _, p in pieces), part_area(rings), rel_tol=1e-9)
        for i, j, own in pieces:
            low = np.array([1.0 + 4 * i, -2.0 + 4 * j])
            assert all((ring >= low - 1e-9).all() and (ring <= low + 4 + 1e-9).all() for ring in own)
        corners = sum(len(ring) for _, _, own in pieces for ring in own)
        assert corners <= 2 * sum(map(len, rings)) + 12 * len(pieces)
    assert list(cut_part([], 1.0, 0.0, 0.0, 0.0)) == []


def test_points_in_bins(spark):
    r = random.Random(2)
    geom = [[star(r, 0.4, 0.2, 3, 60), square(0.25, 0.25, 0.5)], [square(5.0, 5.0, 1.0), square(5.25, 5.25, 0.5)]]
    odd = [(2, []), (3, None), (4, [[]])]
    kind = f"id int, geom {T.GEOMETRY.simpleString()}"
    areas = spark.createDataFrame([(1, geom), *odd], kind)
    spots = [(r.uniform(-3, 7), r.uniform(-3, 7)) for _ in range(2000)]
    # corners, edges and the borders of bins
    spots += [(5.0, 5.0), (5.5, 5.0), (5.1, 5.5), (5.25, 5.5), (5.5, 5.5), (0.25, 0.3), (0.5, 0.5), (0.0, 0.0), (1.0, 1.0), (5.75, 5.9)]
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(spots)], "point int, lon double, lat double")
    want = {x[0] for x in points.crossJoin(areas.where("id = 1")).where(point_strictly_inside(F.col("geom"), F.col("lon"), F.col("lat"))).select("point").collect()}
    found = points.select("*", *bin_of("lon", "lat", 0.5)).join(cut_to_bins(areas, "geom", 0.5), ["column", "row"]) \
        .where(point_strictly_inside(F.array("rings"), F.col("lon"), F.col("lat"))).select("point").collect()
    assert len(found) == len(want) > 250 and {x[0] for x in found} == want


def test_area_in_hexagon(spark):
    def square(x, y, half):
        return [{"x": float(x + a * half), "y": float(y + b * half)} for a, b in ((-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1))]
    # hexagons whose sides are 1 from their centre, one of them to the right: their area is 2 * sqrt(3)
    rows = [(1, [square(0, 0, 9)], 0.0, 0.0), (2, [square(0, 0, 9), square(0, 0, 0.5)], 0.0, 0.0), (3, [square(7, 5, 0.25)], 7.0, 5.0),
            (4, [square(9, 0, 1)], 0.0, 0.0), (5, [square(10, 0, 10)], 0.0, 0.0), (6, [], 0.0, 0.0), (7, [square(0, 0, 9), square(5, 5, 1)], 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id int, part array<array<struct<x:double,y:double>>>, x double, y double")
    for batch in (df.coalesce(1), df.repartition(7)):
        got = dict(batch.select("id", area_in_hexagon(F.col("part"), F.col("x"), F.col("y"), F.lit(1.0), F.lit(0.0))).collect())
        whole = 2 * 3 ** 0.5
        assert got == pytest.approx({1: whole, 2: whole - 1, 3: 0.25, 4: 0, 5: whole / 2, 6: 0, 7: whole})
