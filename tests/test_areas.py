"""The area table, parcels, cell outlines, circles and zoom layers, on hand-written rows with known results."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from immogrid.functions import grid
from immogrid.functions.projection import lonlat_to_lambert93
from immogrid.functions.types import GEOMETRY
from immogrid.operators.cities import buffer_rings
from immogrid.operators.surface import cell_polygons
from immogrid.operators.tiles import zoom_layers

GEOM = GEOMETRY.simpleString()


def box(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def test_cell_outlines(spark):
    cells = spark.createDataFrame([(r, i) for r in (2, 8) for i in (0, 0, 3)], "res int, i int") \
        .select(grid.encode_cell(F.col("res"), F.col("i").cast("long"), F.lit(1).cast("long")).alias("cell"))
    got = cell_polygons(cells).collect()
    assert len(got) == 4
    for r in got:
        ring = [(p.x, p.y) for p in r.ring]
        area = sum((x - r.cx) * (v - r.cy) - (u - r.cx) * (y - r.cy) for (x, y), (u, v) in zip(ring, ring[1:])) / 2
        assert len(ring) == 7 and ring[0] == ring[-1] and area == pytest.approx(r.area_m2)
        reach = {round(math.hypot(x - r.cx, y - r.cy), 3) for x, y in ring}
        assert max(reach) - min(reach) < 0.01


def test_circles_around_cities(spark):
    cities = spark.createDataFrame([("a", 2.35, 48.85), ("b", -1.5, 43.5)], "id string, lon double, lat double")
    rings = buffer_rings(cities)
    assert {len(r.ring) for r in rings.collect()} == {33}
    centre = dict(zip(("cx", "cy"), lonlat_to_lambert93(F.col("lon"), F.col("lat"))))
    x, y = lonlat_to_lambert93(F.col("p.x"), F.col("p.y"))
    reach = rings.select("id", F.explode("ring").alias("p")).join(cities.withColumns(centre), "id").select(F.hypot(x - F.col("cx"), y - F.col("cy")))
    assert all(r[0] == pytest.approx(5000, abs=0.01) for r in reach.collect())


def test_zoom_layers_keep_what_a_zoom_can_show(spark):
    # a notch of about 30 m: kept at zoom 14 (1 m) and dropped at zoom 9 (32 m)
    ring = [(2.0, 45.0), (2.05, 45.0002), (2.1, 45.0), (2.1, 45.1), (2.0, 45.1), (2.0, 45.0)]
    rows = [("section", "s", None, 2500.5, None, [[ring]]), ("commune", "c", "C", None, 7.0, [[ring]]), ("section", "none", "n", 1.0, None, None)]
    layer = spark.createDataFrame(rows, f"level string, id string, name string, price_estimate double, price_estimate_appartement double, geom {GEOM}")
    got = {(r.id, r.z): r for r in zoom_layers(layer).collect()}
    assert set(got) == {("s", 13), ("s", 14), ("c", 9), ("c", 10), ("none", 13), ("none", 14)}
    corners = {k: len(r.geom[0][0]) for k, r in got.items() if r.geom}
    assert corners == {("s", 13): 6, ("s", 14): 6, ("c", 9): 5, ("c", 10): 6} and all(got[k].valid for k in corners)
    assert len({json.loads(r.properties)["id"] for r in got.values()}) == 6 and json.loads(got["s", 14].properties)["price_estimate"] == 2500
