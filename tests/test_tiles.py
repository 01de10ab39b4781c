"""Map tiles, colours, labels, price lookups and stored layers, on small areas with known results."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F

from immogrid.functions.types import GEOMETRY
from immogrid.operators import tiles
from immogrid.plans import rebuild
from immogrid.sources.layers import layer_crs, read_layer, write_layer

GEOM = GEOMETRY.simpleString()
LAYER = f"level string, id string, name string, price_estimate double, price_estimate_appartement double, geom {GEOM}"


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_zooms_and_tiles_of_areas(spark):
    spot = [[box(2.35, 47.0, 2.3500001, 47.0000001)]]
    areas = spark.createDataFrame([("region", "r", spot), ("section", "s", spot), ("section", "none", None), ("other", "o", spot)],
                                  f"level string, id string, geom {GEOM}")
    zoomed = tiles.assign_zooms(areas)
    assert sorted((r.id, r.z) for r in zoomed.collect()) == [("none", 13), ("none", 14), ("r", 5), ("r", 6), ("s", 13), ("s", 14)]
    found = {(r.id, r.z): (r.x, r.y) for r in tiles.tile_index(zoomed).collect()}
    assert len(found) == 4 and found["r", 5] == (16, 11) and found["s", 14] == (8298, 5762)


def test_properties_of_features(spark):
    layer = spark.createDataFrame([("section", "a", None, 2500.5, None, None)], LAYER)
    assert tiles.feature_properties(layer).first().properties == \
        '{"id":"1","name":"","price_estimate":2500,"price_estimate_appartement":null}'


def test_areas_of_tiles(spark):
    square = [[box(1.0, 1.0, 2.0, 2.0)]]
    priced = spark.createDataFrame([("country", "a", "A", 1234.5, None, square), ("country", "a", "A", 1234.5, None, square),
                                    ("country", "b", None, None, 9.0, [[box(-1.0, 1.0, 1.0, 2.0)]]), ("country", "none", None, 1.0, None, None)], LAYER)
    layer = tiles.zoom_layers(priced).cache()
    got = sorted((r.z, r.x, r.y, r.id, r.name, r.price_estimate, r.price_estimate_appartement)
                 for r in tiles.tile_areas(tiles.tile_pyramid(layer), layer).where("z < 3").collect())
    a, b = ("a", "A", 1234.5, None), ("b", None, None, 9.0)
    assert got == [(1, 0, 0, *b), (1, 1, 0, *a), (1, 1, 0, *a), (1, 1, 0, *b), (2, 1, 1, *b), (2, 2, 1, *a), (2, 2, 1, *a), (2, 2, 1, *b)]


def test_features_are_clipped_to_tiles(spark):
    w = tiles.WORLD / 4
    layer = spark.createDataFrame([(1, "whole", 1, [[box(w, w, 2 * w, 2 * w)]]), (1, "cut", 1, [[box(-w, w, w, 2 * w)]])],
                                  f"layer_index int, properties string, z int, geom {GEOM}")
    got = {}
    for tile in tiles.tile_pyramid(layer).collect():
        assert tile.n_features == len(tile.features)
        for f in tile.features:
            (ring,), = f.geometry
            assert ring[0] == ring[-1]
            got[tile.x, tile.y, f.properties] = {(p.x, p.y) for p in ring}
    corners = lambda x0, x1: {(x, y) for x in (x0, x1) for y in (2048, 3072)}
    assert got == {(1, 0, "whole"): corners(1024, 2048), (0, 0, "cut"): corners(3072, 4096), (1, 0, "cut"): corners(0, 1024)}


def test_colours(spark):
    rows = spark.createDataFrame([(500.0, 4), (1000.0, 8), (5250.0, 11), (9000.0, 14), (0.0, 8), (None, 8)], "price_estimate double, z int")
    got = [tuple(r)[2:] for r in tiles.choropleth(rows).collect()]
    want = [(17, 69.5, 17, 0.5, 0.7), (34, 139, 34, 1, 0.7), (255, 127.5, 0, 1, 0.5), (255, 0, 0, 1, 0.3), (0, 0, 0, 0, 0.7), (0, 0, 0, 0, 0.7)]
    assert [pytest.approx(w) for w in want] == got


def test_labels(spark):
    rows = spark.createDataFrame([(1234567.5,), (999.4,), (0.0,), (float("nan"),), (None,)], "price double")
    assert [r[0] for r in rows.select(tiles.price_label(F.col("price"))).collect()] == \
        ["1 234 568 €", "999 €", "N/A", "N/A", "N/A"]


def test_prices_under_points(spark):
    holed = [[box(2.0, 47.0, 2.5, 47.5), box(2.1, 47.1, 2.2, 47.2)]]
    layer = spark.createDataFrame([
        ("section", "b", "holed", 2000.0, None, holed), ("section", "a", "over it", 3000.0, 1.0, [[box(2.4, 47.4, 2.9, 47.9)]]),
        ("commune", "c", "other zooms", 9.0, 9.0, [[box(0.0, 40.0, 5.0, 50.0)]]), ("section", "n", None, 1.0, 1.0, None)], LAYER)
    points = spark.createDataFrame([("in", 2.3, 47.3), ("hole", 2.15, 47.15), ("both", 2.45, 47.45), ("out", 4.0, 47.0), ("null", None, 47.3)],
                                   "point_id string, lon double, lat double")
    found = {r.point_id: (r.id, r.price_estimate) for r in tiles.lookup_prices(points, layer, 13).collect()}
    assert found == {"in": ("b", 2000.0), "both": ("a", 3000.0)}
    assert {r.point_id for r in tiles.lookup_prices(points, layer, 9).collect()} == {"in", "hole", "both", "out"}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_points_meet_only_the_boxes_around_them(spark):
    layer = spark.createDataFrame([("section", "a", "A", 1.0, 1.0, [[box(2.0, 47.0, 2.01, 47.01)]])], LAYER)
    points = spark.createDataFrame([("p", 2.005, 47.005)], "point_id string, lon double, lat double")
    (join,) = (line for line in _plan(tiles.lookup_prices(points, layer, 13)).splitlines() if "Join Inner" in line)
    assert all(side in join for side in ("xmin", "xmax", "ymin", "ymax"))


def test_outlines_are_dealt_out_before_they_are_cut(spark):
    layer = spark.createDataFrame([(1, "a", 1, [[box(0.0, 0.0, 1.0, 1.0)]])], f"layer_index int, properties string, z int, geom {GEOM}")
    plan = _plan(tiles.clip_to_tiles(layer.coalesce(1)))
    assert plan.index("ArrowEvalPython") < plan.index("RebalancePartitions")


def test_layers_read_back(spark, tmp_path):
    shapes = {"one": [[box(0.0, 0.0, 3.0, 3.0), box(1.0, 1.0, 2.0, 2.0)]], "two": [[box(0.0, 1.0, 1.0, 2.0)], [box(5.0, 5.0, 6.0, 7.0)]],
              "empty": [], "null": None}
    rows = spark.createDataFrame([("commune" if k == "two" else "section", k, g) for k, g in shapes.items()], f"level string, id string, geom {GEOM}")
    path = write_layer(rows, f"{tmp_path}/layer", partition_by=["level"])
    assert {d for d in os.listdir(path) if "=" in d} == {"level=commune", "level=section"}
    assert layer_crs(spark.read.parquet(path)) == "EPSG:4326"
    got = {r.id: r for r in read_layer(spark, path).collect()}
    plain = lambda g: None if g is None else [[[tuple(p) for p in ring] for ring in part] for part in g]
    assert {k: plain(r.geom) for k, r in got.items()} == shapes
    assert [got["two"][c] for c in ("xmin", "ymin", "xmax", "ymax")] == [0.0, 1.0, 6.0, 7.0] and got["null"].xmin is None


def test_map_jobs_share_the_stored_build(spark, small_dir):
    first = rebuild.stored_price_layers(spark, small_dir)
    _store, ran = rebuild.run_build(spark, small_dir, only=rebuild.LAYER_STAGES)
    assert ran == [] and first.inputFiles() == rebuild.stored_price_layers(spark, small_dir).inputFiles()
    assert first.where("price_estimate > 0").count() > 0
