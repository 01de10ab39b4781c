"""The hexagon grid, percentile trimming, cell values and area estimates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from immogrid.functions import grid
from immogrid.functions.types import GEOMETRY
from immogrid.operators import estimate, surface
from immogrid.operators.cities import medians_by


def test_parent_has_seven_children(spark):
    # every resolution-5 cell in a patch, and the parents of their children
    parents = spark.range(-6, 7).select(F.col("id").alias("i")).crossJoin(
        spark.range(-6, 7).select(F.col("id").alias("j"))) \
        .select(grid.encode_cell(F.lit(6), F.col("i"), F.col("j")).alias("cell"))
    chain = surface.cell_parents(parents, min_res=5)
    counts = chain.groupBy("parent").count()
    # inner parents (away from the patch edge) have exactly seven children
    inner = counts.where(F.abs(grid.cell_i(F.col("parent"))) <= 1).where(F.abs(grid.cell_j(F.col("parent"))) <= 1)
    assert {r["count"] for r in inner.collect()} == {7}


def test_index_points_cell_contains_point(spark):
    pts = spark.range(500).select(F.col("id").cast("string").alias("parcel_id"),
                                  (F.rand(5) * 300000 + 550000).alias("x"), (F.rand(6) * 300000 + 6450000).alias("y"))
    idx = surface.index_points(pts)
    cx, cy = grid.cell_centre(F.col("res"), grid.cell_i(F.col("cell")).cast("double"),
                              grid.cell_j(F.col("cell")).cast("double"))
    d = idx.select(F.hypot(F.col("x") - cx, F.col("y") - cy).alias("d"),
                   (grid.spacing_col(F.col("res")) / math.sqrt(3)).alias("r"))
    assert d.where(F.col("d") > F.col("r") * (1 + 1e-9)).count() == 0


def test_cells_join_without_a_second_index(spark):
    points = spark.createDataFrame([(650000.0, 6860000.0)], "x double, y double")
    values = surface.index_points(points).groupBy("cell").count()
    plan = values.join(values.select("cell"), "cell")._jdf.queryExecution().optimizedPlan().toString()
    # testing cells for NULL would compute the index in a filter too
    assert not [line for line in plan.splitlines() if "Filter" in line and "FLOOR(" in line.upper()]


def test_cell_bounds_and_trimming(spark):
    c = int(grid.cell_area(2) > 0)
    cell_a = 2 * (1 << 56) + ((0 + (1 << 27)) << 28) + (0 + (1 << 27))
    cell_b = 2 * (1 << 56) + ((1 + (1 << 27)) << 28) + (0 + (1 << 27))
    rows = [(2, cell_a, 10), (2, cell_a, 20), (2, cell_a, 40), (2, cell_a, 90), (2, cell_b, 10)]
    df = spark.createDataFrame(rows, "res int, cell long, price_m2 int").withColumn("k", F.lit(c))
    b = {r.cell: r for r in surface.cell_bounds(df).collect()}
    assert (b[cell_a].p5, round(b[cell_a].p95, 6)) == (11.5, 82.5) and b[cell_a].n == 4
    assert (b[cell_b].p5, b[cell_b].p95) == (10.0, 10.0)
    two = spark.createDataFrame([(2, cell_a, 10), (2, cell_a, 20), (2, cell_b, 10)], "res int, cell long, price_m2 int")
    kept = surface.trim_outliers(two, surface.cell_bounds(two)).collect()
    assert [(r.cell, r.price_m2) for r in kept] == [(cell_b, 10)]


def test_weighted_geomean_example(spark):
    df = spark.createDataFrame([(1, "Maison", 4000, dt.date(2026, 1, 1)), (1, "Maison", 2000, dt.date(2024, 1, 2))],
                               "cell long, property_type string, price_m2 int, transaction_date date")
    for as_of in ("2026-01-01", "2027-05-16"):
        got = surface.surface_values(df, as_of).first()
        assert got.price_m2 == pytest.approx(3174.9746, abs=1e-4) and got.tx_count == 2


def test_area_estimate_examples(spark):
    rows = spark.createDataFrame([("a", "Maison", 2000.0, 4, 1.0), ("a", "Maison", 4000.0, 9, 0.5)],
                                 "id string, property_type string, price_m2 double, tx_count long, share double")
    got = estimate.weighted_estimate(rows, ["id", "property_type"]).first().price_estimate
    assert got == pytest.approx(2691.8004, abs=1e-4)
    areas = spark.createDataFrame([("a",), ("empty",)], "id string")
    est = {(r.id, r.property_type): r.price_estimate for r in estimate.estimate_areas(areas, rows).collect()}
    assert est[("empty", "Maison")] is None and est[("a", "Appartement")] is None


def test_medians(spark):
    df = spark.createDataFrame([("c", "Maison", v) for v in (1, 2, 4, 9)], "city_id string, property_type string, price_m2 int")
    got = medians_by(df, ["city_id"]).first()
    assert got.price_all == 3.0 and got.price_maison == 3.0 and got.price_appartement is None


def _square(x0, y0, side):
    return [[[{"x": x0, "y": y0}, {"x": x0 + side, "y": y0}, {"x": x0 + side, "y": y0 + side},
              {"x": x0, "y": y0 + side}, {"x": x0, "y": y0}]]]


def test_overlaps_conserve_area(spark):
    holed = _square(700000.0, 6600000.0, 9000.0)
    holed[0].append([{"x": 702000.0, "y": 6602000.0}, {"x": 702000.0, "y": 6603000.0},
                     {"x": 703000.0, "y": 6603000.0}, {"x": 703000.0, "y": 6602000.0}, {"x": 702000.0, "y": 6602000.0}])
    areas = spark.createDataFrame([("sq", 7, _square(651000.0, 6655000.0, 3000.0)), ("holed", 6, holed)],
                                  f"id string, res int, geom {GEOMETRY.simpleString()}")
    parts = estimate.area_parts(areas)
    w = estimate.overlap_weights(parts)
    total = {r.id: r.t for r in w.groupBy("id").agg(
        F.sum(F.col("share") * grid.area_col(F.col("res"))).alias("t")).collect()}
    assert total["sq"] == pytest.approx(9e6, rel=1e-9)
    assert total["holed"] == pytest.approx(81e6 - 1e6, rel=1e-9)
    assert w.where((F.col("share") <= 0) | (F.col("share") > 1 + 1e-12)).count() == 0


def test_fallback_takes_nearest_ancestor(spark):
    # a small area inside one resolution-7 cell whose own value is missing
    cx, cy = 700000.0, 6600000.0
    area = spark.createDataFrame([("a", 7, _square(cx - 50, cy - 50, 100.0))], f"id string, res int, geom {GEOMETRY.simpleString()}")
    parts = estimate.area_parts(area)
    w = estimate.overlap_weights(parts)
    cell = w.first().cell
    parent = surface.cell_parents(w.select("cell")).where(F.col("parent_res") == 6).first().parent
    values = spark.createDataFrame([(parent, "Maison", 3000.0, 16)], "cell long, property_type string, price_m2 double, tx_count long")
    rows = estimate.fallback_cell_values(parts, w, values)
    got = rows.collect()
    assert len(got) == 1 and got[0].cell == parent and got[0].price_m2 == 3000.0
    assert got[0].share == pytest.approx(1e4 / grid.cell_area(6), rel=1e-9)
    assert estimate.area_cell_values(w, values).count() == 0 and cell != parent
