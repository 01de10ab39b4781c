"""Polygon measures and clipping as higher-order column functions.

Geometry columns are ``array<array<array<struct<x,y>>>>`` (parts, rings with
the shell first, vertices). Every function below returns a ``Column`` and runs
in the JVM; none needs a Python worker.

Areas are computed relative to a ring's first vertex, so that Lambert-93
magnitudes (millions of metres) do not cost precision in the shoelace sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_rings(geom: Column) -> Column:
    return F.flatten(geom)


def all_points(geom: Column) -> Column:
    return F.flatten(F.flatten(geom))


def envelope(geom: Column) -> dict[str, Column]:
    pts = all_points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {"xmin": F.array_min(xs), "xmax": F.array_max(xs),
            "ymin": F.array_min(ys), "ymax": F.array_max(ys)}


def _edges(ring: Column) -> Column:
    """Indices 1..n-1 of a ring's edges (empty for fewer than two vertices)."""
    return F.when(F.size(ring) >= 2, F.sequence(F.lit(1), F.size(ring) - 1)).otherwise(
        F.array().cast("array<int>"))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area, positive for counter-clockwise rings."""
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]

    def step(acc, i):
        a = F.get(ring, i - 1)
        b = F.get(ring, i)
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    return F.aggregate(_edges(ring), F.lit(0.0), step) / 2


def part_area(part: Column) -> Column:
    """|shell| minus the |holes| of one part."""
    holes = F.when(F.size(part) > 1, F.slice(part, 2, F.size(part) - 1)).otherwise(
        F.array().cast("array<array<struct<x:double,y:double>>>"))
    return F.abs(ring_signed_area(F.get(part, 0))) - F.aggregate(
        holes, F.lit(0.0), lambda acc, r: acc + F.abs(ring_signed_area(r)))


def geometry_area(geom: Column) -> Column:
    """Sum of part areas in the units of the coordinates; 0 for zero parts."""
    return F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + part_area(part))


def representative_point(geom: Column) -> Column:
    """A point inside the polygon (``struct<x,y>``), NULL without crossings.

    The scan line is the horizontal through the middle of the bounding box.
    Crossings with every ring edge (one end strictly above the line, the other
    at or below) are sorted; consecutive pairs bound inside spans, and the
    point is the middle of the widest span, the leftmost one on ties. The
    line's height rides in the accumulator, so it is computed once per row.
    """
    env = envelope(geom)
    ymid0 = (env["ymin"] + env["ymax"]) / 2
    init = F.struct(ymid0.alias("ymid"), F.array().cast("array<double>").alias("xs"))

    def add_ring(acc, ring):
        ymid = acc["ymid"]

        def at(i):
            a = F.get(ring, i - 1)
            b = F.get(ring, i)
            cross = ((a["y"] > ymid) & (b["y"] <= ymid)) | ((b["y"] > ymid) & (a["y"] <= ymid))
            return F.when(cross, a["x"] + (ymid - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]))

        found = F.filter(F.transform(_edges(ring), at), lambda v: v.isNotNull())
        return F.struct(ymid.alias("ymid"), F.concat(acc["xs"], found).alias("xs"))

    def pick(acc):
        xs = F.array_sort(acc["xs"])
        spans = F.transform(
            F.when(F.size(xs) >= 2, F.sequence(F.lit(0), (F.size(xs) / 2).cast("int") - 1)).otherwise(
                F.array().cast("array<int>")),
            lambda k: F.struct(
                (F.get(xs, 2 * k + 1) - F.get(xs, 2 * k)).alias("w"),
                (-k).alias("nk"),
                ((F.get(xs, 2 * k) + F.get(xs, 2 * k + 1)) / 2).alias("mid")))
        best = F.array_max(spans)
        return F.when(best.isNotNull(), F.struct(best["mid"].alias("x"), acc["ymid"].alias("y")))

    return F.aggregate(all_rings(geom), init, add_ring, pick)


def point_on_edge(geom: Column, px: Column, py: Column) -> Column:
    """Whether the point lies on any ring edge of the geometry."""
    def ring_hit(ring):
        def at(i):
            a = F.get(ring, i - 1)
            b = F.get(ring, i)
            cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
            return ((cross == 0) & (px >= F.least(a["x"], b["x"])) & (px <= F.greatest(a["x"], b["x"]))
                    & (py >= F.least(a["y"], b["y"])) & (py <= F.greatest(a["y"], b["y"])))
        return F.exists(_edges(ring), at)
    return F.exists(all_rings(geom), ring_hit)


def point_strictly_inside(geom: Column, px: Column, py: Column) -> Column:
    """Even-odd rule per part (shell and holes together); points on an edge are out."""
    def ring_crossings(ring):
        def at(acc, i):
            a = F.get(ring, i - 1)
            b = F.get(ring, i)
            straddles = (a["y"] > py) != (b["y"] > py)
            xi = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
            return acc + F.when(straddles & (px < xi), F.lit(1)).otherwise(F.lit(0))
        return F.aggregate(_edges(ring), F.lit(0), at)

    def part_inside(part):
        return F.aggregate(part, F.lit(0), lambda acc, ring: acc + ring_crossings(ring)) % 2 == 1

    return F.coalesce(F.exists(geom, part_inside) & ~point_on_edge(geom, px, py), F.lit(False))
