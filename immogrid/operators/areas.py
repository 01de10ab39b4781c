"""Administrative areas: the six-level area table and spatial semi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cutting import bin_of, cut_to_bins
from ..functions.geometry import point_strictly_inside
from ..functions.polygons import intersects


def edges_by_bin(areas: DataFrame, size: float, keys: list[str], geom: str = "geom") -> DataFrame:
    """``keys``, column, row, edges: the edges of each geometry that may reach into a square bin of ``size``.

    Edges have the shape of a geometry whose rings are single edges.
    """
    rings = areas.select(*keys, F.explode(F.flatten(geom)).alias("_ring"))
    ends = F.transform(F.sequence(F.lit(1), F.size("_ring") - 1), lambda k: F.array(F.get("_ring", k - 1), F.get("_ring", k)))
    edges = rings.where(F.size("_ring") > 1).select(*keys, F.explode(ends).alias("_edge"))
    reach = lambda axis: F.explode(F.sequence(*[F.floor(end(F.col("_edge")[0][axis], F.col("_edge")[1][axis]) / size).cast("long")
                                                for end in (F.least, F.greatest)]))
    return edges.withColumn("column", reach("x")).withColumn("row", reach("y")) \
        .groupBy(*keys, "column", "row").agg(F.array(F.collect_list("_edge")).alias("edges"))


def semi_join_intersects(left: DataFrame, mask: DataFrame, geom: str = "geom", bin_size: float = 0.5) -> DataFrame:
    """Rows of ``left`` whose geometry intersects any mask geometry, each once; touching counts.

    Two areas meet if edges of theirs do or if one has a part inside the other. Edges, first
    corners and cut outlines meet by square bins, so no bin holds more of an outline than what is
    near it, and rows are told apart by a digest of their geometry. Repeated rows stay.
    """
    digest = F.struct(F.xxhash64(geom), F.xxhash64(F.lit(1), geom))
    left_keyed, areas = left.withColumn("_area", digest), mask.select(F.col(geom).alias("geom"))
    own = left_keyed.select("_area", F.col(geom).alias("geom"))
    bins, spot = ["column", "row"], ["_corner.x", "_corner.y"]

    def first_corners(rows: DataFrame) -> DataFrame:
        corners = rows.select(*[c for c in rows.columns if c != "geom"], F.explode("geom").alias("_part")) \
            .select("*", F.get(F.get("_part", F.lit(0)), F.lit(0)).alias("_corner")).drop("_part").where("_corner IS NOT NULL")
        return corners.select("*", *bin_of(*spot, bin_size))

    inside = point_strictly_inside(F.array("rings"), *map(F.col, spot))
    crossing = edges_by_bin(own, bin_size, ["_area"]).join(edges_by_bin(areas, bin_size, []).withColumnRenamed("edges", "_others"), bins) \
        .where(intersects(F.col("edges"), F.col("_others")))
    within = first_corners(own).join(cut_to_bins(areas, "geom", bin_size), bins).where(inside)
    around = cut_to_bins(own, "geom", bin_size).join(first_corners(areas), bins).where(inside)
    met = crossing.select("_area").union(within.select("_area")).union(around.select("_area"))
    return left_keyed.join(met, "_area", "left_semi").select(*left.columns)
