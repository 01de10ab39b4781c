"""Table-level geometry jobs: decode, envelopes, inside points, usable parts, areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import all_points, envelope, geometry_area, part_area, representative_point
from ..functions.polygons import is_valid_part
from ..functions.projection import lonlat_to_equal_area, map_points
from ..functions.wkb import decode_wkb


def all_points_col(geom: str) -> F.Column:
    return all_points(F.col(geom))


def decode_geometries(df: DataFrame, col: str = "geometry", out: str = "geom") -> DataFrame:
    """Replace a WKB column by nested coordinates; bad values become NULL.

    Filter and select before calling: the Arrow step blocks pushdown below it.
    """
    decoded = df.withColumn(out, decode_wkb(F.col(col)))
    return decoded.drop(col) if col != out else decoded


def envelopes(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds xmin, xmax, ymin, ymax; rows without a vertex are dropped."""
    env = envelope(F.col(geom))
    return (df.where(F.size(all_points(F.col(geom))) > 0)
            .select("*", *[c.alias(k) for k, c in env.items()]))


def representative_points(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds x, y: a point inside each polygon; rows without a ring are dropped."""
    pt = representative_point(F.col(geom))
    return (df.where(F.size(F.flatten(F.col(geom))) > 0)
            .withColumn("_pt", pt)
            .select(*[c for c in df.columns], F.col("_pt.x").alias("x"), F.col("_pt.y").alias("y")))


def explode_parts(df: DataFrame, key: str = "id", geom: str = "geom") -> DataFrame:
    """One row per part: key, part (index from 0), rings, area_m2 (planar, holes out)."""
    return (df.select(key, F.posexplode(F.col(geom)).alias("part", "rings"))
            .withColumn("area_m2", part_area(F.col("rings"))))


def usable_parts(df: DataFrame, key: str = "id", geom: str = "geom", min_area: float = 1.0,
                 keep_rings: bool = False) -> DataFrame:
    """Valid, non-empty parts larger than ``min_area`` (in coordinate units squared).

    The cheap area filter runs first, so the Arrow validity test only sees parts
    that could be kept.
    """
    parts = explode_parts(df, key, geom).where(F.col("area_m2") > min_area)
    parts = parts.where(is_valid_part(F.col("rings")))
    cols = [key, "part", "area_m2"] + (["rings"] if keep_rings else [])
    return parts.select(*cols)


def measure_lonlat_areas(df: DataFrame, geom: str = "geom", out: str = "area_m2") -> DataFrame:
    """Ground area in m² of longitude/latitude polygons, holes subtracted.

    Vertices go through a cylindrical equal-area projection on GRS80, where a
    planar shoelace sum is a ground area; densified edges keep the difference to
    geodesic edges far below 0.01%.
    """
    projected = map_points(F.col(geom), lambda x, y: lonlat_to_equal_area(x, y))
    return df.withColumn(out, F.coalesce(geometry_area(projected), F.lit(0.0)))
