"""Parcel-outline jobs: reprojection, simplification, repair and the stored parcel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import all_points
from ..functions.polygons import repair, simplify
from ..functions.projection import reproject
from ..functions.wkb import decode_wkb
from ..operators.parcels import prepare_parcels
from ..store import TableStore
from .areas import areas_frame
from .surface import parcels_2154


def reproject_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lambert-93 parcel outlines converted to longitude/latitude, structure unchanged."""
    decoded = parcels_2154(spark, tables_dir).select("id", decode_wkb(F.col("geometry")).alias("geom"))
    return decoded.where(F.col("geom").isNotNull()).select("id", reproject(F.col("geom"), 2154, 4326).alias("geom"))


def load_parcels(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored parcel table (outlines simplified by 1 m, in longitude/latitude)."""
    store = store or TableStore(spark)
    return store.replace(prepare_parcels(parcels_2154(spark, tables_dir)), "parcels")


def simplify_layer(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Parcel outlines simplified by ``tolerance`` metres, with vertex counts before and after."""
    decoded = parcels_2154(spark, tables_dir).select("id", decode_wkb(F.col("geometry")).alias("geom"))
    decoded = decoded.where(F.size("geom") > 0)
    out = decoded.withColumn("simplified", simplify(F.col("geom"), tolerance))
    return out.select("id", F.size(all_points(F.col("geom"))).alias("vertices_before"),
                      F.size(all_points(F.col("simplified"))).alias("vertices_after"),
                      F.col("simplified").alias("geom"))


def repair_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area outline and parcel, repaired: source, id, parts before and after, validity."""
    parcels = parcels_2154(spark, tables_dir).select(
        F.lit("parcel").alias("source"), "id", decode_wkb(F.col("geometry")).alias("geom"))
    areas = areas_frame(spark, tables_dir).select(F.col("level").alias("source"), "id", "geom")
    both = parcels.unionByName(areas).where(F.col("geom").isNotNull())
    fixed = both.withColumn("_fix", repair(F.col("geom")))
    return fixed.select("source", "id", F.size("geom").alias("parts_before"),
                        F.size("_fix.geom").alias("parts_after"), F.col("_fix.valid").alias("valid"),
                        F.col("_fix.geom").alias("geom"))
