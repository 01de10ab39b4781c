"""Boundary jobs: GeoJSON boundaries, the area table, ground areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import reproject
from ..functions.wkb import decode_wkb
from ..operators import areas as area_ops
from ..operators import shapes
from ..sources import tables
from ..sources.geojson import read_geojson_features, scan_geojson_column
from ..sources.geopackage import read_geopackage
from ..store import TableStore

AREA_LEVELS = ("country", "region", "department", "commune", "postcode", "section")


def scan_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary rows with a readable polygon geometry: level, code, nom, kind, geom."""
    rows = tables.boundaries(spark, tables_dir).select("level", "code", "nom", "geometry")
    return scan_geojson_column(rows).select("level", "code", "nom", "kind", "geom")


def measure_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground area in m² of every boundary polygon."""
    return shapes.measure_lonlat_areas(scan_geojson(spark, tables_dir)).select("level", "code", "area_m2")


def read_boundary_files(spark: SparkSession, country: str, regions: str, departments: str, postcodes: str,
                        postcode_layer: str = "postcodes") -> DataFrame:
    """Boundaries as published: three GeoJSON files and a GeoPackage of postcodes. Columns level, code, nom, geom."""
    files = {"country": country, "region": regions, "department": departments}
    layer = read_geopackage(spark, postcodes, postcode_layer)
    out = layer.select(F.lit("postcode").alias("level"), F.col("code_postal").alias("code"), F.col("nom_de_la_commune").alias("nom"),
                       F.col("geometry").alias("geom")).where(F.col("geom").isNotNull())
    for level, path in files.items():
        out = out.unionByName(read_geojson_features(spark, path, "code:string,nom:string")
                              .select(F.lit(level).alias("level"), "code", "nom", "geom"))
    return out


def areas_frame(spark: SparkSession, tables_dir: str, boundaries: DataFrame | None = None) -> DataFrame:
    """The six-level area table in longitude/latitude: level, id, name, geom (not stored).

    ``boundaries`` (level, code, nom, geom) stand in for the boundary table, if given.
    """
    bounds = scan_geojson(spark, tables_dir) if boundaries is None else boundaries
    country = bounds.where(F.col("level") == "country").select(
        F.lit("country").alias("level"), F.lit("1").alias("id"), F.lit("France").alias("name"), "geom").cache()
    regions = area_ops.semi_join_intersects(
        bounds.where(F.col("level").isin("region", "department")), country)
    regions = regions.select("level", F.col("code").alias("id"), F.col("nom").alias("name"), "geom").cache()
    departments = regions.where(F.col("level") == "department")
    postcodes = bounds.where((F.col("level") == "postcode") & (F.size(shapes.all_points_col("geom")) > 0))
    postcodes = area_ops.semi_join_intersects(postcodes, departments).select(
        F.lit("postcode").alias("level"), F.col("code").alias("id"), F.col("nom").alias("name"), "geom")
    cad = tables.cadastre(spark, tables_dir).where(
        F.col("type_objet").isin("communes", "sections") & (F.col("geom_srid") == 2154))
    cad = cad.select(F.when(F.col("type_objet") == "communes", "commune").otherwise("section").alias("level"),
                     "id", F.col("nom").alias("name"), decode_wkb(F.col("geometry")).alias("geom"))
    cad = cad.where(F.col("geom").isNotNull()).withColumn("geom", reproject(F.col("geom"), 2154, 4326))
    return country.unionByName(regions).unionByName(postcodes).unionByName(cad)


def load_areas(spark: SparkSession, tables_dir: str, store: TableStore | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """Store the area table, one folder per level, and return it."""
    store = store or TableStore(spark)
    return store.replace(areas_frame(spark, tables_dir, boundaries), "areas", partition_by=["level"]) \
        .select("level", "id", "name", "geom")
