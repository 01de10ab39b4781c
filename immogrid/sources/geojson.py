"""GeoJSON geometry text to native nested coordinates, in the JVM.

``from_json`` parses the coordinates with Jackson (numbers become the nearest
double to their text), once with the Polygon nesting and once with the
MultiPolygon nesting; the ``type`` member picks which one applies. Unreadable
text or other geometry types give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_POLY = "struct<type:string,coordinates:array<array<array<double>>>>"
_MULTI = "struct<type:string,coordinates:array<array<array<array<double>>>>>"


def _rings(coords: Column) -> Column:
    return F.transform(coords, lambda ring: F.transform(
        ring, lambda c: F.struct(F.get(c, 0).alias("x"), F.get(c, 1).alias("y"))))


def geojson_kind(text: Column) -> Column:
    return F.from_json(text, "struct<type:string>")["type"]


def parse_geojson_geometry(text: Column) -> Column:
    """``array<array<array<struct<x,y>>>>`` for a Polygon or MultiPolygon; NULL otherwise."""
    kind = geojson_kind(text)
    poly = F.from_json(text, _POLY)["coordinates"]
    multi = F.from_json(text, _MULTI)["coordinates"]
    return (F.when((kind == "Polygon") & poly.isNotNull(), F.array(_rings(poly)))
            .when((kind == "MultiPolygon") & multi.isNotNull(), F.transform(multi, _rings)))


def scan_geojson_column(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Rows whose GeoJSON text is a readable polygon: adds ``kind`` and ``geom``."""
    parsed = df.withColumn("kind", geojson_kind(F.col(col))).withColumn("geom", parse_geojson_geometry(F.col(col)))
    return parsed.where(F.col("geom").isNotNull() & F.col("kind").isin("Polygon", "MultiPolygon"))


def read_geojson_features(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """The features of GeoJSON FeatureCollection files: the named properties (a DDL list), kind and geom.

    Types are declared, never inferred: a file may mix Polygons and MultiPolygons, and codes keep
    their leading zeros. Features without a readable polygon are left out, repeated ones stay.
    Each file is read by one task.
    """
    schema = f"features array<struct<properties:struct<{properties}>,geometry:string>>"
    features = spark.read.schema(schema).option("multiLine", "true").json(path).select(F.inline("features"))
    return scan_geojson_column(features.select("properties.*", "geometry")).drop("geometry")
