"""Feature layers on disk: Parquet with WKB geometry, bounding-box columns and the CRS.

The geometry column is written as little-endian WKB (a Polygon for one part, a
MultiPolygon otherwise) with four bounding-box columns next to it, so readers
can filter on the box before decoding anything. The CRS and the encoding are
recorded in the geometry column's metadata, which Spark keeps in the Parquet
footer with the schema; partitioning by level (or zoom) gives one folder per
layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import envelope
from ..functions.wkb import decode_wkb, encode_wkb


def layer_frame(df: DataFrame, geom: str = "geom", crs: str = "EPSG:4326") -> DataFrame:
    env = envelope(F.col(geom))
    meta = {"crs": crs, "encoding": "WKB", "orientation": "as stored"}
    others = [c for c in df.columns if c != geom]
    return df.select(*others, encode_wkb(F.col(geom)).alias("geometry", metadata=meta),
                     env["xmin"].alias("xmin"), env["ymin"].alias("ymin"),
                     env["xmax"].alias("xmax"), env["ymax"].alias("ymax"))


def write_layer(df: DataFrame, path: str, geom: str = "geom", crs: str = "EPSG:4326",
                partition_by: list[str] | None = None) -> str:
    """Write a new layer folder (it must not exist yet) and return it."""
    writer = layer_frame(df, geom, crs).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def layer_crs(layer: DataFrame, col: str = "geometry") -> str | None:
    return layer.schema[col].metadata.get("crs")


def read_layer(spark: SparkSession, path: str, geom: str = "geom") -> DataFrame:
    """Read a layer back with its geometry decoded into ``geom`` (bbox columns kept)."""
    raw = spark.read.option("basePath", path).parquet(path)
    others = [c for c in raw.columns if c != "geometry"]
    return raw.select(*others, decode_wkb(F.col("geometry")).alias(geom))
