"""Tiling and presentation jobs over the stored priced layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import lambert93_to_lonlat
from ..operators import tiles
from ..store import TableStore
from .areas import areas_frame
from .cities import _places_with_points
from .rebuild import stored_price_layers
from .surface import parcel_points, parcels_2154


def assign_zooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(level, id, z) for every area and every zoom of its level's band."""
    return tiles.assign_zooms(areas_frame(spark, tables_dir)).select("level", "id", "z")


def tile_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (level, id, z, x, y): the tiles each area's bounding box touches at its zooms."""
    zoomed = tiles.assign_zooms(areas_frame(spark, tables_dir))
    return tiles.tile_index(zoomed).select("level", "id", "z", "x", "y").distinct()


def prepare_zoom_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced areas per zoom in Web Mercator, simplified and repaired, with tile properties."""
    return tiles.zoom_layers(stored_price_layers(spark, tables_dir))


def feature_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile feature: level, id, z and its JSON properties."""
    return prepare_zoom_layers(spark, tables_dir).select("level", "id", "z", "properties")


def build_tile_pyramid(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the tile pyramid (one folder per zoom) and return z, x, y, n_features."""
    store = store or TableStore(spark)
    pyramid = tiles.tile_pyramid(prepare_zoom_layers(spark, tables_dir))
    stored = store.replace(pyramid, "tiles", partition_by=["z"])
    return stored.select("z", "x", "y", "n_features")


def choropleth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill colour and opacity of every priced area at every zoom it is drawn at."""
    zoomed = tiles.assign_zooms(stored_price_layers(spark, tables_dir))
    out = tiles.choropleth(zoomed)
    return out.select("level", "id", "z", "price_estimate", "red", "green", "blue", "alpha", "fill_opacity")


def price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover labels of every priced area: French-formatted rounded prices, 'N/A' when missing."""
    layer = stored_price_layers(spark, tables_dir)
    return layer.select("level", "id", "name", tiles.price_label(F.col("price_estimate")).alias("label_maison"),
                        tiles.price_label(F.col("price_estimate_appartement")).alias("label_appartement"))


def lookup_prices(spark: SparkSession, tables_dir: str, zoom: int = 13) -> DataFrame:
    """Prices under every place and every parcel's inside point, at one zoom."""
    layer = stored_price_layers(spark, tables_dir)
    places = _places_with_points(spark, tables_dir).select(
        F.concat(F.lit("place:"), F.col("id")).alias("point_id"), "lon", "lat")
    pts = parcel_points(parcels_2154(spark, tables_dir))
    lon, lat = lambert93_to_lonlat(F.col("x"), F.col("y"))
    parcels = pts.select(F.concat(F.lit("parcel:"), F.col("parcel_id")).alias("point_id"),
                         lon.alias("lon"), lat.alias("lat"))
    return tiles.lookup_prices(places.unionByName(parcels), layer, zoom)
