"""City jobs: places inside the country, the ten largest cities, and their prices."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.wkb import decode_wkb, decode_wkb_point
from ..operators import cities as city_ops
from ..operators.cleaning import clean_sales, recent_sales
from ..operators.parcels import parcels_with_sales
from ..sources import tables
from . import AS_OF
from .areas import scan_geojson
from .surface import parcels_2154

log = logging.getLogger("immogrid")


def _country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_geojson(spark, tables_dir).where(F.col("level") == "country").select("geom")


def places_in_country_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose bounding box overlaps the country's, a cheap first filter."""
    places = tables.places(spark, tables_dir)
    box = city_ops.country_box(_country(spark, tables_dir))
    return city_ops.places_in_box(places, box).select(*city_ops.place_columns(places))


def _places_with_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    places = tables.places(spark, tables_dir)
    pts = places.select(*city_ops.place_columns(places), decode_wkb_point(F.col("geometry")).alias("_pt"))
    return pts.select(*city_ops.PLACE_COLUMNS, F.col("_pt.x").alias("lon"), F.col("_pt.y").alias("lat"))


def places_inside_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_ops.places_inside(_places_with_points(spark, tables_dir), _country(spark, tables_dir))


def places_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose point lies strictly inside the country outline."""
    return places_inside_country(spark, tables_dir).select(*city_ops.PLACE_COLUMNS)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most populous French city localities inside the country."""
    return city_ops.top_cities(places_inside_country(spark, tables_dir))


def buffer_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 5 km circle (33 points, closed) around each top city, in longitude/latitude."""
    return city_ops.buffer_rings(top_cities(spark, tables_dir))


def _parcel_geoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcels_2154(spark, tables_dir).select("id", decode_wkb(F.col("geometry")).alias("geom"))


def parcels_sold_near(spark: SparkSession, tables_dir: str, cities: DataFrame, sales: DataFrame) -> DataFrame:
    """(city_id, parcel_id) of the parcels within 5 km of a city that ``sales`` name; no other parcel is decoded."""
    sold = parcels_with_sales(parcels_2154(spark, tables_dir), sales)
    return city_ops.parcels_within(sold.select("id", decode_wkb(F.col("geometry")).alias("geom")), cities)


def parcels_in_city_buffers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city_id, parcel_id) for every parcel wholly within 5 km of a top city."""
    cities = top_cities(spark, tables_dir).cache()
    return city_ops.parcels_within(_parcel_geoms(spark, tables_dir), cities)


def format_report(rows, columns) -> str:
    header = "| " + " | ".join(columns) + " |\n|---|" + "---:|" * (len(columns) - 1)

    def f(v):
        return "" if v is None else (f"{v:.1f}" if isinstance(v, float) else str(v))
    body = "\n".join("| " + " | ".join(f(v) for v in r) + " |" for r in rows)
    return header + ("\n" + body if body else "")


def print_report(report: DataFrame) -> None:
    """Print and log a city report by population; it has at most ten rows by construction."""
    ordered = report.orderBy(F.col("population").desc_nulls_last(), "name")
    text = format_report([tuple(r) for r in ordered.collect()], report.columns)
    log.info("city report\n%s", text)
    print(text)


def city_report(spark: SparkSession, tables_dir: str, show: bool = True, as_of: dt.date = AS_OF) -> DataFrame:
    """Median price per m² of the sales in the year before ``as_of`` within 5 km of each of the ten largest cities."""
    cities = top_cities(spark, tables_dir).cache()
    tx = recent_sales(clean_sales(tables.mutations(spark, tables_dir)), as_of, 365)
    recent = tx.select("parcel_id", "price_m2", "property_type").persist()
    report = city_ops.city_report(recent, parcels_sold_near(spark, tables_dir, cities, recent), cities).cache()
    if show:
        print_report(report)
    return report


#: The first day of each month from the first full year of sales on.
MONTHS = [dt.date(y, m, 1) for y in range(2022, AS_OF.year + 1) for m in range(1, 13) if dt.date(y, m, 1) <= AS_OF]


def city_price_history(spark: SparkSession, tables_dir: str, dates: list[dt.date] = MONTHS) -> DataFrame:
    """The city report as it would have read at each of ``dates``."""
    cities = top_cities(spark, tables_dir).cache()
    members = city_ops.parcels_within(_parcel_geoms(spark, tables_dir), cities)
    history = city_ops.price_history(clean_sales(tables.mutations(spark, tables_dir)), members, dates)
    return history.join(F.broadcast(cities.select(F.col("id").alias("city_id"), "name", "population")), "city_id").select(
        "as_of", "city_id", "name", "population", "n_sales", "price_all", "price_maison", "price_appartement", "ratio_all")


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

#: Places whose bbox overlaps the box of every coordinate pair of the country's GeoJSON text.
PLACES_IN_BOX_SQL = r"""
WITH c AS (SELECT geometry FROM boundaries
           WHERE level = 'country' AND json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')),
pairs AS (SELECT unnest(regexp_extract_all(geometry, '\[\s*(-?[0-9.eE+-]+)\s*,\s*(-?[0-9.eE+-]+)\s*\]', 1))::DOUBLE AS x,
                 unnest(regexp_extract_all(geometry, '\[\s*(-?[0-9.eE+-]+)\s*,\s*(-?[0-9.eE+-]+)\s*\]', 2))::DOUBLE AS y
          FROM c),
box AS (SELECT min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax FROM pairs)
SELECT p.id, p.names.primary AS name, p.population, p.country, p.subtype, p.class
FROM places p, box b
WHERE p.bbox.xmin <= b.xmax AND p.bbox.xmax >= b.xmin AND p.bbox.ymin <= b.ymax AND p.bbox.ymax >= b.ymin
"""
