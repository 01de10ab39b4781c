"""Parcel geometry, the hexagon index and the price surface, as jobs over the raw tables."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parcels as parcel_ops
from ..functions.geometry import representative_point
from ..operators import shapes, surface
from ..operators.cleaning import clean_sales
from ..sources import tables
from ..store import TableStore
from . import AS_OF
from .sales import KEPT_SALES_SQL, transactions_frame

SALE_COLUMNS = ["parcel_id", "transaction_date", "price_m2", "property_type"]


def decode_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cadastre row: id and its decoded geometry (NULL when unreadable)."""
    return shapes.decode_geometries(tables.cadastre(spark, tables_dir).select("id", "geometry"))


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of every cadastre geometry that has a vertex."""
    env = shapes.envelopes(decode_geometries(spark, tables_dir))
    return env.select("id", "xmin", "xmax", "ymin", "ymax")


def representative_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A point inside each parcel, in stored coordinates."""
    parcels = tables.cadastre_kind(spark, tables_dir, "parcelles", srid=None).select("id", "geometry")
    return shapes.representative_points(shapes.decode_geometries(parcels)).select("id", "x", "y")


def usable_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, non-empty cadastre parts larger than one square metre."""
    return shapes.usable_parts(decode_geometries(spark, tables_dir))


def parcels_2154(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.cadastre_kind(spark, tables_dir, "parcelles", srid=2154)


def locate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales joined to their Lambert-93 cadastral parcel."""
    return parcel_ops.located_sales(transactions_frame(spark, tables_dir), parcels_2154(spark, tables_dir))


def parcel_points(parcels: DataFrame) -> DataFrame:
    """(parcel_id, x, y): representative points of parcels that have one.

    The point is emitted through a generator over a zero-or-one element array,
    so rows without a point vanish without a row filter (which the optimizer
    would push below the projection and so evaluate the point twice).
    """
    decoded = shapes.decode_geometries(parcels.select("id", "geometry"))
    pt = representative_point(F.col("geom"))
    return decoded.select(F.col("id").alias("parcel_id"),
                          F.inline(F.filter(F.array(pt), lambda p: p.isNotNull())))


def index_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Lambert-93 parcel's inside point placed in a cell at resolutions 2 to 8."""
    pts = parcel_points(parcels_2154(spark, tables_dir))
    return surface.index_points(pts).select("parcel_id", F.col("res").cast("int").alias("res"), "cell")


def cell_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of each occupied cell, down to resolution 2."""
    return surface.cell_parents(index_points(spark, tables_dir))


def cell_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagon outline and area of every occupied cell and of its ancestors."""
    parents = cell_parents(spark, tables_dir)
    cells = index_points(spark, tables_dir).select("cell").unionByName(
        parents.select(F.col("parent").alias("cell")))
    return surface.cell_polygons(cells)


def located_points(spark: SparkSession, tables_dir: str, transactions: DataFrame | None = None) -> DataFrame:
    """Located sales with the inside point of their parcel: the input of the fan-out.

    Only parcels that carry a sale are decoded.
    """
    if transactions is None:
        # the surface needs no transaction ids: skip the numbering pass
        transactions = clean_sales(tables.mutations(spark, tables_dir))
    tx = transactions.select(*SALE_COLUMNS)
    parcels = parcel_ops.parcels_with_sales(parcels_2154(spark, tables_dir), tx)
    return tx.join(parcel_points(parcels), "parcel_id")


def indexed_sales(located: DataFrame) -> DataFrame:
    return surface.index_points(tables.spread(located.select(*SALE_COLUMNS, "x", "y"))).drop("x", "y")


def cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 5th and 95th percentile price per m² of every occupied cell."""
    return surface.cell_bounds(indexed_sales(located_points(spark, tables_dir)))


def _located_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located sales computed once for a job that reads them twice (bounds and trimming)."""
    return located_points(spark, tables_dir).persist()


def approx_cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched 5th and 95th percentile price per m² of every occupied cell."""
    return surface.approx_cell_bounds(indexed_sales(located_points(spark, tables_dir)))


def _trimmed(located: DataFrame) -> DataFrame:
    indexed = indexed_sales(located)
    bounds = surface.cell_bounds(indexed, max_res=max(surface.RESOLUTIONS) - 2).cache()
    return surface.trim_outliers(indexed, bounds)


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sale, resolution) rows whose price lies within the bounds two levels up."""
    kept = _trimmed(_located_once(spark, tables_dir))
    return kept.select(*SALE_COLUMNS, F.col("res").cast("int").alias("res"), "cell")


def cell_values_from(located: DataFrame) -> DataFrame:
    return surface.surface_values(_trimmed(located), AS_OF)


TRIM_MAX_RES = max(surface.RESOLUTIONS) - 2


def store_bounds(store: TableStore) -> DataFrame:
    """Store the trimming bounds of the stored located sales."""
    located = indexed_sales(store.read("located_sales"))
    return store.replace(surface.cell_bounds(located, max_res=TRIM_MAX_RES), "cell_bounds")


def store_cell_values(store: TableStore, as_of: dt.date = AS_OF) -> DataFrame:
    """Store the cell values at ``as_of`` of the stored located sales within the stored bounds."""
    trimmed = surface.trim_outliers(indexed_sales(store.read("located_sales")), store.read("cell_bounds"))
    return store.replace(surface.surface_values(trimmed, as_of), "cell_values")


def build_surface(store: TableStore, located: DataFrame) -> DataFrame:
    """Store located sales, the trimming bounds and the cell values; return the cell values.

    Located sales are stored before the sevenfold fan-out, so the fan-out and
    both of its consumers (bounds, trimming) read a checkpoint, not the joins
    that produced it.
    """
    store.replace(located, "located_sales")
    store_bounds(store)
    return store_cell_values(store)


def build_cell_values(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stored price surface; located sales are stored first, before the fan-out."""
    return build_surface(store or TableStore(spark), located_points(spark, tables_dir))


def _located_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = clean_sales(tables.mutations(spark, tables_dir))
    return parcel_ops.located_sales(sales, parcels_2154(spark, tables_dir)).select("departement", "property_type", "price_m2")


def department_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median price per m² of located sales per department, overall and per type.

    Counting (department, type, price) first keeps each department's state
    bounded by its distinct prices, however many sales it holds.
    """
    counts = (_located_with_department(spark, tables_dir)
              .groupBy("departement", "property_type", "price_m2").agg(F.count(F.lit(1)).alias("_c")))
    p = F.col("price_m2").cast("double")

    def med(v):
        return F.percentile(v, 0.5, F.col("_c"))

    return counts.groupBy("departement").agg(
        F.sum("_c").cast("bigint").alias("n_sales"),
        med(p).alias("price_all"),
        med(F.when(F.col("property_type") == "Maison", p)).alias("price_maison"),
        med(F.when(F.col("property_type") == "Appartement", p)).alias("price_appartement"))


def approx_department_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched median price per m² per department (rank error below 0.01%)."""
    return _located_with_department(spark, tables_dir).groupBy("departement").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.percentile_approx(F.col("price_m2").cast("double"), 0.5, 10000).alias("approx_median"))


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

DEPARTMENT_MEDIANS_SQL = KEPT_SALES_SQL + """
, loc AS (SELECT k.*, c.departement FROM kept k
          JOIN cadastre c ON c.id = k.parcel_id AND c.type_objet = 'parcelles' AND c.geom_srid = 2154)
SELECT departement, count(*)::BIGINT AS n_sales,
       quantile_cont(price_m2, 0.5) AS price_all,
       quantile_cont(price_m2, 0.5) FILTER (WHERE property_type = 'Maison') AS price_maison,
       quantile_cont(price_m2, 0.5) FILTER (WHERE property_type = 'Appartement') AS price_appartement
FROM loc GROUP BY departement
"""
