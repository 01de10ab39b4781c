"""Income and building jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich
from ..sources import tables
from ..store import TableStore


def load_income(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored income table: commune, median_income."""
    store = store or TableStore(spark)
    return store.replace(enrich.commune_income(tables.income_stats(spark, tables_dir)), "income")


def load_buildings(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored building table: features of each building per linked parcel."""
    return store_buildings(spark, tables_dir, tables.buildings(spark, tables_dir), tables.building_parcels(spark, tables_dir), store)


def store_buildings(spark: SparkSession, tables_dir: str, buildings: DataFrame, links: DataFrame,
                    store: TableStore | None = None) -> DataFrame:
    """Replace the stored building table with what the given building records and parcel links say."""
    parcels = tables.cadastre_kind(spark, tables_dir, "parcelles", srid=None).select("id", "contenance")
    rows = enrich.link_buildings(enrich.building_features(buildings), links, parcels)
    return (store or TableStore(spark)).replace(rows, "buildings")
