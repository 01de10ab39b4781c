"""Priced layers of all six levels, and the department slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layers import price_changes, price_layers, price_layers_both_ways
from ..sources.layers import write_layer
from ..store import TableStore, new_run_id
from . import AS_OF
from .areas import areas_frame
from .rebuild import stored_cell_values
from .surface import cell_values_from, located_points


def price_layers_frame(spark: SparkSession, tables_dir: str, fallback: bool = False) -> DataFrame:
    return price_layers(areas_frame(spark, tables_dir), stored_cell_values(spark, tables_dir), fallback=fallback)


def department_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House and apartment price per m² of each department, from resolution-5 cells."""
    cells = cell_values_from(located_points(spark, tables_dir).cache()).cache()
    depts = areas_frame(spark, tables_dir).where(F.col("level") == "department")
    layer = price_layers(depts, cells)
    return layer.select("id", "name", F.col("price_estimate").alias("price_maison"),
                        F.col("price_estimate_appartement").alias("price_appartement"))


def export_price_layers(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write one priced layer per level (WKB, bbox, CRS) and return the rows written."""
    store = store or TableStore(spark)
    folder = f"{store.table_dir('price_layers')}/run-{new_run_id()}"
    write_layer(price_layers_frame(spark, tables_dir), folder, partition_by=["level"])
    return spark.read.option("basePath", folder).parquet(folder).drop("geometry")


def price_layer_fallback(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write one layer per level with prices without and with the ancestor fallback, and return the prices."""
    store = store or TableStore(spark)
    folder = f"{store.table_dir('price_layers_both_ways')}/run-{new_run_id()}"
    cells = stored_cell_values(spark, tables_dir)
    write_layer(price_layers_both_ways(areas_frame(spark, tables_dir), cells), folder, partition_by=["level"])
    return spark.read.option("basePath", folder).parquet(folder).select(
        "level", "id", "name", "price_estimate", "price_estimate_appartement", "price_estimate_fallback",
        "price_estimate_appartement_fallback")


def price_change_map(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                     years: tuple[int, int] = (AS_OF.year - 2, AS_OF.year - 1)) -> DataFrame:
    """Write one layer per level with the price change between the surfaces of two years' sales, and return the changes."""
    store = store or TableStore(spark)
    folder = f"{store.table_dir('price_changes')}/run-{new_run_id()}"
    located = located_points(spark, tables_dir).persist()
    before, after = (cell_values_from(located.where(F.year("transaction_date") == year)) for year in years)
    write_layer(price_changes(areas_frame(spark, tables_dir), before, after), folder, partition_by=["level"])
    return spark.read.option("basePath", folder).parquet(folder).select("level", "id", "name", "property_type", "n_cells", "ratio")
