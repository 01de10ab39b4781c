"""Layer round trip: the area table written as a feature layer and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.layers import layer_crs, read_layer, write_layer
from ..store import TableStore, new_run_id
from .areas import areas_frame


def write_layer_roundtrip(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the areas partitioned by level (WKB, bbox, EPSG:4326 recorded) and read them back."""
    store = store or TableStore(spark)
    folder = f"{store.table_dir('area_layer')}/run-{new_run_id()}"
    write_layer(areas_frame(spark, tables_dir), folder, crs="EPSG:4326", partition_by=["level"])
    back = read_layer(spark, folder)
    assert layer_crs(spark.read.parquet(folder)) == "EPSG:4326"
    return back.select("level", "id", "name", "geom", "xmin", "ymin", "xmax", "ymax")
