"""The places dataset stored as Hive-partitioned Parquet (``country=…/subtype=…``).

Filters on the partition columns prune whole folders before any file is
opened, and selecting ``names.primary`` and the ``bbox`` fields reads only
those nested leaves (nested schema pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_places(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def city_localities(places: DataFrame, country: str = "FR", subtype: str = "locality",
                    cls: str = "city") -> DataFrame:
    """id, name, population, country, subtype, class and the four bbox fields of matching places."""
    kept = places.where((F.col("country") == country) & (F.col("subtype") == subtype) & (F.col("class") == cls))
    return kept.select("id", F.col("names.primary").alias("name"), "population", "country", "subtype", "class",
                       F.col("bbox.xmin").alias("xmin"), F.col("bbox.xmax").alias("xmax"),
                       F.col("bbox.ymin").alias("ymin"), F.col("bbox.ymax").alias("ymax"))
