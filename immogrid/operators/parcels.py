"""Parcels and the sales located on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.polygons import simplify
from ..functions.projection import reproject
from ..functions.wkb import decode_wkb

PARCEL_ATTRS = ["departement", "commune", "section", "prefixe"]


def located_sales(transactions: DataFrame, parcels: DataFrame) -> DataFrame:
    """Inner equi-join of sales with parcels (``id``) on parcel_id; unmatched sales vanish.

    Adds the parcel's codes and ``land_area_sqm``. Both sides are large at
    scale, so this is left to a sort-merge join on the key (AQE splits a
    parcel that holds a block of flats if it is skewed).
    """
    p = parcels.select(F.col("id").alias("parcel_id"), *PARCEL_ATTRS,
                       F.col("contenance").alias("land_area_sqm"))
    return transactions.join(p, "parcel_id").select(*transactions.columns, *PARCEL_ATTRS, "land_area_sqm")


def missing_parcels(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Per commune, sales that have a parcel, that would have one with a padded section code, and that have none.

    Sale files print one-letter sections without the zero that parcel ids (``id``) begin them with.
    Columns commune (NULL for sales without a parcel key), n_sales, n_located, n_recoverable, n_lost.
    """
    key = F.col("parcel_id")
    section = F.expr("substring(parcel_id, 9, length(parcel_id) - 12)")
    padded = F.when(F.length(section) < 2, F.concat(F.left(key, F.lit(8)), F.lpad(section, 2, "0"), F.right(key, F.lit(4))))
    counts = sales.groupBy("parcel_id").count().withColumn("_padded", padded)
    known = lambda name: parcels.select(F.col("id").alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(f"{name}_known", F.lit(True))
    found = counts.join(known("parcel_id"), "parcel_id", "left").join(known("_padded"), "_padded", "left")
    located, recoverable = F.col("parcel_id_known").isNotNull(), F.col("parcel_id_known").isNull() & F.col("_padded_known").isNotNull()
    total = lambda which, name: F.sum(F.when(which, F.col("count")).otherwise(0)).alias(name)
    return found.groupBy(F.left(key, F.lit(5)).alias("commune")).agg(
        F.sum("count").alias("n_sales"), total(located, "n_located"), total(recoverable, "n_recoverable"), total(~located & ~recoverable, "n_lost"))


def parcels_with_sales(parcels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Parcels that carry at least one sale, so geometry work skips the others."""
    keys = transactions.select(F.col("parcel_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return parcels.join(keys, "id", "left_semi")


def prepare_parcels(parcels: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """The parcel table: codes, registered area and a simplified lon/lat outline.

    NULL, empty or undecodable geometry stays as NULL ``geom``.
    """
    decoded = parcels.select("id", *PARCEL_ATTRS, "contenance", decode_wkb(F.col("geometry")).alias("_g"))
    decoded = decoded.withColumn("_g", F.when(F.size("_g") > 0, F.col("_g")))
    simplified = decoded.withColumn("_s", simplify(F.col("_g"), tolerance))
    return simplified.select(
        F.col("id").alias("parcel_id"), *PARCEL_ATTRS,
        F.col("contenance").alias("land_area_sqm"),
        reproject(F.col("_s"), 2154, 4326).alias("geom"))
