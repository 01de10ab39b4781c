"""Jobs on price movements, the surface's accuracy and what prices depend on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cities as city_ops
from ..operators import parcels as parcel_ops
from ..operators import surface, trends
from ..operators.cleaning import clean_sales, decay_weights, recent_sales
from ..operators.enrich import building_features, latest_income
from ..operators.estimate import area_parts, estimate_areas, overlap_weights
from ..sources import tables
from ..store import TableStore
from . import AS_OF
from .cities import _parcel_geoms, format_report, top_cities
from .enrich import store_buildings
from .estimate import cadastre_areas
from .surface import cell_values_from, located_points, parcel_points, parcels_2154, trim_outliers

#: Resolution at which communes are priced.
COMMUNE_RES = 6


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = clean_sales(tables.mutations(spark, tables_dir))
    return parcel_ops.located_sales(sales, parcels_2154(spark, tables_dir)) \
        .select("parcel_id", "transaction_date", "departement", "property_type", "price_m2")


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index of houses and apartments that compares each place with itself."""
    sales = trim_outliers(spark, tables_dir).where((F.col("res") == COMMUNE_RES) & (F.col("transaction_date") < F.lit(AS_OF)))
    return trends.price_index(sales)


def backtest_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the surface on the last full year's sales, when it is built from earlier sales only."""
    start = dt.date(AS_OF.year - 1, 1, 1)
    earlier = located_points(spark, tables_dir).where(F.col("transaction_date") < F.lit(start)).persist()
    tested = _located(spark, tables_dir).where((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(AS_OF)))
    parcels = parcel_ops.parcels_with_sales(parcels_2154(spark, tables_dir), tested)
    estimates = trends.finest_estimates(surface.index_points(parcel_points(parcels)), cell_values_from(earlier))
    return trends.estimate_errors(tested, estimates, ["departement", "property_type"])


def commune_income_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House and apartment price of every commune next to its latest median income."""
    areas = cadastre_areas(spark, tables_dir).where(F.col("level") == "commune")
    weights = overlap_weights(area_parts(areas))
    rows = weights.join(cell_values_from(located_points(spark, tables_dir).persist()), "cell")
    prices = estimate_areas(areas, rows).groupBy("id").pivot("property_type", ["Maison", "Appartement"]).agg(F.first("price_estimate"))
    communes = tables.cadastre_kind(spark, tables_dir, "communes").select("id", F.col("nom").alias("name"))
    income = latest_income(tables.income_stats(spark, tables_dir)).withColumnRenamed("commune", "id")
    return communes.join(prices, "id", "left").join(income, "id", "left").select(
        F.col("id").alias("commune"), "name", F.col("Maison").alias("price_estimate"),
        F.col("Appartement").alias("price_estimate_appartement"), "median_income")


def energy_score_prices(spark: SparkSession, tables_dir: str, buildings: DataFrame, links: DataFrame,
                        store: TableStore | None = None) -> DataFrame:
    """Store the building table made of ``buildings`` and ``links``; median price by energy score from it."""
    return trends.score_prices(_located(spark, tables_dir), store_buildings(spark, tables_dir, buildings, links, store))


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What size, rooms, age and energy score add to a home's price per m², next to homes of the same commune and year."""
    sales = clean_sales(tables.mutations(spark, tables_dir))
    parcels = parcel_ops.parcels_with_sales(parcels_2154(spark, tables_dir), sales)
    located = sales.join(parcel_points(parcels), "parcel_id").persist()
    bounds = surface.cell_bounds(surface.index_points(located, [COMMUNE_RES - 2]))
    kept = surface.trim_outliers(surface.index_points(located, [COMMUNE_RES]), bounds)
    homes = trends.single_buildings(building_features(tables.buildings(spark, tables_dir)), tables.building_parcels(spark, tables_dir))
    return trends.price_drivers(kept.join(homes, "parcel_id"))


def city_report_trimmed(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """The city report from trimmed sales that weigh less with age, next to the raw medians."""
    cities = top_cities(spark, tables_dir).cache()
    members = city_ops.parcels_within(_parcel_geoms(spark, tables_dir), cities).cache()
    raw = recent_sales(clean_sales(tables.mutations(spark, tables_dir)), AS_OF).join(members, "parcel_id")
    raw = city_ops.medians_by(raw, ["city_id"]).withColumnsRenamed({f"price_{k}": f"raw_{k}" for k in ("all", "maison", "appartement")})
    kept = recent_sales(trim_outliers(spark, tables_dir).where(F.col("res") == COMMUNE_RES), AS_OF).join(members, "parcel_id")
    # a mistyped date to come would outweigh all others
    kept = decay_weights(kept.withColumn("transaction_date", F.least("transaction_date", F.lit(AS_OF))), AS_OF)
    report = raw.join(trends.weighted_medians(kept, "city_id"), "city_id", "left") \
        .join(F.broadcast(cities.select(F.col("id").alias("city_id"), "name", "population")), "city_id") \
        .select("name", "population", "price_all", "price_maison", "price_appartement", "raw_all", "raw_maison", "raw_appartement") \
        .orderBy(F.col("population").desc_nulls_last(), "name").cache()
    if show:
        # at most ten rows by construction
        print(format_report([tuple(r) for r in report.collect()], report.columns))
    return report
