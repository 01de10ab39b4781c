"""Income and building attributes that enrich the parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Energy classes A to G scored 6 down to 0; anything else scores 3 (the median class D).
ENERGY_SCORES = {"A": 6, "B": 5, "C": 4, "D": 3, "E": 2, "F": 1, "G": 0}
DEFAULT_ENERGY_SCORE = 3


def commune_income(stats: DataFrame) -> DataFrame:
    """Commune-level median yearly income for all ages: commune, median_income."""
    return _income_rows(stats).select(F.col("geo").alias("commune"), F.col("obs_value").alias("median_income"))


def latest_income(stats: DataFrame) -> DataFrame:
    """One row per commune with a known income, that of its latest period: commune, median_income."""
    latest = F.max(F.struct("time_period", "obs_value"))["obs_value"]
    return _income_rows(stats).groupBy(F.col("geo").alias("commune")).agg(latest.alias("median_income"))


def _income_rows(stats: DataFrame) -> DataFrame:
    return stats.where((F.col("unit_measure") == "EUR_YR") & (F.col("geo_object") == "COM")
                       & F.col("obs_value").isNotNull() & (F.col("age_rf") == "_T"))


def building_features(buildings: DataFrame) -> DataFrame:
    cls = F.col("dpe_mix_arrete_classe_bilan_dpe")
    score = F.lit(DEFAULT_ENERGY_SCORE)
    for k, v in reversed(list(ENERGY_SCORES.items())):
        score = F.when(cls == k, F.lit(v)).otherwise(score)
    return buildings.select(
        F.col("batiment_groupe_id").alias("building_id"),
        F.col("code_iris").alias("neighborhood_id"),
        F.col("s_geom_groupe").cast("float").alias("building_area"),
        F.coalesce("ffo_bat_annee_construction", "dpe_mix_arrete_annee_construction_dpe").cast("int")
        .alias("construction_year"),
        score.cast("int").alias("energy_score"),
        F.when(F.col("usage_principal_bdnb_open").contains("individuel"), 1).otherwise(0).cast("int")
        .alias("is_house"))


def link_buildings(features: DataFrame, links: DataFrame, parcels: DataFrame) -> DataFrame:
    """One row per link of a known building, with the total registered area of its distinct parcels.

    The total is a two-step aggregate (distinct links, then a sum per
    building) joined back on the building id, so no building's links are ever
    gathered into one list.
    """
    link = links.select(F.col("batiment_groupe_id").alias("building_id"), F.col("parcelle_id").alias("parcel_id"))
    known = link.join(features.select("building_id"), "building_id", "left_semi")
    areas = (known.distinct()
             .join(parcels.select(F.col("id").alias("parcel_id"), "contenance"), "parcel_id")
             .groupBy("building_id").agg(F.sum("contenance").cast("bigint").alias("parcel_area")))
    rows = known.join(features, "building_id").join(areas, "building_id", "left")
    return rows.select("building_id", "neighborhood_id", "building_area", "parcel_area", "construction_year",
                       "energy_score", "is_house", "parcel_id")
