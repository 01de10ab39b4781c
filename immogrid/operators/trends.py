"""How prices move, how well the surface predicts them, and what they depend on."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped

#: What a home's price per m² is explained by.
FEATURES = ["ln_built_area", "main_rooms", "construction_year", "energy_score"]
DRIVERS = "property_type string, feature string, coefficient double, std_error double, n_sales long"


def price_index(sales: DataFrame) -> DataFrame:
    """property_type, year, n_sales, n_cells, change, index: a chained yearly index of like places.

    Each cell's mean log price is compared with its own of the year before, and cells weigh by this
    year's sales, so a shift of sales to dearer places is no rise. Without a cell in common with
    the year before, change is null and the index begins anew at 100.
    """
    cells = sales.groupBy("property_type", "cell", F.year("transaction_date").alias("year")) \
        .agg(F.count("*").alias("n"), F.avg(F.log("price_m2")).alias("m"))
    before = cells.select("property_type", "cell", (F.col("year") + 1).alias("year"), F.col("m").alias("before"))
    both = F.when(F.col("before").isNotNull(), F.col("n"))
    years = cells.join(before, ["property_type", "cell", "year"], "left").groupBy("property_type", "year").agg(
        F.sum("n").alias("n_sales"), F.count("before").alias("n_cells"),
        F.try_divide(F.sum(F.col("n") * (F.col("m") - F.col("before"))), F.sum(both)).alias("log_change"))
    by_year = Window.partitionBy("property_type").orderBy("year")
    chained = years.withColumn("chain", F.count(F.when(F.col("log_change").isNull(), 1)).over(by_year))
    so_far = F.sum(F.coalesce("log_change", F.lit(0.0))).over(Window.partitionBy("property_type", "chain").orderBy("year"))
    return chained.select("property_type", "year", "n_sales", "n_cells", (F.exp("log_change") - 1).alias("change"),
                          (100 * F.exp(so_far)).alias("index"))


def finest_estimates(indexed_parcels: DataFrame, cell_values: DataFrame) -> DataFrame:
    """parcel_id, property_type, estimate: the value of the finest of a parcel's cells that has one."""
    return indexed_parcels.join(cell_values, "cell").groupBy("parcel_id", "property_type") \
        .agg(F.max_by("price_m2", F.struct("res", "cell")).alias("estimate"))


def estimate_errors(sales: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """keys, n_sales, n_estimated, median_error, median_bias of the estimates against the sales' prices.

    Equal (estimate, price) pairs are counted first, so a group's state is bounded by its
    distinct pairs. Medians are exact, and null where no sale has an estimate.
    """
    pairs = sales.join(estimates, ["parcel_id", "property_type"], "left") \
        .groupBy(*keys, "estimate", "price_m2").agg(F.count("*").alias("n"))
    bias = (F.col("estimate") - F.col("price_m2")) / F.col("price_m2")
    return pairs.groupBy(*keys).agg(
        F.sum("n").alias("n_sales"), F.coalesce(F.sum(F.when(F.col("estimate").isNotNull(), F.col("n"))), F.lit(0)).alias("n_estimated"),
        F.percentile(F.abs(bias), 0.5, F.col("n")).alias("median_error"), F.percentile(bias, 0.5, F.col("n")).alias("median_bias"))


def score_prices(sales: DataFrame, buildings: DataFrame) -> DataFrame:
    """Median price of the sales on parcels with a building of each energy score; a sale counts once a score."""
    scores = buildings.select("parcel_id", "energy_score").distinct()
    keys = ["departement", "property_type", "energy_score"]
    counts = sales.join(scores, "parcel_id").groupBy(*keys, "price_m2").agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.sum("n").alias("n_sales"),
                                     F.percentile(F.col("price_m2").cast("double"), 0.5, F.col("n")).alias("median_price_m2"))


def weighted_medians(sales: DataFrame, key: str, weight: str = "weight", value: str = "price_m2") -> DataFrame:
    """Weighted median overall and per property type: key, price_all, price_maison, price_appartement.

    It is the first value at which the weight so far exceeds half, or the mean of that value and
    the next where it is half exactly.
    """
    kinds = {"all": "price_all", "Maison": "price_maison", "Appartement": "price_appartement"}
    values = sales.select(key, value, weight, F.explode(F.array(F.lit("all"), "property_type")).alias("kind")) \
        .groupBy(key, "kind", value).agg(F.sum(weight).alias("w"))
    group = Window.partitionBy(key, "kind")
    values = values.withColumns({"so_far": F.sum("w").over(group.orderBy(value)), "next": F.lead(value).over(group.orderBy(value)),
                                 "total": F.sum("w").over(group)})
    over = F.col("so_far") - F.col("total") / 2
    slack = F.col("total") * 1e-9
    middle = F.when(F.abs(over) <= slack, (F.col(value) + F.col("next")) / 2).otherwise(F.col(value).cast("double"))
    found = values.where(over >= -slack).groupBy(key, "kind").agg(F.min_by(middle, value).alias("median"))
    return found.groupBy(key).pivot("kind", list(kinds)).agg(F.first("median")).withColumnsRenamed(kinds)


def single_buildings(features: DataFrame, links: DataFrame) -> DataFrame:
    """parcel_id, construction_year, energy_score of the parcels with exactly one building, if its year is known."""
    linked = links.select(F.col("batiment_groupe_id").alias("building_id"), F.col("parcelle_id").alias("parcel_id")).join(features, "building_id")
    own = linked.groupBy("parcel_id").agg(F.min("building_id").alias("least"), F.max("building_id").alias("greatest"),
                                          F.max(F.struct("construction_year", "energy_score")).alias("building"))
    return own.where("least = greatest AND building.construction_year IS NOT NULL").select("parcel_id", "building.*")


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coefficients and standard errors from each property type's sums of products."""
    size = len(FEATURES)
    for batch in batches:
        for row in batch.itertuples():
            products = np.zeros((size + 1, size + 1))
            for (i, j), value in zip(combinations_with_replacement(range(size + 1), 2), row.products):
                products[i, j] = products[j, i] = value
            scale = np.sqrt(np.diag(products)[:size])
            found, errors = [None] * size, [None] * size
            alike = products[:size, :size] / np.outer(scale, scale) if scale.all() else np.zeros((size, size))
            if np.linalg.eigvalsh(alike)[0] > 1e-10:
                inverse = np.linalg.inv(alike) / np.outer(scale, scale)
                found = inverse @ products[:size, size]
                free = row.n_sales - row.constants - size
                if free > 0:
                    errors = np.sqrt(max(products[size, size] - found @ products[:size, size], 0) / free * np.diag(inverse))
            yield pd.DataFrame({"property_type": row.property_type, "feature": FEATURES, "coefficient": found, "std_error": errors, "n_sales": row.n_sales})


def price_drivers(homes: DataFrame) -> DataFrame:
    """How much each of ``FEATURES`` adds to ln(price_m2), by least squares within communes and years.

    ``homes`` are sales with the features (built_area_m2 for the first). A constant for each
    commune and year takes away what they have in common, so only products of deviations from their
    means are summed: one aggregation, whose result has a row per property type.
    """
    columns = [F.log("built_area_m2"), *(F.col(c).cast("double") for c in FEATURES[1:]), F.log("price_m2")]
    products = [F.covar_pop(a, b) * F.count("*") for a, b in combinations_with_replacement(columns, 2)]
    groups = homes.groupBy("property_type", F.substring("parcel_id", 1, 5).alias("commune"), F.year("transaction_date").alias("year")) \
        .agg(F.count("*").alias("n"), *[p.alias(f"p{k}") for k, p in enumerate(products)])
    sums = groups.groupBy("property_type").agg(F.sum("n").alias("n_sales"), F.count("*").alias("constants"),
                                               F.array(*[F.sum(f"p{k}") for k in range(len(products))]).alias("products"))
    ensure_shipped(homes.sparkSession)
    return sums.mapInPandas(_solve, DRIVERS)
