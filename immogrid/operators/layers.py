"""Priced area layers: every area of every level estimated in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import reproject
from .estimate import PROPERTY_TYPES, area_parts, estimate_areas, fallback_cell_values, overlap_weights, weighted_estimate

#: Hexagon resolution at which each level is priced (coarser cells for larger areas).
LEVEL_RESOLUTION = {"country": 3, "region": 4, "department": 5, "commune": 6, "postcode": 6, "section": 7}


def price_layers(areas: DataFrame, cell_values: DataFrame, level_res: dict | None = None,
                 fallback: bool = False) -> DataFrame:
    """level, id, name, price_estimate (houses), price_estimate_appartement, geom (lon/lat).

    ``areas`` are in longitude/latitude; they are projected to Lambert-93 for
    the grid. Each level's resolution is a column, so all levels run as one
    exploded join and one aggregation, then one pivot with explicit values.
    Every area is priced by its own outline, also where areas share a code or have none.
    """
    return _priced(areas, cell_values, level_res, {"": fallback})


def price_layers_both_ways(areas: DataFrame, cell_values: DataFrame, level_res: dict | None = None) -> DataFrame:
    """As ``price_layers``, with two more prices, ending in _fallback, where empty cells take their nearest ancestor's."""
    return _priced(areas, cell_values, level_res, {"": False, "_fallback": True})


def _keyed_parts(areas: DataFrame, level_res: dict | None) -> tuple[DataFrame, DataFrame]:
    """``areas`` with a ``_key`` of their own, and the planar parts of each key with its level's resolution."""
    level_res = level_res or LEVEL_RESOLUTION
    res_col = F.create_map(*[x for k, v in level_res.items() for x in (F.lit(k), F.lit(v))])[F.col("level")]
    # the area rows feed both the estimate and the output layer: keep them once
    keyed = areas.withColumn("_key", F.concat_ws(":", "level", "id", F.xxhash64("geom"))).withColumn("res", res_col).cache()
    planar = keyed.where(F.col("res").isNotNull()).select("_key", "res", reproject(F.col("geom"), 4326, 2154).alias("geom"))
    return keyed, area_parts(planar, key="_key").cache()


def price_changes(areas: DataFrame, before: DataFrame, after: DataFrame, level_res: dict | None = None) -> DataFrame:
    """level, id, name, property_type, n_cells, ratio, geom: how prices moved from one surface to another in each area.

    The ratio is the mean of the cells' own ratios, so only cells with a value on both surfaces
    (n_cells) count, and a shift of sales to dearer places is no rise. It is null without any.
    """
    keyed, parts = _keyed_parts(areas, level_res)
    own = before.select("cell", "property_type", F.col("price_m2").alias("_before"))
    both = after.join(own, ["cell", "property_type"]).withColumn("price_m2", F.col("price_m2") / F.col("_before"))
    rows = overlap_weights(parts, key="_key").join(both, "cell").cache()
    keys = ["_key", "property_type"]
    changes = weighted_estimate(rows, keys).join(rows.groupBy(*keys).agg(F.count("*").alias("_cells")), keys)
    typed = keyed.withColumn("property_type", F.explode(F.array(*map(F.lit, PROPERTY_TYPES))))
    return typed.join(changes, keys, "left").select("level", "id", "name", "property_type", F.coalesce("_cells", F.lit(0)).alias("n_cells"),
                                                    F.col("price_estimate").alias("ratio"), "geom")


def _priced(areas: DataFrame, cell_values: DataFrame, level_res: dict | None, variants: dict[str, bool]) -> DataFrame:
    keyed, parts = _keyed_parts(areas, level_res)
    weights = overlap_weights(parts, key="_key").cache()
    out, prices = keyed, []
    for suffix, fallback in variants.items():
        rows = fallback_cell_values(parts, weights, cell_values, key="_key") if fallback else weights.join(cell_values, "cell")
        est = estimate_areas(keyed.where(F.col("res").isNotNull()), rows, key="_key")
        names = {"Maison": f"price_estimate{suffix}", "Appartement": f"price_estimate_appartement{suffix}"}
        wide = est.groupBy("_key").pivot("property_type", list(PROPERTY_TYPES)).agg(F.first("price_estimate"))
        out = out.join(wide.withColumnsRenamed(names), "_key", "left")
        prices += names.values()
    return out.select("level", "id", "name", *prices, "geom")
