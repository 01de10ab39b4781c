"""Map tiles and presentation: zoom bands, tile keys, clipped tile contents, colours, labels.

Areas are drawn in one band of zooms per level. A feature is cut along the Web
Mercator tiles of each zoom by halving, quantised to the tile extent and
grouped per (z, x, y). Features per tile are bounded by the zoom bands: the
coarse levels that cover the map at low zooms have few, large areas, and the
fine levels only appear at zooms whose tiles are a few kilometres wide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cutting import bin_of, cut_to_bins, cut_to_squares
from ..functions.geometry import envelope, point_strictly_inside
from ..functions.polygons import repair, simplify
from ..functions.projection import MERCATOR_R, reproject
from ..session import shared_dir
from .cleaning import assign_row_ids

#: Zoom band of each level: (first zoom, last zoom).
ZOOM_BANDS = {"country": (1, 4), "region": (5, 6), "department": (7, 8), "commune": (9, 10),
              "postcode": (11, 12), "section": (13, 14)}
MAX_ZOOM = 14
WORLD = math.pi * MERCATOR_R
EXTENT = 4096
LAYER_NAME = "prices"

#: Colour ramp on the house price: (price, (red, green, blue, alpha)); 0 or missing is transparent.
RAMP = [(0, (0, 0, 0, 0.0)), (1000, (34, 139, 34, 1.0)), (3500, (255, 255, 0, 1.0)), (7000, (255, 0, 0, 1.0))]
#: Fill opacity by zoom: 0.7 at zoom 8 falling linearly to 0.3 at zoom 14, clamped outside.
OPACITY = [(8, 0.7), (14, 0.3)]


def _band_map(bands: dict, idx: int) -> Column:
    return F.create_map(*[x for k, v in bands.items() for x in (F.lit(k), F.lit(v[idx]))])


def assign_zooms(areas: DataFrame, bands: dict | None = None) -> DataFrame:
    """Adds ``z``: one row per area and zoom of its level's band."""
    bands = bands or ZOOM_BANDS
    lo = _band_map(bands, 0)[F.col("level")]
    hi = _band_map(bands, 1)[F.col("level")]
    return areas.where(lo.isNotNull()).withColumn("z", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))


def lon_to_tile_x(lon: Column, z: Column) -> Column:
    n = F.pow(F.lit(2.0), z.cast("double"))
    x = F.floor((lon + 180) / 360 * n)
    return F.least(F.greatest(x, F.lit(0)), n.cast("long") - 1).cast("int")


def lat_to_tile_y(lat: Column, z: Column) -> Column:
    n = F.pow(F.lit(2.0), z.cast("double"))
    phi = F.radians(lat)
    y = F.floor((1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.lit(math.pi)) / 2 * n)
    return F.least(F.greatest(y, F.lit(0)), n.cast("long") - 1).cast("int")


def tile_index(zoomed: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds x, y: every tile the lon/lat bounding box touches at the row's zoom."""
    env = envelope(F.col(geom))
    z = F.col("z")
    boxed = zoomed.where(F.size(F.flatten(F.flatten(F.col(geom)))) > 0).select(
        "*", lon_to_tile_x(env["xmin"], z).alias("_x0"), lon_to_tile_x(env["xmax"], z).alias("_x1"),
        lat_to_tile_y(env["ymax"], z).alias("_y0"), lat_to_tile_y(env["ymin"], z).alias("_y1"))
    out = boxed.withColumn("x", F.explode(F.sequence("_x0", "_x1"))) \
        .withColumn("y", F.explode(F.sequence("_y0", "_y1")))
    return out.drop("_x0", "_x1", "_y0", "_y1")


def integer_price(col: Column) -> Column:
    """Price rounded half to even to an integer, NULL kept."""
    return F.bround(col, 0).cast("long")


def feature_properties(layer: DataFrame) -> DataFrame:
    """Adds ``properties``: JSON with the row number as text id, the name or '', both prices as integers.

    The layer is checkpointed first (to the session's checkpoint folder): the
    numbering reads it twice and needs the same partitions both times, which a
    plan with shuffles upstream does not promise.
    """
    shared_dir(layer.sparkSession)
    ided = assign_row_ids(layer.checkpoint(), "_fid")
    props = F.struct(F.col("_fid").cast("string").alias("id"), F.coalesce(F.col("name"), F.lit("")).alias("name"),
                     integer_price(F.col("price_estimate")).alias("price_estimate"),
                     integer_price(F.col("price_estimate_appartement")).alias("price_estimate_appartement"))
    return ided.withColumn("properties", F.to_json(props, {"ignoreNullFields": "false"})).drop("_fid")


def zoom_layers(layers: DataFrame, zmax: int = MAX_ZOOM, factor: float = 2.0) -> DataFrame:
    """Priced areas per zoom, in Web Mercator, simplified by factor^(zmax - z) metres and repaired.

    Columns: layer_index, layer, level, id, name, price_estimate, price_estimate_appartement, z,
    geom (EPSG:3857), valid, properties.
    """
    # outlines cost much time for their size in bytes, so they are dealt out evenly
    zoomed = assign_zooms(layers).hint("rebalance")
    merc = zoomed.withColumn("geom", reproject(F.col("geom"), 4326, 3857))
    tol = F.pow(F.lit(float(factor)), (F.lit(zmax) - F.col("z")).cast("double"))
    simple = merc.withColumn("geom", simplify(F.col("geom"), tol))
    fixed = simple.withColumn("_fix", repair(F.col("geom"))) \
        .withColumn("geom", F.col("_fix.geom")).withColumn("valid", F.col("_fix.valid")).drop("_fix")
    props = feature_properties(fixed)
    return props.select(F.lit(1).alias("layer_index"), F.lit(LAYER_NAME).alias("layer"), "level", "id", "name",
                        "price_estimate", "price_estimate_appartement", "z", "geom", "valid", "properties")


def clip_to_tiles(features: DataFrame, extent: int = EXTENT) -> DataFrame:
    """One row per part of a feature and tile, with the part's rings clipped to the tile and quantised.

    ``features`` are in Web Mercator. The tiles of a zoom are a grid of squares along which each
    part is cut by halving, so a tile is cut from its parent's piece and never from the whole
    outline. Coordinates are then scaled to ``extent`` units with y pointing down.
    """
    tiles = F.pow(F.lit(2.0), F.col("z").cast("double"))
    parts = features.select("z", "layer_index", "properties", (F.lit(2 * WORLD) / tiles).alias("_size"), F.posexplode("geom").alias("_part_no", "_part"))
    # stored features lie in few files of very different work
    parts = parts.hint("rebalance")
    cut = cut_to_squares(parts, "_part", F.col("_size"), -WORLD, -WORLD) \
        .where((F.least("column", "row") >= 0) & (F.greatest("column", "row") < F.pow(F.lit(2.0), F.col("z").cast("double"))))
    left, top, scale = F.lit(-WORLD) + F.col("column") * F.col("_size"), F.lit(-WORLD) + (F.col("row") + 1) * F.col("_size"), F.lit(float(extent)) / F.col("_size")
    quantised = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.struct(
        F.floor((p["x"] - left) * scale + 0.5).cast("int").alias("x"), F.floor((top - p["y"]) * scale + 0.5).cast("int").alias("y"))))
    return cut.select("z", F.col("column").cast("int").alias("x"), (tiles - 1 - F.col("row")).cast("int").alias("y"), "layer_index", "properties",
                      "_part_no", quantised.alias("rings"))


def tile_pyramid(zoom_layer: DataFrame, extent: int = EXTENT) -> DataFrame:
    """z, x, y, n_features, features: the clipped, quantised features of each tile.

    Parts are regrouped into features, then features into tiles; both are hash aggregations on
    their keys.
    """
    feats = (clip_to_tiles(zoom_layer, extent).groupBy("z", "x", "y", "layer_index", "properties")
             .agg(F.array_sort(F.collect_list(F.struct("_part_no", "rings"))).alias("_parts"))
             .withColumn("geometry", F.transform("_parts", lambda p: p["rings"])))
    return (feats.groupBy("z", "x", "y")
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.collect_list(F.struct("layer_index", "properties", "geometry")).alias("features")))


def tile_areas(pyramid: DataFrame, zoom_layer: DataFrame) -> DataFrame:
    """z, x, y and the level, id, name and prices of every area drawn in the tile, from the stored tiles and their layer."""
    drawn = pyramid.select("z", "x", "y", F.explode("features.properties").alias("properties"))
    areas = zoom_layer.select("properties", "level", "id", "name", "price_estimate", "price_estimate_appartement")
    # properties hold the number of the layer's row, so repeated areas stay apart
    return drawn.join(areas, "properties").drop("properties")


def _ramp(price: Column, channel: int) -> Column:
    p = F.coalesce(price, F.lit(0.0))
    expr = F.lit(float(RAMP[-1][1][channel]))
    for (p0, c0), (p1, c1) in reversed(list(zip(RAMP[:-1], RAMP[1:]))):
        t = (p - F.lit(float(p0))) / F.lit(float(p1 - p0))
        expr = F.when(p <= F.lit(float(p1)), F.lit(float(c0[channel])) + t * F.lit(float(c1[channel] - c0[channel])))\
            .otherwise(expr)
    return F.when(p <= F.lit(float(RAMP[0][0])), F.lit(float(RAMP[0][1][channel]))).otherwise(expr)


def choropleth(zoomed: DataFrame, price: str = "price_estimate") -> DataFrame:
    """Adds red, green, blue (0-255, unrounded), alpha and fill_opacity for each (area, zoom)."""
    (z0, o0), (z1, o1) = OPACITY
    z = F.col("z").cast("double")
    opacity = F.when(z <= z0, F.lit(o0)).when(z >= z1, F.lit(o1)) \
        .otherwise(F.lit(o0) + (z - F.lit(float(z0))) * F.lit((o1 - o0) / (z1 - z0)))
    return zoomed.select("*", _ramp(F.col(price), 0).alias("red"), _ramp(F.col(price), 1).alias("green"),
                         _ramp(F.col(price), 2).alias("blue"), _ramp(F.col(price), 3).alias("alpha"),
                         opacity.alias("fill_opacity"))


#: Thousands separator of French number formatting (narrow no-break space) and the price suffix.
FR_GROUP = "\u202f"
EURO_SUFFIX = " €"
MISSING_LABEL = "N/A"


def price_label(price: Column) -> Column:
    """Rounded price with French digit grouping and a euro sign; 'N/A' for NULL, NaN or zero."""
    rounded = F.floor(price + 0.5)
    text = F.concat(F.translate(F.format_number(rounded, 0), ",", FR_GROUP), F.lit(EURO_SUFFIX))
    return F.when(price.isNull() | F.isnan(price) | (price == 0), F.lit(MISSING_LABEL)).otherwise(text)


def lookup_prices(points: DataFrame, layers: DataFrame, zoom: int, bin_deg: float = 0.1,
                  bands: dict | None = None) -> DataFrame:
    """For each point (point_id, lon, lat), the priced area drawn at ``zoom`` that holds it.

    Areas of the level drawn at that zoom are cut along square bins of ``bin_deg`` degrees, and
    points fall in exactly one bin, so the spatial join is an equi-join on the bin followed by the
    exact point-in-polygon test against the edges in that bin; ties go to the smallest area id.
    The join keeps only points in the box of an area's piece, since few of a bin's areas are near a point.
    """
    bands = bands or ZOOM_BANDS
    levels = [lvl for lvl, (lo, hi) in bands.items() if lo <= zoom <= hi]
    binned = cut_to_bins(layers.where(F.col("level").isin(*levels))
                         .select("level", "id", "name", "price_estimate", "price_estimate_appartement", "geom"), "geom", bin_deg)
    boxed = binned.select("*", F.inline(F.array(F.struct(*[side.alias(name) for name, side in envelope(F.array("rings")).items()]))))
    pairs = points.select("point_id", "lon", "lat", *bin_of("lon", "lat", bin_deg)).join(boxed, ["column", "row"]) \
        .where("lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax")
    hits = pairs.where(point_strictly_inside(F.array("rings"), F.col("lon"), F.col("lat")))
    best = hits.groupBy("point_id", "lon", "lat").agg(
        F.min_by(F.struct("level", "id", "name", "price_estimate", "price_estimate_appartement"), F.col("id"))
        .alias("_a"))
    return best.select("point_id", "lon", "lat", F.lit(zoom).alias("z"), "_a.level", "_a.id", "_a.name",
                       "_a.price_estimate", "_a.price_estimate_appartement")
