"""Prices of polygons from the hexagon surface.

An area's usable parts are covered by the hexagons they overlap at the
area's resolution; each (area, cell) gets the share of the hexagon that the
parts cover, found by clipping every ring against the hexagon's six
half-planes (Sutherland-Hodgman), many rings at a time. Shares join the cell
values, and an area's price is the geometric mean of its cells' prices
weighted by ``sqrt(tx_count) * share``.

There is no loop over areas and no correlated subquery: all areas of all
levels are exploded to (area, cell) rows at once, joined once with the
surface and reduced once. The resolution is a column, so levels with
different resolutions share one plan.

Parts are first cut into square blocks a few hexagons wide. A candidate row
carries only the piece of the outline that lies in its block, and a hexagon on
the border of blocks adds up its shares of each, so an outline of any length
costs each of its cells a few vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import grid
from ..functions.cutting import area_in_hexagon, cut_to_squares
from ..functions.geometry import envelope
from ..operators.shapes import usable_parts
from .surface import ancestor_chain

PROPERTY_TYPES = ("Maison", "Appartement")
MIN_SHARE = 1e-9
#: Width of the blocks that outlines are cut into, in hexagons.
BLOCK_CELLS = 4


def area_parts(areas: DataFrame, key: str = "id", geom: str = "geom", res: str = "res",
               min_area: float = 1.0) -> DataFrame:
    """Usable parts of planar areas with their rings: key, res, part, rings."""
    parts = usable_parts(areas.select(key, geom), key, geom, min_area, keep_rings=True)
    return parts.join(areas.select(key, res).distinct(), key).select(key, res, "part", "rings")


def block_pieces(parts: DataFrame, res: str = "res") -> DataFrame:
    """``parts`` cut into square blocks: the same columns, with the rings of each block's piece."""
    return cut_to_squares(parts, "rings", grid.spacing_col(F.col(res)) * BLOCK_CELLS).select(parts.columns)


def candidate_cells(parts: DataFrame, res: str = "res") -> DataFrame:
    """Adds ``cell``: every cell whose hexagon can meet the part's bounding box."""
    env = envelope(F.array(F.col("rings")))
    s = grid.spacing_col(F.col(res))
    th = grid.theta_col(F.col(res))
    rad = s / F.lit(math.sqrt(3))
    boxed = parts.select("*", *[c.alias("_" + k) for k, c in env.items()])
    corners = []
    for xk, yk in (("_xmin", "_ymin"), ("_xmin", "_ymax"), ("_xmax", "_ymin"), ("_xmax", "_ymax")):
        sign_x = -1 if xk == "_xmin" else 1
        sign_y = -1 if yk == "_ymin" else 1
        dx = F.col(xk) + sign_x * rad - F.lit(grid.ORIGIN_X)
        dy = F.col(yk) + sign_y * rad - F.lit(grid.ORIGIN_Y)
        corners.append(((dx * F.cos(th) + dy * F.sin(th)) / s, (-dx * F.sin(th) + dy * F.cos(th)) / s))
    staged = boxed.select("*", *[u.alias(f"_u{k}") for k, (u, _v) in enumerate(corners)],
                          *[v.alias(f"_v{k}") for k, (_u, v) in enumerate(corners)])
    umin = F.least(*[F.col(f"_u{k}") for k in range(4)])
    umax = F.greatest(*[F.col(f"_u{k}") for k in range(4)])
    vmin = F.least(*[F.col(f"_v{k}") for k in range(4)])
    vmax = F.greatest(*[F.col(f"_v{k}") for k in range(4)])
    box_cols = ["_xmin", "_xmax", "_ymin", "_ymax"]
    ranged = staged.select(*parts.columns, *box_cols, umin.alias("_umin"), umax.alias("_umax"),
                           F.floor(vmin * F.lit(2 / math.sqrt(3))).cast("long").alias("_jmin"),
                           F.ceil(vmax * F.lit(2 / math.sqrt(3))).cast("long").alias("_jmax"))
    # the box is already grown by a hexagon's circumradius, so any cell whose hexagon meets
    # the part has its centre inside the grown box: no further margin is needed
    with_j = ranged.withColumn("_cj", F.explode(F.sequence(F.col("_jmin"), F.col("_jmax"))))
    with_i = with_j.withColumn("_ci", F.explode(F.sequence(
        F.floor(F.col("_umin") - F.col("_cj") / 2).cast("long"),
        F.ceil(F.col("_umax") - F.col("_cj") / 2).cast("long"))))
    cx, cy = grid.cell_centre(F.col(res), F.col("_ci").cast("double"), F.col("_cj").cast("double"))
    centred = with_i.withColumn("_ccx", cx).withColumn("_ccy", cy)
    # exact pre-test: a hexagon meets the box only if its centre is within one circumradius of it
    gap_x = F.greatest(F.col("_xmin") - F.col("_ccx"), F.lit(0.0), F.col("_ccx") - F.col("_xmax"))
    gap_y = F.greatest(F.col("_ymin") - F.col("_ccy"), F.lit(0.0), F.col("_ccy") - F.col("_ymax"))
    near = centred.where(gap_x * gap_x + gap_y * gap_y <= rad * rad)
    return near.select(*parts.columns, grid.encode_cell(F.col(res), F.col("_ci"), F.col("_cj")).alias("cell"))


def _near(pairs: DataFrame) -> DataFrame:
    """Only the pairs of a piece and a cell that can overlap, by the piece's box."""
    res = grid.cell_res(F.col("cell"))
    x, y = grid.cell_centre(res, grid.cell_i(F.col("cell")).cast("double"), grid.cell_j(F.col("cell")).cast("double"))
    box = F.struct(*[v.alias("_" + k) for k, v in envelope(F.array("rings")).items()], x.alias("_x"), y.alias("_y"),
                   (grid.spacing_col(res) / math.sqrt(3)).alias("_radius"))
    boxed = pairs.select("*", F.inline(F.array(box)))
    return boxed.where("_xmin <= _x + _radius AND _xmax >= _x - _radius AND _ymin <= _y + _radius AND _ymax >= _y - _radius").select(pairs.columns)


def clipped_areas(pairs: DataFrame, key: str = "id") -> DataFrame:
    """(key, cell, area): planar area of the part rings ∩ the cell's hexagon, summed over parts.

    ``pairs`` holds key, part, rings and cell.
    """
    res = grid.cell_res(F.col("cell"))
    x, y = grid.cell_centre(res, grid.cell_i(F.col("cell")).cast("double"), grid.cell_j(F.col("cell")).cast("double"))
    shared = area_in_hexagon(F.col("rings"), x, y, grid.spacing_col(res) / 2, grid.theta_col(res))
    return pairs.select(key, "cell", shared.alias("_a")).groupBy(key, "cell").agg(F.sum("_a").alias("area"))


def overlap_shares(parts: DataFrame, key: str = "id", res: str = "res") -> DataFrame:
    """key, res, cell, share for every hexagon sharing positive area with the area's parts."""
    areas = clipped_areas(candidate_cells(block_pieces(parts, res), res), key)
    share = F.col("area") / grid.area_col(grid.cell_res(F.col("cell")))
    return (areas.select(key, grid.cell_res(F.col("cell")).alias(res), "cell", share.alias("share"))
            .where(~F.isnan("share") & (F.col("share") > 0)))


def overlap_weights(parts: DataFrame, key: str = "id", res: str = "res") -> DataFrame:
    """key, res, cell, share of the hexagon covered by the area; shares below 1e-9 or NaN dropped."""
    return overlap_shares(parts, key, res).where(F.col("share") >= MIN_SHARE)


def area_cell_values(weights: DataFrame, cell_values: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of shares with the surface: key, res, cell, property_type, price_m2, tx_count, share."""
    return weights.join(cell_values, "cell").select(key, "res", "cell", "property_type", "price_m2",
                                                    "tx_count", "share")


def fallback_cell_values(parts: DataFrame, weights: DataFrame, cell_values: DataFrame,
                         key: str = "id", min_res: int = 2,
                         property_types=PROPERTY_TYPES) -> DataFrame:
    """Covered cells keep their value; an empty cell takes its nearest ancestor's value.

    Each distinct ancestor enters once per area and type, weighted by the area's
    own overlap with the ancestor's hexagon. The ancestor chain is at most six
    cells long, so it is exploded and joined once: no recursion.
    """
    typed = weights.withColumn("property_type", F.explode(F.array(*[F.lit(t) for t in property_types])))
    direct = typed.join(cell_values, ["cell", "property_type"])
    missing = typed.join(cell_values.select("cell", "property_type"), ["cell", "property_type"], "left_anti")
    chain = missing.select(key, "property_type", "cell",
                           F.explode(ancestor_chain(F.col("cell"), min_res)).alias("_p"))
    chain = chain.select(key, "property_type", "cell", F.col("_p.parent_res").alias("_pres"),
                         F.col("_p.parent").alias("_anc"))
    found = chain.join(cell_values.withColumnRenamed("cell", "_anc"), ["_anc", "property_type"])
    nearest = (found.groupBy(key, "property_type", "cell")
               .agg(F.max_by(F.struct("_anc", "price_m2", "tx_count"), F.col("_pres")).alias("_n")))
    ancestors = nearest.select(key, "property_type", F.col("_n._anc").alias("cell"),
                               F.col("_n.price_m2").alias("price_m2"),
                               F.col("_n.tx_count").alias("tx_count")).distinct()
    anc_pairs = ancestors.select(key, "cell").distinct()
    anc_areas = clipped_areas(_near(block_pieces(parts).join(anc_pairs, key)), key)
    anc_share = anc_areas.select(key, "cell", (F.col("area") / grid.area_col(grid.cell_res(F.col("cell"))))
                                 .alias("share"))
    # an ancestor's hexagon may miss the area that its descendant touches: it enters with share 0
    share = F.coalesce(F.nanvl("share", F.lit(0.0)), F.lit(0.0))
    anc_rows = ancestors.join(anc_share, [key, "cell"], "left").withColumn("share", share)
    cols = [key, "property_type", "cell", grid.cell_res(F.col("cell")).alias("res"), "price_m2", "tx_count", "share"]
    return direct.select(*cols).unionByName(anc_rows.select(*cols))


def weighted_estimate(rows: DataFrame, keys: list[str], exponent: float = 0.5) -> DataFrame:
    """exp(Σ W·ln price / Σ W) with W = tx_count^exponent × share."""
    w = F.pow(F.col("tx_count").cast("double"), F.lit(exponent)) * F.col("share")
    return rows.withColumn("_w", w).groupBy(*keys).agg(
        F.exp(F.try_divide(F.sum(F.col("_w") * F.log("price_m2")), F.sum("_w"))).alias("price_estimate"))


def estimate_areas(areas: DataFrame, rows: DataFrame, key: str = "id",
                   property_types=PROPERTY_TYPES) -> DataFrame:
    """One row per area and type (covered or not): key, property_type, price_estimate (NULL without cells)."""
    est = weighted_estimate(rows, [key, "property_type"])
    grid_rows = areas.select(key).distinct().withColumn(
        "property_type", F.explode(F.array(*[F.lit(t) for t in property_types])))
    return grid_rows.join(est, [key, "property_type"], "left")
