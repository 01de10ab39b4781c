"""The sparse price surface on the hexagon grid.

Located sales carry the representative point of their parcel. Each is indexed
at every resolution (a sevenfold fan-out done by column arithmetic, no join),
exact 5th/95th percentile bounds are taken per cell, every (sale, resolution)
row is kept only if its price lies within the bounds of its cell's ancestor two
levels up, and the survivors are reduced to a recency-weighted geometric mean
per (cell, property type).

Scale notes. Percentiles are computed from (cell, price) counts: prices are
integers in a bounded range, so the state of the hottest cell is bounded by the
number of distinct prices, not by its row count, and the counting itself is a
map-side combined aggregate. The bounds needed for trimming are those of
resolutions 2 to 6 only; their row count is bounded by the extent of the data
divided by a resolution-6 cell (36 km²); Spark broadcasts them or not by their
size in bytes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import grid
from .cleaning import as_of_date

RESOLUTIONS = tuple(range(2, 9))


def index_points(points: DataFrame, resolutions=RESOLUTIONS, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``res`` and ``cell``: one row per input row and resolution."""
    exploded = points.withColumn("res", F.explode(F.array(*[F.lit(r) for r in resolutions])))
    fi, fj = grid.fractional_ij(F.col(x), F.col(y), F.col("res"))
    staged = exploded.withColumn("_fi", fi).withColumn("_fj", fj)
    i, j = grid.round_ij(F.col("_fi"), F.col("_fj"))
    # points have coordinates, so a cell is never NULL; saying so keeps the optimizer from testing it for
    # NULL before a join on cells, where it would compute the index a second time, uncompiled
    cell = F.coalesce(grid.encode_cell(F.col("res"), i, j), F.lit(-1).cast("bigint"))
    return staged.withColumn("cell", cell).drop("_fi", "_fj")


def _parent_state(acc):
    pi, pj = grid.parent_ij(acc["i"], acc["j"], acc["res"])
    return pi, pj, acc["res"] - 1


def _start_state(cell: Column) -> Column:
    return F.struct(grid.cell_i(cell).alias("i"), grid.cell_j(cell).alias("j"), grid.cell_res(cell).alias("res"))


def _steps(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def with_ancestor(df: DataFrame, cell: str, steps_col, out: str, max_steps: int = 2) -> DataFrame:
    """Adds ``out``: the ancestor ``steps_col`` (0 to ``max_steps``) levels above ``cell``.

    The steps are unrolled into one staged projection each, so the work is
    code-generated arithmetic rather than an interpreted accumulator.
    """
    steps = steps_col if not isinstance(steps_col, str) else F.col(steps_col)
    cur = df.withColumn("_st", steps).withColumn("_ai", grid.cell_i(F.col(cell))) \
        .withColumn("_aj", grid.cell_j(F.col(cell))).withColumn("_ar", grid.cell_res(F.col(cell)))
    for k in range(max_steps):
        pi, pj = grid.parent_ij(F.col("_ai"), F.col("_aj"), F.col("_ar"))
        go = F.col("_st") > k
        cur = cur.select(*[c for c in cur.columns if c not in ("_ai", "_aj", "_ar")],
                         F.when(go, pi).otherwise(F.col("_ai")).alias("_ai"),
                         F.when(go, pj).otherwise(F.col("_aj")).alias("_aj"),
                         F.when(go, F.col("_ar") - 1).otherwise(F.col("_ar")).alias("_ar"))
    # a non-nullable key (-1 never names a cell): otherwise the optimizer infers
    # isnotnull(key) for the join and pushes it below these projections, inlining
    # the whole index-and-parent arithmetic into one oversized filter expression
    anc = F.coalesce(grid.encode_cell(F.col("_ar"), F.col("_ai"), F.col("_aj")), F.lit(-1).cast("bigint"))
    return cur.withColumn(out, anc).drop("_st", "_ai", "_aj", "_ar")


def ancestor_chain(cell: Column, min_res: int = 2) -> Column:
    """All ancestors of ``cell`` down to ``min_res``: array<struct<parent_res, parent>>."""
    chain_type = "array<struct<parent_res:int,parent:bigint>>"
    init = F.struct(grid.cell_i(cell).alias("i"), grid.cell_j(cell).alias("j"),
                    grid.cell_res(cell).alias("res"), F.array().cast(chain_type).alias("chain"))

    def step(acc, _k):
        pi, pj, pres = _parent_state(acc)
        link = F.struct(pres.cast("int").alias("parent_res"), grid.encode_cell(pres, pi, pj).alias("parent"))
        return F.struct(pi.alias("i"), pj.alias("j"), pres.alias("res"),
                        F.concat(acc["chain"], F.array(link)).alias("chain"))

    return F.aggregate(_steps(grid.cell_res(cell) - F.lit(min_res)), init, step)["chain"]


def cell_parents(cells: DataFrame, cell: str = "cell", min_res: int = 2) -> DataFrame:
    """Every ancestor of each cell down to ``min_res``: (cell, parent_res, parent)."""
    distinct = cells.select(cell).distinct()
    return (distinct.select(cell, F.explode(ancestor_chain(F.col(cell), min_res)).alias("_p"))
            .select(cell, F.col("_p.parent_res").alias("parent_res"), F.col("_p.parent").alias("parent")))


def cell_polygons(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Hexagon of each distinct cell: cell, res, cx, cy, ring (closed, CCW), area_m2."""
    base = cells.select(cell).distinct().withColumn("res", grid.cell_res(F.col(cell)))
    cx, cy = grid.cell_centre(F.col("res"), grid.cell_i(F.col(cell)).cast("double"),
                              grid.cell_j(F.col(cell)).cast("double"))
    staged = base.withColumn("cx", cx).withColumn("cy", cy)
    return staged.select(cell, "res", "cx", "cy",
                         grid.hexagon_ring(F.col("cx"), F.col("cy"), F.col("res")).alias("ring"),
                         grid.area_col(F.col("res")).alias("area_m2"))


def cell_bounds(indexed: DataFrame, lo: float = 0.05, hi: float = 0.95,
                value: str = "price_m2", max_res: int | None = None) -> DataFrame:
    """Exact interpolated quantiles per cell: res, cell, n, p5, p95.

    Counting (cell, price) first bounds the percentile state of a cell by its
    distinct prices; ``percentile`` with a frequency is exact (not sketched).
    """
    src = indexed if max_res is None else indexed.where(F.col("res") <= max_res)
    return bounds_of_counts(src.groupBy("res", "cell", value).agg(F.count(F.lit(1)).alias("sales")), lo, hi, value)


def bounds_of_counts(counts: DataFrame, lo: float = 0.05, hi: float = 0.95, value: str = "price_m2") -> DataFrame:
    """As ``cell_bounds``, from rows that stand for ``sales`` sales each."""
    return (counts.groupBy("res", "cell")
            .agg(F.sum("sales").cast("bigint").alias("n"),
                 F.percentile(F.col(value).cast("double"), [lo, hi], F.col("sales")).alias("_q"))
            .select(F.col("res").cast("int").alias("res"), "cell", "n",
                    F.col("_q")[0].alias("p5"), F.col("_q")[1].alias("p95")))


def approx_cell_bounds(indexed: DataFrame, lo: float = 0.05, hi: float = 0.95,
                       value: str = "price_m2", accuracy: int = 10000) -> DataFrame:
    """Sketched quantiles per cell (rank error at most n/accuracy): res, cell, n, p5, p95."""
    return (indexed.groupBy("res", "cell")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.percentile_approx(F.col(value).cast("double"), [lo, hi], accuracy).alias("_q"))
            .select(F.col("res").cast("int").alias("res"), "cell", "n",
                    F.col("_q")[0].alias("p5"), F.col("_q")[1].alias("p95")))


def trim_outliers(indexed: DataFrame, bounds: DataFrame, up: int = 2, min_res: int = 2,
                  value: str = "price_m2", decimals: int = 6) -> DataFrame:
    """Keep (sale, res) rows whose price lies within the bounds of the ancestor ``up`` levels above.

    The ancestor is at ``max(min_res, res - up)``. Bounds are rounded to
    ``decimals`` so an interpolation one bit away from a tied price cannot flip
    the test. A row whose ancestor has no bounds is dropped.
    """
    steps = F.col("res") - F.greatest(F.lit(min_res), F.col("res") - F.lit(up))
    with_anc = with_ancestor(indexed, "cell", steps, "_anc", max_steps=up)
    b = bounds.where(F.col("res") <= max(RESOLUTIONS) - up) \
        .select(F.col("cell").alias("_anc"), F.round("p5", decimals).alias("_p5"),
                F.round("p95", decimals).alias("_p95"))
    kept = with_anc.join(b, (with_anc["_anc"] == b["_anc"])
                         & F.col(value).between(b["_p5"], b["_p95"]), "left_semi")
    return kept.drop("_anc")


def weighted_geomean(df: DataFrame, keys: list[str], value: str, weight: str,
                     out: str = "price_m2") -> DataFrame:
    """exp(Σ w·ln v / Σ w) per group; a NULL value adds no weight."""
    lw = F.when(F.col(value).isNotNull() & F.col(weight).isNotNull(), F.col(weight))
    return df.groupBy(*keys).agg(
        F.exp(F.try_divide(F.sum(F.col(weight) * F.log(F.col(value))), F.sum(lw))).alias(out),
        F.count(F.lit(1)).cast("bigint").alias("tx_count"))


def surface_values(trimmed: DataFrame, as_of: str | _dt.date, rate: float = 0.00095,
                   value: str = "price_m2", date_col: str = "transaction_date") -> DataFrame:
    """cell, property_type, price_m2 (weighted geometric mean), tx_count."""
    w = F.exp(F.lit(-rate) * F.datediff(as_of_date(as_of), F.col(date_col)))
    return weighted_geomean(trimmed.withColumn("_w", w), ["cell", "property_type"], value, "_w")


#: Day that stored weights count from. A mean's weights may share any factor, so it need not be the as-of date.
WEIGHT_DAY = _dt.date(2020, 1, 1)


def sale_counts(indexed: DataFrame, rate: float = 0.00095, value: str = "price_m2", date_col: str = "transaction_date") -> DataFrame:
    """res, cell, property_type, price, sales and their summed weight: all that bounds and values need."""
    w = F.exp(F.lit(-rate) * F.datediff(as_of_date(WEIGHT_DAY), F.col(date_col)))
    return indexed.groupBy("res", "cell", "property_type", value).agg(F.count(F.lit(1)).alias("sales"), F.sum(w).alias("weight"))


def values_of_counts(counts: DataFrame, value: str = "price_m2") -> DataFrame:
    """As ``surface_values``, from the rows of ``sale_counts``."""
    return counts.groupBy("cell", "property_type").agg(
        F.exp(F.try_divide(F.sum(F.col("weight") * F.log(value)), F.sum("weight"))).alias("price_m2"),
        F.sum("sales").cast("bigint").alias("tx_count"))
