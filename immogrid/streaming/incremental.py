"""Update the stored price surface with a new sale file, without a full rebuild.

The result equals a full rebuild. What the surface needs to know of its sales is kept as counts
and summed weights by cell, property type and price, one stored table per batch of sales, so an
update indexes the new sales only. They change (a) the cells they fall in and (b) the percentile
bounds of the coarse cells (resolutions 2 to 6) that hold them. Bounds are computed anew for those
touched cells, values for cells that gained sales or whose trimming ancestor was touched; every
other stored row is kept as it is.

A batch's counts are stored last. Until then a stopped update can run again, as it starts from the
same counts, and from then on the same batch is not added again. The table of located sales stays
as the full build left it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import surface
from ..plans.surface import TRIM_MAX_RES, indexed_sales
from ..store import TableStore, list_dirs


def _counts_folder(store: TableStore) -> str:
    """Where the counts lie within the store; a new full build starts a new folder."""
    built = store.latest("located_sales")
    if built is None:
        raise FileNotFoundError(f"no stored surface under {store.root}")
    return "sale_counts/" + built.rstrip("/").rsplit("/run-", 1)[-1]


def _known_counts(store: TableStore, folder: str) -> DataFrame:
    """The counts of all sales added so far; those of the full build are made at the first update."""
    if not store.has(f"{folder}/first"):
        store.replace(surface.sale_counts(indexed_sales(store.read("located_sales"))), f"{folder}/first")
    names = [f"{folder}/{found.rstrip('/').rsplit('/', 1)[-1]}" for found in list_dirs(store.spark, store.table_dir(folder))]
    return reduce(DataFrame.unionByName, [store.read(name) for name in names if store.has(name)])


def update_surface(store: TableStore, new_located: DataFrame, batch: str, up: int = 2, min_res: int = 2) -> DataFrame:
    """Add located sales (with x, y) to the stored surface; returns the new stored cell values.

    ``batch`` names the sales, such as by their file; a batch that was added before changes nothing.
    """
    folder = _counts_folder(store)
    name = f"{folder}/batch-{hashlib.sha256(batch.encode()).hexdigest()[:16]}"
    old_values, old_bounds = store.read("cell_values"), store.read("cell_bounds")
    if store.has(name):
        return old_values
    known = _known_counts(store, folder)
    new = surface.sale_counts(indexed_sales(new_located)).persist()
    counts = known.unionByName(new)
    touched = new.where(F.col("res") <= TRIM_MAX_RES).select("cell").distinct()
    fresh_bounds = surface.bounds_of_counts(counts.where(F.col("res") <= TRIM_MAX_RES).join(touched, "cell", "left_semi"))
    bounds = store.replace(old_bounds.join(touched, "cell", "left_anti").unionByName(
        fresh_bounds.select(*old_bounds.columns)), "cell_bounds")
    steps = F.col("res") - F.greatest(F.lit(min_res), F.col("res") - F.lit(up))
    with_anc = surface.with_ancestor(counts.select("res", "cell").distinct(), "cell", steps, "_anc", max_steps=up)
    by_anc = with_anc.join(touched.withColumnRenamed("cell", "_anc"), "_anc", "left_semi").select("cell")
    changed = by_anc.unionByName(new.select("cell")).distinct().persist()
    rows = counts.join(changed, "cell", "left_semi")
    recomputed = surface.values_of_counts(surface.trim_outliers(rows, bounds))
    kept = old_values.join(changed, "cell", "left_anti")
    values = store.replace(kept.unionByName(recomputed.select(*old_values.columns)), "cell_values")
    store.replace(new, name)
    new.unpersist()
    changed.unpersist()
    return values
