"""The whole build, from raw tables to stored outputs, resumable after a stop.

Stages run in dependency order and each reads its inputs from the stored
outputs of earlier stages, never from their plans, so a restarted build redoes
only the stages whose stored output is missing or incomplete (no ``_SUCCESS``
marker). The first failing stage stops the build. Outputs live under one
folder per build, named from a fingerprint of the input files, and each is
replaced whole through ``TableStore``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ..operators import cities as city_ops
from ..operators import tiles
from ..operators.cleaning import CleaningRules, clean_sales, recent_sales
from ..operators.layers import LEVEL_RESOLUTION, price_layers
from ..operators.parcels import prepare_parcels
from ..operators.surface import RESOLUTIONS
from ..session import shared_dir
from ..sources import tables
from ..sources.files import glob_files
from ..sources.layers import read_layer, write_layer
from ..store import TableStore, new_run_id
from . import AS_OF
from .areas import areas_frame, read_boundary_files
from .cities import parcels_sold_near, print_report, top_cities
from .sales import load_archives, store_transactions
from .surface import SALE_COLUMNS, located_points, parcels_2154, store_bounds, store_cell_values

#: The stages that priced layers need. Sales are cleaned on the way where no transactions are stored.
LAYER_STAGES = ["areas", "located_sales", "cell_bounds", "cell_values", "price_layers"]
OUTPUTS = ["transactions", "parcels", "areas", "cell_values", "price_layers", "tiles", "city_report"]
INPUTS = ["mutations", "cadastre", "boundaries", "places"]


class PublishedFiles(NamedTuple):
    """Sales and boundaries as they are published; each is a path or a pattern."""

    archives: str
    country: str
    regions: str
    departments: str
    postcodes: str


def input_fingerprint(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, files: PublishedFiles | None = None) -> str:
    """Hash of the as-of date, the rules and levels of the build, and the input files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(repr((as_of, CleaningRules(), RESOLUTIONS, LEVEL_RESOLUTION, tiles.ZOOM_BANDS)).encode())
    read = [name for name in INPUTS if not files or name not in ("mutations", "boundaries")]
    for pattern in [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in read] + list(files or ()):
        for f in glob_files(spark, pattern):
            p = jvm.org.apache.hadoop.fs.Path(f)
            st = p.getFileSystem(conf).getFileStatus(p)
            h.update(f"{f}|{st.getLen()}|{st.getModificationTime()}\n".encode())
    return h.hexdigest()[:16]


def _layers_in(store: TableStore) -> DataFrame:
    return read_layer(store.spark, store.latest("price_layers")).drop("xmin", "ymin", "xmax", "ymax")


def _stages(spark: SparkSession, tables_dir: str, store: TableStore, as_of: dt.date, files: PublishedFiles | None):
    def transactions():
        if files:
            return load_archives(spark, files.archives, store)
        store_transactions(clean_sales(tables.mutations(spark, tables_dir)), store)

    def parcels():
        store.replace(prepare_parcels(parcels_2154(spark, tables_dir)), "parcels")

    def areas():
        boundaries = read_boundary_files(spark, *files[1:]) if files else None
        store.replace(areas_frame(spark, tables_dir, boundaries), "areas", partition_by=["level"])

    def located_sales():
        # read twice: for the parcels that carry a sale, and for the sales
        cleaned = store.read("transactions") if store.has("transactions") \
            else clean_sales(tables.mutations(spark, tables_dir)).select(*SALE_COLUMNS).persist()
        store.replace(located_points(spark, tables_dir, cleaned), "located_sales")
        cleaned.unpersist()

    def layers():
        priced = price_layers(store.read("areas"), store.read("cell_values"))
        folder = f"{store.table_dir('price_layers')}/run-{new_run_id()}"
        write_layer(priced, folder, partition_by=["level"])

    def zoom_layers():
        store.replace(tiles.zoom_layers(_layers_in(store)), "zoom_layers")

    def tile_stage():
        store.replace(tiles.tile_pyramid(store.read("zoom_layers")), "tiles", partition_by=["z"])

    def report():
        cities = top_cities(spark, tables_dir).cache()
        recent = recent_sales(store.read("transactions"), as_of, 365).select("parcel_id", "price_m2", "property_type")
        members = parcels_sold_near(spark, tables_dir, cities, recent)
        print_report(store.replace(city_ops.city_report(recent, members, cities), "city_report"))

    return [("transactions", transactions), ("parcels", parcels), ("areas", areas),
            ("located_sales", located_sales), ("cell_bounds", lambda: store_bounds(store)),
            ("cell_values", lambda: store_cell_values(store, as_of)), ("price_layers", layers),
            ("zoom_layers", zoom_layers), ("tiles", tile_stage), ("city_report", report)]


def run_build(spark: SparkSession, tables_dir: str, root: str | None = None,
              build_id: str | None = None, only: list[str] | None = None, as_of: dt.date = AS_OF,
              files: PublishedFiles | None = None) -> tuple[TableStore, list[str]]:
    """Run (or resume) the build for the date ``as_of``, or the stages named in ``only``; returns the store and the stages that ran now.

    ``files`` stand in for the tables of sales and boundaries, if given.
    """
    build_id = build_id or input_fingerprint(spark, tables_dir, as_of, files)
    store = TableStore(spark, f"{(root or shared_dir(spark) + '/builds').rstrip('/')}/{build_id}")
    ran = []
    for name, stage in _stages(spark, tables_dir, store, as_of, files):
        if store.has(name) or (only is not None and name not in only):
            continue
        stage()
        ran.append(name)
    return store, ran


def stored_price_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priced layers of the stored build of these tables; what the build still lacks for them is built first."""
    store, _ran = run_build(spark, tables_dir, only=LAYER_STAGES)
    return _layers_in(store)


def stored_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price surface of the stored build of these tables, built first where it is missing."""
    store, _ran = run_build(spark, tables_dir, only=["located_sales", "cell_bounds", "cell_values"])
    return store.read("cell_values")


def output_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """(output, rows): the row count of every stored output, read from its Parquet files."""
    counts = [(name, store.read(name).count()) for name in OUTPUTS]
    return spark.createDataFrame(counts, "output string, rows bigint")


def rebuild_all(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Build (or resume) everything for the date ``as_of`` and return the stored row count of each output."""
    store, _ran = run_build(spark, tables_dir, as_of=as_of)
    return output_counts(spark, store)


def files_to_map(spark: SparkSession, tables_dir: str, files: PublishedFiles, root: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Build (or resume) the map from published files, with the cadastre and places in ``tables_dir``; what each tile shows."""
    store, _ran = run_build(spark, tables_dir, root, as_of=as_of, files=files)
    return tiles.tile_areas(store.read("tiles"), store.read("zoom_layers"))
