"""GeoPackage (SQLite) feature layers and attribute tables as a Spark data source.

A GeoPackage is one SQLite file, so it must sit on a file system every
executor can open as a local path (a shared mount). The reader plans one
partition per range of ``rowid`` values, so a large layer is read by many
tasks in parallel, each with its own read-only connection. Geometry blobs
(the GeoPackage header followed by WKB) decode to the nested coordinate type.

Use ``spark.read.format("geopackage").option("path", p).option("table", t).load()``
after ``register_geopackage(spark)``.
"""

from __future__ import annotations

import sqlite3
import struct

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.wkb import parse_wkb_polygonal

_SQLITE_TYPES = {"INTEGER": "bigint", "INT": "bigint", "REAL": "double", "DOUBLE": "double", "FLOAT": "double",
                 "TEXT": "string", "BOOLEAN": "boolean", "MEDIUMINT": "bigint", "SMALLINT": "bigint"}
_GEOM = "array<array<array<struct<x:double,y:double>>>>"
_GEOM_TYPES = {"GEOMETRY", "POLYGON", "MULTIPOLYGON", "POINT", "BLOB"}


def gpkg_to_wkb(blob: bytes) -> bytes | None:
    """Strip the GeoPackage binary header (magic, flags, SRS id, envelope) off a geometry blob."""
    if blob is None or len(blob) < 8 or blob[:2] != b"GP":
        return None
    flags = blob[3]
    env_kind = (flags >> 1) & 0x07
    env_len = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get(env_kind)
    if env_len is None:
        return None
    return blob[8 + env_len:]


def decode_gpkg_geometry(blob):
    wkb = gpkg_to_wkb(blob)
    if wkb is None:
        return None
    try:
        parts = parse_wkb_polygonal(wkb)
    except (ValueError, struct.error, Exception):
        return None
    return [[[(float(flat[k]), float(flat[k + 1])) for k in range(0, len(flat), 2)] for flat in rings]
            for rings in parts]


def _geometry_columns(con, table: str) -> set[str]:
    try:
        rows = con.execute("SELECT column_name FROM gpkg_geometry_columns WHERE table_name = ?", (table,)).fetchall()
        return {r[0] for r in rows}
    except sqlite3.Error:
        return set()


class _Range(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class GeoPackageReader(DataSourceReader):
    def __init__(self, path: str, table: str, columns: list[tuple[str, str]], geoms: set[str], partitions: int):
        self.path, self.table, self.columns, self.geoms, self.n = path, table, columns, geoms, partitions

    def partitions(self):
        con = sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)
        try:
            lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        finally:
            con.close()
        if lo is None:
            return [_Range(0, -1)]
        step = max(1, (hi - lo + self.n) // self.n)
        return [_Range(s, min(hi, s + step - 1)) for s in range(lo, hi + 1, step)]

    def read(self, partition):
        con = sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)
        try:
            names = ", ".join(f'"{c}"' for c, _ in self.columns)
            cur = con.execute(f'SELECT {names} FROM "{self.table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid',
                              (partition.lo, partition.hi))
            for row in cur:
                yield tuple(decode_gpkg_geometry(v) if c in self.geoms else v
                            for (c, _), v in zip(self.columns, row))
        finally:
            con.close()


class GeoPackageSource(DataSource):
    """``format("geopackage")``: options ``path``, ``table`` and ``partitions`` (default 8)."""

    @classmethod
    def name(cls):
        return "geopackage"

    def _columns(self):
        path, table = self.options["path"], self.options["table"]
        con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
        try:
            info = con.execute(f'PRAGMA table_info("{table}")').fetchall()
            geoms = _geometry_columns(con, table)
        finally:
            con.close()
        cols = []
        for _cid, cname, ctype, *_rest in info:
            base = (ctype or "TEXT").upper().split("(")[0]
            if cname in geoms or base in _GEOM_TYPES - {"BLOB"}:
                cols.append((cname, _GEOM))
                geoms.add(cname)
            else:
                cols.append((cname, _SQLITE_TYPES.get(base, "string")))
        return cols, geoms

    def schema(self):
        cols, _ = self._columns()
        return ", ".join(f"`{c}` {t}" for c, t in cols)

    def reader(self, schema):
        cols, geoms = self._columns()
        return GeoPackageReader(self.options["path"], self.options["table"], cols, geoms,
                                int(self.options.get("partitions", 8)))


def register_geopackage(spark: SparkSession) -> None:
    from ..session_ship import ensure_shipped
    ensure_shipped(spark)
    spark.dataSource.register(GeoPackageSource)


def read_geopackage(spark: SparkSession, path: str, table: str, partitions: int = 8):
    register_geopackage(spark)
    return (spark.read.format("geopackage").option("path", path).option("table", table)
            .option("partitions", str(partitions)).load())
