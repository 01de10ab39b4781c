"""Helpers for comparing a job's rows with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["mutations", "cadastre", "boundaries", "places", "income_stats", "buildings", "building_parcels"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.sql(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def rows_of(pdf, columns, digits=6):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is not None and not isinstance(v, str) and _isnull(v)) else v, digits)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _isnull(v):
    try:
        import pandas as pd
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(spark_df, sql_pdf, digits=6):
    columns = list(spark_df.columns)
    left = rows_of(spark_df.toPandas(), columns, digits)
    right = rows_of(sql_pdf, columns, digits)
    assert len(left) == len(right), (len(left), len(right))
    assert left == right
