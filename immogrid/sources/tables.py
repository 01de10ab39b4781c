"""The raw input tables, read from a folder of Parquet files.

Each input is one Parquet dataset named after the table. Readers only name the
table; column pruning and filter pushdown are left to Catalyst, so callers
should select and filter before anything opaque such as an Arrow UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Raw sale-line columns, in file order. All are text.
MUTATION_COLUMNS = [
    "source_file", "date_mutation", "nature_mutation", "valeur_fonciere", "no_voie", "voie",
    "code_postal", "commune", "code_departement", "code_commune", "prefixe_de_section",
    "section", "no_plan", "lot1", "lot2", "nombre_lots", "type_local",
    "surface_reelle_bati", "surface_terrain", "nombre_pieces_principales",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Splits that a table has at least before its rows are parsed or decoded.
LEAST_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """``df`` in some splits at least, so that costly parsing doesn't run in one task.

    Only a table of a few file splits is dealt anew, on a cluster of any size; filters and
    column pruning still reach the scan below.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, LEAST_SPLITS)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "mutations"))


def cadastre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "cadastre"))


def cadastre_kind(spark: SparkSession, tables_dir: str, kind: str, srid: int | None = 2154) -> DataFrame:
    """Rows of one object kind (``parcelles``, ``sections``, ``communes``) in one SRID.

    Both predicates reach the Parquet scan as pushed filters.
    """
    df = cadastre(spark, tables_dir).where(F.col("type_objet") == kind)
    if srid is not None:
        df = df.where(F.col("geom_srid") == srid)
    return df


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "boundaries"))


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places")


def income_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "income_stats")


def buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "buildings")


def building_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "building_parcels")
