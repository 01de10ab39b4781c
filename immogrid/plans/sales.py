"""Sale-line jobs: typing, cleaning, data-quality counts and simple statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first_date
from ..functions.keys import parcel_key
from ..functions.numbers import parse_locale_int, ratio_half_even
from ..operators import cleaning
from ..operators.parcels import missing_parcels
from ..operators.surface import weighted_geomean
from ..sources import tables
from ..sources.archives import scan_zipped_csv
from ..store import TableStore, number_stored_rows
from . import AS_OF

log = logging.getLogger("immogrid")

NUMBER_COLUMNS = ["valeur_fonciere", "surface_reelle_bati", "surface_terrain", "nombre_pieces_principales"]


def parse_locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw number text of the four numeric sale columns with its integer value."""
    raw = tables.mutations(spark, tables_dir)
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in NUMBER_COLUMNS])).alias("_c"))
    distinct = stacked.select("_c.column", "_c.raw").where(F.col("raw").isNotNull()).distinct()
    return distinct.withColumn("value", parse_locale_int(F.col("raw")))


def parse_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-NULL sale-date text with its strict ``dd/MM/yyyy`` date."""
    raw = tables.mutations(spark, tables_dir).select(F.col("date_mutation").alias("raw"))
    distinct = raw.where(F.col("raw").isNotNull()).distinct()
    return distinct.withColumn("transaction_date", parse_day_first_date(F.col("raw")))


def sale_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (price text, built-area text) pairs with price_eur, built_area_m2 and price_m2."""
    pairs = tables.mutations(spark, tables_dir).select("valeur_fonciere", "surface_reelle_bati").distinct()
    typed = pairs.withColumn("price_eur", parse_locale_int(F.col("valeur_fonciere"))) \
        .withColumn("built_area_m2", parse_locale_int(F.col("surface_reelle_bati")))
    return typed.withColumn("price_m2", ratio_half_even(F.col("price_eur"), F.col("built_area_m2")).cast("int"))


KEY_PARTS = ["code_departement", "code_commune", "prefixe_de_section", "section", "no_plan"]


def build_parcel_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct combinations of the five cadastral code parts with their parcel key."""
    parts = tables.mutations(spark, tables_dir).select(*KEY_PARTS).distinct()
    return parts.withColumn("parcel_id", parcel_key(*[F.col(c) for c in KEY_PARTS]))


def transactions_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, id-numbered sales, not stored."""
    return cleaning.load_transactions(tables.mutations(spark, tables_dir))


def load_transactions(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean every sale line and replace the stored ``transactions`` table; prints the kept count."""
    return store_transactions(cleaning.clean_sales(tables.mutations(spark, tables_dir)), store)


def load_archives(spark: SparkSession, pattern: str, store: TableStore | None = None) -> DataFrame:
    """The same from the yearly ZIP archives that match ``pattern``, each sale with its ``source_file``."""
    # a task reads a whole archive; what it reads is dealt out, so that all tasks share the parsing
    kept = cleaning.clean_sales(scan_zipped_csv(spark, pattern).hint("rebalance"), keep=("source_file",))
    return store_transactions(kept, store)


def store_transactions(cleaned: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Replace the stored transactions by cleaned sales, which are stored first and then numbered, so each is parsed once."""
    store = store or TableStore(cleaned.sparkSession)
    stored = store.replace(number_stored_rows(store.replace(cleaned, "cleaned_sales"), "transaction_id"), "transactions")
    print(f"transactions: {stored.count()} rows kept")
    return stored


def sale_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each cleaning rule, and lines kept."""
    return cleaning.rejection_counts(tables.mutations(spark, tables_dir))


def sales_without_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune, how many cleaned sales find no parcel, and how many of these a padded section code would win back."""
    parcels = tables.cadastre(spark, tables_dir).where((F.col("type_objet") == "parcelles") & (F.col("geom_srid") == 2154))
    return missing_parcels(cleaning.clean_sales(tables.mutations(spark, tables_dir)), parcels)


def recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales strictly younger than 365 days at the as-of date."""
    return cleaning.recent_sales(transactions_frame(spark, tables_dir), AS_OF, 365)


def decay_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales with their age in days and exponential recency weight."""
    return cleaning.decay_weights(transactions_frame(spark, tables_dir), AS_OF)


def commune_weighted_geomean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency-weighted geometric mean price per m² per commune and property type."""
    sales = cleaning.decay_weights(cleaning.clean_sales(tables.mutations(spark, tables_dir)), AS_OF)
    sales = sales.where(F.col("parcel_id").isNotNull()).withColumn("commune", F.substring("parcel_id", 1, 5))
    return weighted_geomean(sales, ["commune", "property_type"], "price_m2", "weight")


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)
# Plain SQL over the raw tables registered as views under their own names; the
# test suite compares each job above with the statement of the same purpose.

#: Decimal-comma text to a rounded integer, as a DuckDB expression template.
_SQL_INT = ("try_cast(round(try_cast(replace(regexp_replace({c}, '[^0-9,]', '', 'g'), ',', '.') "
            "AS DECIMAL(38,18)), 0) AS INTEGER)")
_SQL_DATE = ("CASE WHEN regexp_full_match(date_mutation, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
             "THEN try_strptime(date_mutation, '%d/%m/%Y')::DATE END")
_SQL_HALF_EVEN = ("CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL "
                  "ELSE ({n} // {d}) + CASE WHEN 2 * ({n} % {d}) > {d} "
                  "OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) THEN 1 ELSE 0 END END")
_SQL_KEY = ("lpad(code_departement, 2, '0') || lpad(code_commune, 3, '0') "
            "|| lpad(coalesce(prefixe_de_section, '000'), 3, '0') || upper(trim(section)) "
            "|| lpad(trim(no_plan), 4, '0')")

LOCALE_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", {c} AS raw, {_SQL_INT.format(c=c)} AS value "
    f"FROM mutations WHERE {c} IS NOT NULL" for c in NUMBER_COLUMNS)

SALE_DATES_SQL = (f"SELECT raw, transaction_date FROM (SELECT DISTINCT date_mutation, {_SQL_DATE} AS transaction_date, "
                  "date_mutation AS raw FROM mutations WHERE date_mutation IS NOT NULL)")

SALE_MEASURES_SQL = f"""
WITH p AS (SELECT DISTINCT valeur_fonciere, surface_reelle_bati FROM mutations),
t AS (SELECT *, {_SQL_INT.format(c='valeur_fonciere')}::BIGINT AS pe,
             {_SQL_INT.format(c='surface_reelle_bati')}::BIGINT AS ba FROM p)
SELECT valeur_fonciere, surface_reelle_bati, pe::INTEGER AS price_eur, ba::INTEGER AS built_area_m2,
       ({_SQL_HALF_EVEN.format(n='pe', d='ba')})::INTEGER AS price_m2 FROM t
"""

PARCEL_KEYS_SQL = (f"SELECT *, {_SQL_KEY} AS parcel_id FROM (SELECT DISTINCT code_departement, code_commune, "
                   "prefixe_de_section, section, no_plan FROM mutations)")

#: Typed sale lines with one flag per failed rule (shared by the statements below).
TYPED_SALES_SQL = f"""
WITH t0 AS (
  SELECT *, {_SQL_KEY} AS parcel_id, {_SQL_DATE} AS transaction_date,
         {_SQL_INT.format(c='valeur_fonciere')}::BIGINT AS pe,
         {_SQL_INT.format(c='surface_reelle_bati')}::BIGINT AS ba,
         {_SQL_INT.format(c='surface_terrain')} AS land_area_m2,
         {_SQL_INT.format(c='nombre_pieces_principales')} AS main_rooms,
         type_local AS property_type
  FROM mutations),
t AS (
  SELECT *, pe::INTEGER AS price_eur, ba::INTEGER AS built_area_m2,
         ({_SQL_HALF_EVEN.format(n='pe', d='ba')})::INTEGER AS price_m2 FROM t0),
f AS (
  SELECT *,
    coalesce(nature_mutation = 'Vente', false) = false AS r_nature,
    transaction_date IS NULL AS r_date,
    code_departement IS NULL AS r_departement,
    commune IS NULL AS r_commune_name,
    code_postal IS NULL AS r_postcode,
    coalesce(price_eur BETWEEN 10000 AND 10000000, false) = false AS r_price,
    coalesce(price_m2 BETWEEN 100 AND 50000, false) = false AS r_price_m2,
    coalesce(property_type IN ('Maison', 'Appartement'), false) = false AS r_property_type,
    coalesce(main_rooms BETWEEN 1 AND 10, false) = false AS r_rooms,
    (lot1 IS NULL OR lot2 IS NOT NULL) AS r_lots
  FROM t)
"""

_RULES = ["nature", "date", "departement", "commune_name", "postcode", "price", "price_m2",
          "property_type", "rooms", "lots"]
_KEPT = " AND ".join(f"NOT r_{r}" for r in _RULES)

REJECTION_COUNTS_SQL = TYPED_SALES_SQL + " UNION ALL ".join(
    [f"SELECT '{r}' AS rule, count(*) FILTER (WHERE r_{r})::BIGINT AS lines FROM f" for r in _RULES]
    + [f"SELECT 'kept' AS rule, count(*) FILTER (WHERE {_KEPT})::BIGINT AS lines FROM f"])

KEPT_SALES_SQL = TYPED_SALES_SQL + f"""
, kept AS (SELECT parcel_id, transaction_date, price_eur, price_m2, built_area_m2, land_area_m2,
                  main_rooms, property_type FROM f WHERE {_KEPT})
"""

COMMUNE_GEOMEAN_SQL = KEPT_SALES_SQL + """
, w AS (SELECT substr(parcel_id, 1, 5) AS commune, property_type, price_m2,
               exp(-0.00095 * date_diff('day', transaction_date, DATE '2026-01-01')) AS w
        FROM kept WHERE parcel_id IS NOT NULL)
SELECT commune, property_type, exp(sum(w * ln(price_m2)) / sum(w)) AS price_m2, count(*)::BIGINT AS tx_count
FROM w GROUP BY ALL
"""
