"""Typing and cleaning of raw sale lines.

``type_sales`` turns the text columns of a sale line into typed measures and a
parcel key; ``clean_sales`` keeps plausible single-lot dwelling sales. Rules on
raw columns are checked before anything is parsed, and Catalyst pushes their
NULL checks into the Parquet reader.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first_date
from ..functions.keys import parcel_key
from ..functions.numbers import parse_locale_int, ratio_half_even

#: Columns of the cleaned transactions table.
TRANSACTION_COLUMNS = [
    "transaction_id", "parcel_id", "transaction_date", "price_eur", "price_m2",
    "built_area_m2", "land_area_m2", "main_rooms", "property_type",
]


@dataclass(frozen=True)
class CleaningRules:
    """Plausibility limits of a retained sale; ranges are inclusive."""

    nature: str = "Vente"
    price_eur: tuple[int, int] = (10_000, 10_000_000)
    price_m2: tuple[int, int] = (100, 50_000)
    property_types: tuple[str, ...] = ("Maison", "Appartement")
    main_rooms: tuple[int, int] = (1, 10)
    date_format: str = "dd/MM/yyyy"
    pad_section: bool = False


def type_sales(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Typed measures, date and parcel key of every raw line; no row is dropped.

    The parsed values come from a generator, so that filters on them don't parse the text again for
    each comparison.
    """
    parsed = F.struct(
        parcel_key(F.col("code_departement"), F.col("code_commune"), F.col("prefixe_de_section"),
                   F.col("section"), F.col("no_plan"), rules.pad_section).alias("parcel_id"),
        parse_day_first_date(F.col("date_mutation"), rules.date_format).alias("transaction_date"),
        parse_locale_int(F.col("valeur_fonciere")).alias("price_eur"),
        parse_locale_int(F.col("surface_reelle_bati")).alias("built_area_m2"),
        parse_locale_int(F.col("surface_terrain")).alias("land_area_m2"),
        parse_locale_int(F.col("nombre_pieces_principales")).alias("main_rooms"))
    return raw.select("*", F.inline(F.array(parsed)), F.col("type_local").alias("property_type")) \
        .withColumn("price_m2", ratio_half_even(F.col("price_eur"), F.col("built_area_m2")).cast("int"))


def _between(col: Column, bounds: tuple[int, int]) -> Column:
    # NULL fails: coalesce the three-valued result to false
    return F.coalesce(col.between(bounds[0], bounds[1]), F.lit(False))


def rule_checks(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """One boolean column per cleaning rule, true when the line fails it."""
    return {
        "nature": ~F.coalesce(F.col("nature_mutation") == rules.nature, F.lit(False)),
        "date": F.col("transaction_date").isNull(),
        "departement": F.col("code_departement").isNull(),
        "commune_name": F.col("commune").isNull(),
        "postcode": F.col("code_postal").isNull(),
        "price": ~_between(F.col("price_eur"), rules.price_eur),
        "price_m2": ~_between(F.col("price_m2"), rules.price_m2),
        "property_type": ~F.coalesce(F.col("property_type").isin(*rules.property_types), F.lit(False)),
        "rooms": ~_between(F.col("main_rooms"), rules.main_rooms),
        "lots": F.col("lot1").isNull() | F.col("lot2").isNotNull(),
    }


def passes_all(rules: CleaningRules = CleaningRules()) -> Column:
    cond = F.lit(True)
    for failed in rule_checks(rules).values():
        cond = cond & ~failed
    return cond


def clean_sales(raw: DataFrame, rules: CleaningRules = CleaningRules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept sale lines with their typed columns (no ids yet) and the raw ones in ``keep``. Repeated lines stay."""
    typed = type_sales(raw, rules)
    return typed.where(passes_all(rules)).select(*TRANSACTION_COLUMNS[1:], *keep)


def assign_row_ids(df: DataFrame, id_col: str = "transaction_id", start: int = 1) -> DataFrame:
    """Dense ids ``start..start+n-1`` without a single-partition window.

    Each row gets its partition number and its position inside the partition
    from ``monotonically_increasing_id``; the per-partition counts (one row per
    input partition, so their size is bounded by the partition count, never by
    the data) are turned into offsets and broadcast back. ``df`` must produce
    the same partitions when evaluated twice, which a Parquet scan followed by
    narrow operators does.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftrightunsigned(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    ided = tagged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns if c != id_col]
    return ided.select((F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint").alias(id_col), *cols)


def load_transactions(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The transactions table: cleaned sales with dense ids from 1."""
    return assign_row_ids(clean_sales(raw, rules)).select(*TRANSACTION_COLUMNS)


def rejection_counts(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Lines failing each rule (a line can fail several) and lines kept: (rule, lines).

    One pass with one partial aggregate per task; the final merge handles one
    row per task.
    """
    typed = type_sales(raw, rules)
    checks = rule_checks(rules)
    aggs = [F.sum(F.when(c, 1).otherwise(0)).cast("bigint").alias(name) for name, c in checks.items()]
    aggs.append(F.sum(F.when(passes_all(rules), 1).otherwise(0)).cast("bigint").alias("kept"))
    wide = typed.agg(*aggs)
    names = list(checks) + ["kept"]
    stack = "stack({n}, {pairs}) as (rule, lines)".format(
        n=len(names), pairs=", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names))
    return wide.selectExpr(stack)


def as_of_date(as_of: str | _dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def recent_sales(sales: DataFrame, as_of: str | _dt.date, days: int = 365,
                 date_col: str = "transaction_date") -> DataFrame:
    """Sales strictly younger than ``days`` at ``as_of``; future dates pass.

    Written as a comparison of the date column with a literal so that it is
    pushed into a Parquet scan of stored transactions.
    """
    d = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    return sales.where(F.col(date_col) > F.lit(d - _dt.timedelta(days=days)))


def decay_weights(sales: DataFrame, as_of: str | _dt.date, rate: float = 0.00095,
                  date_col: str = "transaction_date") -> DataFrame:
    """Adds ``age_days`` and ``weight = exp(-rate * age_days)``."""
    age = F.datediff(as_of_date(as_of), F.col(date_col))
    return sales.withColumn("age_days", age).withColumn("weight", F.exp(F.lit(-rate) * F.col("age_days")))
