"""Sale-line typing and cleaning, against worked examples and plain SQL of the same result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immogrid.functions.dates import parse_day_first_date
from immogrid.functions.keys import parcel_key
from immogrid.functions.numbers import parse_locale_int, ratio_half_even
from immogrid.operators import cleaning
from immogrid.plans import sales
from immogrid.sources.tables import MUTATION_COLUMNS

from sqlcheck import assert_same_rows, duck


def test_locale_numbers_examples(spark):
    df = spark.createDataFrame([(v,) for v in ["12,50", "12,49", "1 234 567,00", "1234.5", "", "1,2", "1,2,3",
                                                "2147483647", "2147483648", None]], "s string")
    got = [r.v for r in df.select(parse_locale_int(F.col("s")).alias("v")).collect()]
    assert got == [13, 12, 1234567, 12345, None, 1, None, 2147483647, None, None]


def test_half_even_ratio(spark):
    df = spark.createDataFrame([(10050, 100), (10150, 100), (10000, 0), (7, 2), (9, 2), (None, 3)], "n int, d int")
    got = [r.q for r in df.select(ratio_half_even(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [100, 102, None, 4, 4, None]


def test_day_first_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["23/02/2024", "31/02/2023", "2024-02-23", "1/2/2023", "",
                                                "12/03/2094"]], "s string")
    got = [r.d for r in df.select(parse_day_first_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 23), None, None, None, None, dt.date(2094, 3, 12)]


def test_parcel_key(spark):
    df = spark.createDataFrame([("1", "53", None, "ab ", "42"), ("971", "1", "12", "C", "7"),
                                ("2A", "5", None, None, "1")], "d string, c string, p string, s string, n string")
    got = [r.k for r in df.select(parcel_key(*[F.col(c) for c in "dcpsn"]).alias("k")).collect()]
    assert got == ["01053000AB0042", "97001012C0007", None]


def test_each_text_is_parsed_once(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in MUTATION_COLUMNS))
    plan = cleaning.clean_sales(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(valeur_fonciere") == 1
    assert plan.count("regexp_replace(surface_reelle_bati") == 1


def test_recent_and_decay(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(2027, 1, 1),),
                                (dt.date(2024, 1, 2),)], "transaction_date date")
    kept = sorted(r[0] for r in cleaning.recent_sales(df, "2026-01-01").collect())
    assert kept == [dt.date(2025, 1, 2), dt.date(2027, 1, 1)]
    w = cleaning.decay_weights(df, "2026-01-01").where(F.col("age_days") == 730).first()
    assert w.weight == pytest.approx(0.499824, abs=1e-6)


def test_row_ids_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 13).alias("v"))
    ids = sorted(r[0] for r in cleaning.assign_row_ids(df, "rid").select("rid").collect())
    assert ids == list(range(1, 1001))


@pytest.mark.parametrize("name,sql", [
    ("parse_locale_numbers", sales.LOCALE_NUMBERS_SQL),
    ("parse_sale_dates", sales.SALE_DATES_SQL),
    ("sale_measures", sales.SALE_MEASURES_SQL),
    ("build_parcel_keys", sales.PARCEL_KEYS_SQL),
    ("sale_rejection_counts", sales.REJECTION_COUNTS_SQL),
    ("commune_weighted_geomean", sales.COMMUNE_GEOMEAN_SQL),
])
def test_sales_jobs_match_sql(spark, odd_dir, small_dir, name, sql):
    for folder in (odd_dir, small_dir):
        assert_same_rows(getattr(sales, name)(spark, folder), duck(folder, sql))


def test_load_transactions_matches_sql(spark, odd_dir):
    got = sales.load_transactions(spark, odd_dir)
    ids = [r[0] for r in got.select("transaction_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    want = duck(odd_dir, sales.KEPT_SALES_SQL + " SELECT * FROM kept")
    assert_same_rows(got.drop("transaction_id"), want)
