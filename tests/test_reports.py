"""City prices over time, the order of the report, and sales without a parcel, on hand-written rows."""

from __future__ import annotations

import datetime as dt

from immogrid.operators.cities import city_report, price_history
from immogrid.operators.parcels import missing_parcels

SALES = "parcel_id string, price_m2 int, property_type string, transaction_date date"


def test_history_knows_only_earlier_sales(spark):
    day = dt.date
    sales = spark.createDataFrame([
        ("a", 1000, "Maison", day(2022, 1, 1)), ("a", 1000, "Maison", day(2022, 1, 1)), ("a", 4000, "Appartement", day(2022, 6, 1)),
        ("b", 1500, "Maison", day(2022, 12, 31)), ("a", 9000, "Maison", day(2023, 1, 2)), ("z", 1, "Maison", day(2022, 1, 1)), (None, 1, "Maison", day(2022, 1, 1))], SALES)
    members = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "b")], "city_id string, parcel_id string")
    got = price_history(sales, members, [day(2022, 1, 1), day(2023, 1, 1)])
    rows = {(r.as_of.year, r.city_id): (r.n_sales, r.price_all, r.price_maison, r.price_appartement, r.ratio_all) for r in got.collect()}
    assert rows == {(2022, "x"): (2, 1000, 1000, None, None), (2023, "x"): (2, 2750, 1500, 4000, 2.75), (2023, "y"): (1, 1500, 1500, None, None)}


def test_history_never_gathers_the_sales(spark, tmp_path):
    spark.createDataFrame([("a", 1000, "Maison", dt.date(2022, 1, 1))], SALES).write.parquet(f"{tmp_path}/sales")
    members = spark.createDataFrame([("x", "a")], "city_id string, parcel_id string")
    history = price_history(spark.read.parquet(f"{tmp_path}/sales"), members, [dt.date(2022, 1, 1)])
    # the files are small enough for Spark to broadcast them if it may
    assert "SortMergeJoin [parcel_id" in history._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in history.select("city_id", "n_sales", "price_all").collect()] == [("x", 1, 1000.0)]


def test_report_goes_by_population(spark):
    cities = spark.createDataFrame([("1", "B", 50), ("2", "A", 50), ("3", "C", 90), ("4", "D", None), ("5", "E", 70)], "id string, name string, population int")
    members = spark.createDataFrame([(k, f"p{k}") for k in "1234"], "city_id string, parcel_id string")
    sales = spark.createDataFrame([(f"p{k}", 1000 * int(k) + n, "Maison", dt.date(2025, 5, 5)) for k in "1234" for n in (0, 10, 50)], SALES)
    got = [tuple(r) for r in city_report(sales, members, cities).collect()]
    assert got == [("C", 90, 3010.0, 3010.0, None), ("A", 50, 2010.0, 2010.0, None), ("B", 50, 1010.0, 1010.0, None), ("D", None, 4010.0, 4010.0, None)]


def test_padded_sections_win_sales_back(spark):
    parcels = spark.createDataFrame([("011310000D0015",), ("01131000AB0001",), ("01131000AB0001",)], "id string")
    sales = spark.createDataFrame([(k,) for k in ("01131000AB0001", "01131000AB0001", "01131000D0015", "01131000E0015", "01131000AC0001", "97101000AB0001", None)],
                                  "parcel_id string")
    got = sorted(map(tuple, missing_parcels(sales, parcels).collect()), key=str)
    assert got == [("01131", 5, 2, 1, 2), ("97101", 1, 0, 0, 1), (None, 1, 0, 0, 1)]
