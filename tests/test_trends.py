"""Price trends, accuracy figures and incremental updates, on rows made for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from immogrid.operators import trends
from immogrid.operators.enrich import latest_income
from immogrid.operators.cities import places_inside, top_cities
from immogrid.plans.surface import build_surface, cell_values_from
from immogrid.store import TableStore
from immogrid.streaming.incremental import update_surface


def test_index_compares_each_place_with_itself(spark):
    sales = [("Maison", 1, 2020, 1000)] * 5 + [("Maison", 2, 2020, 5000)] + [("Maison", 1, 2021, 1100)] \
        + [("Maison", 2, 2021, 5500)] * 9 + [("Maison", 3, 2021, 9)] + [("Maison", 1, 2023, 700), ("Maison", 1, 2024, 770)]
    rows = spark.createDataFrame([(t, c, dt.date(y, 6, 1), p) for t, c, y, p in sales],
                                 "property_type string, cell long, transaction_date date, price_m2 int")
    got = {r.year: (r.n_sales, r.n_cells, r.change and round(r.change, 9), round(r["index"], 6)) for r in trends.price_index(rows).collect()}
    assert got == {2020: (6, 0, None, 100), 2021: (11, 2, 0.1, 110), 2023: (1, 0, None, 100), 2024: (1, 1, 0.1, 110)}


def test_errors_count_sales_without_an_estimate(spark):
    cells = spark.createDataFrame([("p", 7, 70), ("p", 8, 80), ("q", 7, 71)], "parcel_id string, res int, cell long")
    values = spark.createDataFrame([(70, "Maison", 900.0), (80, "Maison", 1200.0), (70, "Appartement", 500.0)],
                                   "cell long, property_type string, price_m2 double")
    sales = spark.createDataFrame([("p", "01", "Maison", 1000), ("p", "01", "Maison", 1000), ("p", "01", "Maison", 2400),
                                   ("q", "01", "Maison", 5), ("q", "02", "Maison", 5)],
                                  "parcel_id string, departement string, property_type string, price_m2 int")
    got = trends.estimate_errors(sales, trends.finest_estimates(cells, values), ["departement", "property_type"]).collect()
    assert {r.departement: tuple(r)[2:] for r in got} == {"01": (4, 3, pytest.approx(0.2), pytest.approx(0.2)), "02": (1, 0, None, None)}


def test_weighted_median_takes_the_mean_at_exactly_half(spark):
    rows = spark.createDataFrame([("a", "Maison", 10, 1.0), ("a", "Maison", 20, 1.0), ("a", "Appartement", 30, 5.0), ("b", "Maison", 7, 0.5)],
                                 "city string, property_type string, price_m2 int, weight double")
    got = {r.city: tuple(r)[1:] for r in trends.weighted_medians(rows, "city").collect()}
    assert got == {"a": (30.0, 15.0, 30.0), "b": (7.0, 7.0, None)}


def test_a_sale_counts_once_for_each_energy_score(spark):
    sales = spark.createDataFrame([("p", "01", "Maison", 10), ("p", "01", "Maison", 20), ("q", "01", "Maison", 99)],
                                  "parcel_id string, departement string, property_type string, price_m2 int")
    buildings = spark.createDataFrame([("p", 3), ("p", 3), ("p", 6), ("r", 1)], "parcel_id string, energy_score int")
    assert {tuple(r)[2:] for r in trends.score_prices(sales, buildings).collect()} == {(3, 2, 15.0), (6, 2, 15.0)}


def test_drivers_are_those_of_a_fit_with_a_constant_for_each_group(spark):
    r = np.random.default_rng(3)
    homes = [(t, f"0100{r.integers(4)}000AB0001", dt.date(int(r.integers(2022, 2025)), 5, 1), int(r.integers(20, 200)), int(r.integers(1, 9)),
              int(r.integers(1900, 2020)), int(r.integers(7))) for t in ["Maison"] * 300 + ["Appartement"] * 5]
    level = {(c, y): r.uniform(6, 9) for c in "0123" for y in range(2022, 2025)}
    rows = [(*h, math.exp(level[h[1][4], h[2].year] - 0.2 * math.log(h[3]) + 0.03 * h[4] + 0.002 * h[5] + 0.01 * h[6] + r.normal(0, 0.1))) for h in homes]
    columns = "property_type string, parcel_id string, transaction_date date, built_area_m2 int, main_rooms int, construction_year int, energy_score int, price_m2 double"
    got = {(x.property_type, x.feature): (x.coefficient, x.std_error, x.n_sales) for x in trends.price_drivers(spark.createDataFrame(rows, columns)).collect()}
    own = [x for x in rows if x[0] == "Maison"]
    groups = sorted({(x[1][:5], x[2].year) for x in own})
    matrix = np.array([[math.log(x[3]), *x[4:7], *((x[1][:5], x[2].year) == g for g in groups)] for x in own])
    y = np.log([x[7] for x in own])
    fit = np.linalg.lstsq(matrix, y, rcond=None)[0]
    errors = np.sqrt(np.sum((y - matrix @ fit) ** 2) / (len(own) - matrix.shape[1]) * np.diag(np.linalg.inv(matrix.T @ matrix)))
    for k, feature in enumerate(trends.FEATURES):
        assert got["Maison", feature] == (pytest.approx(fit[k], rel=1e-6), pytest.approx(errors[k], rel=1e-6), 300)
        assert got["Appartement", feature] == (None, None, 5)
    assert trends.price_drivers(spark.createDataFrame([], columns)).count() == 0


def test_only_parcels_with_one_building_count(spark):
    features = spark.createDataFrame([("a", 1950, 3), ("b", None, 3), ("c", 1990, 6)], "building_id string, construction_year int, energy_score int")
    links = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("c", "q"), ("b", "r"), ("c", "s"), ("unknown", "t")],
                                  "batiment_groupe_id string, parcelle_id string")
    assert {tuple(x) for x in trends.single_buildings(features, links).collect()} == {("p", 1950, 3), ("s", 1990, 6)}


def test_withheld_income_leaves_the_one_before(spark):
    stats = spark.createDataFrame([("01001", "2020", 20000.0), ("01001", "2021", None), ("01002", "2020", 1.0), ("01002", "2021", 2.0)],
                                  "geo string, time_period string, obs_value double") \
        .withColumns({"unit_measure": F.lit("EUR_YR"), "geo_object": F.lit("COM"), "age_rf": F.lit("_T")})
    assert {tuple(r) for r in latest_income(stats).collect()} == {("01001", 20000.0), ("01002", 2.0)}


def test_top_cities_break_ties_and_leave_out_places_abroad(spark):
    square = [[[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]]]
    country = spark.createDataFrame([(square,)], "geom array<array<array<struct<x:double,y:double>>>>")
    rows = [("1", "B", 5, "FR", 1.0), ("2", "A", 5, "FR", 1.0), ("3", "C", None, "FR", 1.0), ("4", "D", 9, "FR", 11.0),
            ("5", "E", 9, "DE", 1.0), ("6", "F", 9, "FR", None), ("7", "G", 9, "FR", 10.0)]
    places = spark.createDataFrame(rows, "id string, name string, population int, country string, lon double") \
        .withColumns({"lat": F.lit(2.0), "subtype": F.lit("locality"), "class": F.lit("city")})
    assert [(r.rank, r.name) for r in top_cities(places_inside(places, country)).orderBy("rank").collect()] == [(1, "A"), (2, "B"), (3, "C")]


def test_sales_added_twice_or_after_a_stop_count_once(spark, tmp_path):
    def sales(first, last):
        return spark.createDataFrame([(f"p{k}", dt.date(2024, 1, 1 + k % 28), 1000 + 10 * (k % 37), "Maison", 650000.0 + 900 * (k % 11), 6860000.0)
                                      for k in range(first, last)],
                                     "parcel_id string, transaction_date date, price_m2 int, property_type string, x double, y double")

    def rows(df):
        return sorted((r.cell, r.property_type, round(r.price_m2, 6), r.tx_count) for r in df.collect())

    class Stopping(TableStore):
        """A store that fails when the counts of the new sales are to be written."""
        def write(self, df, name, partition_by=None):
            if "/batch-" in name:
                raise RuntimeError("stopped")
            return super().write(df, name, partition_by)

    store = TableStore(spark, str(tmp_path))
    build_surface(store, sales(0, 60))
    with pytest.raises(RuntimeError):
        update_surface(Stopping(spark, str(tmp_path)), sales(60, 90), "later")
    want = rows(cell_values_from(sales(0, 90)))
    for _ in range(2):
        assert rows(update_surface(store, sales(60, 90), "later")) == want
