"""Jobs against plain SQL of the same result, and plan shapes that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from immogrid.functions.projection import reproject
from immogrid.functions.types import GEOMETRY
from immogrid.operators.enrich import building_features, commune_income, link_buildings
from immogrid.operators.estimate import area_parts, overlap_weights
from immogrid.operators.layers import price_changes, price_layers
from immogrid.plans import cities, surface
from immogrid.sources import tables
from immogrid.sources.delimited import scan_csv_by_name
from immogrid.streaming.sales_stream import RAW_SCHEMA, start_sales_stream

from sqlcheck import assert_same_rows, duck


def test_department_medians_match_sql(spark, odd_dir):
    assert_same_rows(surface.department_medians(spark, odd_dir), duck(odd_dir, surface.DEPARTMENT_MEDIANS_SQL))


def test_income_keeps_yearly_medians_of_communes(spark):
    rows = spark.createDataFrame([
        ("01001", "COM", "2021", "EUR_YR", "_T", 21000.0), ("01001", "COM", "2021", "PC", "_T", 12.0),
        ("01001", "COM", "2021", "EUR_YR", "Y15T29", 15000.0), ("01002", "COM", "2021", "EUR_YR", "_T", None),
        ("01", "DEP", "2021", "EUR_YR", "_T", 22000.0), ("75101", "ARM", "2021", "EUR_YR", "_T", 30000.0)],
        "geo string, geo_object string, time_period string, unit_measure string, age_rf string, obs_value double")
    assert [tuple(r) for r in commune_income(rows).collect()] == [("01001", 21000.0)]


def test_buildings_take_the_area_of_all_their_parcels(spark):
    buildings = spark.createDataFrame([
        ("b1", "i1", 80.0, None, 1990, "A", "Résidentiel individuel"), ("b2", None, None, 1950, 1960, None, "Résidentiel collectif"),
        ("b3", None, None, None, None, "G", None)],
        "batiment_groupe_id string, code_iris string, s_geom_groupe double, ffo_bat_annee_construction int, "
        "dpe_mix_arrete_annee_construction_dpe int, dpe_mix_arrete_classe_bilan_dpe string, usage_principal_bdnb_open string")
    links = spark.createDataFrame([("b1", "p1", "01"), ("b1", "p2", "01"), ("b2", "gone", "01")],
                                  "batiment_groupe_id string, parcelle_id string, code_departement string")
    parcels = spark.createDataFrame([("p1", 100), ("p2", 50), ("p3", 7)], "id string, contenance long")
    out = link_buildings(building_features(buildings), links, parcels)
    got = {(r.building_id, r.parcel_id): (r.parcel_area, r.construction_year, r.energy_score, r.is_house) for r in out.collect()}
    assert got == {("b1", "p1"): (150, 1990, 6, 1), ("b1", "p2"): (150, 1990, 6, 1), ("b2", "gone"): (None, 1950, 3, 0)}


def test_areas_that_share_a_code_have_their_own_price(spark):
    def square(x, y):
        lon, lat = 2.0 + x, 47.0 + y
        return [[[(lon, lat), (lon + .2, lat), (lon + .2, lat + .2), (lon, lat + .2), (lon, lat)]]]
    areas = spark.createDataFrame([("postcode", "01000", "a", square(0, 0)), ("postcode", "01000", "b", square(1, 1)),
                                   ("postcode", None, "c", square(0, 0))], "level string, id string, name string, geom " + GEOMETRY.simpleString())
    planar = areas.select("name", reproject(F.col("geom"), 4326, 2154).alias("geom"))
    cells = overlap_weights(area_parts(planar.withColumn("res", F.lit(6)), key="name"), key="name") \
        .where("name != 'c'").select("cell", F.when(F.col("name") == "a", 1000).otherwise(5000).alias("price_m2")).distinct()
    values = cells.select("cell", F.explode(F.array(F.lit("Maison"), F.lit("Appartement"))).alias("property_type"), "price_m2",
                          F.lit(3).alias("tx_count"))
    got = {r.name: round(r.price_estimate) for r in price_layers(areas, values).collect()}
    assert got == {"a": 1000, "b": 5000, "c": 1000}


def test_price_changes_compare_cells_with_themselves(spark):
    lon, lat = 2.0, 47.0
    shape = [[[(lon, lat), (lon + .2, lat), (lon + .2, lat + .2), (lon, lat + .2), (lon, lat)]]]
    areas = spark.createDataFrame([("commune", "1", "a", shape), ("commune", "1", "a", shape), ("commune", "2", None, None)],
                                  "level string, id string, name string, geom " + GEOMETRY.simpleString())
    planar = areas.limit(1).select("name", F.lit(6).alias("res"), reproject(F.col("geom"), 4326, 2154).alias("geom"))
    first, second, third = [r[0] for r in overlap_weights(area_parts(planar, key="name"), key="name").orderBy(F.desc("share")).select("cell").limit(3).collect()]
    kind = "cell long, property_type string, price_m2 double, tx_count long"
    before = spark.createDataFrame([(first, "Maison", 1000.0, 1), (second, "Maison", 5000.0, 9), (third, "Appartement", 1.0, 1)], kind)
    # the cell valued in one year only is dear, and counts for nothing
    after = spark.createDataFrame([(first, "Maison", 1100.0, 7), (second, "Maison", 5500.0, 1), (third, "Maison", 90000.0, 50)], kind)
    got = sorted((r.id, r.property_type, r.n_cells, r.ratio and round(r.ratio, 9)) for r in price_changes(areas, before, after).collect())
    assert got == [("1", "Appartement", 0, None)] * 2 + [("1", "Maison", 2, 1.1)] * 2 + [("2", "Appartement", 0, None), ("2", "Maison", 0, None)]


def test_quotes_in_sale_files_are_text(spark, tmp_path):
    (tmp_path / "mutations_2021.txt").write_text('source_file|voie|commune\nwrong|"LE CLOS|x\nwrong|A "B" \\|y\n')
    got = scan_csv_by_name(spark, f"{tmp_path}/*.txt", columns=["source_file", "commune", "voie"]).collect()
    assert [tuple(r) for r in got] == [("mutations_2021.txt", "x", '"LE CLOS'), ("mutations_2021.txt", "y", 'A "B" \\')]


def test_places_in_box_matches_brute_force(spark, small_dir):
    got = {r.id for r in cities.places_in_country_bbox(spark, small_dir).collect()}
    env = cities._country(spark, small_dir).select(F.flatten(F.flatten("geom")).alias("p")) \
        .select(F.explode("p").alias("p")).agg(F.min("p.x"), F.max("p.x"), F.min("p.y"), F.max("p.y")).first()
    want = set()
    for r in tables.places(spark, small_dir).collect():
        b = r.bbox
        if b and None not in (b.xmin, b.xmax, b.ymin, b.ymax) and b.xmin <= env[1] and b.xmax >= env[0] \
                and b.ymin <= env[3] and b.ymax >= env[2]:
            want.add(r.id)
    assert got == want


def test_parcels_in_buffers_match_brute_force(spark, small_dir):
    got = {(r.city_id, r.parcel_id) for r in cities.parcels_in_city_buffers(spark, small_dir).collect()}
    from immogrid.functions.projection import lonlat_to_lambert93
    c = cities.top_cities(spark, small_dir)
    x, y = lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    pts = [(r.id, r.x, r.y) for r in c.select("id", x.alias("x"), y.alias("y")).collect()]
    want = set()
    for r in cities._parcel_geoms(spark, small_dir).collect():
        verts = [p for part in (r.geom or []) for ring in part for p in ring]
        for cid, cx, cy in pts:
            if verts and all(((p.x - cx) ** 2 + (p.y - cy) ** 2) ** 0.5 <= 5000 for p in verts):
                want.add((cid, r.id))
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(surface.parcels_2154(spark, small_dir).select("id"))
    assert "PushedFilters: [IsNotNull(type_objet), IsNotNull(geom_srid), EqualTo(type_objet,parcelles)" in plan
    # a key-only projection must not read the geometry blobs
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "geometry" not in read_schema and "id:string" in read_schema


def test_places_in_box_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(cities.places_in_country_bbox(spark, folder), duck(folder, cities.PLACES_IN_BOX_SQL))


def test_trimming_is_a_semi_join_over_counted_prices(spark, small_dir):
    plan = _plan(surface.trim_outliers(spark, small_dir))
    assert "LeftSemi" in plan
    bounds_plan = _plan(surface.cell_bounds(spark, small_dir))
    # (res, cell, price) counts are aggregated before the percentile aggregate
    assert bounds_plan.count("HashAggregate") >= 2 and "percentile" in bounds_plan


def test_files_that_landed_together_are_one_batch(spark, tmp_path):
    sales = spark.createDataFrame([(str(k),) * len(RAW_SCHEMA) for k in range(6)], RAW_SCHEMA)
    sales.repartition(3).write.parquet(f"{tmp_path}/landing/2024")
    start_sales_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert [p.name for p in (tmp_path / "table").glob("batch=*")] == ["batch=000000000000"]
