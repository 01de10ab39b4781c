"""Places, the largest cities and the prices around them.

The country's box is one row and the top-city list is ten rows by definition,
so both are broadcast; every large table (places, parcels, sales) is streamed
past them. The bounding-box tests are written as plain comparisons so they
reach the Parquet scan when the box is a literal.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cutting import bin_of, cut_to_bins
from ..functions.geometry import all_points, envelope, point_strictly_inside
from ..functions.projection import lambert93_to_lonlat, lonlat_to_lambert93, point_struct

PLACE_COLUMNS = ["id", "name", "population", "country", "subtype", "class"]
#: The top list is bounded by construction, so broadcasting it is safe.
TOP_K = 10
#: Side of the squares by which places meet the country's outline.
BIN_DEGREES = 0.5


def country_box(country: DataFrame, geom: str = "geom") -> DataFrame:
    """One row: the extremes of all vertices of all country rows."""
    env = envelope(F.col(geom))
    boxes = country.select(*[c.alias(k) for k, c in env.items()])
    return boxes.agg(F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
                     F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))


def place_columns(places: DataFrame) -> list:
    return [F.col("id"), F.col("names.primary").alias("name"), F.col("population"),
            F.col("country"), F.col("subtype"), F.col("class")]


def places_in_box(places: DataFrame, box: DataFrame) -> DataFrame:
    """Places whose bbox overlaps the box, inclusive; NULL fails."""
    b = F.broadcast(box.select(*[F.col(c).alias("_b" + c) for c in ("xmin", "xmax", "ymin", "ymax")]))
    cond = ((F.col("bbox.xmin") <= F.col("_bxmax")) & (F.col("bbox.xmax") >= F.col("_bxmin"))
            & (F.col("bbox.ymin") <= F.col("_bymax")) & (F.col("bbox.ymax") >= F.col("_bymin")))
    return places.join(b, cond).select(*places.columns)


def places_inside(places_with_point: DataFrame, country: DataFrame, geom: str = "geom") -> DataFrame:
    """Places whose point (columns lon, lat) lies strictly inside some country row.

    The outlines are cut along square bins, so a place is tested only against the edges near it.
    """
    bins = cut_to_bins(country.select(geom), geom, BIN_DEGREES)
    places = places_with_point.select("*", *bin_of("lon", "lat", BIN_DEGREES)).alias("p")
    inside = point_strictly_inside(F.array("rings"), F.col("lon"), F.col("lat"))
    same = (F.col("p.column") == F.col("b.column")) & (F.col("p.row") == F.col("b.row"))
    return places.join(bins.alias("b"), same & inside, "left_semi").select(*places_with_point.columns)


def top_cities(candidates: DataFrame, k: int = TOP_K, country_code: str = "FR") -> DataFrame:
    """The k most populous city localities: rank, id, name, population, lon, lat.

    Ties are broken by name, then id; NULL populations sort last. The limit is
    a top-k (TakeOrderedAndProject), and the rank window runs over k rows only.
    """
    cities = candidates.where((F.col("country") == country_code) & (F.col("subtype") == "locality")
                              & (F.col("class") == "city"))
    order = [F.col("population").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    top = cities.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "name", "population", "lon", "lat")


def buffer_rings(cities: DataFrame, metres: float = 5000.0, sides: int = 32) -> DataFrame:
    """A true circle of ``metres`` around each city, built in Lambert-93, returned in lon/lat."""
    x, y = lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    staged = cities.withColumn("_X", x).withColumn("_Y", y)

    def vertex(k):
        ang = k.cast("double") * F.lit(2 * math.pi / sides)
        return point_struct(*lambert93_to_lonlat(F.col("_X") + F.lit(metres) * F.cos(ang),
                                                 F.col("_Y") + F.lit(metres) * F.sin(ang)))

    return staged.select("id", F.transform(F.sequence(F.lit(0), F.lit(sides)), vertex).alias("ring"))


def parcels_within(parcels: DataFrame, cities: DataFrame, metres: float = 5000.0,
                   geom: str = "geom") -> DataFrame:
    """(city_id, parcel_id) where every parcel vertex is at most ``metres`` from the city point.

    Parcels (Lambert-93, any size) stream past the broadcast top-k cities; the
    box test prunes pairs before the exact distance test.
    """
    x, y = lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    c = F.broadcast(cities.select(F.col("id").alias("city_id"), x.alias("_X"), y.alias("_Y")))
    p = parcels.where(F.size(all_points(F.col(geom))) > 0)
    # the box comes out of a generator, so the join's inferred null checks cannot be pushed
    # below it and evaluate the envelope a second time
    box = F.struct(*[v.alias("_" + k) for k, v in envelope(F.col(geom)).items()])
    p = p.select(F.col("id").alias("parcel_id"), geom, F.inline(F.array(box)))
    cond = ((F.col("_xmin") >= F.col("_X") - metres) & (F.col("_xmax") <= F.col("_X") + metres)
            & (F.col("_ymin") >= F.col("_Y") - metres) & (F.col("_ymax") <= F.col("_Y") + metres))
    pairs = p.join(c, cond)
    far = F.array_max(F.transform(all_points(F.col(geom)), lambda q: F.hypot(q["x"] - F.col("_X"), q["y"] - F.col("_Y"))))
    return pairs.where(far <= metres).select("city_id", "parcel_id")


def medians_by(sales: DataFrame, keys: list[str], value: str = "price_m2", n_sales: bool = False) -> DataFrame:
    """Exact median overall and per property type, from (keys, type, value) counts; with ``n_sales`` if asked."""
    counts = sales.groupBy(*keys, "property_type", value).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col(value).cast("double")
    return counts.groupBy(*keys).agg(
        F.percentile(v, 0.5, F.col("_c")).alias("price_all"),
        F.percentile(F.when(F.col("property_type") == "Maison", v), 0.5, F.col("_c")).alias("price_maison"),
        F.percentile(F.when(F.col("property_type") == "Appartement", v), 0.5, F.col("_c")).alias("price_appartement"),
        *([F.sum("_c").alias("n_sales")] if n_sales else []))


def price_history(sales: DataFrame, memberships: DataFrame, dates: list[dt.date], days: int = 365) -> DataFrame:
    """Medians of each city at each of ``dates``, from the sales of the ``days`` before that were known then.

    Columns as_of, city_id, n_sales, the three medians, and ratio_all: the overall median against
    that of twelve months earlier, NULL if ``dates`` or the sales don't reach back to it.
    """
    day = F.col("transaction_date")
    known = F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: (d >= day) & (d < F.date_add(day, days)))
    # the sales near a city are picked before each is repeated for its dates. Spark knows sales by the size of
    # their compressed files only and would take them for a table to broadcast, so the join is merged
    near = sales.select("parcel_id", "transaction_date", "price_m2", "property_type").hint("merge").join(memberships, "parcel_id")
    dated = near.select("city_id", "price_m2", "property_type", F.explode(known).alias("as_of"))
    # at most a row per date and city
    medians = medians_by(dated, ["as_of", "city_id"], n_sales=True).cache()
    before = medians.select(F.add_months("as_of", 12).alias("as_of"), "city_id", F.col("price_all").alias("_before"))
    return medians.join(before, ["as_of", "city_id"], "left").withColumn("ratio_all", F.col("price_all") / F.col("_before")).drop("_before")


def city_report(recent_located: DataFrame, memberships: DataFrame, cities: DataFrame) -> DataFrame:
    """name, population and medians of last year's sales within each city's buffer, by population."""
    joined = recent_located.join(memberships, "parcel_id")
    med = medians_by(joined, ["city_id"])
    c = F.broadcast(cities.select(F.col("id").alias("city_id"), "name", "population"))
    report = med.join(c, "city_id")
    return report.select("name", "population", "price_all", "price_maison", "price_appartement") \
        .orderBy(F.col("population").desc_nulls_last(), F.col("name"))
