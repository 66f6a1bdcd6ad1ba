"""Star-rating drill-down and city reports.

Parameter defaults that depend on the data (the first rated state, the first
county of that state, the smallest qualifying city) are scalar subqueries, so
choosing them stays inside the one lazy plan instead of a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numeric import round_half_even
from wardstat.operators.firsts import first_row
from wardstat.operators.numbering import number_in_order, number_small
from wardstat.operators.ranking import first_by, top_k
from wardstat.operators.stats import hierarchy_rollup
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.plans.star import extract_order
from wardstat.sources.extract import read_extract_folder

RATING_KEY = ["state", "county_name", "city", "hospital_name"]


def hospital_ratings(rows: DataFrame) -> DataFrame:
    """Mean star rating per hospital name within state, county and city (2 places)."""
    rated = rows.where(F.col("star_rating").isNotNull())
    for c in RATING_KEY:
        rated = rated.where(F.col(c).isNotNull())
    return rated.groupBy(*RATING_KEY).agg(
        round_half_even(F.avg("star_rating"), 2).alias("avg_star_rating")
    )


def drilldown_options(
    ratings: DataFrame, state: str | None = None, county: str | None = None
) -> DataFrame:
    """Rated states; or the counties of a state; or the cities of a state's county."""
    if state is None:
        if county is not None:
            raise ValueError("a county needs its state")
        values = ratings.select(F.col("state").alias("value"))
    elif county is None:
        values = ratings.where(F.col("state") == F.lit(state)).select(
            F.col("county_name").alias("value")
        )
    else:
        values = ratings.where(
            (F.col("state") == F.lit(state)) & (F.col("county_name") == F.lit(county))
        ).select(F.col("city").alias("value"))
    distinct = values.distinct()
    return number_small(distinct, [F.col("value").asc()]).select("position", "value")


def _chosen_place(ratings: DataFrame, state: str | None, county: str | None) -> tuple[Column, Column]:
    """State and county to show; by default the first county of the first state, found in one subquery."""
    if county is not None:
        return F.lit(state) if state is not None else ratings.select(F.min("state")).scalar(), F.lit(county)
    among = ratings if state is None else ratings.where(F.col("state") == F.lit(state))
    first = among.select(F.min(F.struct("state", "county_name"))).scalar()
    return first.getField("state"), first.getField("county_name")


def rating_drilldown(
    ratings: DataFrame,
    state: str | None = None,
    county: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Ratings of one state and county (optionally one city), lowest first."""
    state_c, county_c = _chosen_place(ratings, state, county)
    picked = ratings.where((F.col("state") == state_c) & (F.col("county_name") == county_c))
    if city is not None:
        picked = picked.where(F.col("city") == F.lit(city))
    ranked = number_small(
        picked,
        [F.col("avg_star_rating").asc(), F.col("city").asc(), F.col("hospital_name").asc()],
    )
    return ranked.select("position", *RATING_KEY, "avg_star_rating")


def rating_tree(
    ratings: DataFrame,
    state: str | None = None,
    county: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """County, city and hospital nodes: summed rating and rating-weighted mean rating."""
    rows = rating_drilldown(ratings, state, county, city)
    tree = hierarchy_rollup(
        rows, ["county_name", "city", "hospital_name"], "avg_star_rating", ["county", "city", "hospital"]
    )
    return tree.select(
        "level",
        "county_name",
        "city",
        "hospital_name",
        F.col("size_sum").alias("rating_sum"),
        F.col("weighted").alias("weighted_rating"),
    )


def _counted_cities(rows: DataFrame) -> DataFrame:
    """Cities with more than one distinct (provider, name): state, city, hospital_count.

    Distinct tuples are found in one partial-aggregated step and counted per
    city in a second.
    """
    named = rows.where(
        F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("hospital_name").isNotNull()
    )
    tuples = named.select("state", "city", "provider_id", "hospital_name").distinct()
    counted = tuples.groupBy("state", "city").agg(F.count(F.lit(1)).alias("hospital_count"))
    return counted.where(F.col("hospital_count") > 1)


def multi_hospital_cities(rows: DataFrame) -> DataFrame:
    """Cities with more than one distinct (provider, name), numbered from most hospitals down."""
    ranked = number_in_order(_counted_cities(rows), _city_order())
    return ranked.select("position", "state", "city", "hospital_count")


def _city_order() -> list[Column]:
    return [F.col("hospital_count").desc(), F.col("state").asc(), F.col("city").asc()]


def _cities(rows: DataFrame, state: str | None) -> DataFrame:
    cities = _counted_cities(rows)
    if state is not None:
        cities = cities.where(F.col("state") == F.lit(state))
    return cities


def top_multi_hospital_cities(rows: DataFrame, state: str | None = None, n: int = 20) -> DataFrame:
    """The first n multi-hospital cities, for one state or all."""
    shown = top_k(_cities(rows, state), _city_order(), n, "position")
    return shown.select("position", "state", "city", "hospital_count")


def _default_city(rows: DataFrame, state: str | None, city: str | None) -> Column:
    if city is not None:
        return F.lit(city)
    return _cities(rows, state).select(F.min("city")).scalar()


def city_hospital_count(rows: DataFrame, city: str | None = None, state: str | None = None) -> DataFrame:
    """Hospital count of a city name, from its largest namesake."""
    city_c = _default_city(rows, state, city)
    matches = _cities(rows, state).where(F.col("city") == city_c)
    return first_by(matches, _city_order()).select("city", "hospital_count")


def city_directory(
    rows: DataFrame, city: str | None = None, state: str | None = None, order: Column | None = None
) -> DataFrame:
    """Contact row (first in extract order) of every provider in cities of that name."""
    order = order if order is not None else extract_order()
    city_c = _default_city(rows, state, city)
    picked = rows.where(F.col("city") == city_c)
    if state is not None:
        picked = picked.where(F.col("state") == F.lit(state))
    return first_row(picked, ["provider_id"], ["hospital_name", "address", "phone_number"], order)


# --- jobs over a folder of tables ------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_extract_folder(spark, folder))


def hospital_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_ratings(_rows(spark, folder))


def drilldown_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown_options(hospital_ratings(_rows(spark, folder)))


def rating_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_drilldown(hospital_ratings(_rows(spark, folder)))


def rating_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_tree(hospital_ratings(_rows(spark, folder)))


def multi_hospital_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return multi_hospital_cities(_rows(spark, folder))


def top_multi_hospital_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_multi_hospital_cities(_rows(spark, folder))


def city_hospital_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_hospital_count(_rows(spark, folder))


def city_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_directory(_rows(spark, folder))


# --- DuckDB statements of the same results (used by the tests) ------------------

_RATINGS = """ratings AS (
  SELECT state, county_name, city, hospital_name,
         round_even(avg(star_rating) * 100, 0) / 100 AS avg_star_rating
  FROM report_rows
  WHERE star_rating IS NOT NULL AND state IS NOT NULL AND county_name IS NOT NULL
    AND city IS NOT NULL AND hospital_name IS NOT NULL
  GROUP BY state, county_name, city, hospital_name
)"""

_DRILL = """drill AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_star_rating, city, hospital_name) AS INTEGER) AS position,
         state, county_name, city, hospital_name, avg_star_rating
  FROM ratings
  WHERE state = (SELECT min(state) FROM ratings)
    AND county_name = (SELECT min(county_name) FROM ratings WHERE state = (SELECT min(state) FROM ratings))
)"""

_CITIES = """cities AS (
  SELECT row_number() OVER (ORDER BY hospital_count DESC, state, city) AS position,
         state, city, hospital_count
  FROM (SELECT state, city, count(*) AS hospital_count FROM (
          SELECT DISTINCT state, city, provider_id, hospital_name FROM report_rows
          WHERE state IS NOT NULL AND city IS NOT NULL AND hospital_name IS NOT NULL) t
        GROUP BY state, city) g
  WHERE hospital_count > 1
)"""

HOSPITAL_RATINGS_SQL = with_report_rows("SELECT * FROM ratings", _RATINGS)

DRILLDOWN_OPTIONS_SQL = with_report_rows(
    """SELECT CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS position, state AS value
FROM (SELECT DISTINCT state FROM ratings) s""",
    _RATINGS,
)

RATING_DRILLDOWN_SQL = with_report_rows("SELECT * FROM drill", _RATINGS, _DRILL)

RATING_TREE_SQL = with_report_rows(
    """SELECT 'county' AS level, county_name, NULL AS city, NULL AS hospital_name,
       sum(avg_star_rating) AS rating_sum,
       CASE WHEN sum(avg_star_rating) <> 0 THEN sum(avg_star_rating * avg_star_rating) / sum(avg_star_rating) END AS weighted_rating
FROM drill GROUP BY county_name
UNION ALL
SELECT 'city', county_name, city, NULL, sum(avg_star_rating),
       CASE WHEN sum(avg_star_rating) <> 0 THEN sum(avg_star_rating * avg_star_rating) / sum(avg_star_rating) END
FROM drill GROUP BY county_name, city
UNION ALL
SELECT 'hospital', county_name, city, hospital_name, avg_star_rating,
       CASE WHEN avg_star_rating <> 0 THEN avg_star_rating END
FROM drill""",
    _RATINGS,
    _DRILL,
)

MULTI_HOSPITAL_CITIES_SQL = with_report_rows("SELECT * FROM cities", _CITIES)

TOP_MULTI_HOSPITAL_CITIES_SQL = with_report_rows(
    "SELECT CAST(position AS INTEGER) AS position, state, city, hospital_count FROM cities WHERE position <= 20",
    _CITIES,
)

CITY_HOSPITAL_COUNT_SQL = with_report_rows(
    """SELECT city, hospital_count FROM cities
WHERE city = (SELECT min(city) FROM cities)
ORDER BY position LIMIT 1""",
    _CITIES,
)

CITY_DIRECTORY_SQL = with_report_rows(
    """SELECT provider_id, hospital_name, address, phone_number FROM report_rows
WHERE city = (SELECT min(city) FROM cities)
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY received_at, source_file, record_no) = 1""",
    _CITIES,
)
