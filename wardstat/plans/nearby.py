"""Hospitals compared with those around them, across city and state borders."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.parsing import WHITE_SPACE
from wardstat.operators.joins import broadcast_if_at_most
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, write_parquet

EARTH_RADIUS_KM = 6371.0
# Coordinates in degrees at the end of a location: '(43.113774, -111.568020)'.
_DEGREES = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
COORDINATES_PATTERN = rf"\({_DEGREES},{WHITE_SPACE}*{_DEGREES}\){WHITE_SPACE}*\z"
# Distances are computed to about a micrometre; points that close count as equal.
ROUNDING_KM = 1e-9

SITE = ["provider_id", "latitude", "longitude"]

# Sites that one task compares with those around them.
TASK_SITES = 500


def hospital_sites(rows: DataFrame) -> DataFrame:
    """One row per provider and point with its mean star rating, from report rows.

    Rows without a provider, a rating or coordinates take no part. Each distinct
    location is parsed once.
    """
    rated = rows.where("provider_id is not null and star_rating is not null").groupBy("provider_id", "location")
    located = rated.agg(F.sum("star_rating").alias("stars"), F.count("*").alias("n")).select(
        "provider_id", "stars", "n",
        *[F.regexp_extract("location", COORDINATES_PATTERN, i).try_cast("double").alias(c) for i, c in enumerate(SITE[1:], 1)],
    )
    sites = located.dropna(subset=SITE).groupBy(*SITE)
    return sites.agg((F.sum("stars") / F.sum("n")).alias("avg_star_rating"))


def nearby_hospitals(rows: DataFrame, km: float = 50.0) -> DataFrame:
    """Each site's rating beside those of the other sites at most ``km`` away along the Earth's surface.

    Points become coordinates in space, where two points are near exactly if the
    straight line between them is short enough. Space is dealt into cubes with
    that length as edge, so a site meets only the sites of its own and the
    adjoining cubes, also at the poles and the date line.
    """
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2)) + ROUNDING_KM
    edge = max(reach, 0.001)
    latitude, longitude = F.radians("latitude"), F.radians(F.pmod("longitude", F.lit(360.0)))
    place = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    placed = hospital_sites(rows).select("*", *[(EARTH_RADIUS_KM * at).alias(axis) for axis, at in place.items()])
    path = new_run_dir(rows.sparkSession, "hospital_sites")
    count = write_parquet(placed, path)
    sites = rows.sparkSession.read.parquet(path)

    cube = {axis: F.floor(F.col(axis) / edge) for axis in place}
    around = F.array(*[F.struct(*[(at + step).alias(axis) for (axis, at), step in zip(cube.items(), steps, strict=True)]) for steps in product((-1, 0, 1), repeat=3)])
    others = sites.select(*[F.col(c).alias(f"other_{c}") for c in sites.columns], F.struct(*[at.alias(axis) for axis, at in cube.items()]).alias("cube"))
    distance = F.sqrt(sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in place))
    # Every site meets itself, so sites without neighbours stay.
    # The few files of sites would make few tasks, though each site meets many others.
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // TASK_SITES)
    dealt = sites.repartition(partitions, *SITE)
    pairs = dealt.withColumn("cube", F.explode(around)).join(broadcast_if_at_most(others, count), "cube").where(distance <= reach)
    other = ~(F.struct(*SITE) == F.struct(*[f"other_{c}" for c in SITE]))
    rating = F.col("other_avg_star_rating")
    return pairs.groupBy(*SITE, "avg_star_rating").agg(
        F.count_if(other).alias("nearby"), F.avg(F.when(other, rating)).alias("nearby_avg"),
        F.count_if(other & (rating > F.col("avg_star_rating"))).alias("better"),
    )


def nearby_hospitals_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearby_hospitals(report_rows(read_extract_folder(spark, folder)))


# The same result for DuckDB (used by the tests): all pairs, by the haversine formula.
NEARBY_HOSPITALS_SQL = with_report_rows(
    f"""SELECT s.provider_id, s.latitude, s.longitude, s.stars, count(o.stars), avg(o.stars), count(*) FILTER (o.stars > s.stars)
FROM sites s LEFT JOIN sites o
  ON (s.provider_id, s.latitude, s.longitude) <> (o.provider_id, o.latitude, o.longitude)
  AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(sin(radians(o.latitude - s.latitude) / 2) ** 2
    + cos(radians(s.latitude)) * cos(radians(o.latitude)) * sin(radians(o.longitude - s.longitude) / 2) ** 2)) <= 50
GROUP BY ALL""",
    f"""located AS (
SELECT provider_id, star_rating, regexp_extract(location, '{COORDINATES_PATTERN}', ['latitude', 'longitude']) AS point
FROM report_rows WHERE provider_id IS NOT NULL AND star_rating IS NOT NULL)""",
    """sites AS (
SELECT provider_id, CAST(point.latitude AS DOUBLE) AS latitude, CAST(point.longitude AS DOUBLE) AS longitude, avg(star_rating) AS stars
FROM located WHERE point.latitude <> '' GROUP BY ALL)""",
)
