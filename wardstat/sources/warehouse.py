"""Readers for the star schema already loaded in the warehouse.

The warehouse star can live as Parquet tables in a folder, as catalog tables,
or behind JDBC. All three give the same five DataFrames, keyed by the star
table name (``dim_county_details`` ... ``fact_survey_response``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.schema import LOADED_TABLES, STAR_SCHEMAS
from wardstat.sources.extract import table_path


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_loaded_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The warehouse star as loaded before, from the ``loaded_*`` tables of a folder."""
    return {
        star: _conform(spark.read.parquet(table_path(folder, loaded)), star)
        for star, loaded in LOADED_TABLES.items()
    }


def read_star_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The five star tables of a catalog database (as written by ``star_refresh``)."""
    return {t: _conform(spark.table(f"{database}.{t}"), t) for t in STAR_SCHEMAS}


def read_star_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], fact_partitions: int = 0
) -> dict[str, DataFrame]:
    """The five star tables read over JDBC.

    With ``fact_partitions`` > 0 the fact is read in that many parallel
    slices of ``survey_id`` (bounds taken from the database), so no single
    task pulls the whole table.
    """
    tables: dict[str, DataFrame] = {}
    for t in STAR_SCHEMAS:
        if t == "fact_survey_response" and fact_partitions > 0:
            bounds = (
                spark.read.jdbc(
                    url,
                    f"(SELECT MIN(survey_id) AS lo, MAX(survey_id) AS hi FROM {t}) b",
                    properties=properties,
                )
                .first()
            )
            lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
            df = spark.read.jdbc(
                url,
                t,
                column="survey_id",
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=fact_partitions,
                properties=properties,
            )
        else:
            df = spark.read.jdbc(url, t, properties=properties)
        tables[t] = _conform(df.toDF(*[c.lower() for c in df.columns]), t)
    return tables
