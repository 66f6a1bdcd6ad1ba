"""Repair of a loaded star whose dimensions repeat rows and whose fact points at rows that don't exist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.firsts import order_struct
from wardstat.operators.joins import sized_side
from wardstat.schema import LOADED_TABLES
from wardstat.sources.sinks import new_run_dir, write_parquet
from wardstat.sources.warehouse import read_loaded_star

# The key of each dimension; the fact has a column of the same name.
KEYS = {
    "dim_county_details": "county_id",
    "dim_hospital_details": "hospital_id",
    "dim_measure_details": "measure_id",
    "dim_survey_details": "survey_id",
}
# Dimensions whose ids are only numbers: rows that agree in all else are one row.
NUMBERED = ["dim_county_details", "dim_survey_details"]
FACT, QUARANTINE = "fact_survey_response", "quarantined_rows"


def one_row_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key by its other columns in table order, nulls last."""
    others = [c for c in dimension.columns if c != key]
    smallest = dimension.distinct().groupBy(key).agg(F.min(order_struct(others, nulls_last=True)).alias("_row"))
    kept = {c: F.col(f"_row._v{i}").alias(c) for i, c in enumerate(others)}
    return smallest.select(*[kept.get(c, F.col(c)) for c in dimension.columns])


def kept_ids(dimension: DataFrame, key: str) -> DataFrame:
    """Every id of a dimension (``key``) with the smallest id (``kept``) of the rows that agree in all else."""
    others = [c for c in dimension.columns if c != key]
    groups = dimension.groupBy(*[F.col(c).alias(f"_{c}") for c in others]).agg(F.min(key).alias("kept"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in others])
    return dimension.join(sized_side(groups), same).select(key, "kept")


def follow(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` with the id that stays for each ``key`` in ``kept_<key>``, null where the key matches nothing."""
    side = sized_side(ids.select(F.col(key).alias("_id"), F.col("kept").alias(f"kept_{key}")))
    return rows.join(side, F.col(key) == F.col("_id"), "left").drop("_id")


def repair_star(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write a repaired copy of the star's five tables, and the fact rows set aside, under ``location``.

    Each dimension keeps one row per key. Counties, and survey answers, that
    differ only in their id become one row, and all references follow it. A
    hospital's county that doesn't exist becomes null. Fact rows with such a key
    go to ``quarantined_rows`` as they were, with the names of those keys in
    ``unmatched``; of equal fact rows one stays. Null keys are no fault.

    Returns position, table_name, rows_before and rows_after of each table. A
    repaired star comes out of another repair unchanged.
    """
    spark = tables[FACT].sparkSession
    after, ids = {}, {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        after[name] = write_parquet(rows, f"{location}/{name}")
        return spark.read.parquet(f"{location}/{name}")

    for name, key in KEYS.items():
        rows = one_row_per_key(tables[name], key)
        if name in NUMBERED:
            path = f"{location}/_one_row_per_key/{name}"
            write_parquet(rows, path)
            rows = spark.read.parquet(path)
            ids[key] = kept_ids(rows, key)
            rows = write(name, rows.join(sized_side(ids[key].select(F.col("kept").alias(key)).distinct()), key, "left_semi").select(*rows.columns))
        else:
            if name == "dim_hospital_details":
                rows = follow(rows, "county_id", ids["county_id"]).withColumn("county_id", F.col("kept_county_id"))
            rows = write(name, rows.select(*tables[name].columns))
            ids[key] = rows.select(key, F.col(key).alias("kept"))

    fact = tables[FACT]
    linked = reduce(lambda rows, key: follow(rows, key, ids[key]), KEYS.values(), fact)
    dangling = [F.when(F.col(key).isNotNull() & F.col(f"kept_{key}").isNull(), F.lit(key)) for key in KEYS.values()]
    write_parquet(linked.withColumn("unmatched", F.array_compact(F.array(*dangling))), f"{location}/_linked")
    linked = spark.read.parquet(f"{location}/_linked")
    followed = [F.col(f"kept_{c}").alias(c) if c in KEYS.values() else F.col(c) for c in fact.columns]
    write(FACT, linked.where(F.size("unmatched") == 0).select(*followed).distinct())
    write(QUARANTINE, linked.where(F.size("unmatched") > 0).select(*fact.columns, "unmatched"))

    names = [*LOADED_TABLES, QUARANTINE]
    counts = [(i, LOADED_TABLES.get(n, n), tables[n].count() if n in tables else 0, after[n]) for i, n in enumerate(names, 1)]
    return spark.createDataFrame(counts, "position int, table_name string, rows_before long, rows_after long")


def repair_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the loaded star of ``folder`` into a new folder under the shared work folder."""
    return repair_star(read_loaded_star(spark, folder), new_run_dir(spark, "repair_star"))
