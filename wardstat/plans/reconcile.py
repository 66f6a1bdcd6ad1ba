"""Why a hospital's figures differ between the extract and a star rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.firsts import first_row_by
from wardstat.operators.joins import sized_side
from wardstat.plans.cleaning import clean_extract, report_rows
from wardstat.schema import EXTRACT_ORDER, FILE_COLUMNS
from wardstat.sources.extract import read_extract_folder


def reconcile_sources(raw: DataFrame) -> DataFrame:
    """Per provider, the report rows of the extract and those that a rebuilt star would still show.

    The star loses rows without a parsed survey count (unparsed_rows) and rows
    whose provider, measure or county is missing, which its joins drop
    (unlinked_rows). It shows a provider under the name of its first row
    (renamed_rows counts the others) and whole survey counts. All of this is
    decided row by row, so the star is not built.
    """
    named = first_row_by(clean_extract(raw, [*FILE_COLUMNS, "provider_id", "hospital_name"]), ["provider_id"], ["hospital_name"], EXTRACT_ORDER)
    names = sized_side(named.select(F.col("provider_id").alias("_p"), F.col("hospital_name").alias("_first_name")))
    rows = report_rows(raw).join(names, F.col("provider_id").eqNullSafe(F.col("_p")), "left")
    unparsed = F.col("completed_surveys").isNull()
    linked = F.col("provider_id").isNotNull() & F.col("measure_id").isNotNull() & F.col("county_name").isNotNull()
    kept = ~unparsed & linked
    return rows.groupBy("provider_id").agg(
        F.count("*").alias("csv_rows"), F.count_if(kept).alias("star_rows"), F.count_if(unparsed).alias("unparsed_rows"),
        F.count_if(~unparsed & ~linked).alias("unlinked_rows"), F.count_if(kept & ~F.col("hospital_name").eqNullSafe(F.col("_first_name"))).alias("renamed_rows"),
        F.coalesce(F.sum("completed_surveys"), F.lit(0.0)).alias("csv_surveys"),
        F.coalesce(F.sum(F.when(kept, F.round("completed_surveys", 0))), F.lit(0.0)).alias("star_surveys"),
    )


def reconcile_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_sources(read_extract_folder(spark, folder))
