"""What changes between deliveries: hospitals' names and places over time, and a new delivery against the last load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.plans.cleaning import clean_extract
from wardstat.sources.delivered import check_headers, delivered_rows, read_delivered_files
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, write_parquet
from wardstat.sources.warehouse import read_loaded_star

ENTRY = ["provider_id", "hospital_name", "address", "city", "state", "zip_code", "county_name"]


def hospital_history(clean: DataFrame) -> DataFrame:
    """Every name and place of a provider with the unbroken runs of periods in which it held.

    A provider's periods are those in which it has rows at all. One in which only
    its other entries have rows ends a run, so a hospital that moves away and back
    has three rows. Only distinct (entry, period) pairs are put in order, and
    periods are numbered from a provider's few distinct ones.
    """
    period = F.col("measure_start_date").alias("period")
    held = clean.where("provider_id is not null and measure_start_date is not null").select(*ENTRY, period).distinct()
    periods = held.select("provider_id", "period").distinct()
    provider = Window.partitionBy("provider_id")
    numbered = periods.withColumn("_at", F.row_number().over(provider.orderBy("period"))).withColumn("_latest", F.max("period").over(provider))
    # Consecutive periods keep the same distance from their number within the entry.
    run = F.col("_at") - F.row_number().over(Window.partitionBy(*ENTRY).orderBy("period"))
    runs = held.join(numbered, ["provider_id", "period"]).withColumn("_run", run)
    return runs.groupBy(*ENTRY, "_run").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), (F.max("period") == F.max("_latest")).alias("is_current")
    ).drop("_run")


def compare_delivery(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Per measure, the hospitals that a delivery loses and gains against the loaded fact, and both mean results.

    A row's result is its linear mean value, else its percentage, else its star
    rating. Each side is reduced to one row per measure and hospital before
    hospitals are counted, so no join of the two sides is needed.
    """
    def results(rows: DataFrame, hospital: str, star_rating: str, now: bool) -> DataFrame:
        values = [F.col(c).cast("double") for c in ("linear_mean_value", "answer_percent", star_rating)]
        return rows.select("measure_id", F.col(hospital).alias("hospital"), F.coalesce(*values).alias("result"), F.lit(now).alias("now"))

    both = results(fact, "hospital_id", "patient_survey_star_rating", False).unionByName(results(clean, "provider_id", "star_rating", True)).dropna()
    now = F.col("now")
    sides = both.groupBy("measure_id", "hospital").agg(
        F.count_if(~now).alias("n_before"), F.count_if(now).alias("n_now"),
        F.sum(F.when(~now, F.col("result"))).alias("sum_before"), F.sum(F.when(now, F.col("result"))).alias("sum_now"),
    )
    before, after = F.col("n_before") > 0, F.col("n_now") > 0
    return sides.groupBy("measure_id").agg(
        F.count_if(before).alias("hospitals_before"), F.count_if(after).alias("hospitals_now"),
        F.count_if(before & ~after).alias("hospitals_missing"), F.count_if(after & ~before).alias("hospitals_added"),
        F.try_divide(F.sum("sum_before"), F.sum("n_before")).alias("mean_before"), F.try_divide(F.sum("sum_now"), F.sum("n_now")).alias("mean_now"),
    )


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    files = read_delivered_files(spark, folder)
    check_headers(files)
    return clean_extract(delivered_rows(files))


def hospital_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history over the folder's extract and delivered files as its own table, and read it back."""
    path = new_run_dir(spark, "hospital_history")
    columns = [*ENTRY, "measure_start_date"]
    extract = clean_extract(read_extract_folder(spark, folder), columns)
    write_parquet(hospital_history(extract.unionByName(_delivered(spark, folder).select(*columns))), path)
    return spark.read.parquet(path)


def compare_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    return compare_delivery(_delivered(spark, folder), read_loaded_star(spark, folder)["fact_survey_response"])
