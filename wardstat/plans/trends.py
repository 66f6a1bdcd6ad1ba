"""Care quality beyond averages: benchmarks, change over time, spread, and what drives ratings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators.order_stats import exact_medians, round_bins, values_in_order
from wardstat.plans.care import MATRIX_CTE, OUTCOMES, SCORES_CTE, hospital_dimension_matrix, labelled_scores
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.sources.extract import read_extract_folder


def hospital_benchmarks(scores: DataFrame) -> DataFrame:
    """Each hospital's score per care dimension beside the national mean, with its rank.

    ``scores`` are labelled score rows; the national mean counts every row of
    them. Hospitals with equal scores share a rank. There are few dimensions and
    each holds all hospitals, so ranks come from counts of values in order.
    """
    matrix = hospital_dimension_matrix(scores).checkpoint()
    placed = values_in_order(matrix, ["care_dimension"], "avg_score").select(
        F.col("care_dimension").alias("_d"), F.col("avg_score").alias("_s"),
        (F.col("rows_all") - F.col("rows_before") - F.col("rows") + 1).alias("rank"), F.col("rows_all").alias("hospitals"),
    )
    national = scores.where("care_dimension is not null").groupBy("care_dimension").agg(F.avg("linear_mean_value").alias("national_avg"))
    ranked = matrix.join(placed, (F.col("care_dimension") == F.col("_d")) & (F.col("avg_score") == F.col("_s")))
    return ranked.join(national, "care_dimension").select(
        "provider_id", "care_dimension", "avg_score", "national_avg", (F.col("avg_score") - F.col("national_avg")).alias("difference"), "rank", "hospitals"
    )


def care_quality_trends(scores: DataFrame) -> DataFrame:
    """Each hospital's score per care dimension and period, and the change since its previous period.

    Rows are averaged before they are put in order, so a window holds the few
    periods of one hospital and dimension, whatever the number of its rows.
    """
    keys = ["provider_id", "care_dimension", "measure_start_date"]
    known = scores.where(" and ".join(f"{k} is not null" for k in keys))
    means = known.groupBy(*keys).agg(F.avg("linear_mean_value").alias("avg_score"))
    before = F.lag("avg_score").over(Window.partitionBy(*keys[:2]).orderBy("measure_start_date"))
    return means.withColumn("previous_score", before).withColumn("change", F.col("avg_score") - F.col("previous_score"))


def care_score_distribution(matrix: DataFrame, most: int = 20) -> DataFrame:
    """Hospitals per care dimension and score range, with round edges, and each dimension's median."""
    placed = values_in_order(matrix, ["care_dimension"], "avg_score").checkpoint()
    medians = exact_medians(placed, ["care_dimension"], "avg_score", "median_score")
    bins = round_bins(placed, ["care_dimension"], "avg_score", most)
    counted = bins.groupBy("care_dimension", "bin", "bin_from", "bin_to").agg(F.sum("rows").alias("hospitals"))
    return counted.join(medians, "care_dimension")


def rating_drivers(matrix: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """The effect of each care dimension on each outcome while the others are held equal.

    Standardised coefficients of a least-squares fit over the hospitals with all
    scores; predictors are the dimensions that at least half of the hospitals
    have. Spark reduces the hospitals to one table of correlations between
    dimensions, whatever their number, and the fit solves that table. Effects
    and r_squared are null if a score is constant or the fit is not unique.
    """
    spark = matrix.sparkSession
    matrix = matrix.checkpoint()
    # At most twice as many dimensions as a hospital has on average reach half of the hospitals.
    total = matrix.select("provider_id").distinct().count()
    common = matrix.groupBy("care_dimension").count().where((F.col("count") * 2 >= total) | F.col("care_dimension").isin(*outcomes)).collect()
    shares = {r.care_dimension: r["count"] for r in common}
    predictors = sorted(d for d in shares if d not in outcomes)
    rows = []
    for outcome in [o for o in outcomes if o in shares]:
        names = [*predictors, outcome]
        column = {d: f"d{i}" for i, d in enumerate(names)}
        wide = matrix.where(F.col("care_dimension").isin(names)).groupBy("provider_id").agg(
            *[F.max(F.when(F.col("care_dimension") == d, F.col("avg_score"))).alias(c) for d, c in column.items()]
        ).dropna()
        pairs = list(combinations(column.values(), 2))
        sums = wide.agg(
            F.count("*").alias("n"), *[F.var_pop(c).alias(c) for c in column.values()], *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs]
        ).first()
        effects, share = _fit([sums[c] for c in column.values()], {(a, b): sums[f"{a}_{b}"] for a, b in pairs}, sums.n, len(names))
        rows += [(outcome, d, effects[i], share, sums.n) for i, d in enumerate(predictors)]
    return spark.createDataFrame(rows, "outcome string, care_dimension string, effect double, r_squared double, hospitals bigint")


def _fit(variances: list[float], covariances: dict[tuple[str, str], float], n: int, size: int) -> tuple[list, float | None]:
    """Standardised coefficients and the explained share; the outcome is the last variable."""
    nothing = [None] * (size - 1), None
    # Means of equal scores may differ in their last bit.
    if n < size or min(variances) < 1e-18:
        return nothing
    table = np.diag(variances)
    for (a, b), value in covariances.items():
        i, j = int(a[1:]), int(b[1:])
        table[i, j] = table[j, i] = value
    scale = np.sqrt(np.diag(table))
    table /= np.outer(scale, scale)
    among, towards = table[:-1, :-1], table[:-1, -1]
    if np.linalg.matrix_rank(among, tol=1e-10, hermitian=True) < size - 1:
        return nothing
    effects = np.linalg.solve(among, towards)
    return effects.tolist(), float(effects @ towards)


# --- jobs over a folder of tables ------------------------------------------------


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_scores(report_rows(read_extract_folder(spark, folder)))


def hospital_benchmarks_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_benchmarks(_scores(spark, folder))


def care_quality_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_quality_trends(_scores(spark, folder))


def care_score_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_score_distribution(hospital_dimension_matrix(_scores(spark, folder)))


def rating_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_drivers(hospital_dimension_matrix(_scores(spark, folder)))


# --- DuckDB statements of the same results (used by the tests) ------------------

HOSPITAL_BENCHMARKS_SQL = with_report_rows(
    """SELECT provider_id, care_dimension, avg_score, national_avg, avg_score - national_avg AS difference,
       rank() OVER (PARTITION BY care_dimension ORDER BY avg_score DESC) AS rank,
       count(*) OVER (PARTITION BY care_dimension) AS hospitals
FROM matrix JOIN (SELECT care_dimension, avg(linear_mean_value) AS national_avg FROM scores GROUP BY 1) n USING (care_dimension)""",
    SCORES_CTE,
    MATRIX_CTE,
)

CARE_QUALITY_TRENDS_SQL = with_report_rows(
    """SELECT *, avg_score - previous_score AS change FROM (
  SELECT *, lag(avg_score) OVER (PARTITION BY provider_id, care_dimension ORDER BY measure_start_date) AS previous_score
  FROM (SELECT provider_id, care_dimension, measure_start_date, avg(linear_mean_value) AS avg_score FROM scores
        WHERE provider_id IS NOT NULL AND care_dimension IS NOT NULL AND measure_start_date IS NOT NULL GROUP BY ALL) m) t""",
    SCORES_CTE,
)
