"""Care-dimension reports: labels, averages, the hospital matrix and correlations.

Correlations take one row per provider with all of its scores; one grouped
aggregate of sums and products yields every (dimension, outcome) coefficient in
a single pass. The wide matrix of the dashboard is
never materialised, so nothing depends on which dimensions the data holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numeric import pearson, round_half_even
from wardstat.functions.parsing import WHITE_SPACE
from wardstat.functions.text import LETTER_RUNS_PATTERN, LINEAR_SUFFIX_PATTERN, care_dimension
from wardstat.operators.numbering import number_small
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.plans.star import star_report_rows, with_star_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.warehouse import read_loaded_star

LINEAR_SUFFIX = "_LINEAR_SCORE"
OVERALL = "Overall Hospital Rating"
RECOMMEND = "Recommend Hospital"
OUTCOMES = (OVERALL, RECOMMEND)


def labelled_scores(rows: DataFrame) -> DataFrame:
    """Linear-score rows with a value, each labelled with its care dimension."""
    scored = rows.where(
        F.col("measure_id").endswith(LINEAR_SUFFIX) & F.col("linear_mean_value").isNotNull()
    )
    return scored.withColumn("care_dimension", care_dimension(F.col("question")))


def care_dimension_scores(rows: DataFrame) -> DataFrame:
    """Each score row with its care dimension; rows from a star carry no record columns."""
    record = [c for c in ("source_file", "record_no") if c in rows.columns]
    return labelled_scores(rows).select(
        *record, "provider_id", "hospital_name", "measure_id", "question", "linear_mean_value", "care_dimension"
    )


def care_dimension_averages(scores: DataFrame) -> DataFrame:
    """National mean score per dimension, highest first; shown to 1 place."""
    means = (
        scores.where(F.col("care_dimension").isNotNull())
        .groupBy("care_dimension")
        .agg(F.avg("linear_mean_value").alias("_mean"))
    )
    ranked = number_small(means, [F.col("_mean").desc(), F.col("care_dimension").asc()])
    return ranked.select("position", "care_dimension", round_half_even(F.col("_mean"), 1).alias("avg_score"))


def hospital_dimension_matrix(scores: DataFrame) -> DataFrame:
    """Mean score per (provider, dimension): the hospital-by-dimension matrix in long form."""
    return (
        scores.where(F.col("provider_id").isNotNull() & F.col("care_dimension").isNotNull())
        .groupBy("provider_id", "care_dimension")
        .agg(F.avg("linear_mean_value").alias("avg_score"))
    )


def hospital_dimension_matrix_wide(matrix: DataFrame, dimensions: Sequence[str] | None = None) -> DataFrame:
    """The matrix as the dashboard shows it: one row per provider, one column per dimension.

    Columns follow ascending dimension name; a provider without rows for a
    dimension has null there. Without ``dimensions`` the names are found
    first with a small distinct query (dimensions are few).
    """
    if dimensions is None:
        dimensions = [
            r.care_dimension
            for r in matrix.select("care_dimension").distinct().orderBy("care_dimension").collect()
        ]
    return matrix.groupBy("provider_id").pivot("care_dimension", sorted(dimensions)).agg(
        F.first("avg_score")
    )


def _provider_scores(matrix: DataFrame) -> DataFrame:
    """One row per provider with its few scores in a map, so that pairs of dimensions need no join."""
    return matrix.groupBy("provider_id").agg(
        F.map_from_entries(F.collect_list(F.struct("care_dimension", "avg_score"))).alias("scores")
    )


def dimension_correlations(
    matrix: DataFrame, outcomes: Sequence[str] = OUTCOMES, min_pairs: int = 5
) -> DataFrame:
    """Pearson r (2 places) of every other dimension against each outcome, across providers."""
    names = list(outcomes)
    pairs = (
        _provider_scores(matrix)
        .select("scores", F.explode(F.map_filter("scores", lambda d, _: ~d.isin(names))).alias("care_dimension", "x"))
        .select("care_dimension", "x", F.explode(F.map_filter("scores", lambda d, _: d.isin(names))).alias("outcome", "y"))
    )
    stats = pairs.groupBy("care_dimension", "outcome").agg(
        F.regr_count(F.col("y"), F.col("x")).alias("_pairs"),
        pearson(F.col("y"), F.col("x")).alias("_r"),
    )
    return stats.where(F.col("_pairs") >= min_pairs).select(
        "care_dimension", "outcome", round_half_even(F.col("_r"), 2).alias("r")
    )


def correlation_matrix(correlations: DataFrame) -> DataFrame:
    """One row per dimension, one column per outcome (fixed columns, no pivot job)."""
    return correlations.groupBy("care_dimension").agg(
        F.max(F.when(F.col("outcome") == OVERALL, F.col("r"))).alias("overall_hospital_rating"),
        F.max(F.when(F.col("outcome") == RECOMMEND, F.col("r"))).alias("recommend_hospital"),
    )


def _nurse_scores(matrix: DataFrame, needle: str) -> DataFrame:
    """Per provider and nurse dimension: its score beside the two outcome scores (null if absent)."""
    return _provider_scores(matrix).select(
        "provider_id",
        F.explode(F.map_filter("scores", lambda d, _: d.contains(needle))).alias("dimension", "nurse_score"),
        F.try_element_at("scores", F.lit(OVERALL)).alias("overall_score"),
        F.try_element_at("scores", F.lit(RECOMMEND)).alias("recommend_score"),
    )


def nurse_correlations(matrix: DataFrame, needle: str = "Nurse") -> DataFrame:
    """Unrounded r of the nurse dimension against both outcomes; always one row.

    Of several nurse dimensions the first by name counts. Sums are kept for
    each, so the matrix is read once.
    """
    nurse = F.col("nurse_score")
    each = _nurse_scores(matrix, needle).groupBy("dimension").agg(
        pearson(F.col("overall_score"), nurse).alias("rating_r"), pearson(F.col("recommend_score"), nurse).alias("recommend_r")
    )
    return each.agg(
        F.min("dimension").alias("nurse_dimension"),
        F.min_by("rating_r", "dimension").alias("rating_r"),
        F.min_by("recommend_r", "dimension").alias("recommend_r"),
    )


def nurse_rating_pairs(matrix: DataFrame, needle: str = "Nurse") -> DataFrame:
    """Each provider's nurse score beside its overall-rating score.

    The few rows per provider are checkpointed: they are read once to find the
    first nurse dimension by name and once for the result.
    """
    scores = _nurse_scores(matrix, needle).checkpoint()
    first = scores.select(F.min("dimension")).scalar()
    return scores.where((F.col("dimension") == first) & F.col("overall_score").isNotNull()).select(
        "provider_id", "nurse_score", "overall_score"
    )


# --- jobs over a folder of tables ------------------------------------------------


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_scores(report_rows(read_extract_folder(spark, folder)))


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_dimension_matrix(_scores(spark, folder))


def care_dimension_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_dimension_scores(report_rows(read_extract_folder(spark, folder)))


def care_dimension_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_dimension_averages(_scores(spark, folder))


def care_dimension_averages_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_dimension_averages(labelled_scores(star_report_rows(read_loaded_star(spark, folder))))


def hospital_dimension_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix(spark, folder)


def hospital_dimension_matrix_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_dimension_matrix_wide(_matrix(spark, folder))


def dimension_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_correlations(_matrix(spark, folder))


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(dimension_correlations(_matrix(spark, folder)))


def nurse_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return nurse_correlations(_matrix(spark, folder))


def nurse_rating_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return nurse_rating_pairs(_matrix(spark, folder))


# --- DuckDB statements of the same results (used by the tests) ------------------

_SQL_LABEL = (
    "array_to_string(list_transform(regexp_extract_all("
    f"regexp_replace(regexp_replace(question, '{LINEAR_SUFFIX_PATTERN}', '\\1'), "
    f"'^{WHITE_SPACE}+|{WHITE_SPACE}+\\z', '', 'g'), '{LETTER_RUNS_PATTERN}'), "
    "lambda x: CASE WHEN regexp_matches(x, '^\\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
)

def _scores_cte(src: str) -> str:
    return f"""scores AS (
  SELECT *, {_SQL_LABEL} AS care_dimension FROM {src}
  WHERE suffix(measure_id, '{LINEAR_SUFFIX}') AND linear_mean_value IS NOT NULL
)"""

SCORES_CTE = _scores_cte("report_rows")

MATRIX_CTE = """matrix AS (
  SELECT provider_id, care_dimension, avg(linear_mean_value) AS avg_score FROM scores
  WHERE provider_id IS NOT NULL AND care_dimension IS NOT NULL GROUP BY provider_id, care_dimension
)"""

_PEARSON = "CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END"

_CORR = f"""corr AS (
  SELECT p.care_dimension, o.care_dimension AS outcome,
         round_even(({_PEARSON}) * 100, 0) / 100 AS r
  FROM (SELECT provider_id, care_dimension, avg_score AS x FROM matrix
        WHERE care_dimension NOT IN ('{OVERALL}', '{RECOMMEND}')) p
  JOIN (SELECT provider_id, care_dimension, avg_score AS y FROM matrix
        WHERE care_dimension IN ('{OVERALL}', '{RECOMMEND}')) o USING (provider_id)
  GROUP BY p.care_dimension, o.care_dimension
  HAVING count(*) >= 5
)"""

_NURSE = """nurse AS (SELECT min(care_dimension) AS d FROM matrix WHERE contains(care_dimension, 'Nurse'))"""

CARE_DIMENSION_SCORES_SQL = with_report_rows(
    """SELECT source_file, record_no, provider_id, hospital_name, measure_id, question,
       linear_mean_value, care_dimension FROM scores""",
    SCORES_CTE,
)

_AVERAGES = """SELECT CAST(row_number() OVER (ORDER BY m DESC, care_dimension) AS INTEGER) AS position,
       care_dimension, round_even(m * 10, 0) / 10 AS avg_score
FROM (SELECT care_dimension, avg(linear_mean_value) AS m FROM scores
      WHERE care_dimension IS NOT NULL GROUP BY care_dimension) g"""

CARE_DIMENSION_AVERAGES_SQL = with_report_rows(_AVERAGES, SCORES_CTE)

CARE_DIMENSION_AVERAGES_STAR_SQL = with_star_rows(_AVERAGES, _scores_cte("star_rows"))

HOSPITAL_DIMENSION_MATRIX_SQL = with_report_rows(
    "SELECT * FROM matrix", SCORES_CTE, MATRIX_CTE
)

DIMENSION_CORRELATIONS_SQL = with_report_rows(
    "SELECT * FROM corr", SCORES_CTE, MATRIX_CTE, _CORR
)

CORRELATION_MATRIX_SQL = with_report_rows(
    f"""SELECT care_dimension,
       max(r) FILTER (WHERE outcome = '{OVERALL}') AS overall_hospital_rating,
       max(r) FILTER (WHERE outcome = '{RECOMMEND}') AS recommend_hospital
FROM corr GROUP BY care_dimension""",
    SCORES_CTE,
    MATRIX_CTE,
    _CORR,
)

NURSE_CORRELATIONS_SQL = with_report_rows(
    f"""SELECT (SELECT d FROM nurse) AS nurse_dimension,
  (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
               THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END
   FROM (SELECT a.avg_score AS x, b.avg_score AS y FROM matrix a JOIN matrix b USING (provider_id)
         WHERE a.care_dimension = (SELECT d FROM nurse) AND b.care_dimension = '{OVERALL}') p) AS rating_r,
  (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
               THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END
   FROM (SELECT a.avg_score AS x, b.avg_score AS y FROM matrix a JOIN matrix b USING (provider_id)
         WHERE a.care_dimension = (SELECT d FROM nurse) AND b.care_dimension = '{RECOMMEND}') p) AS recommend_r""",
    SCORES_CTE,
    MATRIX_CTE,
    _NURSE,
)

NURSE_RATING_PAIRS_SQL = with_report_rows(
    f"""SELECT a.provider_id, a.avg_score AS nurse_score, b.avg_score AS overall_score
FROM matrix a JOIN matrix b USING (provider_id)
WHERE a.care_dimension = (SELECT d FROM nurse) AND b.care_dimension = '{OVERALL}'""",
    SCORES_CTE,
    MATRIX_CTE,
    _NURSE,
)
