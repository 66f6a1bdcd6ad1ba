"""Response-rate reports: measure ranking, summaries, top lists and distributions.

Exact medians use Spark's ``median`` (an interpolated percentile whose buffer
keeps one count per distinct value, so its size follows the number of
distinct rates, not rows). The approximate variants use a mergeable quantile
sketch and a HyperLogLog++ count whose sizes are fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numeric import round_half_even
from wardstat.operators.numbering import number_in_order, number_small
from wardstat.operators.ranking import top_k
from wardstat.operators.stats import histogram
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.plans.star import first_value, star_order, star_report_rows, with_star_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.warehouse import read_loaded_star

HOSPITAL_KEY = ["provider_id", "hospital_name", "city", "state"]
SORTS = ("rate_desc", "rate_asc", "name")


def rate_tuples(rows: DataFrame) -> DataFrame:
    """Distinct (measure, provider, name, rate) tuples with a rate; nulls kept as values."""
    return (
        rows.where(F.col("response_rate").isNotNull())
        .select("measure_id", "provider_id", "hospital_name", "response_rate")
        .distinct()
    )


def measure_ranking(rows: DataFrame) -> DataFrame:
    """All measures by mean rate over distinct hospital rates, highest first."""
    means = (
        rate_tuples(rows)
        .where(F.col("measure_id").isNotNull())
        .groupBy("measure_id")
        .agg(F.avg("response_rate").alias("mean_rate"))
    )
    ranked = number_small(means, [F.col("mean_rate").desc(), F.col("measure_id").asc()])
    return ranked.select("position", "measure_id", "mean_rate")


def _selected(rows: DataFrame, measures: Sequence[str] | None, top: int = 10) -> DataFrame:
    """Selected measures with their ranking position (default: the top ``top``).

    The result has at most ``top`` rows (or one per listed measure), a bound
    fixed by the parameters, so joins broadcast it instead of shuffling the
    rate tuples.
    """
    ranking = measure_ranking(rows)
    if measures is None:
        picked = ranking.where(F.col("position") <= top)
    else:
        picked = ranking.where(F.col("measure_id").isin(list(measures)))
    return F.broadcast(picked.select("measure_id", "position"))


def response_rate_points(rows: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Distinct hospital rates of the selected measures."""
    tuples = rate_tuples(rows)
    if measures is None:
        chosen = _selected(rows, None).select("measure_id")
        return tuples.join(chosen, "measure_id", "left_semi")
    return tuples.where(F.col("measure_id").isin(list(measures)))


def response_rate_summary(
    rows: DataFrame, measures: Sequence[str] | None = None, approximate: bool = False
) -> DataFrame:
    """Count, mean, median, min and max rate per selected measure, in ranking order.

    With ``approximate`` the median comes from a quantile sketch and is not
    rounded; the other figures stay exact.
    """
    tuples = rate_tuples(rows)
    chosen = _selected(rows, measures)
    picked = tuples.join(chosen, "measure_id", "inner")
    rate = F.col("response_rate")
    median = (
        F.percentile_approx(rate, 0.5, 10000).alias("median_rate")
        if approximate
        else round_half_even(F.median(rate), 1).alias("median_rate")
    )
    stats = picked.groupBy("measure_id", "position").agg(
        F.count(F.lit(1)).alias("hospitals"),
        round_half_even(F.avg(rate), 1).alias("mean_rate"),
        median,
        round_half_even(F.min(rate), 1).alias("min_rate"),
        round_half_even(F.max(rate), 1).alias("max_rate"),
    )
    return stats.select(
        F.col("position").cast("int").alias("position"),
        "measure_id",
        "hospitals",
        "mean_rate",
        "median_rate",
        "min_rate",
        "max_rate",
    )


def top_counties(rows: DataFrame, k: int = 3) -> DataFrame:
    """Counties with the highest row-weighted mean rate."""
    means = (
        rows.where(
            F.col("response_rate").isNotNull()
            & F.col("county_name").isNotNull()
            & F.col("state").isNotNull()
        )
        .groupBy("county_name", "state")
        .agg(F.avg("response_rate").alias("avg_response_rate"))
    )
    order = [F.col("avg_response_rate").desc(), F.col("county_name").asc(), F.col("state").asc()]
    return top_k(means, order, k, "rank").select("rank", "county_name", "state", "avg_response_rate")


def top_hospitals(rows: DataFrame, k: int = 10) -> DataFrame:
    """Hospitals (provider and name) with the highest mean rate."""
    means = (
        rows.where(
            F.col("response_rate").isNotNull()
            & F.col("provider_id").isNotNull()
            & F.col("hospital_name").isNotNull()
        )
        .groupBy("provider_id", "hospital_name")
        .agg(F.avg("response_rate").alias("avg_response_rate"))
    )
    order = [
        F.col("avg_response_rate").desc(),
        F.col("provider_id").asc(),
        F.col("hospital_name").asc(),
    ]
    return top_k(means, order, k, "rank").select(
        "rank", "provider_id", "hospital_name", "avg_response_rate"
    )


def first_rates(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """First rate per (provider, name, city, state), all four present."""
    present = rows.where(F.col("response_rate").isNotNull())
    for c in HOSPITAL_KEY:
        present = present.where(F.col(c).isNotNull())
    return first_value(present, HOSPITAL_KEY, "response_rate", order)


def hospital_response_rates(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Every hospital's first rate, positioned from highest to lowest.

    Positions are assigned without a global single-partition sort: ranges of
    the order are numbered in parallel, each from its offset.
    """
    ranked = number_in_order(first_rates(rows, order), _browse_order("rate_desc"))
    return ranked.select("position", *HOSPITAL_KEY, "response_rate")


def _browse_order(sort: str) -> list[Column]:
    ties = [F.col(c).asc() for c in HOSPITAL_KEY]
    if sort == "rate_desc":
        return [F.col("response_rate").desc()] + ties
    if sort == "rate_asc":
        return [F.col("response_rate").asc()] + ties
    if sort == "name":
        return [F.col("hospital_name").asc()] + ties
    raise ValueError(f"sort must be one of {SORTS}")


def browse_response_rates(
    rows: DataFrame,
    state: str | None = None,
    sort: str = "rate_desc",
    n: int = 30,
    order: Column | None = None,
) -> DataFrame:
    """The first n hospital rates for one state or all, with the total before the limit."""
    if n < 10:
        raise ValueError("n must be at least 10")
    groups = first_rates(rows, order)
    if state is not None:
        groups = groups.where(F.col("state") == F.lit(state))
    total = groups.select(F.count(F.lit(1))).scalar()
    order = _browse_order(sort)
    shown = top_k(groups, order, n, "position")
    return shown.select("position", *HOSPITAL_KEY, "response_rate", total.alias("total"))


def response_rate_histogram(
    rows: DataFrame,
    state: str | None = None,
    bins: int = 20,
    lo: float | None = None,
    hi: float | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Hospitals per equal-width rate bin; bounds default to the data's range."""
    groups = first_rates(rows, order)
    if state is not None:
        groups = groups.where(F.col("state") == F.lit(state))
    lo_c = F.lit(float(lo)) if lo is not None else groups.select(F.min("response_rate")).scalar()
    hi_c = F.lit(float(hi)) if hi is not None else groups.select(F.max("response_rate")).scalar()
    return histogram(groups, "response_rate", bins, lo_c, hi_c, "hospitals")


def provider_first_rates(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """First rate per non-null provider id (keyed by provider alone)."""
    present = rows.where(F.col("response_rate").isNotNull() & F.col("provider_id").isNotNull())
    return first_value(present, ["provider_id"], "response_rate", order)


def median_response_rate(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Exact median over providers of each provider's first rate."""
    return provider_first_rates(rows, order).agg(F.median("response_rate").alias("median_rate"))


def approx_median_response_rate(
    rows: DataFrame, accuracy: int = 10000, order: Column | None = None
) -> DataFrame:
    """Median over providers from a quantile sketch (rank error about 1/accuracy)."""
    return provider_first_rates(rows, order).agg(
        F.percentile_approx("response_rate", 0.5, accuracy).alias("median_rate")
    )


def state_response_rates(rows: DataFrame) -> DataFrame:
    """Row-weighted mean rate per state, highest first."""
    means = (
        rows.where(F.col("response_rate").isNotNull() & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.avg("response_rate").alias("avg_response_rate"))
    )
    ranked = number_small(means, [F.col("avg_response_rate").desc(), F.col("state").asc()])
    return ranked.select("position", "state", "avg_response_rate")


def response_rate_trend(rows: DataFrame) -> DataFrame:
    """Mean response rate per measure and reporting period, across the refreshes.

    Periods are the measures' start dates; each row counts once. hospitals is
    the number of distinct providers reporting a rate for that measure and
    period.
    """
    rated = rows.where(
        F.col("response_rate").isNotNull()
        & F.col("measure_id").isNotNull()
        & F.col("measure_start_date").isNotNull()
    )
    return rated.groupBy("measure_id", "measure_start_date").agg(
        F.avg("response_rate").alias("avg_response_rate"),
        F.count_distinct("provider_id").alias("hospitals"),
        F.count(F.lit(1)).alias("report_rows"),
    )


# --- jobs over a folder of tables ------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_extract_folder(spark, folder))


def _star_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star_report_rows(read_loaded_star(spark, folder))


def measure_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return measure_ranking(_rows(spark, folder))


def response_rate_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return response_rate_points(_rows(spark, folder))


def response_rate_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return response_rate_summary(_rows(spark, folder))


def approx_response_rate_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return response_rate_summary(_rows(spark, folder), approximate=True)


def top_counties_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_counties(_rows(spark, folder), k)


def top_hospitals_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_hospitals(_rows(spark, folder), k)


def top_hospitals_star_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_hospitals(_star_rows(spark, folder), k)


def hospital_response_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_response_rates(_rows(spark, folder))


def browse_response_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_response_rates(_rows(spark, folder))


def response_rate_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return response_rate_histogram(_rows(spark, folder))


def median_response_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_response_rate(_rows(spark, folder))


def approx_median_response_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_response_rate(_rows(spark, folder))


def median_response_rate_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_response_rate(_star_rows(spark, folder), star_order())


def state_response_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_response_rates(_rows(spark, folder))


def response_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return response_rate_trend(_rows(spark, folder))


# --- DuckDB statements of the same results (used by the tests) ------------------

_ORDER = "received_at, source_file, record_no"

_TUPLES = """tuples AS (
  SELECT DISTINCT measure_id, provider_id, hospital_name, response_rate
  FROM report_rows WHERE response_rate IS NOT NULL
)"""

_RANKING = """ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_rate DESC, measure_id) AS INTEGER) AS position,
         measure_id, mean_rate
  FROM (SELECT measure_id, avg(response_rate) AS mean_rate FROM tuples
        WHERE measure_id IS NOT NULL GROUP BY measure_id) m
)"""

MEASURE_RANKING_SQL = with_report_rows(
    "SELECT * FROM ranking",
    _TUPLES,
    _RANKING,
)

RESPONSE_RATE_POINTS_SQL = with_report_rows(
    "SELECT t.* FROM tuples t WHERE t.measure_id IN (SELECT measure_id FROM ranking WHERE position <= 10)",
    _TUPLES,
    _RANKING,
)

RESPONSE_RATE_SUMMARY_SQL = with_report_rows(
    """SELECT r.position, t.measure_id, count(*) AS hospitals,
  round_even(avg(response_rate) * 10, 0) / 10 AS mean_rate,
  round_even(median(response_rate) * 10, 0) / 10 AS median_rate,
  round_even(min(response_rate) * 10, 0) / 10 AS min_rate,
  round_even(max(response_rate) * 10, 0) / 10 AS max_rate
FROM tuples t JOIN ranking r ON t.measure_id = r.measure_id AND r.position <= 10
GROUP BY r.position, t.measure_id""",
    _TUPLES,
    _RANKING,
)

TOP_COUNTIES_SQL = with_report_rows(
    """SELECT CAST(row_number() OVER (ORDER BY avg_response_rate DESC, county_name, state) AS INTEGER) AS rank,
       county_name, state, avg_response_rate
FROM (SELECT county_name, state, avg(response_rate) AS avg_response_rate FROM report_rows
      WHERE response_rate IS NOT NULL AND county_name IS NOT NULL AND state IS NOT NULL
      GROUP BY county_name, state) g
ORDER BY rank LIMIT 3"""
)

_TOP_HOSPITALS_BODY = """SELECT CAST(row_number() OVER (ORDER BY avg_response_rate DESC, provider_id, hospital_name) AS INTEGER) AS rank,
       provider_id, hospital_name, avg_response_rate
FROM (SELECT provider_id, hospital_name, avg(response_rate) AS avg_response_rate FROM {src}
      WHERE response_rate IS NOT NULL AND provider_id IS NOT NULL AND hospital_name IS NOT NULL
      GROUP BY provider_id, hospital_name) g
ORDER BY rank LIMIT 10"""

TOP_HOSPITALS_SQL = with_report_rows(_TOP_HOSPITALS_BODY.format(src="report_rows"))

TOP_HOSPITALS_STAR_SQL = with_star_rows(_TOP_HOSPITALS_BODY.format(src="star_rows"))

_GROUPS = f"""groups AS (
  SELECT provider_id, hospital_name, city, state,
         arg_min(response_rate, ({_ORDER})) AS response_rate
  FROM report_rows
  WHERE response_rate IS NOT NULL AND provider_id IS NOT NULL AND hospital_name IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL
  GROUP BY provider_id, hospital_name, city, state
)"""

HOSPITAL_RESPONSE_RATES_SQL = with_report_rows(
    """SELECT row_number() OVER (ORDER BY response_rate DESC, provider_id, hospital_name, city, state) AS position,
       provider_id, hospital_name, city, state, response_rate
FROM groups""",
    _GROUPS,
)

BROWSE_RESPONSE_RATES_SQL = with_report_rows(
    """SELECT CAST(row_number() OVER (ORDER BY response_rate DESC, provider_id, hospital_name, city, state) AS INTEGER) AS position,
       provider_id, hospital_name, city, state, response_rate,
       (SELECT count(*) FROM groups) AS total
FROM groups
ORDER BY position LIMIT 30""",
    _GROUPS,
)

RESPONSE_RATE_HISTOGRAM_SQL = with_report_rows(
    """SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo, lo + bin * (hi - lo) / 20 AS bin_hi,
       count(*) AS hospitals
FROM (SELECT CAST(CASE WHEN hi = lo THEN 1 WHEN response_rate = hi THEN 20
                  ELSE floor((response_rate - lo) * 20 / (hi - lo)) + 1 END AS INTEGER) AS bin, lo, hi
      FROM groups, bounds WHERE response_rate BETWEEN lo AND hi) b
GROUP BY bin, lo, hi""",
    _GROUPS,
    "bounds AS (SELECT min(response_rate) AS lo, max(response_rate) AS hi FROM groups)",
)

_PROVIDER_FIRST = """SELECT median(r) AS median_rate FROM (
  SELECT provider_id, arg_min(response_rate, ({order})) AS r
  FROM {src} WHERE response_rate IS NOT NULL AND provider_id IS NOT NULL GROUP BY provider_id
) p"""

MEDIAN_RESPONSE_RATE_SQL = with_report_rows(_PROVIDER_FIRST.format(order=_ORDER, src="report_rows"))

_STAR_ORDER = "provider_id, measure_id, " + ", ".join(
    f"{c} NULLS LAST"
    for c in [
        "hospital_name", "address", "phone_number", "city", "state", "zip_code", "county_name",
        "question", "answer_description", "measure_start_date", "measure_end_date",
        "answer_percent", "linear_mean_value", "star_rating", "completed_surveys", "response_rate",
    ]
)

MEDIAN_RESPONSE_RATE_STAR_SQL = with_star_rows(
    f"""SELECT median(response_rate) AS median_rate FROM (
  SELECT provider_id, response_rate FROM star_rows
  WHERE response_rate IS NOT NULL AND provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY {_STAR_ORDER}) = 1
) p"""
)

STATE_RESPONSE_RATES_SQL = with_report_rows(
    """SELECT CAST(row_number() OVER (ORDER BY avg_response_rate DESC, state) AS INTEGER) AS position,
       state, avg_response_rate
FROM (SELECT state, avg(response_rate) AS avg_response_rate FROM report_rows
      WHERE response_rate IS NOT NULL AND state IS NOT NULL GROUP BY state) g"""
)

RESPONSE_RATE_TREND_SQL = with_report_rows(
    """SELECT measure_id, measure_start_date, avg(response_rate) AS avg_response_rate,
       count(DISTINCT provider_id) AS hospitals, count(*) AS report_rows
FROM report_rows
WHERE response_rate IS NOT NULL AND measure_id IS NOT NULL AND measure_start_date IS NOT NULL
GROUP BY measure_id, measure_start_date"""
)
