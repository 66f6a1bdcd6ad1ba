"""Column names and table schemas of the survey extract and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Bookkeeping columns that the extract carries for every delivered record.
FILE_COLUMNS = ["source_file", "record_no", "received_at"]

# Extract order: files by arrival, then by name, then records by position.
EXTRACT_ORDER = ["received_at", "source_file", "record_no"]

# The 23 survey fields of a delivered record, in extract column order.
SURVEY_COLUMNS = [
    "provider_id",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "phone_number",
    "measure_id",
    "question",
    "answer_description",
    "star_rating",
    "star_rating_footnote",
    "answer_percent",
    "answer_percent_footnote",
    "linear_mean_value",
    "completed_surveys",
    "completed_surveys_footnote",
    "response_rate",
    "response_rate_footnote",
    "measure_start_date",
    "measure_end_date",
    "location",
]

NUMERIC_COLUMNS = [
    "star_rating",
    "answer_percent",
    "linear_mean_value",
    "completed_surveys",
    "response_rate",
]

DATE_COLUMNS = ["measure_start_date", "measure_end_date"]

FOOTNOTE_COLUMNS = [
    "star_rating_footnote",
    "answer_percent_footnote",
    "completed_surveys_footnote",
    "response_rate_footnote",
]

# Headers of the delivered CSV, mapped to our column names.
CSV_HEADERS = {
    "Provider ID": "provider_id",
    "Hospital Name": "hospital_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Phone Number": "phone_number",
    "Measure ID": "measure_id",
    "Question": "question",
    "Answer Description": "answer_description",
    "Patient Survey Star Rating": "star_rating",
    "Patient Survey Star Rating Footnote": "star_rating_footnote",
    "Answer Percent": "answer_percent",
    "Answer Percent Footnote": "answer_percent_footnote",
    "Linear Mean Value": "linear_mean_value",
    "Number of Completed Surveys": "completed_surveys",
    "Number of Completed Surveys Footnote": "completed_surveys_footnote",
    "Survey Response Rate Percent": "response_rate",
    "Survey Response Rate Percent Footnote": "response_rate_footnote",
    "Measure Start Date": "measure_start_date",
    "Measure End Date": "measure_end_date",
    "Location": "location",
}

RAW_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("record_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in SURVEY_COLUMNS]
)

# Landed (typed) flat table: every survey column but the answer-percent footnote.
LANDED_COLUMNS = FILE_COLUMNS + [c for c in SURVEY_COLUMNS if c != "answer_percent_footnote"]

# Report rows: no footnotes at all.
REPORT_COLUMNS = FILE_COLUMNS + [c for c in SURVEY_COLUMNS if c not in FOOTNOTE_COLUMNS]

# Flat layout of the star after the five-table join.
FLAT_STAR_COLUMNS = [
    "provider_id",
    "hospital_name",
    "address",
    "phone_number",
    "city",
    "state",
    "zip_code",
    "county_name",
    "measure_id",
    "question",
    "answer_description",
    "measure_start_date",
    "measure_end_date",
    "answer_percent",
    "linear_mean_value",
    "star_rating",
    "completed_surveys",
    "response_rate",
]

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_county_details": T.StructType(
        [
            T.StructField("county_id", T.LongType(), False),
            T.StructField("county_name", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("zipcode", T.StringType()),
        ]
    ),
    "dim_hospital_details": T.StructType(
        [
            T.StructField("hospital_id", T.StringType(), False),
            T.StructField("county_id", T.LongType()),
            T.StructField("hospital_name", T.StringType(), False),
            T.StructField("city", T.StringType()),
            T.StructField("location", T.StringType()),
        ]
    ),
    "dim_measure_details": T.StructType(
        [
            T.StructField("measure_id", T.StringType(), False),
            T.StructField("measure_start_date", T.DateType()),
            T.StructField("measure_end_date", T.DateType()),
        ]
    ),
    "dim_survey_details": T.StructType(
        [
            T.StructField("survey_id", T.LongType(), False),
            T.StructField("survey_question", T.StringType()),
            T.StructField("survey_answer", T.StringType()),
            T.StructField("patient_survey_star_rating_footnote", T.StringType()),
        ]
    ),
    "fact_survey_response": T.StructType(
        [
            T.StructField("county_id", T.LongType()),
            T.StructField("hospital_id", T.StringType()),
            T.StructField("measure_id", T.StringType()),
            T.StructField("survey_id", T.LongType()),
            T.StructField("no_completed_surveys", T.LongType()),
            T.StructField("no_completed_surveys_footnote", T.StringType()),
            T.StructField("survey_response_rate_percent", T.DecimalType(6, 2)),
            T.StructField("survey_response_footnote_percent", T.StringType()),
            T.StructField("linear_mean_value", T.DecimalType(6, 2)),
            T.StructField("answer_percent", T.DecimalType(6, 2)),
            T.StructField("patient_survey_star_rating", T.DecimalType(3, 1)),
        ]
    ),
}

# Load order of the star: dimensions before the fact.
STAR_TABLES = list(STAR_SCHEMAS)

# Declared string lengths, checked before a load (table -> column -> max characters).
MAX_LENGTHS = {
    "dim_county_details": {"county_name": 100, "state": 100, "city": 100, "zipcode": 10},
    "dim_hospital_details": {"hospital_id": 10, "hospital_name": 200, "city": 100, "location": 500},
    "dim_measure_details": {"measure_id": 60},
    "fact_survey_response": {"hospital_id": 10, "measure_id": 60},
}

# Declared NOT NULL columns.
NOT_NULL = {
    "dim_county_details": ["county_id"],
    "dim_hospital_details": ["hospital_id", "hospital_name"],
    "dim_measure_details": ["measure_id"],
    "dim_survey_details": ["survey_id"],
}

# Names of the warehouse tables left by an earlier load.
LOADED_TABLES = {
    "dim_county_details": "loaded_county",
    "dim_hospital_details": "loaded_hospital",
    "dim_measure_details": "loaded_measure",
    "dim_survey_details": "loaded_survey",
    "fact_survey_response": "loaded_fact",
}
