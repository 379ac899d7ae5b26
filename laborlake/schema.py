"""Fixed vocabulary of the posting data model: column orders, limits and domains."""

from __future__ import annotations

# The 12 text columns of a landing line, in landing-file order.
POSTING_COLUMNS = (
    "job_id",
    "title",
    "company_name",
    "city",
    "state",
    "country",
    "posted_date",
    "salary_min",
    "salary_max",
    "currency",
    "work_type",
    "job_description",
)

# Columns a landing file must carry for the quality gate, in report order.
REQUIRED_COLUMNS = (
    "job_id",
    "title",
    "company_name",
    "city",
    "country",
    "job_description",
    "work_type",
)

# Columns that may never be null in a landing file.
CRITICAL_COLUMNS = ("job_id", "title")

# Maximum length in characters of each stored raw text column
# (the description is unlimited).
LENGTH_LIMITS = {
    "job_id": 100,
    "title": 255,
    "company_name": 255,
    "city": 100,
    "state": 100,
    "country": 100,
    "posted_date": 50,
    "salary_min": 50,
    "salary_max": 50,
    "currency": 10,
    "work_type": 50,
}

# Accepted work types (a value outside fails a landing file).
WORK_TYPES = ("Remote", "Hybrid", "Onsite")

# Accepted currencies (a value outside only warns).
CURRENCIES = ("USD", "GBP", "EUR", "INR", "CAD")

# Whole-value tokens the profiling reader treats as null (pandas' default NA strings).
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Share of nulls in a column at which the quality report warns.
NULL_RATE_WARN_AT = 0.25

# A posting date older than this many days before the batch time is stale.
STALE_DAYS = 120

# Fill values for blank place and company columns in staging.
BLANK_FILLS = {
    "company_name": "Unknown Company",
    "city": "Unknown City",
    "state": "Unknown State",
    "country": "Unknown Country",
}

# Skill categories of the skill dimension; any other skill is DEFAULT_SKILL_CATEGORY.
SKILL_CATEGORIES = {
    "Programming Language": ("Python", "Scala", "SQL"),
    "DevOps / Containers": ("Docker", "Kubernetes"),
    "Data Engineering": ("dbt", "Airflow", "Spark", "PySpark"),
    "Analytics / BI": ("Tableau", "Excel"),
    "Cloud & Database": ("AWS", "BigQuery", "Snowflake", "PostgreSQL"),
}
DEFAULT_SKILL_CATEGORY = "Other Technical Skill"

# The stored raw postings table: the 12 texts plus the parse flag and load time.
RAW_COLUMNS = POSTING_COLUMNS + ("is_parsed", "ingested_at")

# Landing files are named raw_jobs_<yyyyMMdd_HHmmss>.csv; the name carries the batch time.
LANDING_NAME_PATTERN = r"^raw_jobs_(\d{8}_\d{6})\.csv$"
LANDING_NAME_TIME = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$"
