"""Queries over contact records: text cleaning, e-mail domains, locations and the current contact table.

A customer appears once per version; city counts are heavily skewed, so every
count combines map-side before the shuffle and rankings limit per group first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.functions.text import email_domain
from tabletriage.operators import cleaning, metrics
from tabletriage.plans.catalog import read_table
from tabletriage.plans.stores import applied_inputs, read_current, store_location, upsert_latest

TABLE = "contact_records"
CURRENT_COLUMNS = ["customer_id", "name", "email", "city", "state", "country", "phone", "signup_date", "tags",
                   "updated_at"]


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact records with leading and trailing spaces removed from every text column."""
    return cleaning.trim_strings(contacts(spark, tables_dir))


TRIM_STRINGS_SQL = """
SELECT trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name, trim(email, ' ') AS email,
       trim(city, ' ') AS city, trim(state, ' ') AS state, trim(country, ' ') AS country, trim(phone, ' ') AS phone,
       signup_date, tags, updated_at, trim(drop_path, ' ') AS drop_path
FROM contact_records
"""


def extract_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's e-mail domain: the first two labels after the '@'."""
    df = contacts(spark, tables_dir)
    return df.select("customer_id", "email", email_domain(F.col("email")).alias("domain"))


EXTRACT_EMAIL_DOMAIN_SQL = r"""
SELECT customer_id, email, regexp_extract(email, '@([^.]+\.[^.]+)', 1) AS domain FROM contact_records
"""


def top_email_domains(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent e-mail domains over all contact rows."""
    out = metrics.top_email_domains(contacts(spark, tables_dir), cols=["email"], k=k)
    return out.select("rank", "domain", "rows")


TOP_EMAIL_DOMAINS_SQL = r"""
WITH d AS (SELECT regexp_extract(email, '@([^.]+\.[^.]+)', 1) AS domain FROM contact_records),
c AS (SELECT domain, count(*) AS rows FROM d WHERE domain <> '' GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, domain) AS INTEGER) AS rank, domain, rows FROM c
QUALIFY rank <= 5
"""


def top_email_domains_by_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent e-mail domains within each contact export file, all files in one pass."""
    out = metrics.top_email_domains(contacts(spark, tables_dir), cols=["email"], k=k, by=["drop_path"])
    return out.select("drop_path", "rank", "domain", "rows")


TOP_EMAIL_DOMAINS_BY_FILE_SQL = r"""
WITH d AS (SELECT drop_path, regexp_extract(email, '@([^.]+\.[^.]+)', 1) AS domain FROM contact_records),
c AS (SELECT drop_path, domain, count(*) AS rows FROM d WHERE domain <> '' GROUP BY ALL)
SELECT drop_path, CAST(row_number() OVER (PARTITION BY drop_path ORDER BY rows DESC, domain) AS INTEGER) AS rank,
       domain, rows FROM c QUALIFY rank <= 3
"""


def top_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of city, state and country, with each column's distinct count."""
    return metrics.top_locations(contacts(spark, tables_dir), cols=["city", "state", "country"], k=k)


TOP_LOCATIONS_SQL = """
WITH l AS (SELECT 'city' AS column_name, city AS value FROM contact_records
           UNION ALL SELECT 'state', state FROM contact_records
           UNION ALL SELECT 'country', country FROM contact_records),
c AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY ALL)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
       value, rows, count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM c QUALIFY rank <= 10
"""


def merge_contact_changes(spark: SparkSession, tables_dir: str, store: str | None = None,
                          max_files: int | None = None, files_per_commit: int | None = None) -> DataFrame:
    """Upsert contact versions file by file into the current-contacts table and return it.

    Export files are applied in ``drop_path`` order; each commit records the
    files it applied, so a run that stops is resumed by calling again and
    skips what was committed. ``max_files`` bounds the files applied by this
    call (``None``: all pending); ``files_per_commit`` groups them into commits.
    A late, older version never replaces a newer one, because the merge keeps
    the greatest ``updated_at`` per customer whatever the order of arrival.
    """
    location = store_location(spark, "current_contacts", store)
    source = contacts(spark, tables_dir)
    done = applied_inputs(spark, location)
    pending_files = (source.select("drop_path").distinct()
                     .join(done, F.col("drop_path") == F.col("applied"), "left_anti")
                     .orderBy("drop_path"))
    # One name per export file, bounded by the number of files, not rows.
    pending = [r["drop_path"] for r in pending_files.collect()]
    if max_files is not None:
        pending = pending[:max_files]
    step = files_per_commit or max(len(pending), 1)
    current = None
    for start in range(0, len(pending), step):
        batch = pending[start:start + step]
        rows = source.filter(F.col("drop_path").isin(batch)).select(*CURRENT_COLUMNS)
        current = upsert_latest(spark, rows, "current_contacts", keys=["customer_id"], order=["updated_at"],
                                store=location, applied=batch)
    if current is None:
        current = read_current(spark, location)
        if current is None:
            return spark.createDataFrame([], source.select(*CURRENT_COLUMNS).schema)
    return current


MERGE_CONTACT_CHANGES_SQL = """
SELECT customer_id, name, email, city, state, country, phone, signup_date, tags, updated_at
FROM contact_records QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""
