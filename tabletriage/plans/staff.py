"""Queries over the staff roster: departments, salaries and row cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.functions.columns import double_sum
from tabletriage.operators import cleaning, metrics
from tabletriage.plans.catalog import DOMAIN_COLUMNS, read_table

TABLE = "staff_roster"


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact department value, largest first, null as a group."""
    out = metrics.department_headcount(staff(spark, tables_dir), cols=["department"])
    return out.select("rank", "department", "headcount")


DEPARTMENT_HEADCOUNT_SQL = """
WITH c AS (SELECT department, count(*) AS headcount FROM staff_roster GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY headcount DESC, department ASC NULLS LAST) AS INTEGER) AS rank,
       department, headcount FROM c
"""


def salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, minimum and maximum salary over all roster rows."""
    return metrics.salary_stats(staff(spark, tables_dir), cols=["salary"])


SALARY_STATS_SQL = """
SELECT 'salary' AS column_name, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(salary) AS average,
       min(salary) AS minimum, max(salary) AS maximum FROM staff_roster
"""


def salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and salary average and extremes per exact department value."""
    return staff(spark, tables_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.try_divide(double_sum(F.col("salary")), F.count("salary").cast("double")).alias("average"),
        F.min("salary").alias("minimum"),
        F.max("salary").alias("maximum"),
    )


SALARY_BY_DEPARTMENT_SQL = """
SELECT department, count(*) AS headcount,
       CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(salary) AS average,
       min(salary) AS minimum, max(salary) AS maximum
FROM staff_roster GROUP BY department
"""


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with at least one field filled (the export file name does not count)."""
    return cleaning.drop_empty_rows(staff(spark, tables_dir), exclude=["drop_path"])


DROP_EMPTY_ROWS_SQL = "SELECT * FROM staff_roster WHERE NOT (" + " AND ".join(
    f'"{c}" IS NULL' for c in DOMAIN_COLUMNS[TABLE] if c != "drop_path") + ")"


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster cleaned as every file is before writing: empty rows dropped, text trimmed, run time added."""
    filled = cleaning.drop_empty_rows(staff(spark, tables_dir), exclude=["drop_path"])
    return cleaning.add_processed_date(cleaning.trim_strings(filled))
