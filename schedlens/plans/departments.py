"""The top-enrolling department of each calendar year.

Plan: scan -> split -> filter -> partial sum -> exchange on (year,
department) -> final sum -> filter -> window top-1 per year, whose exchange
only carries aggregated rows (one per year and department).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.operators.aggregates import department_year_totals as aggregate_department_years
from schedlens.operators.cleaning import keep_active_departments, keep_field_count, keep_non_null, keep_valid_counts
from schedlens.operators.projections import with_year, with_year_start
from schedlens.operators.ranking import argmax_per_group
from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE
from schedlens.plans.inputs import class_rows, section_rows
from schedlens.sources.layouts import CLASS_SCHEDULE


def accepted_department_enrollment(classes: DataFrame) -> DataFrame:
    """Class lines with 10 or 11 fields, a valid enrollment and a year."""
    return (classes.transform(keep_field_count, CLASS_SCHEDULE.width - 1, CLASS_SCHEDULE.width)
                   .transform(keep_valid_counts, ("enrolled",))
                   .transform(with_year))


def build_top_department(totals: DataFrame) -> DataFrame:
    """Per year, the named department with the highest positive total.

    A tie goes to the smallest department in binary string order; a year
    without a named department with a positive total has no row.
    """
    active = keep_active_departments(totals)
    return argmax_per_group(active, ["year"], "total_enrolled", "department") \
        .select("year", "department", "total_enrolled")


def build_top_department_dated(top: DataFrame) -> DataFrame:
    """The yearly winners with the year also given as its first day."""
    return with_year_start(top).select("year", "year_start", "department", "total_enrolled")


def department_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment of every department in every calendar year."""
    return aggregate_department_years(accepted_department_enrollment(class_rows(spark, tables_dir)))


def top_department_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department with the highest enrollment in each calendar year."""
    return build_top_department(department_year_totals(spark, tables_dir))


def top_department_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top department of each year with ``year_start`` (January 1)."""
    return build_top_department_dated(top_department_by_year(spark, tables_dir))


def top_department_dated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``top_department_dated`` as the dashboard's lines: first day, department and total, tab-separated."""
    start = F.coalesce(F.date_format("year_start", "MM-dd-yyyy"), F.lit(""))
    return top_department_dated(spark, tables_dir).select(
        "year", F.concat_ws("\t", start, "department", "total_enrolled").alias("line"))


def top_department_by_year_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top department of each year from the typed extract."""
    rows = (section_rows(spark, tables_dir)
            .transform(keep_non_null, ("semester", "department", "enrolled"))
            .transform(with_year))
    return build_top_department(aggregate_department_years(rows))


_YEAR_TOTALS = """
year_totals AS (
  SELECT year, department, CAST(sum(enrolled) AS BIGINT) AS total_enrolled
  FROM (SELECT string_split(rtrim(semester, ' '), ' ')[2] AS year, department, enrolled
        FROM {source} WHERE {where})
  WHERE year IS NOT NULL
  GROUP BY year, department
)"""

_CLASS_WHERE = "n_fields BETWEEN 10 AND 11 AND enrolled IS NOT NULL"

_TOP_SELECT = """
SELECT year, department, total_enrolled FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_enrolled DESC, department) AS rn
  FROM year_totals WHERE total_enrolled > 0 AND department <> '')
WHERE rn = 1"""

DEPARTMENT_YEAR_TOTALS_SQL = f"""WITH {CLASS_ROWS_CTE},
{_YEAR_TOTALS.format(source='class_rows', where=_CLASS_WHERE)}
SELECT * FROM year_totals"""

TOP_DEPARTMENT_BY_YEAR_SQL = f"""WITH {CLASS_ROWS_CTE},
{_YEAR_TOTALS.format(source='class_rows', where=_CLASS_WHERE)}
{_TOP_SELECT}"""

TOP_DEPARTMENT_BY_YEAR_EXTRACT_SQL = f"""WITH
{_YEAR_TOTALS.format(source='sections',
    where='semester IS NOT NULL AND department IS NOT NULL AND enrolled IS NOT NULL')}
{_TOP_SELECT}"""

TOP_DEPARTMENT_DATED_SQL = f"""
SELECT year,
       CASE WHEN regexp_full_match(year, '[0-9]{{4}}') AND year <> '0000'
            THEN make_date(CAST(year AS INTEGER), 1, 1) END AS year_start,
       department, total_enrolled
FROM ({TOP_DEPARTMENT_BY_YEAR_SQL})"""
