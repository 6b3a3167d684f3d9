"""Course demand: all-time average enrollment and capacity per course, labelled.

Plan: scan ``line`` only -> split and parse counts -> filter -> partial
aggregate -> one hash exchange on (course_name, department) -> final
aggregate -> projection. The averages are sums divided by section counts,
truncated toward zero; the label compares the truncated averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedlens.operators.aggregates import course_totals as aggregate_course_totals
from schedlens.operators.cleaning import (
    drop_zero_capacity,
    keep_field_count,
    keep_non_null,
    keep_valid_counts,
)
from schedlens.operators.projections import with_course_averages, with_demand
from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE, DEMAND_CASE
from schedlens.plans.inputs import class_rows, section_rows
from schedlens.sources.layouts import CLASS_SCHEDULE

DEMAND_COLUMNS = ("course_name", "department", "avg_enrolled", "avg_capacity", "demand")


def accepted_course_sections(classes: DataFrame) -> DataFrame:
    """Class lines the demand report counts: 11 fields, valid counts, seats offered."""
    return (classes.transform(keep_field_count, CLASS_SCHEDULE.width)
                   .transform(keep_valid_counts, ("enrolled", "capacity"))
                   .transform(drop_zero_capacity))


def build_course_demand(totals: DataFrame) -> DataFrame:
    """Truncated averages and the demand label from per-course totals."""
    return totals.transform(with_course_averages).transform(with_demand).select(*DEMAND_COLUMNS)


def course_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment and capacity sums and section count per course and department."""
    return aggregate_course_totals(accepted_course_sections(class_rows(spark, tables_dir)))


def course_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average enrollment and capacity of each course, with its demand label."""
    return build_course_demand(course_totals(spark, tables_dir))


def course_demand_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course demand from the typed extract: rows with a null in a used column
    or with no seats offered are left out; every other row counts."""
    sections = (section_rows(spark, tables_dir)
                .transform(keep_non_null, ("department", "course_name", "enrolled", "capacity"))
                .transform(drop_zero_capacity))
    return build_course_demand(aggregate_course_totals(sections))


_COURSE_TOTALS_BODY = """
course_sums AS (
  SELECT course_name, department,
         CAST(sum(enrolled) AS BIGINT) AS total_enrolled,
         CAST(sum(capacity) AS BIGINT) AS total_capacity,
         CAST(count(*) AS BIGINT) AS n_sections
  FROM {source}
  WHERE {where}
  GROUP BY course_name, department
)"""

COURSE_TOTALS_SQL = f"""WITH {CLASS_ROWS_CTE},
{_COURSE_TOTALS_BODY.format(source='class_rows',
    where='n_fields = 11 AND enrolled IS NOT NULL AND capacity IS NOT NULL AND capacity <> 0')}
SELECT * FROM course_sums"""

_DEMAND_SELECT = f"""
SELECT course_name, department, avg_enrolled, avg_capacity,
       {DEMAND_CASE.format(e='avg_enrolled', c='avg_capacity')} AS demand
FROM (SELECT course_name, department,
             total_enrolled // n_sections AS avg_enrolled,
             total_capacity // n_sections AS avg_capacity
      FROM course_sums)"""

COURSE_DEMAND_SQL = f"""WITH {CLASS_ROWS_CTE},
{_COURSE_TOTALS_BODY.format(source='class_rows',
    where='n_fields = 11 AND enrolled IS NOT NULL AND capacity IS NOT NULL AND capacity <> 0')}
{_DEMAND_SELECT}"""

COURSE_DEMAND_EXTRACT_SQL = f"""WITH
{_COURSE_TOTALS_BODY.format(source='sections',
    where='department IS NOT NULL AND course_name IS NOT NULL AND enrolled IS NOT NULL '
          'AND capacity IS NOT NULL AND capacity <> 0')}
{_DEMAND_SELECT}"""
