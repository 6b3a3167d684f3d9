"""Typed tables of every export line, bad lines included.

These are the parsed exports that the reports filter. Materialising one (for
example with ``write_parsed_export``) lets several reports share a single
parse of the raw text; the Parquet copy is columnar, so each report then
reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE, EXAM_ROWS_CTE, LEGACY_ROWS_CTE
from schedlens.plans.inputs import class_lines, exam_lines, legacy_lines
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, CLASS_SCHEDULE_V1, EXAM_SCHEDULE

_KEY = ("file_name", "line_no")


def load_class_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the 11-field class export, parsed, with its field count."""
    return parse_export(class_lines(spark, tables_dir), CLASS_SCHEDULE, keep=_KEY)


def load_class_schedule_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the legacy 9-field class export, parsed."""
    return parse_export(legacy_lines(spark, tables_dir), CLASS_SCHEDULE_V1, keep=_KEY)


def load_exam_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the tab-separated exam export, parsed, untrimmed."""
    return parse_export(exam_lines(spark, tables_dir), EXAM_SCHEDULE, keep=_KEY)


def write_parsed_export(parsed: DataFrame, path: str) -> None:
    """Store a parsed export as Parquet; fails if ``path`` exists."""
    parsed.write.mode("errorifexists").parquet(path)


LOAD_CLASS_SCHEDULE_SQL = f"""WITH {CLASS_ROWS_CTE}
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, semester, department, room,
       days, time_slot, course_name, enrolled, capacity
FROM class_rows"""

LOAD_CLASS_SCHEDULE_V1_SQL = f"""WITH {LEGACY_ROWS_CTE}
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, semester, room, enrolled, capacity
FROM legacy_rows"""

LOAD_EXAM_SCHEDULE_SQL = f"""WITH {EXAM_ROWS_CTE}
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, term, hall, start_time
FROM exam_rows"""
