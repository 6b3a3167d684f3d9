"""Lectures per semester, weekday and hour band, and the busiest and quietest band.

Plan: scan -> split -> filter -> explode each day string into weekday rows
(at most one row per letter) -> partial count -> exchange on (semester,
weekday, time_slot) -> final count -> window top-1 per (semester, weekday)
over the counted rows only. No numbers are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.calendar import explode_weekdays
from schedlens.operators.aggregates import lecture_slot_counts as aggregate_lecture_slots
from schedlens.operators.cleaning import (
    EXACT,
    SUBSTRING,
    drop_unscheduled_classes,
    keep_field_count,
    keep_non_null,
)
from schedlens.operators.ranking import argmax_per_group, argmin_per_group
from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE, INSIDE_SCHEDULE_PLACEHOLDER, WEEKDAY_CASE
from schedlens.plans.inputs import class_rows, section_rows
from schedlens.sources.layouts import CLASS_SCHEDULE


def lectures(df: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """One row per lecture: scheduled classes exploded by meeting-day letter.

    With ``match="substring"`` (the default) a day string or
    slot found inside a placeholder is dropped, which drops single-day ``W``
    and ``R`` classes; ``match="exact"`` drops only empty values and whole
    placeholders.
    """
    scheduled = drop_unscheduled_classes(df.select("semester", "days", "time_slot"), match)
    return explode_weekdays(scheduled).select("semester", "weekday", "time_slot")


def accepted_class_lectures(classes: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Lectures of class lines with 8 to 11 fields."""
    return lectures(keep_field_count(classes, 8, CLASS_SCHEDULE.width), match)


def build_busiest_slot(counts: DataFrame) -> DataFrame:
    """Per semester and weekday, the band with the most lectures (ties: smallest band)."""
    return argmax_per_group(counts, ["semester", "weekday"], "lecture_count", "time_slot") \
        .select("semester", "weekday", "time_slot")


def build_quietest_slot(counts: DataFrame) -> DataFrame:
    """Per semester and weekday, the band in use with the fewest lectures."""
    return argmin_per_group(counts, ["semester", "weekday"], "lecture_count", "time_slot") \
        .select("semester", "weekday", "time_slot", "lecture_count")


def lecture_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lectures per semester, weekday and hour band."""
    return aggregate_lecture_slots(accepted_class_lectures(class_rows(spark, tables_dir)))


def busiest_lecture_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour band holding the most lectures per semester and weekday."""
    return build_busiest_slot(lecture_slot_counts(spark, tables_dir))


def busiest_lecture_slot_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``busiest_lecture_slot``, dropping only whole placeholders."""
    counts = aggregate_lecture_slots(accepted_class_lectures(class_rows(spark, tables_dir), EXACT))
    return build_busiest_slot(counts)


def busiest_lecture_slot_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour band per semester and weekday from the typed extract."""
    rows = keep_non_null(section_rows(spark, tables_dir), ("semester", "days", "time_slot"))
    return build_busiest_slot(aggregate_lecture_slots(lectures(rows)))


def quietest_lecture_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour band in use with the fewest lectures per semester and weekday,
    a candidate for moving classes into."""
    return build_quietest_slot(lecture_slot_counts(spark, tables_dir))


_COUNTS = """
slot_counts AS (
  SELECT semester, {weekday} AS weekday, time_slot, CAST(count(*) AS BIGINT) AS lecture_count
  FROM (SELECT semester, time_slot, unnest(regexp_extract_all(days, '[MTWRF]')) AS letter
        FROM {source} WHERE {where} AND NOT ({days_test} OR {slot_test}))
  GROUP BY ALL
)"""


def _counts(source: str, where: str, exact: bool) -> str:
    if exact:
        days_test = "days IN ('', 'Unknown', 'UNKWN', 'Arr', 'ARR')"
        slot_test = "time_slot IN ('', 'Unknown', 'UNKWN', 'Arr', 'ARR')"
    else:
        days_test = INSIDE_SCHEDULE_PLACEHOLDER.format("days")
        slot_test = INSIDE_SCHEDULE_PLACEHOLDER.format("time_slot")
    return _COUNTS.format(weekday=WEEKDAY_CASE.format("letter"), source=source, where=where,
                          days_test=days_test, slot_test=slot_test)


_BUSIEST = """
SELECT semester, weekday, time_slot FROM (
  SELECT *, row_number() OVER (PARTITION BY semester, weekday
                               ORDER BY lecture_count DESC, time_slot) AS rn
  FROM slot_counts)
WHERE rn = 1"""

_CLASS_WHERE = "n_fields BETWEEN 8 AND 11"

LECTURE_SLOT_COUNTS_SQL = f"""WITH {CLASS_ROWS_CTE},
{_counts('class_rows', _CLASS_WHERE, exact=False)}
SELECT * FROM slot_counts"""

BUSIEST_LECTURE_SLOT_SQL = f"""WITH {CLASS_ROWS_CTE},
{_counts('class_rows', _CLASS_WHERE, exact=False)}
{_BUSIEST}"""

BUSIEST_LECTURE_SLOT_EXACT_SQL = f"""WITH {CLASS_ROWS_CTE},
{_counts('class_rows', _CLASS_WHERE, exact=True)}
{_BUSIEST}"""

BUSIEST_LECTURE_SLOT_EXTRACT_SQL = f"""WITH
{_counts('sections', 'semester IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL', exact=False)}
{_BUSIEST}"""

QUIETEST_LECTURE_SLOT_SQL = f"""WITH {CLASS_ROWS_CTE},
{_counts('class_rows', _CLASS_WHERE, exact=False)}
SELECT semester, weekday, time_slot, lecture_count FROM (
  SELECT *, row_number() OVER (PARTITION BY semester, weekday
                               ORDER BY lecture_count, time_slot) AS rn
  FROM slot_counts)
WHERE rn = 1"""
