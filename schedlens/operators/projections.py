"""Derived columns of the reports, as ``DataFrame -> DataFrame`` steps.

Each adds or replaces named columns with built-in expressions, so the steps
fuse into the surrounding code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.functions.calendar import explode_weekdays, year_start
from schedlens.functions.measures import demand_label, percent_vacant, truncated_div
from schedlens.functions.text import first_word, trim_control, year_of_semester

__all__ = [
    "clamp_enrollment", "explode_weekdays", "trim_exam_fields", "with_building",
    "with_building_semester_label", "with_course_averages", "with_demand",
    "with_percent_vacant", "with_vacancy_label", "with_year", "with_year_start",
]


def with_building(df: DataFrame, column: str = "room") -> DataFrame:
    """Add ``building``: the room's (or hall's) text before its first space."""
    return df.withColumn("building", first_word(F.col(column)))


def with_year(df: DataFrame) -> DataFrame:
    """Add ``year``, the semester's second word, dropping rows without one."""
    return df.withColumn("year", year_of_semester(F.col("semester"))).where(F.col("year").isNotNull())


def clamp_enrollment(df: DataFrame) -> DataFrame:
    """Cap each section's enrollment at its capacity, so overbooking cannot
    offset empty seats elsewhere."""
    return df.withColumn("enrolled", F.least(F.col("enrolled"), F.col("capacity")))


def trim_exam_fields(df: DataFrame) -> DataFrame:
    """Strip characters U+0000 to U+0020 around hall and start time."""
    return (df.withColumn("hall", trim_control(F.col("hall")))
              .withColumn("start_time", trim_control(F.col("start_time"))))


def with_course_averages(totals: DataFrame) -> DataFrame:
    """Add ``avg_enrolled`` and ``avg_capacity``: totals over section counts,
    truncated toward zero."""
    return (totals
            .withColumn("avg_enrolled", truncated_div(F.col("total_enrolled"), F.col("n_sections")))
            .withColumn("avg_capacity", truncated_div(F.col("total_capacity"), F.col("n_sections"))))


def with_demand(df: DataFrame) -> DataFrame:
    """Add the five-level ``demand`` label from the truncated averages."""
    return df.withColumn("demand", demand_label(F.col("avg_enrolled"), F.col("avg_capacity")))


def with_percent_vacant(totals: DataFrame) -> DataFrame:
    """Add ``percent_vacant``: empty seats as a truncated share of seats offered."""
    return totals.withColumn("percent_vacant",
                             percent_vacant(F.col("total_enrolled"), F.col("total_capacity")))


def with_vacancy_label(df: DataFrame, suffix: str = "%") -> DataFrame:
    """Add ``vacancy_label``, the percentage as display text (``66%``)."""
    return df.withColumn("vacancy_label",
                         F.concat(F.col("percent_vacant").cast("string"), F.lit(suffix)))


def with_year_start(df: DataFrame) -> DataFrame:
    """Add ``year_start``, January 1 of a four-digit year (null otherwise)."""
    return df.withColumn("year_start", year_start(F.col("year")))


def with_building_semester_label(df: DataFrame) -> DataFrame:
    """Add ``label``, the dashboard key ``<building>_<semester>``."""
    return df.withColumn("label", F.concat(F.col("building"), F.lit("_"), F.col("semester")))
