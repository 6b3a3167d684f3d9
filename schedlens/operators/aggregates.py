"""Aggregations of the reports.

Each is a single ``groupBy`` that Spark plans as a partial aggregate in the
scan stage, a hash exchange on the keys, and a final aggregate, so a hot key
(one building holds about a tenth of all rows) is already collapsed to one
row per task before the shuffle. Sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum64(name: str):
    return F.sum(F.col(name).cast("long"))


def building_semester_totals(df: DataFrame) -> DataFrame:
    """Students enrolled per building and semester; zero totals stay."""
    return df.groupBy("building", "semester").agg(_sum64("enrolled").alias("total_enrolled"))


def course_totals(df: DataFrame) -> DataFrame:
    """Enrollment and capacity sums and the section count per course and department."""
    return df.groupBy("course_name", "department").agg(
        _sum64("enrolled").alias("total_enrolled"),
        _sum64("capacity").alias("total_capacity"),
        F.count(F.lit(1)).alias("n_sections"),
    )


def department_year_totals(df: DataFrame) -> DataFrame:
    """Enrollment per calendar year and department."""
    return df.groupBy("year", "department").agg(_sum64("enrolled").alias("total_enrolled"))


def seat_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Seats filled and seats offered per key (rooms, buildings, semesters)."""
    return df.groupBy(*keys).agg(
        _sum64("enrolled").alias("total_enrolled"),
        _sum64("capacity").alias("total_capacity"),
    )


def room_totals(df: DataFrame) -> DataFrame:
    """Seats filled and offered per room."""
    return seat_totals(df, "room")


def building_totals(df: DataFrame) -> DataFrame:
    """Seats filled and offered per building, grouped directly (not via rooms)."""
    return seat_totals(df, "building")


def lecture_slot_counts(df: DataFrame) -> DataFrame:
    """Lectures (not students) per semester, weekday and hour band."""
    return df.groupBy("semester", "weekday", "time_slot").agg(
        F.count(F.lit(1)).alias("lecture_count"))


def hall_slot_counts(df: DataFrame) -> DataFrame:
    """Exams per hall and start time."""
    return df.groupBy("hall", "start_time").agg(F.count(F.lit(1)).alias("exam_count"))


def building_slot_counts(df: DataFrame) -> DataFrame:
    """Exams per building and start time, grouped directly from exam rows."""
    return df.groupBy("building", "start_time").agg(F.count(F.lit(1)).alias("exam_count"))
