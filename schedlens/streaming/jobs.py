"""Reports kept current as export files land.

Each job applies the same parsing, filters and aggregation as its batch
report to the landed lines; Spark's streaming aggregation carries the running
totals from batch to batch in the checkpoint. There is no watermark on
purpose: a file may land years after its semester and must still update that
semester's totals, and the state is bounded by the catalog (slots, courses,
buildings), not by the lines.

Each ``start_*`` call returns the running query; ``current_*`` reads the
newest published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from schedlens.operators.aggregates import (
    building_slot_counts,
    building_totals,
    course_totals,
    lecture_slot_counts,
)
from schedlens.plans.demand import accepted_course_sections, build_course_demand
from schedlens.plans.exams import accepted_exams
from schedlens.plans.lectures import accepted_class_lectures
from schedlens.plans.vacancy import accepted_room_usage, build_building_vacancy
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, EXAM_SCHEDULE
from schedlens.streaming.landing import landed_lines
from schedlens.streaming.results import current_result, start_result_stream

LECTURE_SLOT = ("semester", "weekday", "time_slot")
EXAM_SLOT = ("building", "start_time")
COURSE = ("course_name", "department")
BUILDING = ("building",)


def lecture_slot_count_updates(lines: DataFrame) -> DataFrame:
    """Running lecture counts per semester, weekday and hour band."""
    return lecture_slot_counts(accepted_class_lectures(parse_export(lines, CLASS_SCHEDULE)))


def exam_slot_count_updates(lines: DataFrame) -> DataFrame:
    """Running exam counts per building and start time."""
    return building_slot_counts(accepted_exams(parse_export(lines, EXAM_SCHEDULE)))


def course_total_updates(lines: DataFrame) -> DataFrame:
    """Running enrollment and capacity sums and section counts per course."""
    return course_totals(accepted_course_sections(parse_export(lines, CLASS_SCHEDULE)))


def building_seat_updates(lines: DataFrame) -> DataFrame:
    """Running seats filled (capped) and offered per building."""
    return building_totals(accepted_room_usage(parse_export(lines, CLASS_SCHEDULE)))


def start_lecture_slot_counts(spark: SparkSession, landing_dir: str, result_dir: str,
                              checkpoint_dir: str, fmt: str = "parquet",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Keep lecture counts per semester, weekday and hour band current."""
    lines = landed_lines(spark, landing_dir, fmt, max_files_per_trigger)
    return start_result_stream(lecture_slot_count_updates(lines), LECTURE_SLOT, result_dir, checkpoint_dir,
                               available_now=available_now, processing_time=processing_time)


def start_exam_slots(spark: SparkSession, landing_dir: str, result_dir: str,
                     checkpoint_dir: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep exam counts per building and start time current."""
    lines = landed_lines(spark, landing_dir, fmt, max_files_per_trigger)
    return start_result_stream(exam_slot_count_updates(lines), EXAM_SLOT, result_dir, checkpoint_dir,
                               available_now=available_now, processing_time=processing_time)


def start_course_demand(spark: SparkSession, landing_dir: str, result_dir: str,
                        checkpoint_dir: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep course demand labels current: per-course sums and counts are the
    state, and readers label the courses from the updated averages."""
    lines = landed_lines(spark, landing_dir, fmt, max_files_per_trigger)
    return start_result_stream(course_total_updates(lines), COURSE, result_dir, checkpoint_dir,
                               available_now=available_now, processing_time=processing_time)


def start_building_vacancy(spark: SparkSession, landing_dir: str, result_dir: str,
                           checkpoint_dir: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep each building's share of empty seats current: seat sums are the
    state, and readers compute the percentages from them."""
    lines = landed_lines(spark, landing_dir, fmt, max_files_per_trigger)
    return start_result_stream(building_seat_updates(lines), BUILDING, result_dir, checkpoint_dir,
                               available_now=available_now, processing_time=processing_time)


def current_lecture_slot_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """Newest lecture counts."""
    return current_result(spark, LECTURE_SLOT, result_dir)


def current_exam_slots(spark: SparkSession, result_dir: str) -> DataFrame:
    """Newest exam counts per building and start time."""
    return current_result(spark, EXAM_SLOT, result_dir)


def current_course_demand(spark: SparkSession, result_dir: str) -> DataFrame:
    """Newest course demand labels."""
    return build_course_demand(current_result(spark, COURSE, result_dir))


def current_building_vacancy(spark: SparkSession, result_dir: str) -> DataFrame:
    """Newest share of empty seats per building."""
    return build_building_vacancy(current_result(spark, BUILDING, result_dir))
