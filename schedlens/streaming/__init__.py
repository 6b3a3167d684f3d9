"""Incremental versions of the reports over export files as they land."""

from schedlens.streaming.jobs import (
    current_building_vacancy,
    current_course_demand,
    current_exam_slots,
    current_lecture_slot_counts,
    start_building_vacancy,
    start_course_demand,
    start_exam_slots,
    start_lecture_slot_counts,
)
from schedlens.streaming.landing import LINES_SCHEMA, landed_lines
from schedlens.streaming.results import current_result, start_result_stream

__all__ = [
    "LINES_SCHEMA", "current_building_vacancy", "current_course_demand", "current_exam_slots",
    "current_lecture_slot_counts", "current_result", "landed_lines",
    "start_building_vacancy", "start_course_demand", "start_exam_slots", "start_lecture_slot_counts",
    "start_result_stream",
]
