"""Table operators: acceptance filters, derived columns, aggregations and top-1 per group."""

from schedlens.operators.aggregates import (
    building_semester_totals,
    building_slot_counts,
    building_totals,
    course_totals,
    department_year_totals,
    hall_slot_counts,
    lecture_slot_counts,
    room_totals,
    seat_totals,
)
from schedlens.operators.cleaning import (
    EXACT,
    SUBSTRING,
    drop_exam_headers,
    drop_negative_counts,
    drop_unassigned_halls,
    drop_unknown_buildings,
    drop_unscheduled_classes,
    drop_untimed_exams,
    drop_zero_capacity,
    first_failed_rule,
    is_exam_header,
    keep_active_departments,
    keep_assigned_rooms,
    keep_field_count,
    keep_non_null,
    keep_valid_counts,
    placeholder_test,
    rejected_row_summary,
)
from schedlens.operators.projections import (
    clamp_enrollment,
    explode_weekdays,
    trim_exam_fields,
    with_building,
    with_building_semester_label,
    with_course_averages,
    with_demand,
    with_percent_vacant,
    with_vacancy_label,
    with_year,
    with_year_start,
)
from schedlens.operators.ranking import argmax_per_group, argmin_per_group, top_per_group

__all__ = [
    "EXACT", "SUBSTRING", "argmax_per_group", "argmin_per_group",
    "building_semester_totals", "building_slot_counts", "building_totals",
    "course_totals", "department_year_totals", "drop_exam_headers",
    "drop_negative_counts", "drop_unassigned_halls", "drop_unknown_buildings",
    "drop_unscheduled_classes", "drop_untimed_exams", "drop_zero_capacity",
    "first_failed_rule", "hall_slot_counts", "is_exam_header",
    "keep_active_departments", "keep_assigned_rooms", "keep_field_count",
    "keep_non_null", "keep_valid_counts", "lecture_slot_counts",
    "placeholder_test", "rejected_row_summary", "room_totals", "seat_totals",
    "top_per_group", "clamp_enrollment", "explode_weekdays", "trim_exam_fields",
    "with_building", "with_building_semester_label", "with_course_averages", "with_demand",
    "with_percent_vacant", "with_vacancy_label", "with_year", "with_year_start",
]
