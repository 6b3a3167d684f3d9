"""Reports and tables built from the schedule exports and the typed extract.

Every public query here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a lazy DataFrame. The ``build_*``
functions underneath take DataFrames, so the same logic runs on any source.
"""

from schedlens.plans.audits import (
    export_file_audit,
    late_export_files,
    quarantine_class_lines,
    quarantine_exam_lines,
    quarantine_extract_rows,
    quarantine_legacy_lines,
    reexported_class_lines,
    rejected_class_rows,
    rejected_exam_rows,
    rejected_extract_rows,
    rejected_legacy_rows,
)
from schedlens.plans.demand import course_demand, course_demand_extract, course_totals
from schedlens.plans.departments import (
    department_year_totals,
    top_department_by_year,
    top_department_by_year_extract,
    top_department_dated,
)
from schedlens.plans.enrollment import (
    building_semester_enrollment,
    building_semester_enrollment_exact,
    building_semester_enrollment_extract,
    enrollment_report_lines,
)
from schedlens.plans.exams import (
    campus_exam_slots,
    exam_hall_conflicts,
    exam_seat_overflows,
    exam_slots_by_building,
    exam_slots_by_building_exact,
    hall_slot_counts,
    proctor_exam_load,
    top_exam_slot_per_building,
)
from schedlens.plans.lectures import (
    busiest_lecture_slot,
    busiest_lecture_slot_exact,
    busiest_lecture_slot_extract,
    lecture_slot_counts,
    quietest_lecture_slot,
)
from schedlens.plans.loads import load_class_schedule, load_class_schedule_v1, load_exam_schedule
from schedlens.plans.planning import (
    building_semester_growth,
    building_slot_utilization,
    course_offering_trend,
    department_seat_fill,
    overbooked_sections,
    room_double_bookings,
    rooms_free_on_date,
    rooms_over_capacity,
)
from schedlens.plans.vacancy import (
    building_totals,
    building_vacancy,
    building_vacancy_extract,
    room_totals,
    vacancy_report_lines,
)

__all__ = [
    "building_semester_enrollment", "building_semester_enrollment_exact",
    "building_semester_enrollment_extract", "building_semester_growth",
    "building_slot_utilization", "building_totals",
    "building_vacancy", "building_vacancy_extract", "busiest_lecture_slot", "campus_exam_slots",
    "busiest_lecture_slot_exact", "busiest_lecture_slot_extract", "course_demand",
    "course_demand_extract", "course_offering_trend", "course_totals",
    "department_seat_fill", "department_year_totals",
    "enrollment_report_lines", "exam_hall_conflicts", "exam_seat_overflows", "exam_slots_by_building", "exam_slots_by_building_exact",
    "export_file_audit", "hall_slot_counts", "late_export_files", "lecture_slot_counts", "load_class_schedule",
    "load_class_schedule_v1", "load_exam_schedule", "overbooked_sections", "proctor_exam_load", "quarantine_class_lines",
    "quarantine_exam_lines", "quarantine_extract_rows", "quarantine_legacy_lines",
    "quietest_lecture_slot", "reexported_class_lines", "rejected_class_rows", "rejected_exam_rows",
    "rejected_extract_rows", "rejected_legacy_rows", "room_double_bookings", "room_totals", "rooms_free_on_date",
    "rooms_over_capacity", "top_department_by_year", "top_department_by_year_extract",
    "top_department_dated", "top_exam_slot_per_building", "vacancy_report_lines",
]
