"""Named reports: the query, its export order and its reference SQL.

Used by the command line (``python -m schedlens``) to run and export a report
by name. ``sql`` is the report restated in DuckDB SQL over the same tables,
used to cross-check the Spark plan; it is None where no fixed answer exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from schedlens.plans import audits, demand, departments, enrollment, exams, forecast, lectures, loads, planning, room_search, room_use, student_courses, students, vacancy


@dataclass(frozen=True)
class Report:
    """A batch report over a table folder."""

    query: Callable[[SparkSession, str], DataFrame]
    order_by: tuple[str, ...]
    sql: str | None = None
    # For reports that are rendered text lines: the query to export, holding
    # the ``line`` column plus the order columns.
    lines_export: Callable[[SparkSession, str], DataFrame] | None = None
    # Row-level tables (parsed exports, quarantines) grow with the input: they
    # are stored as Parquet, unsorted, instead of as an ordered text report.
    row_level: bool = False
    partition_by: tuple[str, ...] = ()


REPORTS: dict[str, Report] = {
    "building_semester_enrollment": Report(
        enrollment.building_semester_enrollment, ("building", "semester"),
        enrollment.BUILDING_SEMESTER_ENROLLMENT_SQL),
    "building_semester_enrollment_exact": Report(
        enrollment.building_semester_enrollment_exact, ("building", "semester"),
        enrollment.BUILDING_SEMESTER_ENROLLMENT_EXACT_SQL),
    "building_semester_enrollment_extract": Report(
        enrollment.building_semester_enrollment_extract, ("building", "semester"),
        enrollment.BUILDING_SEMESTER_ENROLLMENT_EXTRACT_SQL),
    "enrollment_report_lines": Report(
        enrollment.enrollment_report_lines, ("line",), enrollment.ENROLLMENT_REPORT_LINES_SQL,
        lines_export=enrollment.enrollment_report_lines),
    "course_totals": Report(demand.course_totals, ("course_name", "department"),
                            demand.COURSE_TOTALS_SQL),
    "course_demand": Report(demand.course_demand, ("course_name", "department"),
                            demand.COURSE_DEMAND_SQL),
    "course_demand_extract": Report(demand.course_demand_extract, ("course_name", "department"),
                                    demand.COURSE_DEMAND_EXTRACT_SQL),
    "department_year_totals": Report(departments.department_year_totals, ("year", "department"),
                                     departments.DEPARTMENT_YEAR_TOTALS_SQL),
    "top_department_by_year": Report(departments.top_department_by_year, ("year",),
                                     departments.TOP_DEPARTMENT_BY_YEAR_SQL),
    "top_department_by_year_extract": Report(
        departments.top_department_by_year_extract, ("year",),
        departments.TOP_DEPARTMENT_BY_YEAR_EXTRACT_SQL),
    "top_department_dated": Report(departments.top_department_dated, ("year",),
                                   departments.TOP_DEPARTMENT_DATED_SQL,
                                   lines_export=departments.top_department_dated_lines),
    "room_totals": Report(vacancy.room_totals, ("room",), vacancy.ROOM_TOTALS_SQL),
    "building_totals": Report(vacancy.building_totals, ("building",), vacancy.BUILDING_TOTALS_SQL),
    "building_vacancy": Report(vacancy.building_vacancy, ("building",), vacancy.BUILDING_VACANCY_SQL),
    "building_vacancy_extract": Report(vacancy.building_vacancy_extract, ("building",),
                                       vacancy.BUILDING_VACANCY_EXTRACT_SQL),
    "vacancy_report_lines": Report(vacancy.vacancy_report_lines, ("building",),
                                   vacancy.VACANCY_REPORT_LINES_SQL,
                                   lines_export=vacancy.vacancy_report_lines_by_building),
    "lecture_slot_counts": Report(lectures.lecture_slot_counts, ("semester", "weekday", "time_slot"),
                                  lectures.LECTURE_SLOT_COUNTS_SQL),
    "busiest_lecture_slot": Report(lectures.busiest_lecture_slot, ("semester", "weekday"),
                                   lectures.BUSIEST_LECTURE_SLOT_SQL),
    "busiest_lecture_slot_exact": Report(lectures.busiest_lecture_slot_exact, ("semester", "weekday"),
                                         lectures.BUSIEST_LECTURE_SLOT_EXACT_SQL),
    "busiest_lecture_slot_extract": Report(
        lectures.busiest_lecture_slot_extract, ("semester", "weekday"),
        lectures.BUSIEST_LECTURE_SLOT_EXTRACT_SQL),
    "quietest_lecture_slot": Report(lectures.quietest_lecture_slot, ("semester", "weekday"),
                                    lectures.QUIETEST_LECTURE_SLOT_SQL),
    "hall_slot_counts": Report(exams.hall_slot_counts, ("hall", "start_time"),
                               exams.HALL_SLOT_COUNTS_SQL),
    "exam_slots_by_building": Report(exams.exam_slots_by_building, ("building", "start_time"),
                                     exams.EXAM_SLOTS_BY_BUILDING_SQL),
    "exam_slots_by_building_exact": Report(
        exams.exam_slots_by_building_exact, ("building", "start_time"),
        exams.EXAM_SLOTS_BY_BUILDING_EXACT_SQL),
    "exam_hall_conflicts": Report(exams.exam_hall_conflicts, ("hall", "exam_date", "start_time"),
                                  exams.EXAM_HALL_CONFLICTS_SQL),
    "exam_seat_overflows": Report(exams.exam_seat_overflows,
                                  ("hall", "exam_date", "start_time"),
                                  exams.EXAM_SEAT_OVERFLOWS_SQL),
    "exam_day_spread": Report(exams.exam_day_spread, ("term", "course"), exams.EXAM_DAY_SPREAD_SQL),
    "proctor_exam_load": Report(exams.proctor_exam_load, ("term", "proctor"),
                                exams.PROCTOR_EXAM_LOAD_SQL),
    "campus_exam_slots": Report(exams.campus_exam_slots, ("campus", "start_time"),
                                exams.CAMPUS_EXAM_SLOTS_SQL),
    "top_exam_slot_per_building": Report(exams.top_exam_slot_per_building, ("building",),
                                         exams.TOP_EXAM_SLOT_PER_BUILDING_SQL),
    "load_class_schedule": Report(loads.load_class_schedule, ("file_name", "line_no"),
                                  loads.LOAD_CLASS_SCHEDULE_SQL, row_level=True),
    "load_class_schedule_v1": Report(loads.load_class_schedule_v1, ("file_name", "line_no"),
                                     loads.LOAD_CLASS_SCHEDULE_V1_SQL, row_level=True),
    "load_exam_schedule": Report(loads.load_exam_schedule, ("file_name", "line_no"),
                                 loads.LOAD_EXAM_SCHEDULE_SQL, row_level=True),
    "rejected_class_rows": Report(audits.rejected_class_rows, ("reason",),
                                  audits.REJECTED_CLASS_ROWS_SQL),
    "rejected_legacy_rows": Report(audits.rejected_legacy_rows, ("reason",),
                                   audits.REJECTED_LEGACY_ROWS_SQL),
    "rejected_exam_rows": Report(audits.rejected_exam_rows, ("reason",),
                                 audits.REJECTED_EXAM_ROWS_SQL),
    "rejected_extract_rows": Report(audits.rejected_extract_rows, ("reason",),
                                    audits.REJECTED_EXTRACT_ROWS_SQL),
    "export_file_audit": Report(audits.export_file_audit, ("file_name",),
                                audits.EXPORT_FILE_AUDIT_SQL),
    "late_export_files": Report(audits.late_export_files, ("file_name",),
                                audits.LATE_EXPORT_FILES_SQL),
    "rooms_over_capacity": Report(planning.rooms_over_capacity, ("room",),
                                  planning.ROOMS_OVER_CAPACITY_SQL),
    "building_semester_growth": Report(planning.building_semester_growth, ("building", "semester"),
                                       planning.BUILDING_SEMESTER_GROWTH_SQL),
    "rooms_free_on_date": Report(planning.rooms_free_on_date, ("room",),
                                 planning.ROOMS_FREE_ON_DATE_SQL),
    "free_rooms_for_event": Report(room_search.free_rooms_for_event, ("room",), room_search.FREE_ROOMS_FOR_EVENT_SQL),
    "large_room_bookings": Report(room_search.large_room_bookings, ("semester", "room"), room_search.LARGE_ROOM_BOOKINGS_SQL),
    "overfull_section_moves": Report(room_search.overfull_section_moves, ("section_id",), room_search.OVERFULL_SECTION_MOVES_SQL),
    "exam_hall_moves": Report(room_search.exam_hall_moves, ("hall", "starts_at"), room_search.EXAM_HALL_MOVES_SQL),
    "student_exam_clashes": Report(students.student_exam_clashes, ("student_id", "first_exam_id", "second_exam_id"),
                                   students.STUDENT_EXAM_CLASHES_SQL),
    "exam_timetable": Report(student_courses.exam_timetable, ("term", "slot", "course")),
    "courses_taken_together": Report(student_courses.courses_taken_together, ("term", "courses"), student_courses.COURSES_TAKEN_TOGETHER_SQL),
    "department_headcounts": Report(student_courses.department_headcounts, ("department", "first_term", "last_term"),
                                    student_courses.DEPARTMENT_HEADCOUNTS_SQL),
    "room_calendar": Report(room_use.room_calendar, ("room", "date"), room_use.ROOM_CALENDAR_SQL),
    "classroom_use_cube": Report(room_use.classroom_use_cube, ("building", "department", "semester"), room_use.CLASSROOM_USE_CUBE_SQL),
    "enrollment_forecast": Report(forecast.enrollment_forecast, ("course_code", "semester"), forecast.ENROLLMENT_FORECAST_SQL),
    "building_enrollment_history": Report(enrollment.building_enrollment_history, ("building", "year"),
                                          enrollment.BUILDING_ENROLLMENT_HISTORY_SQL),
    "overbooked_sections": Report(planning.overbooked_sections, ("semester", "department"),
                                  planning.OVERBOOKED_SECTIONS_SQL),
    "department_seat_fill": Report(planning.department_seat_fill, ("semester", "department"),
                                   planning.DEPARTMENT_SEAT_FILL_SQL),
    "course_offering_trend": Report(planning.course_offering_trend, ("course_code", "semester"),
                                    planning.COURSE_OFFERING_TREND_SQL),
    "building_slot_utilization": Report(planning.building_slot_utilization,
                                        ("semester", "building", "weekday", "time_slot"),
                                        planning.BUILDING_SLOT_UTILIZATION_SQL),
    "room_double_bookings": Report(planning.room_double_bookings,
                                   ("semester", "room", "weekday", "time_slot"),
                                   planning.ROOM_DOUBLE_BOOKINGS_SQL),
    "reexported_class_lines": Report(audits.reexported_class_lines, ("line",),
                                     audits.REEXPORTED_CLASS_LINES_SQL),
    "quarantined_class_lines": Report(audits.quarantine_class_lines, ("file_name", "line_no"),
                                      audits.QUARANTINED_CLASS_LINES_SQL,
        row_level=True, partition_by=("reason",)),
    "quarantined_legacy_lines": Report(audits.quarantine_legacy_lines, ("file_name", "line_no"),
                                       audits.QUARANTINED_LEGACY_LINES_SQL,
        row_level=True, partition_by=("reason",)),
    "quarantined_exam_lines": Report(audits.quarantine_exam_lines, ("file_name", "line_no"),
                                     audits.QUARANTINED_EXAM_LINES_SQL,
        row_level=True, partition_by=("reason",)),
    "quarantined_extract_rows": Report(audits.quarantine_extract_rows, ("section_id",),
                                       audits.QUARANTINED_EXTRACT_ROWS_SQL,
        row_level=True, partition_by=("reason",)),
}
