"""Physical plans: shuffle budget, column pruning, pushed filters, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from schedlens.catalog import REPORTS


def _plan(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


# Hash exchanges each report needs: one per aggregation (sections are first
# reduced to one row each where copies must not count), one more for a
# top-1 window over the aggregated rows.
EXCHANGES = {
    "building_semester_enrollment": 1,
    "course_demand": 1,
    "building_vacancy": 1,
    "exam_slots_by_building": 1,
    "top_department_by_year": 2,
    "busiest_lecture_slot": 2,
    "course_demand_extract": 1,
    "building_vacancy_extract": 1,
    "rejected_class_rows": 1,
    "export_file_audit": 1,
    "top_exam_slot_per_building": 2,
    "rooms_free_on_date": 1,
    "room_double_bookings": 2,
    "reexported_class_lines": 2,
    "exam_hall_conflicts": 1,
    "building_slot_utilization": 3,
    "department_seat_fill": 2,
    "course_offering_trend": 3,
    "proctor_exam_load": 1,
    "campus_exam_slots": 1,
    "overbooked_sections": 2,
    "load_class_schedule": 0,
    "quarantined_class_lines": 0,
}


# Reports that combine tables, or classes and exams with others at the same time.
JOINING = {"exam_seat_overflows", "free_rooms_for_event", "overfull_section_moves", "exam_hall_moves", "student_exam_clashes",
           "exam_timetable", "courses_taken_together", "department_headcounts", "room_calendar", "enrollment_forecast"}


@pytest.mark.parametrize("name", sorted(EXCHANGES))
def test_shuffle_budget(spark, small_tables, name):
    plan = _plan(REPORTS[name].query(spark, small_tables))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == EXCHANGES[name], plan


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_joins_or_row_sorts_in_plans(spark, small_tables, name):
    plan = _plan(REPORTS[name].query(spark, small_tables))
    # Exams are placed one after the other; subtotals need each row once per grouping.
    if name != "exam_timetable":
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert not re.search(r"CartesianProduct|NestedLoop", plan), plan
    assert name == "classroom_use_cube" or "Expand" not in plan, plan
    if name not in JOINING:
        assert "Join" not in plan, plan
    # Sort-based aggregation only where strings are compared over aggregated rows.
    if name not in {"exam_hall_conflicts", "exam_hall_moves"}:
        assert "SortAggregate" not in plan, plan


@pytest.mark.parametrize("name", ["course_demand", "building_vacancy", "busiest_lecture_slot",
                                  "exam_slots_by_building", "building_semester_enrollment",
                                  "rejected_class_rows"])
def test_raw_reports_read_only_the_line(spark, small_tables, name):
    plan = _plan(REPORTS[name].query(spark, small_tables), "formatted")
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all(s == "struct<line:string>" for s in schemas), schemas


def test_extract_filters_reach_the_scan(spark, small_tables):
    plan = _plan(REPORTS["building_vacancy_extract"].query(spark, small_tables), "formatted")
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)[0]
    for needle in ("IsNotNull(room)", "IsNotNull(enrolled)", "IsNotNull(capacity)",
                   "Not(EqualTo(capacity,0))"):
        assert needle in pushed, pushed
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)[0]
    assert schema == "struct<room:string,enrolled:int,capacity:int>"


def test_seat_check_joins_aggregated_sides(spark, small_tables):
    previous = {key: spark.conf.get(key, None) for key in
                ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for key in previous:
            spark.conf.set(key, "-1")
        plan = _plan(REPORTS["exam_seat_overflows"].query(spark, small_tables))
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "CartesianProduct" not in plan
    # Sessions: one exchange to de-duplicate, one on the hall; rooms: only their
    # aggregation's exchange, whose partitioning the join reuses.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 4, plan
