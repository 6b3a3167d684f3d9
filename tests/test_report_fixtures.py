"""Hand-worked edge cases for the six reports, on small made-up export lines."""

from __future__ import annotations

from schedlens.operators.aggregates import (
    building_semester_totals,
    building_slot_counts,
    course_totals,
    department_year_totals,
    lecture_slot_counts,
)
from schedlens.operators.cleaning import EXACT
from schedlens.plans.demand import accepted_course_sections, build_course_demand
from schedlens.plans.departments import accepted_department_enrollment, build_top_department
from schedlens.plans.enrollment import accepted_legacy_enrollment
from schedlens.plans.exams import accepted_exams
from schedlens.plans.lectures import accepted_class_lectures, build_busiest_slot
from schedlens.plans.vacancy import accepted_room_usage, build_building_vacancy
from schedlens.operators.aggregates import building_totals
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, CLASS_SCHEDULE_V1, EXAM_SCHEDULE
from tests.conftest import lines_df, rows_of


def test_building_semester_enrollment(spark):
    lines = [
        "1,Fall 2030,Oak 101,x,x,x,x,20,30",
        "2,Fall 2030,Oak Arr,x,x,x,x,5,30",
        "3,Fall 2030,Oak 102,x,x,x,x,+3",
        "4,Fall 2030,Oak 103,x,x,x,x,2,30,,",
        "5,Fall 2030,Oak_A 1,x,x,x,x,7,30",
        "6,Spring 2031,OAK 1,x,x,x,x,0,30",
        "7,Fall 2030,ARR 1,x,x,x,x,4,30",
        "8,Fall 2030,Arr Arr,x,x,x,x,9,30",
        "9,Fall 2030,K 12,x,x,x,x,9,30",
        "10,Fall 2030,,x,x,x,x,9,30",
        '11,Fall 2030,Oak 101,x,x,x,"a,b",9,30',
        "12,Fall 2030,Oak 101,x,x,x,x, 9,30",
        "13,Fall 2030",
    ]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE_V1)
    got = rows_of(building_semester_totals(accepted_legacy_enrollment(parsed)))
    assert got == sorted([("ARR", "Fall 2030", 4), ("OAK", "Spring 2031", 0),
                          ("Oak", "Fall 2030", 30), ("Oak_A", "Fall 2030", 7)], key=repr)
    exact = rows_of(building_semester_totals(accepted_legacy_enrollment(parsed, EXACT)))
    assert ("K", "Fall 2030", 9) in exact


def test_course_demand_bands(spark):
    lines = [
        "1,x,x,Fall 2030,BIO,Oak 1,M,t,Over,120,100",
        "2,x,x,Fall 2030,BIO,Oak 1,M,t,V09,91,100",
        "3,x,x,Fall 2030,BIO,Oak 1,M,t,V10,90,100",
        "4,x,x,Fall 2030,BIO,Oak 1,M,t,V25,75,100",
        "5,x,x,Fall 2030,BIO,Oak 1,M,t,V40,60,100",
        "6,x,x,Fall 2030,BIO,Oak 1,M,t,V70,30,100",
        "7,x,x,Fall 2030,BIO,Oak 1,M,t,Trunc,9,10",
        "8,x,x,Fall 2030,BIO,Arr Arr,M,t,Trunc,10,10",
        "9,x,x,Fall 2030,BIO,Oak 1,M,t,Trunc,50,0",
        "10,x,x,Fall 2030,GEO,Oak 1,M,t,Trunc,1,10",
        "11,x,x,Fall 2030,GEO,Oak 1,M,t,Lab_1,5,10",
    ]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE)
    got = rows_of(build_course_demand(course_totals(accepted_course_sections(parsed))))
    assert got == sorted([
        ("Lab_1", "GEO", 5, 10, "Below Average Demand"),
        ("Over", "BIO", 120, 100, "High Demand"),
        ("Trunc", "BIO", 9, 10, "Above Average Demand"),
        ("Trunc", "GEO", 1, 10, "No Demand"),
        ("V09", "BIO", 91, 100, "High Demand"),
        ("V10", "BIO", 90, 100, "Above Average Demand"),
        ("V25", "BIO", 75, 100, "Average Demand"),
        ("V40", "BIO", 60, 100, "Below Average Demand"),
        ("V70", "BIO", 30, 100, "No Demand"),
    ], key=repr)


def test_course_demand_negative_capacity_is_high(spark):
    # Made-up garbled counts: a negative capacity average labels as high demand.
    lines = ["1,x,x,Fall 2030,BIO,Oak 1,M,t,Neg,5,-10", "2,x,x,Fall 2030,BIO,Oak 1,M,t,Neg,-7,-10"]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE)
    got = rows_of(build_course_demand(course_totals(accepted_course_sections(parsed))))
    assert got == [("Neg", "BIO", -1, -10, "High Demand")]


def test_top_department_by_year(spark):
    lines = [
        "id,x,x,Semester,Dept,Room,Days,Time,Course,Enrolled,Capacity",
        "2,x,x,Fall 2030,BIO,Oak 1,M,t,c,30,40",
        "3,x,x,Spring 2030,BIO,Oak 1,M,t,c,25,0",
        "4,x,x,Fall 2030,GEO,Oak 1,M,t,c,50,60",
        "5,x,x,Fall 2031,GEO,Oak 1,M,t,c,10,60",
        "6,x,x,Fall 2031,BIO,Oak 1,M,t,c,10",
        "7,x,x,Fall 2032,BIO,Oak 1,M,t,c,0,40",
        "8,x,x,Fall 2033,A-V,Oak 1,M,t,c,8,n/a",
        "9,x,x,Unknown,BIO,Oak 1,M,t,c,99,40",
    ]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE)
    got = rows_of(build_top_department(department_year_totals(accepted_department_enrollment(parsed))))
    assert got == [("2030", "BIO", 55), ("2031", "BIO", 10), ("2033", "A-V", 8)]


def test_building_vacancy(spark):
    lines = [
        "1,x,x,Fall 2030,BIO,Oak 101,M,t,c,50,40",
        "2,x,x,Fall 2030,BIO,Oak 102,M,t,c,0,80",
        "3,x,x,Fall 2030,BIO,Oak Arr,M,t,c,1,90",
        "4,x,x,Fall 2030,BIO,Oak,M,t,c,1,90",
        "5,x,x,Fall 2030,BIO,Oak East Wing,M,t,c,1,90",
        "6,x,x,Fall 2030,BIO,Oak 103,M,t,c,1,0",
        "7,x,x,Fall 2030,BIO,Arrow 1,M,t,c,1,90",
        "8,x,x,Fall 2030,BIO,Yarrow 1 ,M,t,c,10,10",
        "9,x,x,Fall 2030,BIO,Elm 1,M,t,c,5,10",
        "10,x,x,Fall 2030,BIO,Elm 1,M,t,c,-1,10",
    ]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE)
    got = rows_of(build_building_vacancy(building_totals(accepted_room_usage(parsed))))
    assert got == [("Elm", 50), ("Oak", 66), ("Yarrow", 0)]


LECTURE_LINES = [
    "1,x,x,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,c,1,9",
    "2,x,x,Fall 2030,BIO,Oak 1,M-F,8:00AM - 8:59AM,c,1,9",
    "3,x,x,Fall 2030,BIO,Oak 1,WW,2:00PM - 2:59PM,c,n/a,9",
    "4,x,x,Fall 2030,BIO,Oak 1,TR,8:00AM - 8:59AM",
    "5,x,x,Fall 2030,BIO,Oak 1,RS,10:00AM - 10:59AM,c,1,9",
    "6,x,x,Fall 2031,BIO,Oak 1,ARR,8:00AM - 8:59AM,c,1,9",
    "7,x,x,Fall 2031,BIO,Oak 1,UNKWN,8:00AM - 8:59AM,c,1,9",
    "8,x,x,Fall 2031,BIO,Oak 1,M,Unknown,c,1,9",
    "9,x,x,Fall 2031,BIO,Oak 1,W,8:00AM - 8:59AM,c,1,9",
    "10,x,x,Fall 2031,BIO,Oak 1,R,8:00AM - 8:59AM,c,1,9",
]

BUSIEST_2030 = [
    ("Fall 2030", "Friday", "8:00AM - 8:59AM"),
    ("Fall 2030", "Monday", "8:00AM - 8:59AM"),
    ("Fall 2030", "Thursday", "10:00AM - 10:59AM"),
    ("Fall 2030", "Tuesday", "8:00AM - 8:59AM"),
    ("Fall 2030", "Wednesday", "2:00PM - 2:59PM"),
]


def test_busiest_lecture_slot(spark):
    parsed = parse_export(lines_df(spark, LECTURE_LINES), CLASS_SCHEDULE)
    got = rows_of(build_busiest_slot(lecture_slot_counts(accepted_class_lectures(parsed))))
    assert got == BUSIEST_2030


def test_busiest_lecture_slot_exact_keeps_single_days(spark):
    parsed = parse_export(lines_df(spark, LECTURE_LINES), CLASS_SCHEDULE)
    got = rows_of(build_busiest_slot(lecture_slot_counts(accepted_class_lectures(parsed, EXACT))))
    assert got == sorted(BUSIEST_2030 + [("Fall 2031", "Thursday", "8:00AM - 8:59AM"),
                                         ("Fall 2031", "Wednesday", "8:00AM - 8:59AM")], key=repr)


def test_exam_slots_by_building(spark):
    rows = [
        "TERM|x|x|x|HALL|x|x|START",
        "------|x|x|x|------|x|x|------",
        "|x|x|x|Oak 101|x|x|07:30",
        "3001|x|x|x| Oak 101 |x|x| 07:30 |x",
        "3001|x|x|x|Oak 101|x|x|07:30",
        "3001|x|x|x|Oak Arr|x|x|07:30",
        "3001|x|x|x|Oak 102|x|x|14:15",
        "3001|x|x|x|Elm East Wing|x|x|14:15",
        "3001|x|x|x|Arr Arr|x|x|07:30",
        "3001|x|x|x|Oak 101|x|x| |x",
        "3001|x|x|x|Oak 101|x|x|07:30|x|x|x|x|x|x",
    ]
    lines = [r.replace("|", "\t") for r in rows]
    parsed = parse_export(lines_df(spark, lines), EXAM_SCHEDULE)
    got = rows_of(building_slot_counts(accepted_exams(parsed)))
    assert got == [("Elm", "14:15", 1), ("Oak", "07:30", 3), ("Oak", "14:15", 1)]


def test_exam_hall_conflicts(spark):
    from schedlens.plans.exams import build_exam_hall_conflicts
    from schedlens.sources.layouts import EXAM_SESSIONS
    rows = [
        "TERM|COURSE|SECTION|TITLE|HALL|DATE|DAY|START",
        "20309|BIO 1|1|t|Oak 1|12/01/2030|Mon|09:00|x",
        "20309|GEO 2|1|t| Oak 1 |12/01/2030 |Mon|09:00|x",
        "20309|GEO 2|1|t|Oak 1|12/01/2030|Mon|09:00|x",
        "20309|CHM 3|1|t|Elm 1|12/01/2030|Mon|09:00|x",
        "20309|CHM 3|2|t|Elm 1|12/01/2030|Mon|09:00|x",
        "20309|PHY 4|1|t|Arr Arr|12/01/2030|Mon|09:00|x",
        "20309|MAT 5|1|t|Arr Arr|12/01/2030|Mon|09:00|x",
        "20309|ART 6|1|t|Oak 1|12/02/2030|Tue|09:00|x",
        "20309|LAW 7|1|t|Oak 1|12/02/2030|Tue| |x",
    ]
    # Made-up exam export: one clash (BIO 1 and GEO 2, with a padded copy),
    # one combined exam (two CHM 3 sections), unassigned halls, a blank time.
    parsed = parse_export(lines_df(spark, [r.replace("|", "\t") for r in rows]), EXAM_SESSIONS)
    got = rows_of(build_exam_hall_conflicts(parsed))
    assert got == [("Oak 1", "12/01/2030", "09:00", 2, 2, "BIO 1", "GEO 2")]


def test_exam_seat_overflows(spark):
    from schedlens.plans.exams import build_exam_seat_overflows
    from schedlens.sources.layouts import EXAM_SESSIONS
    rows = [
        "20309|BIO 1|1|t|Oak 1|12/01/2030|Mon|09:00|x|x|120",
        "20309|BIO 1|1|t| Oak 1 |12/01/2030|Mon|09:00|x|x|120",
        "20309|GEO 2|1|t|Oak 1|12/02/2030|Tue|09:00|x|x|80",
        "20309|CHM 3|1|t|Elm 1|12/01/2030|Mon|09:00|x|x|500",
        "20309|CHM 3|2|t|Elm 1|12/01/2030|Mon|09:00|x|x|200",
        "20309|PHY 4|1|t|Oak 2|12/01/2030|Mon|09:00|x|x|n/a",
        "20309|MAT 5|1|t|Pine 1|12/01/2030|Mon|09:00|x|x|900",
    ]
    # Made-up exams (one repeated with a padded hall, two sections that only
    # together overflow their hall) and made-up sections.
    parsed = parse_export(lines_df(spark, [r.replace("|", "\t") for r in rows]), EXAM_SESSIONS)
    sections = spark.createDataFrame(
        [("Oak 1", 100), ("Oak 1 ", 90), ("Elm 1", 600), ("Oak 2", 10), ("Pine 1", 0), ("Arr Arr", 5)],
        "room string, capacity int")
    got = rows_of(build_exam_seat_overflows(parsed, sections))
    assert got == [("Elm 1", "12/01/2030", "09:00", 2, 700, 600), ("Oak 1", "12/01/2030", "09:00", 1, 120, 100)]


def test_proctor_load_and_campus_slots(spark):
    from schedlens.plans.exams import build_campus_exam_slots, build_proctor_exam_load
    from schedlens.sources.layouts import EXAM_SESSIONS
    rows = [
        "TERM|COURSE|SECTION|TITLE|HALL|DATE|DAY|START|END|PROCTOR|SEATS|CAMPUS|NOTE",
        "20309|BIO 1|1|t|Oak 1|12/01/2030|Mon|09:00|11:00|P 1|30|North|",
        "20309|BIO 1|1|t|Oak 1|12/01/2030|Mon|09:00|11:00| P 1 |30|North|",
        "20309|GEO 2|1|t|Oak 2|12/01/2030|Mon|13:00|15:00|P 1|30|South|x",
        "20309|CHM 3|1|t|Oak 2|12/02/2030|Tue|09:00|11:00|P 1|30| North|x",
        "20309|PHY 4|1|t|Oak 3|12/02/2030|Tue|09:00|11:00||30||x",
        "20309|MAT 5|1|t|Arr Arr|12/02/2030|Tue|09:00|11:00|P 2|30|North|x",
        "20309|ART 6|1|t|Oak 4|12/02/2030|Tue|09:00",
        "20299|BIO 1|1|t|Oak 1|06/01/2029|Mon|09:00|11:00|P 1|30|North|",
    ]
    # Made-up exam export: a padded repeat, an empty proctor and campus, an
    # unassigned hall, a short line and another term.
    parsed = parse_export(lines_df(spark, [r.replace("|", "\t") for r in rows]), EXAM_SESSIONS)
    assert rows_of(build_proctor_exam_load(parsed)) == [("20299", "P 1", 1, 1, 1), ("20309", "P 1", 3, 2, 2)]
    assert rows_of(build_campus_exam_slots(parsed)) == [
        ("", "09:00", 1), ("North", "09:00", 4), ("South", "13:00", 1)]
