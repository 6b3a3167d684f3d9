"""Room calendar, use cube, forecast and dashboard lines on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from schedlens.plans import enrollment, forecast, room_use

SECTIONS = "section_id long, room string, days string, time_slot string, semester string, department string, enrolled int, capacity int, course_code string"


def _utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_overlapping_bookings_are_counted_once_and_as_a_clash(spark):
    sections = spark.createDataFrame(
        [(1, "Oak 1", "MW", "9:00AM - 9:59AM", None, None, 1, 1, "A"), (2, " Oak 1", "m", "9:00am -  9:59am", None, None, 1, 1, "A"), (3, "Oak 1", "TBA", "9:00AM - 9:59AM", None, None, 1, 1, "A")], SECTIONS)
    # Monday 4 March 2030 to the next Monday; the second class only on that day.
    dates = spark.createDataFrame([(1, dt.date(2030, 3, 4), dt.date(2030, 3, 11)), (2, dt.date(2030, 3, 9), dt.date(2030, 3, 11)), (3, None, None)], "section_id long, first_day date, last_day date")
    exams = spark.createDataFrame([(1, "Oak 1", _utc(2030, 3, 6, 9, 30), _utc(2030, 3, 6, 10, 30, 30)), (2, "Elm 2", _utc(2030, 3, 6, 23), _utc(2030, 3, 7, 1)), (3, "Oak arr", _utc(2030, 3, 6, 9), _utc(2030, 3, 6, 10))],
                                  "exam_id long, hall string, starts_at timestamp, ends_at timestamp")
    found = {(r.room, r.date.day): tuple(r)[2:] for r in room_use.build_room_calendar(sections.union(sections.limit(1)), dates, exams).collect()}
    assert found == {("Oak 1", 4): (1, 0, 60, 0), ("Oak 1", 6): (1, 1, 90, 30), ("Oak 1", 11): (2, 0, 60, 60), ("Elm 2", 6): (0, 1, 60, 0), ("Elm 2", 7): (0, 1, 60, 0)}


def test_weeks_with_the_same_bookings_are_worked_out_once(spark):
    """A class of twenty weeks that another one joins for five is three spans, before and after 1970."""
    columns = "room string, first date, last date, start long, end long, n_classes int, n_exams int"
    for monday in (dt.date(1969, 9, 1), dt.date(2030, 3, 4)):
        days = lambda n, monday=monday: monday + dt.timedelta(n)
        bookings = spark.createDataFrame([("Oak 1", monday, days(139), 0, 1, 1, 0), ("Oak 1", days(35), days(63), 0, 1, 1, 0)], columns)
        spans = [(r.until - r.week, r.n_classes) for r in room_use.with_spans(bookings).orderBy("week").collect()]
        assert spans == [(5, 1), (5, 1), (5, 1), (10, 1)]


def test_subtotals_add_up(spark):
    rows = [(1, "Oak 1", "MW", None, "fall  2030", "BIO", 12, 10, "A"), (2, "Oak 1", "M-F", None, "Fall 2030", None, 3, 10, "A"), (3, "Elm 1", "F", None, "Fall 2030", " ", 0, 5, "A"), (4, "Elm 1", "F", None, "?", "BIO", 1, 5, "A")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in room_use.build_classroom_use_cube(spark.createDataFrame(rows, SECTIONS)).collect()}
    assert found["*", "*", "*"] == found["*", "*", "Fall 2030"] == (2, 8, 75, 35)
    assert found["Oak", "*", "*"] == (1, 7, 70, 35) and found["*", "Unknown", "*"] == (2, 6, 55, 15)
    assert room_use.build_classroom_use_cube(spark.createDataFrame(rows, SECTIONS).limit(0)).count() == 0


@pytest.mark.parametrize("year", [2023, 2024, 2025, 2026])
def test_forecasts_beat_the_latest_semester_on_years_they_have_not_seen(spark, data_root, year):
    sections = spark.read.parquet(os.path.join(data_root, "sf0.1", "sections.parquet"))
    totals = forecast.course_enrollments(sections)
    order = F.struct("year", F.array_position(F.array(*map(F.lit, ("Winter", "Spring", "Summer", "Fall"))), F.substring_index("semester", " ", 1)))
    latest = totals.where(F.col("year") < year).groupBy("course_code").agg(F.max_by("enrolled", order).alias("latest"))
    found = forecast.build_enrollment_forecast(sections, year).join(latest, "course_code")
    ours, theirs = found.agg(*(F.sum(F.abs(F.col(name) - F.col("enrolled"))) for name in ("forecast", "latest"))).first()
    assert ours < 0.8 * theirs
    blind = sections.withColumn("enrolled", F.when(~F.col("semester").contains(str(year)), F.col("enrolled")).otherwise(F.lit(1)))
    pick = lambda df: {tuple(r) for r in df.where("course_code < 'C'").select("course_code", "semester", "forecast").collect()}
    assert pick(forecast.build_enrollment_forecast(sections, year)) <= pick(forecast.build_enrollment_forecast(blind, year))


def test_dashboard_lines_join_building_and_semester(spark, tmp_path):
    lines = ["1,Fall 2030,Oak 1,A,1,M,9,20,30", "2,Fall 2030,Oak 2,A,1,M,9,10,30", "3,Fall 1999,Elm_A 2,A,1,M,9,-4,30"]
    rows = [("f", i, line, _utc(2030, 1, 1)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp").write.parquet(str(tmp_path / "legacy_section_lines.parquet"))
    assert sorted(r.line for r in enrollment.enrollment_report_lines(spark, str(tmp_path)).collect()) == ["Elm_A_Fall 1999\t-4", "Oak_Fall 2030\t30"]
