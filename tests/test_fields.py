"""Field splitting and strict counts on small made-up lines, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from schedlens.functions.fields import parse_count, split_fields
from schedlens.functions.text import trim_control, year_of_semester
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, EXAM_SCHEDULE
from tests.conftest import lines_df


def _split(spark, values, delimiter=","):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    return [r[0] for r in df.select(split_fields(F.col("line"), delimiter)).collect()]


def test_trailing_empty_fields_are_dropped(spark):
    got = _split(spark, ["a,,b,,", "", ",,,", "a", "a,b,,\r", ",a"])
    assert got == [["a", "", "b"], [""], [], ["a"], ["a", "b", "", "\r"], ["", "a"]]


def test_tab_split_keeps_padding(spark):
    got = _split(spark, ["T\t Oak 1 \t\t", "\t\t"], "\t")
    assert got == [["T", " Oak 1 "], []]


def test_counts_are_strict(spark):
    values = ["25", "+3", "-7", "007", " 5", "5 ", "5.0", "1_0", "٢٤", "n/a", "",
              "2147483647", "2147483648", "-2147483648", "40\r", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_count(F.col("v"))).collect()]
    assert got == [25, 3, -7, 7, None, None, None, None, None, None, None,
                   2147483647, None, -2147483648, None, None]


def test_parse_export_counts_fields_and_keeps_everything(spark):
    lines = [
        "1,x,x,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,Title,20,30",
        "1,x,x,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,\"Title, B\",20,30",
        "1,x,x,Fall 2030",
        "",
        "Reg No,Course,Section,Semester,Dept,Room,Days,Time,Title,Enrolled,Capacity",
    ]
    parsed = parse_export(lines_df(spark, lines), CLASS_SCHEDULE, keep=("line_no",))
    got = {r.line_no: r for r in parsed.collect()}
    assert len(got) == 5
    assert (got[1].n_fields, got[1].enrolled, got[1].capacity) == (11, 20, 30)
    assert got[2].n_fields == 12 and got[2].course_name == '"Title'
    assert got[3].n_fields == 4 and got[3].room is None
    assert got[4].n_fields == 1 and got[4].semester is None
    assert got[5].enrolled is None and got[5].semester == "Semester"


def test_exam_fields_untrimmed(spark):
    parsed = parse_export(lines_df(spark, ["3001\tx\tx\tx\t Oak 101 \tx\tx\t 07:30 \tx"]),
                          EXAM_SCHEDULE)
    row = parsed.collect()[0]
    assert (row.term, row.hall, row.start_time, row.n_fields) == ("3001", " Oak 101 ", " 07:30 ", 9)


def test_trim_control_strips_only_low_characters(spark):
    df = spark.createDataFrame([("\x0b Oak 1 \x00",), (" Oak ",), ("\t\r\n",)], "v string")
    got = [r[0] for r in df.select(trim_control(F.col("v"))).collect()]
    assert got == ["Oak 1", " Oak ", ""]


def test_year_is_second_word_after_trailing_spaces(spark):
    df = spark.createDataFrame([("Fall 2021",), ("Fall 2021  ",), ("Fall  2021",), ("Unknown",),
                                ("FALL 2021 x",)], "s string")
    got = [r[0] for r in df.select(year_of_semester(F.col("s"))).collect()]
    assert got == ["2021", "2021", "", None, "2021"]
