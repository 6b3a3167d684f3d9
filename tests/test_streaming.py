"""Streaming reports: late files, restarts and replays give the batch answer."""

from __future__ import annotations

import datetime as dt

import pytest

from schedlens.operators.aggregates import building_slot_counts, course_totals, lecture_slot_counts
from schedlens.plans.demand import accepted_course_sections, build_course_demand
from schedlens.plans.exams import accepted_exams
from schedlens.plans.lectures import accepted_class_lectures
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, EXAM_SCHEDULE
from schedlens.operators.aggregates import building_totals
from schedlens.plans.vacancy import accepted_room_usage, build_building_vacancy
from schedlens.streaming import results
from schedlens.streaming import (
    current_building_vacancy,
    current_course_demand,
    current_exam_slots,
    current_lecture_slot_counts,
    start_building_vacancy,
    start_course_demand,
    start_exam_slots,
    start_lecture_slot_counts,
)
from tests.conftest import rows_of

SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"

# Made-up export files; the second lands years late for an old semester and
# repeats a line of the first.
FIRST = [
    "1,BIO 1,A,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,Intro,20,30",
    "2,BIO 2,A,Fall 2030,BIO,Oak 2,TR,9:00AM - 9:59AM,Cells,30,30",
    "3,BIO 3,A,Fall 2030,BIO,Arr Arr,W,9:00AM - 9:59AM,Cells,5,30",
    "Reg No,Course,Section,Semester,Dept,Room,Days,Time,Title,Enrolled,Capacity",
]
LATE = [
    "4,GEO 1,A,Spring 1999,GEO,Elm 1,M,8:00AM - 8:59AM,Rocks,1,40",
    "1,BIO 1,A,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,Intro,20,30",
    "5,BIO 2,B,Fall 2030,BIO,Oak 2,TR,9:00AM - 9:59AM,Cells,2,30,,",
]


def _lines(spark, name, lines, landed):
    stamp = dt.datetime(*landed, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(name, i + 1, text, stamp) for i, text in enumerate(lines)], SCHEMA)


def _run(start, spark, landing, result, checkpoint):
    query = start(spark, landing, result, checkpoint, max_files_per_trigger=1, available_now=True)
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_class_streams_match_batch_after_late_file(spark, tmp_path):
    landing, first, late = str(tmp_path / "landing"), ("f1.csv", FIRST), ("f2.csv", LATE)
    jobs = [
        (start_lecture_slot_counts, current_lecture_slot_counts,
         lambda df: lecture_slot_counts(accepted_class_lectures(parse_export(df, CLASS_SCHEDULE)))),
        (start_course_demand, current_course_demand,
         lambda df: build_course_demand(course_totals(accepted_course_sections(
             parse_export(df, CLASS_SCHEDULE))))),
        (start_building_vacancy, current_building_vacancy,
         lambda df: build_building_vacancy(building_totals(accepted_room_usage(
             parse_export(df, CLASS_SCHEDULE))))),
    ]
    _lines(spark, *first, (2030, 9, 1)).write.parquet(landing)
    for i, (start, _, _) in enumerate(jobs):
        _run(start, spark, landing, str(tmp_path / f"r{i}"), str(tmp_path / f"c{i}"))
    _lines(spark, *late, (2035, 1, 1)).write.mode("append").parquet(landing)
    everything = spark.read.parquet(landing)
    for i, (start, current, batch) in enumerate(jobs):
        _run(start, spark, landing, str(tmp_path / f"r{i}"), str(tmp_path / f"c{i}"))
        got = rows_of(current(spark, str(tmp_path / f"r{i}")))
        assert got == rows_of(batch(everything))
        # A restart with nothing new changes nothing.
        _run(start, spark, landing, str(tmp_path / f"r{i}"), str(tmp_path / f"c{i}"))
        assert rows_of(current(spark, str(tmp_path / f"r{i}"))) == got


def test_course_demand_relabels_when_late_sections_arrive(spark, tmp_path):
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    _lines(spark, "a.csv", ["1,x,x,Fall 2030,BIO,Oak 1,M,t,Bio,30,30"], (2030, 9, 1)).write.parquet(landing)
    _run(start_course_demand, spark, landing, result, checkpoint)
    assert rows_of(current_course_demand(spark, result)) == [("Bio", "BIO", 30, 30, "High Demand")]
    _lines(spark, "b.csv", ["2,x,x,Fall 2031,BIO,Oak 1,M,t,Bio,0,30"], (2031, 9, 1)) \
        .write.mode("append").parquet(landing)
    _run(start_course_demand, spark, landing, result, checkpoint)
    assert rows_of(current_course_demand(spark, result)) == [("Bio", "BIO", 15, 30, "Below Average Demand")]


def test_exam_stream_reads_text_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up exam export text, header and a padded hall included.
    rows = ["TERM\tC\tS\tT\tHALL\tD\tW\tSTART", "20301\tC\tS\tT\t Oak 1 \tD\tW\t07:30",
            "20301\tC\tS\tT\tOak 2\tD\tW\t07:30\tx", "20301\tC\tS\tT\tArr Arr\tD\tW\t07:30"]
    (landing / "exams_1.tsv").write_text("\n".join(rows) + "\n", encoding="utf-8")
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    query = start_exam_slots(spark, str(landing), result, checkpoint, fmt="text", available_now=True)
    query.awaitTermination()
    got = rows_of(current_exam_slots(spark, result))
    batch = spark.read.text(str(landing)).withColumnRenamed("value", "line")
    assert got == rows_of(building_slot_counts(accepted_exams(parse_export(batch, EXAM_SCHEDULE))))
    assert got == [("Oak", "07:30", 2)]


def test_replayed_batch_neither_loses_nor_double_counts(spark, tmp_path):
    import os

    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    _lines(spark, *("f1.csv", FIRST), (2030, 9, 1)).write.parquet(landing)
    _run(start_lecture_slot_counts, spark, landing, result, checkpoint)
    _lines(spark, *("f2.csv", LATE), (2035, 1, 1)).write.mode("append").parquet(landing)
    _run(start_lecture_slot_counts, spark, landing, result, checkpoint)
    before = rows_of(current_lecture_slot_counts(spark, result))
    # Simulate a failure after the last batch published its rows but before
    # it was recorded as committed: the restarted job replays that batch.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replay = _run(start_lecture_slot_counts, spark, landing, result, checkpoint)
    assert [p["batchId"] for p in replay.recentProgress][:1] == [last]
    assert rows_of(current_lecture_slot_counts(spark, result)) == before
    everything = spark.read.parquet(landing)
    assert before == rows_of(lecture_slot_counts(accepted_class_lectures(parse_export(everything, CLASS_SCHEDULE))))


def test_a_fresh_checkpoint_needs_a_new_result_folder(spark, tmp_path):
    landing, result = str(tmp_path / "landing"), str(tmp_path / "lectures")
    _lines(spark, "a.csv", FIRST, (2030, 9, 1)).write.parquet(landing)
    _run(start_lecture_slot_counts, spark, landing, result, str(tmp_path / "first"))
    with pytest.raises(ValueError, match="another checkpoint"):
        start_lecture_slot_counts(spark, landing, result, str(tmp_path / "second"))
    _lines(spark, "b.csv", LATE, (2031, 9, 1)).write.mode("append").parquet(landing)
    _run(start_lecture_slot_counts, spark, landing, result, str(tmp_path / "first"))


def test_a_batch_writes_only_what_it_changed_and_parts_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "PARTS_BEFORE_MERGE", 3)
    landing, result, checkpoint = tmp_path / "landing", tmp_path / "demand", str(tmp_path / "checkpoint")
    line = "1,x,x,Fall 2030,BIO,Oak 1,M,t,{},{},30"
    _lines(spark, "0.csv", [line.format(f"Course {i}", 10) for i in range(9)], (2030, 9, 1)).write.parquet(str(landing))
    _run(start_course_demand, spark, str(landing), str(result), checkpoint)
    for i in range(1, 8):
        _lines(spark, f"{i}.csv", [line.format("Course 1", 10 + i)], (2030, 9, 1 + i)).coalesce(1).write.mode("append").parquet(str(landing))
        if i in (1, 7):  # the batches between run without a restart, so that merged parts are deleted
            _run(start_course_demand, spark, str(landing), str(result), checkpoint)
            batches = sorted(result.glob("batch-*"), key=lambda p: int(p.name.split("-")[1]))
            assert spark.read.parquet(str(batches[-1])).count() == 1
    assert len(list(result.glob("batch-*"))) < 8
    everything = parse_export(spark.read.parquet(str(landing)), CLASS_SCHEDULE)
    assert rows_of(current_course_demand(spark, str(result))) == rows_of(build_course_demand(course_totals(accepted_course_sections(everything))))
