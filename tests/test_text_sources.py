"""Raw text exports: written out as delimited text files, read back, same reports."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from schedlens.__main__ import main
from schedlens.operators.aggregates import building_semester_totals, building_slot_counts, course_totals
from schedlens.plans import demand, enrollment, exams
from schedlens.plans.demand import accepted_course_sections, build_course_demand
from schedlens.plans.enrollment import accepted_legacy_enrollment
from schedlens.plans.exams import accepted_exams
from schedlens.plans.inputs import class_lines, exam_lines, legacy_lines
from schedlens.sources.exports import read_class_schedule, read_class_schedule_v1, read_exam_schedule
from tests.conftest import rows_of


def _both_ways(spark, lines, folder, read):
    """The lines read from text, where a carriage return before a line break
    belongs to the break, and read from a table without those returns."""
    lines.select("line").write.text(f"{folder}/text")
    lines.withColumn("line", F.regexp_replace("line", r"\r\z", "")).write.parquet(f"{folder}/table")
    return read(spark, f"{folder}/text", fmt="text"), read(spark, f"{folder}/table")


def test_text_exports_give_the_same_reports(spark, small_tables, tmp_path):
    demand_of = lambda rows: build_course_demand(course_totals(accepted_course_sections(rows)))
    enrollment_of = lambda rows: building_semester_totals(accepted_legacy_enrollment(rows))
    slots_of = lambda rows: building_slot_counts(accepted_exams(rows))
    for name, lines, read, report in (("c", class_lines, read_class_schedule, demand_of),
                                      ("l", legacy_lines, read_class_schedule_v1, enrollment_of),
                                      ("e", exam_lines, read_exam_schedule, slots_of)):
        text, table = _both_ways(spark, lines(spark, small_tables), str(tmp_path / name), read)
        assert text.count() == table.count()
        assert rows_of(report(text)) == rows_of(report(table))


def test_text_reader_keeps_file_and_odd_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export file: header, quoted comma, carriage return before a line break, blank line.
    (folder / "classes_2030.csv").write_text(
        "Reg No,Course,Section,Semester,Dept,Room,Days,Time,Title,Enrolled,Capacity\n"
        "1,BIO 1,A,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,\"Intro, Lab\",20,30\n"
        "2,BIO 2,A,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,Intro,20,30\r\n"
        "\n"
        "3,BIO 3,A,Fall 2030,BIO,Oak 1,MWF,8:00AM - 8:59AM,Intro,20,30,,\n", encoding="utf-8")
    rows = read_class_schedule(spark, str(folder), fmt="text", keep=("file_name",)).collect()
    assert len(rows) == 5
    assert all(r.file_name.endswith("classes_2030.csv") for r in rows)
    by_fields = sorted(((r.n_fields, r.capacity) for r in rows), key=repr)
    # The quoted comma shifts the counts: field 10 of that line is its enrollment.
    assert by_fields == [(1, None), (11, 30), (11, 30), (11, None), (12, 20)]


def test_command_line_exports_a_report(spark, small_tables, tmp_path, capsys):
    out = str(tmp_path / "demand")
    assert main(["run", "course_demand", "--tables", small_tables, "--out", out]) == 0
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    rows = demand.course_demand(spark, small_tables).collect()
    assert len(lines) == len(rows)
    keys = [tuple(line.split("\t")[:2]) for line in lines]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert main(["list"]) == 0
    assert "course_demand" in capsys.readouterr().out


def test_command_line_stores_row_level_tables_as_parquet(spark, small_tables, tmp_path):
    from schedlens.plans import audits
    out = str(tmp_path / "quarantine")
    assert main(["run", "quarantined_extract_rows", "--tables", small_tables, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert any(n.startswith("reason=") for n in os.listdir(out))
    assert rows_of(stored, ["section_id", "reason"]) == \
        rows_of(audits.quarantine_extract_rows(spark, small_tables))


def test_stored_parsed_export_feeds_the_reports(spark, small_tables, tmp_path):
    import contextlib
    import io

    from schedlens.plans.loads import load_class_schedule, write_parsed_export
    from schedlens.plans.vacancy import accepted_room_usage, build_building_vacancy
    from schedlens.operators.aggregates import building_totals
    from schedlens.plans import vacancy

    path = str(tmp_path / "parsed_classes")
    write_parsed_export(load_class_schedule(spark, small_tables), path)
    parsed = spark.read.parquet(path)
    report = build_building_vacancy(building_totals(accepted_room_usage(parsed)))
    assert rows_of(report) == rows_of(vacancy.building_vacancy(spark, small_tables))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report.explain("formatted")
    text = plan.getvalue()
    assert "EqualTo(n_fields,11)" in text
    assert "ReadSchema: struct<n_fields:int,room:string,enrolled:int,capacity:int>" in text


def test_command_line_runs_a_stream_once(spark, tmp_path):
    from schedlens.streaming import current_exam_slots
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up exam export text.
    (landing / "exams.tsv").write_text("20301\tC\tS\tT\tOak 1\tD\tW\t07:30\n"
                                       "20301\tC\tS\tT\tOak 2\tD\tW\t07:30\n", encoding="utf-8")
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    assert main(["stream", "exam_slots_by_building", "--landing", str(landing), "--format", "text",
                 "--result", result, "--checkpoint", checkpoint, "--once"]) == 0
    assert rows_of(current_exam_slots(spark, result)) == [("Oak", "07:30", 2)]


def test_session_settings_and_show(spark, small_tables, capsys):
    from schedlens.session import RECOMMENDED_CONF, build_session
    session = build_session(shuffle_partitions=8)
    assert session.conf.get("spark.sql.adaptive.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.enabled"]
    assert main(["show", "vacancy_report_lines", "--tables", small_tables, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "building" in out and "%" in out
