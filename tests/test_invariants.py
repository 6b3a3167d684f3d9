"""Properties that hold on any input: roll-ups, ranges, one winner per group,
independence from partitioning, and kept plus rejected equal to the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from schedlens.operators.aggregates import department_year_totals, lecture_slot_counts as count_slots
from schedlens.plans import audits, departments, exams, lectures, vacancy
from schedlens.plans.departments import accepted_department_enrollment, build_top_department
from schedlens.plans.inputs import class_lines, class_rows, exam_lines
from schedlens.plans.lectures import accepted_class_lectures, build_busiest_slot
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE
from tests.conftest import rows_of


def test_rooms_roll_up_to_buildings(spark, small_tables):
    rooms = vacancy.room_totals(spark, small_tables)
    rolled = rooms.groupBy(F.substring_index("room", " ", 1).alias("building")).agg(
        F.sum("total_enrolled").alias("total_enrolled"), F.sum("total_capacity").alias("total_capacity"))
    assert rows_of(rolled) == rows_of(vacancy.building_totals(spark, small_tables))


def test_halls_roll_up_to_buildings(spark, small_tables):
    halls = exams.hall_slot_counts(spark, small_tables)
    rolled = halls.groupBy(F.substring_index("hall", " ", 1).alias("building"), "start_time") \
        .agg(F.sum("exam_count").alias("exam_count"))
    assert rows_of(rolled) == rows_of(exams.exam_slots_by_building(spark, small_tables))


def test_vacancy_is_a_percentage(spark, small_tables):
    stats = vacancy.building_vacancy(spark, small_tables).agg(
        F.min("percent_vacant"), F.max("percent_vacant"), F.count(F.lit(1))).collect()[0]
    assert stats[2] > 0 and 0 <= stats[0] <= stats[1] <= 100
    totals = vacancy.building_totals(spark, small_tables)
    assert totals.where(F.col("total_enrolled") > F.col("total_capacity")).count() == 0


def test_one_winner_per_group(spark, small_tables):
    counts = lectures.lecture_slot_counts(spark, small_tables)
    busiest = lectures.busiest_lecture_slot(spark, small_tables)
    assert busiest.count() == counts.select("semester", "weekday").distinct().count()
    assert busiest.groupBy("semester", "weekday").count().where("count > 1").count() == 0
    top = departments.top_department_by_year(spark, small_tables)
    assert top.groupBy("year").count().where("count > 1").count() == 0
    # The winner holds the group's maximum.
    best = counts.groupBy("semester", "weekday").agg(F.max("lecture_count").alias("best"))
    joined = busiest.join(counts, ["semester", "weekday", "time_slot"]).join(best, ["semester", "weekday"])
    assert joined.where(F.col("lecture_count") != F.col("best")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    lines = class_lines(spark, small_tables)
    results = []
    for n in (1, 7):
        parsed = parse_export(lines.repartition(n), CLASS_SCHEDULE)
        busiest = build_busiest_slot(count_slots(accepted_class_lectures(parsed)))
        top = build_top_department(department_year_totals(accepted_department_enrollment(parsed)))
        results.append((rows_of(busiest), rows_of(top)))
    assert results[0] == results[1]


def test_kept_plus_rejected_is_the_input(spark, small_tables):
    summary = {r.reason: r.n_rows for r in audits.rejected_class_rows(spark, small_tables).collect()}
    assert sum(summary.values()) == class_lines(spark, small_tables).count()
    quarantined = audits.quarantine_class_lines(spark, small_tables).count()
    assert quarantined == sum(n for reason, n in summary.items() if reason != "kept")
    accepted = class_rows(spark, small_tables).where(
        (F.col("n_fields") == 11) & F.col("enrolled").isNotNull() & F.col("capacity").isNotNull()).count()
    assert summary["kept"] == accepted

    exam_summary = {r.reason: r.n_rows for r in audits.rejected_exam_rows(spark, small_tables).collect()}
    assert sum(exam_summary.values()) == exam_lines(spark, small_tables).count()
    kept_exams = exams.hall_slot_counts(spark, small_tables).agg(F.sum("exam_count")).collect()[0][0]
    assert exam_summary["kept"] == kept_exams


def test_file_audit_adds_up(spark, small_tables):
    audit = audits.export_file_audit(spark, small_tables)
    totals = audit.agg(F.sum("n_lines"), F.sum("n_kept"), F.sum("n_rejected")).collect()[0]
    summary = {r.reason: r.n_rows for r in audits.rejected_class_rows(spark, small_tables).collect()}
    assert totals[0] == sum(summary.values())
    assert totals[1] == summary["kept"]
    assert totals[0] == totals[1] + totals[2]
    assert audit.where(F.col("first_landed_at") > F.col("last_landed_at")).count() == 0


def test_reexported_lines_brute_force(spark, small_tables):
    import collections
    got = {r.line: (r.n_copies, r.n_files) for r in audits.reexported_class_lines(spark, small_tables).collect()}
    kept = audits.tag_class_lines(class_lines(spark, small_tables)).where(F.col("reason") == "kept") \
        .select("line", "file_name").collect()
    copies = collections.Counter(r.line for r in kept)
    files = collections.defaultdict(set)
    for r in kept:
        files[r.line].add(r.file_name)
    expected = {line: (n, len(files[line])) for line, n in copies.items() if n > 1}
    assert got == expected and got


def test_late_export_files_on_made_up_files(spark):
    import datetime as dt

    from schedlens.plans.audits import build_late_export_files

    def line(semester):
        return f"1,BIO 1,A,{semester},BIO,Oak 1,M,8:00AM - 8:59AM,Intro,1,2"

    # Made-up deliveries: an old file landing years late with one stray newer
    # line, an on-time file, a file of malformed semesters and a tie.
    files = {
        "old.csv": ([line("Fall 1999")] * 3 + [line("Spring 2020"), "header"], dt.datetime(2012, 5, 1)),
        "ontime.csv": ([line("Fall 2011")] * 2, dt.datetime(2011, 12, 1)),
        "bad.csv": ([line("FALL 2001"), line("Unknown")], dt.datetime(2012, 5, 1)),
        "tie.csv": ([line("Spring 2005"), line("Fall 2004")], dt.datetime(2007, 1, 1)),
    }
    rows = [(name, i + 1, text, stamp.replace(tzinfo=dt.timezone.utc))
            for name, (texts, stamp) in files.items() for i, text in enumerate(texts)]
    parsed = parse_export(spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string, landed_at timestamp"),
        CLASS_SCHEDULE, keep=("file_name", "landed_at"))
    got = [(r.file_name, r.semester, r.years_late, r.n_lines)
           for r in build_late_export_files(parsed).orderBy("file_name").collect()]
    assert got == [("old.csv", "Fall 1999", 13, 5), ("tie.csv", "Fall 2004", 3, 2)]


def test_quarantine_is_stored_by_reason(spark, small_tables, tmp_path):
    import os

    out = str(tmp_path / "quarantine")
    tagged = audits.tag_exam_lines(exam_lines(spark, small_tables))
    audits.write_quarantine(tagged, out)
    reasons = {name.split("=", 1)[1] for name in os.listdir(out) if name.startswith("reason=")}
    summary = {r.reason: r.n_rows for r in audits.rejected_exam_rows(spark, small_tables).collect()}
    assert reasons == set(summary) - {"kept"}
    stored = spark.read.parquet(out)
    assert stored.count() == sum(n for reason, n in summary.items() if reason != "kept")
    assert rows_of(stored, ["file_name", "line_no", "reason"]) == \
        rows_of(audits.quarantine_exam_lines(spark, small_tables), ["file_name", "line_no", "reason"])
