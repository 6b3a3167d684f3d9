"""Exam reports: counts per hall or building and start time, each building's
top slot, hall conflicts and halls too small for their exams.

Plan of the counts: scan -> split -> filter headers -> trim -> filter ->
partial count -> one exchange on (building, start_time) -> final count.
Buildings are counted straight from exam rows (the hall level is its own
table), so the building report needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.text import is_assigned_room, trim_control
from schedlens.operators.aggregates import building_slot_counts, hall_slot_counts as aggregate_halls
from schedlens.operators.cleaning import (
    EXACT,
    SUBSTRING,
    drop_exam_headers,
    drop_unassigned_halls,
    drop_untimed_exams,
    keep_field_count,
)
from schedlens.operators.projections import trim_exam_fields, with_building
from schedlens.operators.ranking import argmax_per_group
from schedlens.plans.export_lines_sql import ACCEPTED_EXAMS_CTE, EXAM_ROWS_CTE, EXAM_SPLIT, TRIM_CONTROL
from schedlens.plans.inputs import exam_lines, exam_rows, section_rows
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import EXAM_SCHEDULE, EXAM_SESSIONS


def accepted_exams(exams: DataFrame, match: str = SUBSTRING,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Exam lines with 8 to 13 fields, a real term, an assigned hall and a
    start time; hall and start time trimmed, building added. ``extra`` names
    further parsed columns to keep."""
    return (exams.transform(keep_field_count, 8, EXAM_SCHEDULE.width)
                 .transform(drop_exam_headers)
                 .select("hall", "start_time", *extra)
                 .transform(trim_exam_fields)
                 .transform(drop_unassigned_halls, match)
                 .transform(drop_untimed_exams)
                 .transform(with_building, "hall"))


def build_top_exam_slot(counts: DataFrame) -> DataFrame:
    """Per building, the start time used most often (ties: smallest start time)."""
    return argmax_per_group(counts, ["building"], "exam_count", "start_time") \
        .select("building", "start_time", "exam_count")


def hall_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of exams per hall and start time."""
    return aggregate_halls(accepted_exams(exam_rows(spark, tables_dir)))


def exam_slots_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of exams for every building and start time."""
    return building_slot_counts(accepted_exams(exam_rows(spark, tables_dir)))


def exam_slots_by_building_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``exam_slots_by_building``, dropping only empty halls and ``Arr Arr``."""
    return building_slot_counts(accepted_exams(exam_rows(spark, tables_dir), EXACT))


def top_exam_slot_per_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each building, its most used exam start time and that count."""
    return build_top_exam_slot(exam_slots_by_building(spark, tables_dir))


def build_exam_hall_conflicts(sessions: DataFrame) -> DataFrame:
    """Halls holding exams of two or more courses on the same date and start time.

    ``sessions`` is the exam export parsed with course, section and date.
    Accepted exam lines are those of the exam slot report; hall, date and
    start time are trimmed of characters U+0000 to U+0020. Sections of one
    course sharing a hall are a combined exam, not a conflict, and repeated
    lines are copies, so courses and sections are counted distinctly. A hall
    whose last word is ``arr`` in any case was never assigned and cannot clash.
    """
    kept = accepted_exams(sessions, extra=("course", "section", "exam_date")) \
        .where(F.lower(F.substring_index("hall", " ", -1)) != "arr") \
        .withColumn("exam_date", trim_control(F.col("exam_date")))
    slot = ["hall", "exam_date", "start_time"]
    # Partitioned once by hall slot, which serves all three aggregations:
    # distinct sessions, then sections per course, then courses per slot.
    # Only the last one, over one row per slot and course, takes the first
    # and last course name (a sort-based aggregate for strings).
    sessions_per_slot = kept.select(*slot, "course", "section").repartition(*slot).distinct()
    courses = sessions_per_slot.groupBy(*slot, "course").agg(F.count(F.lit(1)).alias("n_sections"))
    per_hall = courses.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.sum("n_sections").alias("n_sections"),
        F.min("course").alias("first_course"),
        F.max("course").alias("last_course"))
    return per_hall.where(F.col("n_courses") > 1)


def exam_hall_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam halls double-booked: two or more courses at one date and start time."""
    return build_exam_hall_conflicts(parse_export(exam_lines(spark, tables_dir), EXAM_SESSIONS))


def build_exam_seat_overflows(sessions: DataFrame, sections: DataFrame) -> DataFrame:
    """Halls with more students at one exam time than the largest class they hold.

    ``sessions`` is the exam export parsed with course, section, date and
    seats; accepted exam lines are those of the exam slot report, with a
    valid positive seat count. A hall's capacity is the largest positive
    capacity any section of the typed extract offered in that room (a real
    two-part room, trimmed of characters U+0000 to U+0020 like the halls).
    The seats of all sections that sit there at one date and time are added
    up. Halls that the extract does not know have no capacity to compare with
    and are left out.

    Both sides are aggregated before they meet: sessions are de-duplicated
    (repeated lines are copies) and rooms reduced to one row each, so the join
    compares one row per session with one row per room. It is a shuffle join
    on the hall; Spark broadcasts the room side only when its measured size is
    under the broadcast threshold, and adaptive execution splits a hall whose
    sessions form a skewed partition.
    """
    exams = (accepted_exams(sessions, extra=("course", "section", "exam_date", "seats"))
             .where(F.col("seats") > 0)
             .withColumn("exam_date", trim_control(F.col("exam_date")))
             .groupBy("hall", "exam_date", "start_time", "course", "section")
             .agg(F.max("seats").alias("seats"))
             .groupBy("hall", "exam_date", "start_time")
             .agg(F.count("*").alias("n_sections"), F.sum("seats").alias("seats")))
    rooms = (sections
             .where(F.col("capacity").isNotNull() & (F.col("capacity") > 0)
                    & is_assigned_room(F.col("room")))
             .groupBy(trim_control(F.col("room")).alias("hall"))
             .agg(F.max("capacity").alias("hall_capacity")))
    joined = exams.join(rooms, "hall", "inner")
    return joined.where(F.col("seats") > F.col("hall_capacity")).select(
        "hall", "exam_date", "start_time", "n_sections", "seats", "hall_capacity")


def exam_seat_overflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams seating more students than the largest class held in their hall."""
    return build_exam_seat_overflows(
        parse_export(exam_lines(spark, tables_dir), EXAM_SESSIONS), section_rows(spark, tables_dir))


def build_proctor_exam_load(sessions: DataFrame) -> DataFrame:
    """Exams per term and proctor: sessions, exam days and the busiest day.

    ``sessions`` is the exam export parsed with course, section, date and
    proctor; accepted exam lines are those of the exam slot report that name a
    proctor (trimmed of characters U+0000 to U+0020, not empty). Repeated
    lines are copies, so sessions (date, start time, hall, course, section)
    count once. The rows are partitioned once by term and proctor, which serves all
    three aggregations: sessions, then exams per proctor and day, then per proctor.
    """
    kept = (accepted_exams(sessions, extra=("term", "course", "section", "exam_date", "proctor"))
            .withColumn("proctor", trim_control(F.col("proctor")))
            .withColumn("exam_date", trim_control(F.col("exam_date")))
            .where(F.col("proctor").isNotNull() & (F.col("proctor") != F.lit(""))))
    distinct_sessions = kept.select("term", "proctor", "exam_date", "start_time", "hall",
                                    "course", "section").repartition("term", "proctor").distinct()
    per_day = distinct_sessions.groupBy("term", "proctor", "exam_date").agg(
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("term", "proctor").agg(
        F.sum("n").alias("n_exams"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("n").alias("busiest_day_exams"))


def proctor_exam_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many exams each proctor invigilates per term, and on how many days."""
    return build_proctor_exam_load(parse_export(exam_lines(spark, tables_dir), EXAM_SESSIONS))


def build_campus_exam_slots(sessions: DataFrame) -> DataFrame:
    """Exam lines per campus and start time, for staffing each campus.

    Accepted exam lines are those of the exam slot report; the campus is
    trimmed of characters U+0000 to U+0020 (an empty campus is its own group).
    Only lines with exactly 12 tabs count: others are cut off, or a tab inside
    a field has moved the campus. Repeated lines count, as in the slot report.
    """
    whole = sessions.where(F.regexp_count("line", F.lit("\t")) == 12)
    kept = (accepted_exams(whole, extra=("campus",))
            .withColumn("campus", trim_control(F.col("campus")))
            .where(F.col("campus").isNotNull()))
    return kept.groupBy("campus", "start_time").agg(F.count(F.lit(1)).alias("exam_count"))


def campus_exam_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams per campus and start time."""
    return build_campus_exam_slots(parse_export(exam_lines(spark, tables_dir), EXAM_SESSIONS, keep=("line",)))


def build_exam_day_spread(exams: DataFrame) -> DataFrame:
    """Per term and course, on how many dates and in how many halls its exams are.

    ``exams`` is the typed exam schedule. Terms, courses and halls are trimmed
    of characters U+0000 to U+0020. An exam without a date or an assigned hall
    (empty, or ending in ``arr`` in any case) adds none, but its course is
    listed. Dates are in UTC. A course has few dates and halls in a term, so
    both sets stay small.
    """
    date = F.to_date(F.to_utc_timestamp("starts_at", F.current_timezone()))
    hall = trim_control(F.col("hall"))
    assigned = (hall != "") & (F.lower(F.substring_index(hall, " ", -1)) != "arr")
    return (exams.groupBy(trim_control(F.col("term")).alias("term"), trim_control(F.col("course")).alias("course"))
                 .agg(F.size(F.collect_set(date)).cast("long").alias("n_dates"),
                      F.size(F.collect_set(F.when(assigned, hall))).cast("long").alias("n_halls")))


def exam_day_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses whose sections sit one exam on several days or in several halls."""
    return build_exam_day_spread(spark.read.parquet(f"{tables_dir}/exams.parquet"))


EXAM_DAY_SPREAD_SQL = f"""
SELECT {TRIM_CONTROL.format('term')} AS term, {TRIM_CONTROL.format('course')} AS course,
       CAST(count(DISTINCT CAST(starts_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS n_dates,
       CAST(count(DISTINCT CASE WHEN {TRIM_CONTROL.format('hall')} <> ''
                                 AND lower(split_part({TRIM_CONTROL.format('hall')}, ' ', -1)) <> 'arr'
                            THEN {TRIM_CONTROL.format('hall')} END) AS BIGINT) AS n_halls
FROM exams GROUP BY 1, 2"""


def _accepted(hall_test: str) -> str:
    return f"""WITH {EXAM_ROWS_CTE},
{ACCEPTED_EXAMS_CTE},
kept_exams AS (
  SELECT hall, split_part(hall, ' ', 1) AS building, start_time FROM trimmed_exams
  WHERE NOT ({hall_test}) AND start_time <> ''
)"""


_SUBSTRING_HALL = "contains('Arr Arr', hall)"
_EXACT_HALL = "hall IN ('', 'Arr Arr')"

_BUILDING_COUNTS = """
SELECT building, start_time, CAST(count(*) AS BIGINT) AS exam_count
FROM kept_exams GROUP BY building, start_time"""

HALL_SLOT_COUNTS_SQL = f"""{_accepted(_SUBSTRING_HALL)}
SELECT hall, start_time, CAST(count(*) AS BIGINT) AS exam_count
FROM kept_exams GROUP BY hall, start_time"""

EXAM_SLOTS_BY_BUILDING_SQL = f"""{_accepted(_SUBSTRING_HALL)}
{_BUILDING_COUNTS}"""

EXAM_SLOTS_BY_BUILDING_EXACT_SQL = f"""{_accepted(_EXACT_HALL)}
{_BUILDING_COUNTS}"""

TOP_EXAM_SLOT_PER_BUILDING_SQL = f"""
SELECT building, start_time, exam_count FROM (
  SELECT *, row_number() OVER (PARTITION BY building ORDER BY exam_count DESC, start_time) AS rn
  FROM ({EXAM_SLOTS_BY_BUILDING_SQL}))
WHERE rn = 1"""

EXAM_HALL_CONFLICTS_SQL = f"""
WITH sessions AS (
  SELECT f[1] AS term, f[2] AS course, f[3] AS section,
         {TRIM_CONTROL.format('f[5]')} AS hall, {TRIM_CONTROL.format('f[6]')} AS exam_date,
         {TRIM_CONTROL.format('f[8]')} AS start_time, len(f) AS n_fields
  FROM (SELECT {EXAM_SPLIT} AS f FROM exam_lines)
)
SELECT hall, exam_date, start_time,
       CAST(count(DISTINCT course) AS BIGINT) AS n_courses,
       CAST(count(DISTINCT (course, section)) AS BIGINT) AS n_sections,
       min(course) AS first_course, max(course) AS last_course
FROM sessions
WHERE n_fields BETWEEN 8 AND 13
  AND NOT (term = '' OR contains(term, 'TERM') OR contains(term, '----'))
  AND NOT contains('Arr Arr', hall) AND start_time <> '' AND lower(split_part(hall, ' ', -1)) <> 'arr'
GROUP BY hall, exam_date, start_time
HAVING count(DISTINCT course) > 1"""

EXAM_SEAT_OVERFLOWS_SQL = f"""
WITH sessions AS (
  SELECT f[1] AS term, f[2] AS course, f[3] AS section,
         {TRIM_CONTROL.format('f[5]')} AS hall, {TRIM_CONTROL.format('f[6]')} AS exam_date,
         {TRIM_CONTROL.format('f[8]')} AS start_time, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS seats
  FROM (SELECT {EXAM_SPLIT} AS f FROM exam_lines)
), exams AS (
  SELECT hall, exam_date, start_time, course, section, max(seats) AS seats
  FROM sessions
  WHERE n_fields BETWEEN 8 AND 13
    AND NOT (term = '' OR contains(term, 'TERM') OR contains(term, '----'))
    AND NOT contains('Arr Arr', hall) AND start_time <> '' AND seats > 0
  GROUP BY ALL
), times AS (
  SELECT hall, exam_date, start_time, CAST(count(*) AS BIGINT) AS n_sections, CAST(sum(seats) AS BIGINT) AS seats
  FROM exams GROUP BY ALL
), rooms AS (
  SELECT {TRIM_CONTROL.format('room')} AS hall, max(capacity) AS hall_capacity
  FROM sections
  WHERE capacity > 0 AND room IS NOT NULL AND NOT contains(room, 'Arr')
    AND len(string_split(rtrim(room, ' '), ' ')) = 2
  GROUP BY ALL
)
SELECT hall, exam_date, start_time, n_sections, seats, hall_capacity
FROM times JOIN rooms USING (hall)
WHERE seats > hall_capacity"""

_SESSION_FIELDS = f"""
  SELECT f[1] AS term, f[2] AS course, f[3] AS section,
         {TRIM_CONTROL.format('f[5]')} AS hall, {TRIM_CONTROL.format('f[6]')} AS exam_date,
         {TRIM_CONTROL.format('f[8]')} AS start_time, {TRIM_CONTROL.format('f[10]')} AS proctor,
         {TRIM_CONTROL.format('f[12]')} AS campus, len(f) AS n_fields, n_tabs
  FROM (SELECT {EXAM_SPLIT} AS f, len(line) - len(replace(line, chr(9), '')) AS n_tabs FROM exam_lines)"""

_KEPT_SESSIONS = """n_fields BETWEEN 8 AND 13
    AND NOT (term = '' OR contains(term, 'TERM') OR contains(term, '----'))
    AND NOT contains('Arr Arr', hall) AND start_time <> ''"""

PROCTOR_EXAM_LOAD_SQL = f"""
WITH sessions AS ({_SESSION_FIELDS}
), per_day AS (
  SELECT term, proctor, exam_date,
         count(DISTINCT (exam_date, start_time, hall, course, section)) AS n
  FROM sessions
  WHERE {_KEPT_SESSIONS} AND proctor IS NOT NULL AND proctor <> ''
  GROUP BY term, proctor, exam_date
)
SELECT term, proctor, CAST(sum(n) AS BIGINT) AS n_exams, CAST(count(*) AS BIGINT) AS n_days,
       CAST(max(n) AS BIGINT) AS busiest_day_exams
FROM per_day GROUP BY term, proctor"""

CAMPUS_EXAM_SLOTS_SQL = f"""
WITH sessions AS ({_SESSION_FIELDS})
SELECT campus, start_time, CAST(count(*) AS BIGINT) AS exam_count
FROM sessions
WHERE {_KEPT_SESSIONS} AND campus IS NOT NULL AND n_tabs = 12
GROUP BY campus, start_time"""
