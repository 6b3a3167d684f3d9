"""Audits of the exports and the extract: rejected rows, quarantine, files.

Each rejected-row audit tags every row with the first acceptance rule it
fails (or ``kept``), so the kept and quarantined rows add up to the input.
The summary is a grouped count over a handful of reasons: partial
aggregation collapses it to a few rows per task before the shuffle. The
quarantine is the tagged rows themselves, a narrow filter written out
without any shuffle. The file audits (per-file acceptance, re-exported
lines, late deliveries) group by file or line with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.text import (
    UNASSIGNED_HALL,
    is_assigned_room,
    is_inside_placeholder,
    trim_control,
)
from schedlens.operators.cleaning import first_failed_rule, is_exam_header, rejected_row_summary
from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE, EXAM_ROWS_CTE, LEGACY_ROWS_CTE, TRIM_CONTROL
from schedlens.plans.inputs import class_lines, exam_lines, legacy_lines, section_rows
from schedlens.sources.exports import parse_export
from schedlens.sources.layouts import CLASS_SCHEDULE, CLASS_SCHEDULE_V1, EXAM_SCHEDULE

KEPT = "kept"
_LINE_KEEP = ("file_name", "line_no", "line", "landed_at")
_QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def _not_between(col: str, lo: int, hi: int):
    return ~F.col(col).between(lo, hi)


def tag_class_lines(lines: DataFrame) -> DataFrame:
    """Class lines tagged by the demand and vacancy reports' acceptance:
    11 fields, then a valid enrollment, then a valid capacity."""
    parsed = parse_export(lines, CLASS_SCHEDULE, keep=_LINE_KEEP)
    return parsed.withColumn("reason", first_failed_rule([
        ("field_count", F.col("n_fields") != CLASS_SCHEDULE.width),
        ("enrolled", F.col("enrolled").isNull()),
        ("capacity", F.col("capacity").isNull()),
    ]))


def tag_legacy_lines(lines: DataFrame) -> DataFrame:
    """Legacy lines tagged by the enrollment report's acceptance."""
    parsed = parse_export(lines, CLASS_SCHEDULE_V1, keep=_LINE_KEEP)
    return parsed.withColumn("reason", first_failed_rule([
        ("field_count", _not_between("n_fields", CLASS_SCHEDULE_V1.width - 1, CLASS_SCHEDULE_V1.width)),
        ("enrolled", F.col("enrolled").isNull()),
    ]))


def tag_exam_lines(lines: DataFrame) -> DataFrame:
    """Exam lines tagged by the exam slot report's acceptance."""
    parsed = parse_export(lines, EXAM_SCHEDULE, keep=_LINE_KEEP)
    hall = trim_control(F.col("hall"))
    start = trim_control(F.col("start_time"))
    return parsed.withColumn("reason", first_failed_rule([
        ("field_count", _not_between("n_fields", 8, EXAM_SCHEDULE.width)),
        ("header", is_exam_header(F.col("term"))),
        ("unassigned_hall", is_inside_placeholder(hall, (UNASSIGNED_HALL,))),
        ("no_start_time", start == F.lit("")),
    ]))


def tag_extract_rows(sections: DataFrame) -> DataFrame:
    """Extract rows tagged by the vacancy report's acceptance."""
    return sections.withColumn("reason", first_failed_rule([
        ("null_value", F.col("room").isNull() | F.col("enrolled").isNull()
         | F.col("capacity").isNull()),
        ("zero_capacity", F.col("capacity") == 0),
        ("negative_count", (F.col("enrolled") < 0) | (F.col("capacity") < 0)),
        ("unassigned_room", ~is_assigned_room(F.col("room"))),
    ]))


def quarantine(tagged: DataFrame, columns=_QUARANTINE_COLUMNS) -> DataFrame:
    """The rows not kept, with their reason."""
    return tagged.where(F.col("reason") != F.lit(KEPT)).select(*columns)


def write_quarantine(tagged: DataFrame, path: str, columns=_QUARANTINE_COLUMNS) -> None:
    """Store the rows not kept as Parquet, partitioned by reason; fails if ``path`` exists."""
    quarantine(tagged, columns).write.mode("errorifexists").partitionBy("reason").parquet(path)


def quarantine_class_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class lines the demand and vacancy reports reject, with the reason."""
    return quarantine(tag_class_lines(class_lines(spark, tables_dir)))


def quarantine_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy lines the enrollment report rejects, with the reason."""
    return quarantine(tag_legacy_lines(legacy_lines(spark, tables_dir)))


def quarantine_exam_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines the exam slot report rejects, with the reason."""
    return quarantine(tag_exam_lines(exam_lines(spark, tables_dir)))


def quarantine_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows the vacancy report rejects: ``section_id`` and reason."""
    return quarantine(tag_extract_rows(section_rows(spark, tables_dir)), ("section_id", "reason"))


def rejected_class_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class lines per first failed rule (``kept`` for those accepted)."""
    return rejected_row_summary(tag_class_lines(class_lines(spark, tables_dir)))


def rejected_legacy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy lines per first failed rule."""
    return rejected_row_summary(tag_legacy_lines(legacy_lines(spark, tables_dir)))


def rejected_exam_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines per first failed rule."""
    return rejected_row_summary(tag_exam_lines(exam_lines(spark, tables_dir)))


def rejected_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows per first failed rule."""
    return rejected_row_summary(tag_extract_rows(section_rows(spark, tables_dir)))


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, lines passing the 11-field acceptance, rejects,
    and when its lines landed (first and last)."""
    tagged = tag_class_lines(class_lines(spark, tables_dir))
    kept = F.when(F.col("reason") == F.lit(KEPT), F.lit(1)).otherwise(F.lit(0))
    per_file = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(kept).cast("long").alias("n_kept"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_file.select("file_name", "n_lines", "n_kept",
                           (F.col("n_lines") - F.col("n_kept")).alias("n_rejected"),
                           "first_landed_at", "last_landed_at")


def _summary(cte: str, source: str, reason_sql: str) -> str:
    return f"""WITH {cte}
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT {reason_sql} AS reason FROM {source})
GROUP BY reason"""


_CLASS_REASON = """CASE WHEN n_fields IS DISTINCT FROM 11 THEN 'field_count'
     WHEN enrolled IS NULL THEN 'enrolled'
     WHEN capacity IS NULL THEN 'capacity' ELSE 'kept' END"""

REJECTED_CLASS_ROWS_SQL = _summary(CLASS_ROWS_CTE, "class_rows", _CLASS_REASON)

REJECTED_LEGACY_ROWS_SQL = _summary(LEGACY_ROWS_CTE, "legacy_rows", """CASE
     WHEN NOT coalesce(n_fields BETWEEN 8 AND 9, false) THEN 'field_count'
     WHEN enrolled IS NULL THEN 'enrolled' ELSE 'kept' END""")

REJECTED_EXAM_ROWS_SQL = _summary(EXAM_ROWS_CTE, "exam_rows", f"""CASE
     WHEN NOT coalesce(n_fields BETWEEN 8 AND 13, false) THEN 'field_count'
     WHEN term = '' OR contains(term, 'TERM') OR contains(term, '----') THEN 'header'
     WHEN contains('Arr Arr', {TRIM_CONTROL.format('hall')}) THEN 'unassigned_hall'
     WHEN {TRIM_CONTROL.format('start_time')} = '' THEN 'no_start_time'
     ELSE 'kept' END""")

REJECTED_EXTRACT_ROWS_SQL = """
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE
    WHEN room IS NULL OR enrolled IS NULL OR capacity IS NULL THEN 'null_value'
    WHEN capacity = 0 THEN 'zero_capacity'
    WHEN enrolled < 0 OR capacity < 0 THEN 'negative_count'
    WHEN contains(room, 'Arr') OR len(string_split(rtrim(room, ' '), ' ')) <> 2 THEN 'unassigned_room'
    ELSE 'kept' END AS reason
  FROM sections)
GROUP BY reason"""

EXPORT_FILE_AUDIT_SQL = f"""WITH {CLASS_ROWS_CTE}
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(kept) AS BIGINT) AS n_kept,
       CAST(count(*) - sum(kept) AS BIGINT) AS n_rejected,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT file_name, landed_at,
             CASE WHEN ({_CLASS_REASON}) = 'kept' THEN 1 ELSE 0 END AS kept
      FROM class_rows)
GROUP BY file_name"""


def build_reexported_lines(tagged: DataFrame) -> DataFrame:
    """Accepted lines whose exact text occurs more than once, with the number
    of copies and of distinct files and when the copies landed.

    A re-exported file repeats lines that every report then counts again.
    Counting distinct files is a two-step aggregation (per line and file, then
    per line), both with partial aggregation, so a line repeated across many
    files is never gathered into one task.
    """
    kept = tagged.where(F.col("reason") == F.lit(KEPT))
    per_file = kept.groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    per_line = per_file.groupBy("line").agg(
        F.sum("copies").alias("n_copies"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"))
    return per_line.where(F.col("n_copies") > 1)


def reexported_class_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class lines accepted by the demand and vacancy reports that occur more
    than once: sections those reports count once per copy."""
    return build_reexported_lines(tag_class_lines(class_lines(spark, tables_dir)))


REEXPORTED_CLASS_LINES_SQL = f"""WITH {CLASS_ROWS_CTE}
SELECT line, CAST(count(*) AS BIGINT) AS n_copies, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM class_rows
WHERE ({_CLASS_REASON}) = 'kept'
GROUP BY line
HAVING count(*) > 1"""

_QUARANTINE_SQL = """WITH {cte}
SELECT file_name, line_no, line, reason
FROM (SELECT file_name, line_no, line, {reason} AS reason FROM {source})
WHERE reason <> 'kept'"""

QUARANTINED_CLASS_LINES_SQL = _QUARANTINE_SQL.format(
    cte=CLASS_ROWS_CTE, reason=_CLASS_REASON, source="class_rows")

QUARANTINED_LEGACY_LINES_SQL = _QUARANTINE_SQL.format(
    cte=LEGACY_ROWS_CTE, source="legacy_rows", reason="""CASE
     WHEN NOT coalesce(n_fields BETWEEN 8 AND 9, false) THEN 'field_count'
     WHEN enrolled IS NULL THEN 'enrolled' ELSE 'kept' END""")

QUARANTINED_EXAM_LINES_SQL = _QUARANTINE_SQL.format(
    cte=EXAM_ROWS_CTE, source="exam_rows", reason=f"""CASE
     WHEN NOT coalesce(n_fields BETWEEN 8 AND 13, false) THEN 'field_count'
     WHEN term = '' OR contains(term, 'TERM') OR contains(term, '----') THEN 'header'
     WHEN contains('Arr Arr', {TRIM_CONTROL.format('hall')}) THEN 'unassigned_hall'
     WHEN {TRIM_CONTROL.format('start_time')} = '' THEN 'no_start_time'
     ELSE 'kept' END""")

QUARANTINED_EXTRACT_ROWS_SQL = """
SELECT section_id, reason FROM (
  SELECT section_id, CASE
    WHEN room IS NULL OR enrolled IS NULL OR capacity IS NULL THEN 'null_value'
    WHEN capacity = 0 THEN 'zero_capacity'
    WHEN enrolled < 0 OR capacity < 0 THEN 'negative_count'
    WHEN contains(room, 'Arr') OR len(string_split(rtrim(room, ' '), ' ')) <> 2 THEN 'unassigned_room'
    ELSE 'kept' END AS reason
  FROM sections)
WHERE reason <> 'kept'"""


# A semester written exactly as '<Term> <four-digit year>'.
_WELL_FORMED_SEMESTER = r"^(Winter|Spring|Summer|Fall) [0-9]{4}\z"
DEFAULT_MIN_YEARS_LATE = 1


def build_late_export_files(parsed: DataFrame, min_years_late: int = DEFAULT_MIN_YEARS_LATE) -> DataFrame:
    """Export files that landed ``min_years_late`` or more calendar years after
    the semester they hold.

    ``parsed`` is a class export parsed with ``file_name`` and ``landed_at``.
    A file's semester is its predominant well-formed semester
    (``<Term> <yyyy>`` with the most lines; ties go to the smallest in binary
    order), since re-exported lines of other semesters also occur in files;
    files without one are left out. The landing year (of the file's first
    line) is its year in UTC, whatever the session time zone.

    Lines are first counted per file and semester (partial aggregation before
    the shuffle), then a window per file picks the semester; it only sees one
    row per file and distinct semester.
    """
    semester = F.when(F.col("semester").rlike(_WELL_FORMED_SEMESTER), F.col("semester"))
    per_semester = parsed.groupBy("file_name", semester.alias("file_semester")).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_landed_at"))
    w = Window.partitionBy("file_name")
    ranked = per_semester.select(
        "file_name", "file_semester",
        F.row_number().over(w.orderBy(F.col("file_semester").isNull(), F.col("n").desc(),
                                      F.col("file_semester"))).alias("_rank"),
        F.sum("n").over(w).alias("n_lines"),
        F.min("first_landed_at").over(w).alias("landed_at"))
    files = ranked.where((F.col("_rank") == 1) & F.col("file_semester").isNotNull())
    landed_year_utc = F.year(F.to_utc_timestamp(F.col("landed_at"), F.current_timezone()))
    late = files.withColumn(
        "years_late", landed_year_utc - F.substring("file_semester", -4, 4).cast("int"))
    return late.where(F.col("years_late") >= F.lit(min_years_late)).select(
        "file_name", F.col("file_semester").alias("semester"), "landed_at", "years_late", "n_lines")


def late_export_files(spark: SparkSession, tables_dir: str,
                      min_years_late: int = DEFAULT_MIN_YEARS_LATE) -> DataFrame:
    """Class export files delivered a year or more after their semester."""
    parsed = parse_export(class_lines(spark, tables_dir), CLASS_SCHEDULE, keep=("file_name", "landed_at"))
    return build_late_export_files(parsed, min_years_late)


LATE_EXPORT_FILES_SQL = f"""WITH {CLASS_ROWS_CTE},
per_semester AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(semester, '(Winter|Spring|Summer|Fall) [0-9]{{4}}')
              THEN semester END AS file_semester,
         count(*) AS n, min(landed_at) AS first_landed_at
  FROM class_rows GROUP BY ALL
), ranked AS (
  SELECT file_name, file_semester,
         row_number() OVER (PARTITION BY file_name
                            ORDER BY file_semester IS NULL, n DESC, file_semester) AS rn,
         CAST(sum(n) OVER (PARTITION BY file_name) AS BIGINT) AS n_lines,
         min(first_landed_at) OVER (PARTITION BY file_name) AS landed_at
  FROM per_semester
)
SELECT file_name, file_semester AS semester, landed_at,
       CAST(year(timezone('UTC', landed_at)) - CAST(right(file_semester, 4) AS INTEGER) AS INTEGER)
         AS years_late,
       n_lines
FROM ranked
WHERE rn = 1 AND file_semester IS NOT NULL
  AND year(timezone('UTC', landed_at)) - CAST(right(file_semester, 4) AS INTEGER)
      >= {DEFAULT_MIN_YEARS_LATE}"""
