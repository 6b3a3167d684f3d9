"""Reference SQL (DuckDB dialect) that parses the export lines.

The reports' reference queries start from these common table expressions;
they restate the readers' rules independently of the Spark code: split at
every delimiter, drop trailing empty fields (a line of only delimiters has
none), and accept a count only when it is ``[+-]?[0-9]+`` and fits 32 bits.
Lists are 1-based in DuckDB, so field ``i`` of the layouts is ``f[i + 1]``.
"""

from __future__ import annotations


def _split(delimiter_sql: str) -> str:
    return (f"CASE WHEN line <> '' AND rtrim(line, {delimiter_sql}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim(line, {delimiter_sql}), {delimiter_sql}) END")


def _count(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


# Current class export, parsed: one row per line.
CLASS_ROWS_CTE = f"""
class_rows AS (
  SELECT file_name, line_no, line, landed_at, len(f) AS n_fields,
         f[4] AS semester, f[5] AS department, f[6] AS room, f[7] AS days,
         f[8] AS time_slot, f[9] AS course_name,
         {_count('f[10]')} AS enrolled,
         {_count('f[11]')} AS capacity
  FROM (SELECT *, {_split("','")} AS f FROM section_lines)
)"""

# Legacy class export, parsed: one row per line.
LEGACY_ROWS_CTE = f"""
legacy_rows AS (
  SELECT file_name, line_no, line, landed_at, len(f) AS n_fields,
         f[2] AS semester, f[3] AS room,
         {_count('f[8]')} AS enrolled,
         {_count('f[9]')} AS capacity
  FROM (SELECT *, {_split("','")} AS f FROM legacy_section_lines)
)"""

# Field list of an exam export line.
EXAM_SPLIT = _split('chr(9)')

# Exam export, parsed: one row per line.
EXAM_ROWS_CTE = f"""
exam_rows AS (
  SELECT file_name, line_no, line, landed_at, len(f) AS n_fields,
         f[1] AS term, f[5] AS hall, f[8] AS start_time
  FROM (SELECT *, {_split('chr(9)')} AS f FROM exam_lines)
)"""

# Removes characters U+0000 to U+0020 at both ends of a value.
TRIM_CONTROL = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# Accepted exam rows with trimmed hall and start time.
ACCEPTED_EXAMS_CTE = f"""
trimmed_exams AS (
  SELECT term, {TRIM_CONTROL.format('hall')} AS hall,
         {TRIM_CONTROL.format('start_time')} AS start_time
  FROM exam_rows
  WHERE n_fields BETWEEN 8 AND 13
    AND NOT (term = '' OR contains(term, 'TERM') OR contains(term, '----'))
)"""

# Whether a room is exactly '<building> <number>' without 'Arr'.
ASSIGNED_ROOM = ("(NOT contains({0}, 'Arr') AND len(string_split(rtrim({0}, ' '), ' ')) = 2)")

# Substring placeholder tests.
INSIDE_BUILDING_PLACEHOLDER = ("(contains('Unknown', {0}) OR contains('UNKWN', {0}) "
                               "OR contains('Arr', {0}))")
INSIDE_SCHEDULE_PLACEHOLDER = ("(contains('Unknown', {0}) OR contains('UNKWN', {0}) "
                               "OR contains('Arr', {0}) OR contains('ARR', {0}))")

# Weekday name of a meeting-day letter.
WEEKDAY_CASE = ("CASE {0} WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' "
                "WHEN 'W' THEN 'Wednesday' WHEN 'R' THEN 'Thursday' ELSE 'Friday' END")

# Demand label from truncated averages e and c.
DEMAND_CASE = """CASE
    WHEN {e} >= {c} OR {c} < 0 OR ({c} - {e}) * 100 < 10 * {c} THEN 'High Demand'
    WHEN ({c} - {e}) * 100 < 25 * {c} THEN 'Above Average Demand'
    WHEN ({c} - {e}) * 100 < 40 * {c} THEN 'Average Demand'
    WHEN ({c} - {e}) * 100 < 70 * {c} THEN 'Below Average Demand'
    ELSE 'No Demand' END"""
