"""Enrollment per building and semester, from the legacy export or the extract.

Plan: scan ``line`` -> split -> filter -> partial sum -> one hash exchange on
(building, semester) -> final sum. The building is the room's first word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.operators.aggregates import building_semester_totals
from schedlens.operators.cleaning import (
    EXACT,
    SUBSTRING,
    drop_unknown_buildings,
    keep_field_count,
    keep_non_null,
    keep_valid_counts,
)
from schedlens.operators.projections import with_building, with_building_semester_label
from schedlens.functions.text import year_of_semester
from schedlens.plans.export_lines_sql import CLASS_ROWS_CTE, INSIDE_BUILDING_PLACEHOLDER, LEGACY_ROWS_CTE
from schedlens.plans.inputs import class_rows, legacy_rows, section_rows
from schedlens.sources.layouts import CLASS_SCHEDULE, CLASS_SCHEDULE_V1


def accepted_legacy_enrollment(legacy: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Legacy lines with 8 or 9 fields, a valid enrollment and a real building."""
    return (legacy.transform(keep_field_count, CLASS_SCHEDULE_V1.width - 1, CLASS_SCHEDULE_V1.width)
                  .transform(keep_valid_counts, ("enrolled",))
                  .transform(with_building)
                  .transform(drop_unknown_buildings, match))


def build_enrollment_report_lines(totals: DataFrame) -> DataFrame:
    """Dashboard lines ``<building>_<semester><TAB><total>``."""
    labelled = with_building_semester_label(totals)
    return labelled.select(
        F.concat(F.col("label"), F.lit("\t"), F.col("total_enrolled").cast("string")).alias("line"))


def building_semester_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students enrolled per building and semester from the legacy export.

    A building found inside a placeholder (``Unknown``, ``UNKWN``, ``Arr``) is
    dropped (the default substring rule): that includes the empty building and
    single letters such as ``K``, but not ``ARR``.
    """
    return building_semester_totals(accepted_legacy_enrollment(legacy_rows(spark, tables_dir)))


def building_semester_enrollment_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``building_semester_enrollment``, dropping only empty buildings and
    whole placeholders."""
    return building_semester_totals(accepted_legacy_enrollment(legacy_rows(spark, tables_dir), EXACT))


def building_semester_enrollment_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students enrolled per building and semester from the typed extract."""
    rows = (section_rows(spark, tables_dir)
            .transform(keep_non_null, ("semester", "room", "enrolled"))
            .transform(with_building)
            .transform(drop_unknown_buildings, SUBSTRING))
    return building_semester_totals(rows)


def enrollment_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy enrollment report as the dashboard's text lines."""
    return build_enrollment_report_lines(building_semester_enrollment(spark, tables_dir))


def build_enrollment_history(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Students and seats per building and year, with the change over ten years.

    A year that the current export knows comes from it alone, the others from the
    legacy export. Both are aggregated first; the windows see one row per building
    and year.
    """
    def totals(rows: DataFrame, fewest: int, most: int, is_current: bool) -> DataFrame:
        return (rows.transform(keep_field_count, fewest, most)
                    .transform(keep_valid_counts, ("enrolled",))
                    .withColumn("year", year_of_semester(F.col("semester")))
                    .where(F.col("year").rlike(r"^[0-9]{4}\z"))
                    .transform(with_building)
                    .select("building", "year", F.lit(is_current).alias("is_current"), "enrolled", F.coalesce("capacity", F.lit(0)).alias("capacity")))

    lines = totals(legacy, CLASS_SCHEDULE_V1.width - 1, CLASS_SCHEDULE_V1.width, False).union(
        totals(current, CLASS_SCHEDULE.width, CLASS_SCHEDULE.width, True))
    sums = lines.groupBy("building", "year", "is_current").agg(
        F.sum("enrolled").alias("total_enrolled"), F.sum("capacity").alias("total_capacity"))
    chosen = (sums.withColumn("known", F.max("is_current").over(Window.partitionBy("year")))
                  .where(F.col("is_current") == F.col("known"))
                  .transform(drop_unknown_buildings, SUBSTRING))
    decade_before = Window.partitionBy("building").orderBy(F.col("year").cast("int")).rangeBetween(-10, -10)
    change = lambda column: F.col(column) - F.first(column).over(decade_before)
    return chosen.select("building", "year", "total_enrolled", "total_capacity",
                         change("total_enrolled").alias("enrolled_change"), change("total_capacity").alias("capacity_change"))


def building_enrollment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment and seats of every building through the years of both class exports."""
    return build_enrollment_history(legacy_rows(spark, tables_dir), class_rows(spark, tables_dir))


_HISTORY_SELECT = """
  SELECT split_part(room, ' ', 1) AS building, string_split(rtrim(semester, ' '), ' ')[2] AS year, enrolled, coalesce(capacity, 0) AS capacity
  FROM {rows} WHERE n_fields BETWEEN {fewest} AND {most} AND enrolled IS NOT NULL
    AND regexp_full_match(string_split(rtrim(semester, ' '), ' ')[2], '[0-9]{{4}}')"""

BUILDING_ENROLLMENT_HISTORY_SQL = f"""
WITH {LEGACY_ROWS_CTE}, {CLASS_ROWS_CTE},
current_lines AS ({_HISTORY_SELECT.format(rows='class_rows', fewest=11, most=11)}),
legacy_lines AS ({_HISTORY_SELECT.format(rows='legacy_rows', fewest=8, most=9)}),
totals AS (
  SELECT building, year, CAST(sum(enrolled) AS BIGINT) AS total_enrolled, CAST(sum(capacity) AS BIGINT) AS total_capacity
  FROM (FROM current_lines UNION ALL FROM legacy_lines WHERE year NOT IN (SELECT year FROM current_lines))
  WHERE NOT {INSIDE_BUILDING_PLACEHOLDER.format('building')}
  GROUP BY ALL
)
SELECT t.building, t.year, t.total_enrolled, t.total_capacity,
       t.total_enrolled - b.total_enrolled AS enrolled_change, t.total_capacity - b.total_capacity AS capacity_change
FROM totals t LEFT JOIN totals b ON b.building = t.building AND CAST(b.year AS INTEGER) = CAST(t.year AS INTEGER) - 10"""

_ENROLLMENT_SELECT = """
SELECT building, semester, CAST(sum(enrolled) AS BIGINT) AS total_enrolled
FROM (SELECT semester, split_part(room, ' ', 1) AS building, enrolled FROM {source} WHERE {where})
WHERE {building_test}
GROUP BY building, semester"""

_LEGACY_WHERE = "n_fields BETWEEN 8 AND 9 AND enrolled IS NOT NULL"

BUILDING_SEMESTER_ENROLLMENT_SQL = f"""WITH {LEGACY_ROWS_CTE}
{_ENROLLMENT_SELECT.format(source='legacy_rows', where=_LEGACY_WHERE,
    building_test='NOT ' + INSIDE_BUILDING_PLACEHOLDER.format('building'))}"""

BUILDING_SEMESTER_ENROLLMENT_EXACT_SQL = f"""WITH {LEGACY_ROWS_CTE}
{_ENROLLMENT_SELECT.format(source='legacy_rows', where=_LEGACY_WHERE,
    building_test="building NOT IN ('', 'Unknown', 'UNKWN', 'Arr')")}"""

BUILDING_SEMESTER_ENROLLMENT_EXTRACT_SQL = _ENROLLMENT_SELECT.format(
    source='sections', where='semester IS NOT NULL AND room IS NOT NULL AND enrolled IS NOT NULL',
    building_test='NOT ' + INSIDE_BUILDING_PLACEHOLDER.format('building'))

ENROLLMENT_REPORT_LINES_SQL = f"""
SELECT building || '_' || semester || chr(9) || CAST(total_enrolled AS VARCHAR) AS line
FROM ({BUILDING_SEMESTER_ENROLLMENT_SQL})"""
