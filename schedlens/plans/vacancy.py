"""Seats offered and left empty per room and building.

Each section counts with its enrollment capped at its capacity, so an
overbooked section cannot hide empty seats elsewhere. Plan: scan -> split
-> filter -> cap -> partial sums -> one exchange on the building (or room)
-> final sums -> ratio. Buildings are grouped directly from sections rather
than by re-aggregating rooms, which would add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.operators.aggregates import building_totals as aggregate_buildings
from schedlens.operators.aggregates import room_totals as aggregate_rooms
from schedlens.operators.cleaning import (
    drop_negative_counts,
    drop_zero_capacity,
    keep_assigned_rooms,
    keep_field_count,
    keep_non_null,
    keep_valid_counts,
)
from schedlens.operators.projections import (
    clamp_enrollment,
    with_building,
    with_percent_vacant,
    with_vacancy_label,
)
from schedlens.plans.export_lines_sql import ASSIGNED_ROOM, CLASS_ROWS_CTE
from schedlens.plans.inputs import class_rows, section_rows
from schedlens.sources.layouts import CLASS_SCHEDULE


def usable_room_sections(df: DataFrame) -> DataFrame:
    """Sections with seats offered, no negative count, in a real room; capped
    and tagged with their building."""
    return (df.transform(drop_zero_capacity)
              .transform(drop_negative_counts)
              .transform(keep_assigned_rooms)
              .transform(clamp_enrollment)
              .transform(with_building))


def accepted_room_usage(classes: DataFrame) -> DataFrame:
    """Class lines the vacancy report counts (11 fields, valid counts, ...)."""
    return (classes.transform(keep_field_count, CLASS_SCHEDULE.width)
                   .transform(keep_valid_counts, ("enrolled", "capacity"))
                   .transform(usable_room_sections))


def accepted_extract_room_usage(sections: DataFrame) -> DataFrame:
    """Extract rows the vacancy report counts."""
    return (sections.transform(keep_non_null, ("room", "enrolled", "capacity"))
                    .transform(usable_room_sections))


def build_building_vacancy(totals: DataFrame) -> DataFrame:
    """Share of offered seats left empty per building, 0 to 100."""
    return with_percent_vacant(totals).select("building", "percent_vacant")


def build_vacancy_report_lines(vacancy: DataFrame) -> DataFrame:
    """Dashboard lines ``<building><TAB><percent>%``, keyed by building."""
    labelled = with_vacancy_label(vacancy)
    return labelled.select(
        "building", F.concat(F.col("building"), F.lit("\t"), F.col("vacancy_label")).alias("line"))


def room_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats filled (capped) and seats offered per room as written."""
    return aggregate_rooms(accepted_room_usage(class_rows(spark, tables_dir)))


def building_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats filled (capped) and seats offered per building."""
    return aggregate_buildings(accepted_room_usage(class_rows(spark, tables_dir)))


def building_vacancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time share of offered seats left empty in each building."""
    return build_building_vacancy(building_totals(spark, tables_dir))


def building_vacancy_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building vacancy from the typed extract."""
    return build_building_vacancy(aggregate_buildings(
        accepted_extract_room_usage(section_rows(spark, tables_dir))))


def vacancy_report_lines_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vacancy report lines with their building, for export in building order."""
    return build_vacancy_report_lines(building_vacancy(spark, tables_dir))


def vacancy_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building vacancy report as the dashboard's text lines.

    Export with ``write_lines(vacancy_report_lines_by_building(...), path,
    order_by=("building",))`` to keep the lines in building order.
    """
    return vacancy_report_lines_by_building(spark, tables_dir).select("line")


_USAGE = """
usage AS (
  SELECT room, split_part(room, ' ', 1) AS building,
         least(enrolled, capacity) AS enrolled, capacity
  FROM {source}
  WHERE {where} AND capacity <> 0 AND enrolled >= 0 AND capacity >= 0 AND {room_test}
)"""

_CLASS_WHERE = "n_fields = 11 AND enrolled IS NOT NULL AND capacity IS NOT NULL"
_EXTRACT_WHERE = "room IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL"

_CLASS_USAGE = f"""WITH {CLASS_ROWS_CTE},
{_USAGE.format(source='class_rows', where=_CLASS_WHERE, room_test=ASSIGNED_ROOM.format('room'))}"""

ROOM_TOTALS_SQL = f"""{_CLASS_USAGE}
SELECT room, CAST(sum(enrolled) AS BIGINT) AS total_enrolled,
       CAST(sum(capacity) AS BIGINT) AS total_capacity
FROM usage GROUP BY room"""

BUILDING_TOTALS_SQL = f"""{_CLASS_USAGE}
SELECT building, CAST(sum(enrolled) AS BIGINT) AS total_enrolled,
       CAST(sum(capacity) AS BIGINT) AS total_capacity
FROM usage GROUP BY building"""

_VACANCY_SELECT = """
SELECT building, CAST((sum(capacity) - sum(enrolled)) * 100 // sum(capacity) AS INTEGER) AS percent_vacant
FROM usage GROUP BY building"""

BUILDING_VACANCY_SQL = f"""{_CLASS_USAGE}
{_VACANCY_SELECT}"""

BUILDING_VACANCY_EXTRACT_SQL = f"""WITH
{_USAGE.format(source='sections', where=_EXTRACT_WHERE, room_test=ASSIGNED_ROOM.format('room'))}
{_VACANCY_SELECT}"""

VACANCY_REPORT_LINES_SQL = f"""
SELECT building || chr(9) || CAST(percent_vacant AS VARCHAR) || '%' AS line
FROM ({BUILDING_VACANCY_SQL})"""
