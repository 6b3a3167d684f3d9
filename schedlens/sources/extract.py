"""Reader of the typed registrar extract of class sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SECTION_COLUMNS = (
    "section_id", "reg_no", "course_code", "section", "semester", "department",
    "room", "days", "time_slot", "course_name", "enrolled", "capacity", "extracted_at",
)


def read_sections(spark: SparkSession, path: str) -> DataFrame:
    """The typed extract, one row per extracted section (exact repeats kept).

    Its columns match the class export's names, so reports written for the
    parsed export accept it once their per-report null rules are applied.
    Selecting the known columns makes a missing one fail at once, and extra
    columns are never read.
    """
    return spark.read.parquet(path).select(*SECTION_COLUMNS)
