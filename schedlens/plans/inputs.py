"""Typed inputs of the reports, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedlens.sources.exports import parse_export, read_lines_table
from schedlens.sources.extract import read_sections
from schedlens.sources.layouts import CLASS_SCHEDULE, CLASS_SCHEDULE_V1, EXAM_SCHEDULE
from schedlens.sources.tables import (
    EXAM_LINES,
    LEGACY_SECTION_LINES,
    SECTION_LINES,
    SECTIONS,
    table_path,
)


def class_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the current class export."""
    return read_lines_table(spark, table_path(tables_dir, SECTION_LINES))


def legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the legacy class export."""
    return read_lines_table(spark, table_path(tables_dir, LEGACY_SECTION_LINES))


def exam_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the exam export."""
    return read_lines_table(spark, table_path(tables_dir, EXAM_LINES))


def class_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current class export parsed by its 11-field layout."""
    return parse_export(class_lines(spark, tables_dir), CLASS_SCHEDULE)


def legacy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy class export parsed by its 9-field layout."""
    return parse_export(legacy_lines(spark, tables_dir), CLASS_SCHEDULE_V1)


def exam_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exam export parsed by its tab-separated layout."""
    return parse_export(exam_lines(spark, tables_dir), EXAM_SCHEDULE)


def section_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed registrar extract."""
    return read_sections(spark, table_path(tables_dir, SECTIONS))
