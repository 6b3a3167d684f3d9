"""Readers of the raw delimited exports.

An export arrives either as text files (one record per line) or as a lines
table in Parquet with ``file_name, line_no, line, landed_at``. Both become
the same typed table: the named columns of a layout plus ``n_fields``. Nothing
is dropped here; each report applies its own acceptance rules, because the
rules differ between reports.

Spark's CSV reader is deliberately not used: it honours quotes, turns empty
fields into nulls and, in its malformed-row modes, keeps different rows
depending on the columns selected. The exports have no quoting at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.fields import field_at, field_count, parse_count, split_fields
from schedlens.sources.layouts import (
    CLASS_SCHEDULE,
    CLASS_SCHEDULE_V1,
    EXAM_SCHEDULE,
    ExportLayout,
)

def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A lines table stored as Parquet: ``file_name, line_no, line, landed_at``."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export text files as a lines table.

    ``file_name`` and ``landed_at`` come from the file's metadata (its path
    and modification time). Text input carries no line numbers without a
    sequential pass over each file, so ``line_no`` is null; the reports never
    need it.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def parse_export(lines: DataFrame, layout: ExportLayout,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line by the layout into ``n_fields`` and the layout's columns.

    Text columns hold the field exactly as written (null when the line is too
    short). Count columns hold the value only when it is a strict 32-bit
    integer, else null. ``keep`` names line-table columns to carry along.
    """
    fields = split_fields(F.col("line"), layout.delimiter)
    # The field array comes out of a one-element explode, which the optimizer
    # does not see through: otherwise it pushes each report's filter below
    # this projection, substituting the split into every condition, and the
    # line would be split once per condition instead of once per row. The
    # generator stays inside the scan's code-generated stage.
    staged = lines.select(*keep, F.explode(F.array(fields)).alias("_fields"))
    columns = [F.col(k) for k in keep]
    columns.append(field_count(F.col("_fields")).alias("n_fields"))
    positions = {**layout.text_fields, **layout.count_fields}
    for name in layout.columns:
        value = field_at(F.col("_fields"), positions[name])
        if name in layout.count_fields:
            value = parse_count(value)
        columns.append(value.alias(name))
    return staged.select(*columns)


def read_class_schedule(spark: SparkSession, path: str, fmt: str = "parquet",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """The 11-field class export as a typed table (nothing dropped).

    ``keep`` names line-table columns to carry along (``file_name``,
    ``line_no``, ``line``, ``landed_at``).
    """
    return parse_export(_lines(spark, path, fmt), CLASS_SCHEDULE, keep=keep)


def read_class_schedule_v1(spark: SparkSession, path: str, fmt: str = "parquet",
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """The legacy 9-field class export as a typed table (nothing dropped).

    ``keep`` names line-table columns to carry along (``file_name``,
    ``line_no``, ``line``, ``landed_at``).
    """
    return parse_export(_lines(spark, path, fmt), CLASS_SCHEDULE_V1, keep=keep)


def read_exam_schedule(spark: SparkSession, path: str, fmt: str = "parquet",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """The tab-separated exam export as a typed table (nothing dropped).

    ``keep`` names line-table columns to carry along (``file_name``,
    ``line_no``, ``line``, ``landed_at``).
    """
    return parse_export(_lines(spark, path, fmt), EXAM_SCHEDULE, keep=keep)


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return read_lines_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown export format {fmt!r}; use 'parquet' or 'text'")
