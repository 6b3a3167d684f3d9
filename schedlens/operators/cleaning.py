"""Row filters of the reports' acceptance rules.

Each filter takes and returns a DataFrame, so reports chain them with
``DataFrame.transform``. They are plain ``where`` clauses: Catalyst fuses them
into one filter inside the scan's code-generated stage, and for typed Parquet
input the null and equality tests reach the scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedlens.functions.text import (
    BUILDING_PLACEHOLDERS,
    SCHEDULE_PLACEHOLDERS,
    UNASSIGNED_HALL,
    is_assigned_room,
    is_inside_placeholder,
    is_placeholder,
)

SUBSTRING = "substring"
EXACT = "exact"


def keep_field_count(df: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """Lines with ``lo`` to ``hi`` fields (exactly ``lo`` when ``hi`` is None)."""
    if hi is None or hi == lo:
        return df.where(F.col("n_fields") == lo)
    return df.where(F.col("n_fields").between(lo, hi))


def keep_non_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with a value in every named column (strict counts are null when invalid)."""
    cond = None
    for name in columns:
        test = F.col(name).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def keep_valid_counts(df: DataFrame, columns: Iterable[str] = ("enrolled", "capacity")) -> DataFrame:
    """Rows whose count columns parsed as strict 32-bit integers; headers fail."""
    return keep_non_null(df, columns)


def placeholder_test(value: Column, placeholders: Iterable[str], match: str) -> Column:
    """Whether a value counts as a placeholder under the chosen matching.

    ``substring`` (the default, kept so the published reports stay
    comparable over the years) treats any value found inside a placeholder as
    one, including the empty value and single letters such as ``W`` or ``R``;
    ``exact`` only the empty value and whole placeholders.
    """
    if match == SUBSTRING:
        return is_inside_placeholder(value, placeholders)
    if match == EXACT:
        return is_placeholder(value, placeholders)
    raise ValueError(f"match must be {SUBSTRING!r} or {EXACT!r}, not {match!r}")


def drop_unknown_buildings(df: DataFrame, match: str = SUBSTRING,
                           column: str = "building") -> DataFrame:
    """Drop rows whose building is a placeholder (``Unknown``, ``UNKWN``, ``Arr``)."""
    return df.where(~placeholder_test(F.col(column), BUILDING_PLACEHOLDERS, match))


def drop_unscheduled_classes(df: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Drop classes whose days or time slot is a placeholder.

    With the default substring matching, single-day Wednesday (``W``) and
    Thursday (``R``) classes are dropped too; ``exact`` keeps them.
    """
    unscheduled = (placeholder_test(F.col("days"), SCHEDULE_PLACEHOLDERS, match)
                   | placeholder_test(F.col("time_slot"), SCHEDULE_PLACEHOLDERS, match))
    return df.where(~unscheduled)


def drop_unassigned_halls(df: DataFrame, match: str = SUBSTRING,
                          column: str = "hall") -> DataFrame:
    """Drop exams whose (trimmed) hall is unassigned; ``<building> Arr`` stays.

    ``substring`` drops any hall found inside ``Arr Arr`` (so ``Arr`` and the
    empty hall), ``exact`` only the empty hall and ``Arr Arr`` itself.
    """
    return df.where(~placeholder_test(F.col(column), (UNASSIGNED_HALL,), match))


def keep_assigned_rooms(df: DataFrame, column: str = "room") -> DataFrame:
    """Rooms without ``Arr`` that are exactly ``<building> <number>``."""
    return df.where(is_assigned_room(F.col(column)))


def drop_zero_capacity(df: DataFrame) -> DataFrame:
    """Drop sections offering no seats (capacity 0)."""
    return df.where(F.col("capacity") != 0)


def drop_negative_counts(df: DataFrame) -> DataFrame:
    """Drop sections with a negative enrollment or capacity."""
    return df.where((F.col("enrolled") >= 0) & (F.col("capacity") >= 0))


def is_exam_header(term: Column) -> Column:
    """Header, ruler and blank-term lines of the exam export, wherever they sit."""
    return (term == F.lit("")) | term.contains("TERM") | term.contains("----")


def drop_exam_headers(df: DataFrame) -> DataFrame:
    """Drop header (``TERM``), ruler (``----``) and empty-term lines."""
    return df.where(~is_exam_header(F.col("term")))


def drop_untimed_exams(df: DataFrame) -> DataFrame:
    """Drop exams without a start time (after trimming)."""
    return df.where(F.col("start_time") != F.lit(""))


def keep_active_departments(df: DataFrame) -> DataFrame:
    """Named departments with a positive total; only these can top a year."""
    return df.where((F.col("total_enrolled") > 0) & (F.col("department") != F.lit("")))


def first_failed_rule(rules: list[tuple[str, Column]], kept: str = "kept") -> Column:
    """Name of the first rule a row fails, or ``kept``.

    ``rules`` pairs a reason with a condition that is true when the row fails
    it; a null condition counts as a failure, so no row slips through.
    """
    reason = None
    for name, failed in rules:
        test = F.coalesce(failed, F.lit(True))
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return reason.otherwise(F.lit(kept)) if reason is not None else F.lit(kept)


def rejected_row_summary(df: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Row count per reason; the counts add up to the input's rows."""
    return df.groupBy(reason_col).agg(F.count(F.lit(1)).alias("n_rows"))
