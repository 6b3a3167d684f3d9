"""Writers for the dashboard's text files.

Reports are written as headerless, unquoted, tab-separated lines ordered by
their key, and a write never replaces an existing folder. Spark's CSV writer
is not used because it trims and quotes values by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "MM-dd-yyyy"


def render_tsv(df: DataFrame, date_format: str = DATE_FORMAT) -> Column:
    """One tab-separated text value per row; a null becomes an empty field."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, date_format)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws("\t", *parts)


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows ordered by their key columns as text, in binary string order."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def write_report(df: DataFrame, path: str, keys: Sequence[str],
                 date_format: str = DATE_FORMAT) -> None:
    """Write a report as headerless TSV ordered by ``keys``.

    Fails if ``path`` already exists. The sort is a range-partitioned global
    sort, so the part files concatenate in key order.
    """
    ordered = order_report(df, keys)
    ordered.select(render_tsv(df, date_format).alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, order_by: Sequence[str] = ("line",),
                line_col: str = "line") -> None:
    """Write an already rendered text column, ordered, failing if ``path`` exists."""
    order_report(df, order_by).select(F.col(line_col).alias("value")) \
        .write.mode("errorifexists").text(path)
