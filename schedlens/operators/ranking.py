"""Top-1 per group.

``row_number() = 1`` over a window lets Spark insert a group limit on both
sides of the window's shuffle, so each task ships at most one candidate per
group. The window only ever sees aggregated rows (one per distinct key), never
raw lines, so even the largest group is bounded by its number of distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order``.

    ``order`` must end in a column that is unique within a group, so ties are
    settled deterministically whatever the partitioning.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def argmax_per_group(df: DataFrame, group_cols: Sequence[str], metric: str, tie_break: str) -> DataFrame:
    """Row with the largest ``metric`` per group; ties go to the smallest ``tie_break``."""
    return top_per_group(df, group_cols, [F.col(metric).desc(), F.col(tie_break).asc()])


def argmin_per_group(df: DataFrame, group_cols: Sequence[str], metric: str, tie_break: str) -> DataFrame:
    """Row with the smallest ``metric`` per group; ties go to the smallest ``tie_break``."""
    return top_per_group(df, group_cols, [F.col(metric).asc(), F.col(tie_break).asc()])
