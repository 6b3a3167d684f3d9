"""Derived measures and labels of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Demand labels, from the fullest courses to the emptiest, with the share of
# empty seats (in percent) each label stays under.
DEMAND_BANDS = (
    ("High Demand", 10),
    ("Above Average Demand", 25),
    ("Average Demand", 40),
    ("Below Average Demand", 70),
)
NO_DEMAND = "No Demand"


def truncated_div(numerator: Column, denominator: Column) -> Column:
    """64-bit integer division truncated toward zero (Spark's ``div``)."""
    return F.call_function("div", numerator.cast("long"), denominator.cast("long"))


def demand_label(avg_enrolled: Column, avg_capacity: Column) -> Column:
    """Five-level demand label of a course from its truncated averages.

    With ``v = 100 * (c - e) / c`` the share of empty seats, the first band
    with ``v`` below its limit wins; a course at or over capacity, or with a
    negative capacity, is in high demand. ``v < t`` is tested as
    ``100 * (c - e) < t * c`` so no division is needed.
    """
    e, c = avg_enrolled, avg_capacity
    empty_share = (c - e) * 100
    first_label, first_limit = DEMAND_BANDS[0]
    label = F.when((e >= c) | (c < 0) | (empty_share < c * first_limit), F.lit(first_label))
    for name, limit in DEMAND_BANDS[1:]:
        label = label.when(empty_share < c * limit, F.lit(name))
    return label.otherwise(F.lit(NO_DEMAND))


def percent_vacant(total_enrolled: Column, total_capacity: Column) -> Column:
    """Seats left empty as a whole percentage of seats offered, truncated."""
    return truncated_div((total_capacity - total_enrolled) * 100, total_capacity).cast("int")
