"""Column expressions that cut a raw export line into fields.

The exports are split at every delimiter with no quoting, and empty fields at
the end of a line are dropped: ``"a,,b,,"`` has three fields, an empty line has
one (the empty field) and a line made only of delimiters has none. Spark's
``split`` keeps trailing empty fields, so the delimiters at the end are
stripped first (``rtrim`` with a character set, no regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is plain ASCII digits with an optional sign and nothing around them.
# \z rather than $: in Spark's regular expressions $ also matches before a
# final line break, which would let "40\r" through.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, delimiter: str) -> Column:
    """Array of the line's fields, trailing empty fields dropped."""
    stripped = F.rtrim(line, F.lit(delimiter))
    only_delimiters = (stripped == F.lit("")) & (line != F.lit(""))
    return (F.when(only_delimiters, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _regex_literal(delimiter))))


def field_count(fields: Column) -> Column:
    """Number of fields left after the trailing empty ones are dropped."""
    return F.size(fields)


def field_at(fields: Column, position: int) -> Column:
    """Field at a zero-based position, null when the line is shorter."""
    return F.get(fields, position)


def parse_count(value: Column) -> Column:
    """A strict 32-bit count: the value when it is ``[+-]?[0-9]+`` and fits.

    Padding, decimals, digit separators, non-ASCII digits, overflow and any
    other text give null. ``try_cast`` alone would accept ``' 5'``.
    """
    return F.when(value.rlike(COUNT_PATTERN), value.try_cast("int"))


def _regex_literal(delimiter: str) -> str:
    special = set(r".$|()[]{}^?*+\\")
    return "".join("\\" + ch if ch in special else ch for ch in delimiter)
