"""Text rules of the schedule exports: placeholders, rooms, semesters, trimming.

All comparisons are case-sensitive and byte-wise; nothing is trimmed unless a
rule says so.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the registrar writes where a building is not known.
BUILDING_PLACEHOLDERS = ("Unknown", "UNKWN", "Arr")
# Placeholders written where meeting days or hours are not known.
SCHEDULE_PLACEHOLDERS = ("Unknown", "UNKWN", "Arr", "ARR")
# The exam export's marker for a hall that has not been assigned yet.
UNASSIGNED_HALL = "Arr Arr"
# Marker that a room has not been assigned, looked for anywhere in the room.
UNASSIGNED_ROOM_MARK = "Arr"

# Characters U+0000 to U+0020: the ASCII control characters and the space.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def is_inside_placeholder(value: Column, placeholders: Iterable[str]) -> Column:
    """True when the value occurs inside one of the placeholders.

    This is the reports' default test: it asks whether the value is
    a substring of a placeholder, so the empty value, ``K`` (inside
    ``UNKWN``) and, for day strings, ``W`` and ``R`` alone all match. Null
    stays null, so a filter on the negation drops it too.
    """
    tests = [F.lit(p).contains(value) for p in placeholders]
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def is_placeholder(value: Column, placeholders: Iterable[str]) -> Column:
    """True when the value is empty or exactly one of the placeholders."""
    return (value == F.lit("")) | value.isin(list(placeholders))


def first_word(value: Column) -> Column:
    """Text before the first space, or all of it when there is none."""
    return F.substring_index(value, " ", 1)


def space_parts(value: Column) -> Column:
    """Parts of the value split at each single space, trailing spaces removed."""
    return F.split(F.rtrim(value), " ")


def year_of_semester(semester: Column) -> Column:
    """Second word of a semester such as ``Fall 2021``; null when there is none."""
    return F.get(space_parts(semester), 1)


def is_assigned_room(room: Column) -> Column:
    """A real room: no ``Arr`` anywhere and exactly ``<building> <number>``."""
    return (~room.contains(UNASSIGNED_ROOM_MARK)) & (F.size(space_parts(room)) == 2)


def trim_control(value: Column) -> Column:
    """Strip characters U+0000 to U+0020 at both ends (not other white space)."""
    return F.btrim(value, F.lit(CONTROL_AND_SPACE))
