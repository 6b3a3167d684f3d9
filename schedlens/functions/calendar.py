"""Weekdays, terms and years of the schedule exports."""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meeting-day letters of the class exports and the weekday each stands for
# (R is Thursday).
WEEKDAY_LETTERS = {
    "M": "Monday",
    "T": "Tuesday",
    "W": "Wednesday",
    "R": "Thursday",
    "F": "Friday",
}

# Terms of a calendar year in the order they run.
TERM_ORDER = ("Winter", "Spring", "Summer", "Fall")


def meeting_letters(days: Column) -> Column:
    """Every weekday letter in a day string, in order, repeats kept.

    Day strings are read letter by letter: ``M-F`` is Monday and Friday, not
    a range, ``TBA`` holds a Tuesday and other characters are ignored.
    """
    return F.regexp_extract_all(days, F.lit("[" + "".join(WEEKDAY_LETTERS) + "]"), 0)


def weekday_name(letter: Column) -> Column:
    """Weekday name of a meeting-day letter."""
    names = F.create_map(*[F.lit(x) for x in chain(*WEEKDAY_LETTERS.items())])
    return names[letter]


def explode_weekdays(df, days_col: str = "days", out_col: str = "weekday"):
    """One row per weekday letter in ``days``, named Monday to Friday."""
    return (df.withColumn("_letter", F.explode(meeting_letters(F.col(days_col))))
              .withColumn(out_col, weekday_name(F.col("_letter")))
              .drop("_letter"))


def year_start(year: Column) -> Column:
    """January 1 of a four-digit year from 0001 to 9999, else null."""
    valid = year.rlike(r"^[0-9]{4}\z") & (year != F.lit("0000"))
    return F.when(valid, F.make_date(year.try_cast("int"), F.lit(1), F.lit(1)))


def term_rank(term: Column) -> Column:
    """Position of a term within its year, 0 for Winter to 3 for Fall."""
    rank = None
    for i, name in enumerate(TERM_ORDER):
        rank = F.when(term == name, F.lit(i)) if rank is None else rank.when(term == name, F.lit(i))
    return rank


def semester_of_date(day: dt.date) -> str:
    """Semester label a calendar date falls in, e.g. ``Fall 2026``.

    January is Winter, February to May Spring, June to August Summer and
    September to December Fall.
    """
    term = ("Winter" if day.month == 1 else "Spring" if day.month <= 5
            else "Summer" if day.month <= 8 else "Fall")
    return f"{term} {day.year}"


def weekday_letter_of_date(day: dt.date) -> str | None:
    """Meeting-day letter of a calendar date, None on a weekend."""
    weekday = day.weekday()
    return list(WEEKDAY_LETTERS)[weekday] if weekday < 5 else None
