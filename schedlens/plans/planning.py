"""Room planning tables from the typed extract.

- ``rooms_over_capacity``: large rooms in use at a given weekday, hour band and
  semester (candidates when a big class needs a room at that time).
- ``building_semester_growth``: seats offered and filled per building and
  semester, with the change from the building's previous semester.
- ``rooms_free_on_date``: rooms with enough seats that no class occupies at a
  given hour of a given calendar date.
- ``room_double_bookings``: rooms holding two or more sections at the same
  semester, weekday and hour band.
- ``building_slot_utilization``: share of a building's rooms in use at each
  weekday and hour band of a semester.
- ``department_seat_fill``: seats offered and filled per department and
  semester.
- ``course_offering_trend``: each course's enrollment per semester and its
  change since the previous offering.
- ``overbooked_sections``: departments with sections enrolled well beyond
  capacity, per semester.

All work on aggregated rows, with one shuffle per aggregation and no joins.
Windows run only over aggregated rows and are bounded by the catalog: a
building's semesters, a course's offerings, a building's hour bands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.calendar import (
    TERM_ORDER,
    WEEKDAY_LETTERS,
    explode_weekdays,
    meeting_letters,
    semester_of_date,
    term_rank,
    weekday_letter_of_date,
    weekday_name,
)
from schedlens.functions.measures import truncated_div
from schedlens.functions.text import first_word, is_assigned_room, trim_control
from schedlens.operators.aggregates import seat_totals
from schedlens.operators.cleaning import drop_negative_counts, drop_zero_capacity, keep_non_null
from schedlens.operators.projections import clamp_enrollment, with_building
from schedlens.plans.inputs import section_rows

# Defaults of the over-capacity lookup: Tuesday 10 AM in Fall 2026, 50 seats.
DEFAULT_SEMESTER = "Fall 2026"
DEFAULT_WEEKDAY_LETTER = "T"
DEFAULT_TIME_SLOT = "10:00AM - 10:59AM"
DEFAULT_MIN_CAPACITY = 50

# Defaults of the free-room lookup: Tuesday 6 October 2026 at 10 AM, 50 seats.
DEFAULT_FREE_DATE = "2026-10-06"
DEFAULT_FREE_HOUR = 10

# Hour band of the exports, e.g. '8:00AM - 8:59AM' (case and spacing vary).
_SLOT_PATTERN = r"^\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*\z"


def build_rooms_over_capacity(sections: DataFrame, semester: str, weekday_letter: str,
                              time_slot: str, min_capacity: int) -> DataFrame:
    """Rooms with at least ``min_capacity`` seats used at the given time.

    A section matches when its semester and time slot equal the parameters,
    its day string holds the weekday letter anywhere (``TBA`` holds a
    Tuesday) and its room is a real two-part room.
    """
    if weekday_letter not in WEEKDAY_LETTERS:
        raise ValueError(f"weekday letter must be one of {''.join(WEEKDAY_LETTERS)}")
    matching = (sections
                .where((F.col("semester") == F.lit(semester))
                       & (F.col("time_slot") == F.lit(time_slot))
                       & F.col("days").contains(weekday_letter)
                       & (F.col("capacity") >= F.lit(min_capacity)))
                .where(is_assigned_room(F.col("room"))))
    return matching.groupBy("room").agg(F.max("capacity").alias("max_capacity"),
                                        F.count(F.lit(1)).alias("n_sections"))


def rooms_over_capacity(spark: SparkSession, tables_dir: str, semester: str = DEFAULT_SEMESTER,
                        weekday_letter: str = DEFAULT_WEEKDAY_LETTER,
                        time_slot: str = DEFAULT_TIME_SLOT,
                        min_capacity: int = DEFAULT_MIN_CAPACITY) -> DataFrame:
    """Rooms of at least ``min_capacity`` seats in use at a weekday, band and semester."""
    return build_rooms_over_capacity(section_rows(spark, tables_dir), semester, weekday_letter,
                                     time_slot, min_capacity)


def build_building_semester_growth(sections: DataFrame) -> DataFrame:
    """Seats offered and filled per building and semester, and their change
    from the building's latest earlier semester with usable sections."""
    term_pattern = r"^(" + "|".join(TERM_ORDER) + r") [0-9]{4}\z"
    usable = (sections.transform(keep_non_null, ("semester", "room", "enrolled", "capacity"))
                      .transform(drop_zero_capacity)
                      .transform(drop_negative_counts)
                      .where(is_assigned_room(F.col("room")))
                      .where(F.col("semester").rlike(term_pattern))
                      .transform(clamp_enrollment)
                      .transform(with_building))
    totals = seat_totals(usable, "building", "semester")
    ordered = totals.withColumn("_year", F.substring("semester", -4, 4).cast("int")) \
                    .withColumn("_term", term_rank(F.substring_index("semester", " ", 1)))
    w = Window.partitionBy("building").orderBy("_year", "_term")
    return ordered.select(
        "building", "semester", "total_capacity", "total_enrolled",
        (F.col("total_capacity") - F.lag("total_capacity").over(w)).alias("seat_change"),
        (F.col("total_enrolled") - F.lag("total_enrolled").over(w)).alias("enrollment_change"),
    )


def building_semester_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat and enrollment growth per building from semester to semester."""
    return build_building_semester_growth(section_rows(spark, tables_dir))


# Day strings that name no day, in upper case.
UNKNOWN_DAYS = ("UNKNOWN", "UNKWN", "ARR", "TBA")


def in_real_rooms(sections: DataFrame) -> DataFrame:
    """Sections in a room of their own, with the padding around its name removed.

    A room is a building and a number; ``arr`` in any case instead of the number
    means that none was assigned.
    """
    return (sections.withColumn("room", trim_control(F.col("room")))
                    .where(is_assigned_room(F.col("room"))
                           & ~F.lower("room").endswith(" arr")))


def with_meeting_days(sections: DataFrame) -> DataFrame:
    """Day strings as weekday letters: ``M-F`` is every weekday, letters may be
    lower case, and a placeholder names no day."""
    days = F.upper(trim_control(F.col("days")))
    return sections.withColumn("days", F.when(days.isin(list(UNKNOWN_DAYS)), F.lit(""))
                                        .when(days == "M-F", F.lit("".join(WEEKDAY_LETTERS)))
                                        .otherwise(days))


def one_row_per_section(sections: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each section once: rows that share a section_id are copies."""
    return sections.select("section_id", *columns).distinct()


def slot_minutes(time_slot):
    """Start and end minute of day of an hour band such as ``8:00AM - 8:59AM``.

    Returns a struct (``start``, ``end``); both are null when the band does not
    parse (``TBA``, ``Unknown``, ...).
    """
    def part(hour_group: int, minute_group: int, half_group: int):
        hour = F.regexp_extract(time_slot, _SLOT_PATTERN, hour_group).try_cast("int")
        minute = F.regexp_extract(time_slot, _SLOT_PATTERN, minute_group).try_cast("int")
        pm = F.upper(F.regexp_extract(time_slot, _SLOT_PATTERN, half_group)) == F.lit("PM")
        hour24 = (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
        return F.when(time_slot.rlike(_SLOT_PATTERN) & hour.between(1, 12) & minute.between(0, 59),
                      hour24 * 60 + minute)
    return F.struct(part(1, 2, 3).alias("start"), part(4, 5, 6).alias("end"))


def build_rooms_free_on_date(sections: DataFrame, on_date: str, hour: int, min_seats: int) -> DataFrame:
    """Rooms of the date's semester with at least ``min_seats`` seats and no
    class meeting at ``hour`` (0-23) on that date.

    The date fixes the semester (January is Winter, February to May Spring,
    June to August Summer, September to December Fall) and the weekday; a
    room's seats are the largest capacity it offered that semester. A class
    meets at the hour when its day string holds the weekday's letter and its
    hour band overlaps the hour; a band that does not parse blocks nothing.
    On a weekend every room of the semester is free. A class without a stated
    capacity still occupies its room.
    """
    day = dt.date.fromisoformat(on_date)
    if not 0 <= hour <= 23:
        raise ValueError("hour must be 0 to 23")
    semester = semester_of_date(day)
    letter = weekday_letter_of_date(day)

    in_semester = (sections
                   .where(F.col("semester") == F.lit(semester))
                   .transform(in_real_rooms)
                   .transform(with_meeting_days))
    if letter is None:
        meets = F.lit(False)
    else:
        window_start, window_end = hour * 60, hour * 60 + 59
        slot = slot_minutes(F.col("time_slot"))
        meets = F.coalesce(F.col("days").contains(letter)
                           & (slot["start"] <= F.lit(window_end))
                           & (slot["end"] >= F.lit(window_start)), F.lit(False))
    # One aggregation per room gives both its seats and whether any class
    # meets then, so the lookup needs a single shuffle and no join.
    per_room = in_semester.groupBy("room").agg(
        F.max("capacity").alias("seats"),
        F.max(meets.cast("int")).alias("_busy"))
    free = per_room.where((F.col("seats") >= F.lit(min_seats)) & (F.col("_busy") == 0))
    return free.select("room", first_word(F.col("room")).alias("building"), "seats",
                       F.lit(semester).alias("semester"),
                       F.lit(day).alias("on_date"),
                       F.lit(hour).alias("hour"))


def rooms_free_on_date(spark: SparkSession, tables_dir: str, on_date: str = DEFAULT_FREE_DATE,
                       hour: int = DEFAULT_FREE_HOUR, min_seats: int = DEFAULT_MIN_CAPACITY) -> DataFrame:
    """Rooms with at least ``min_seats`` seats free at ``hour`` on ``on_date``."""
    return build_rooms_free_on_date(section_rows(spark, tables_dir), on_date, hour, min_seats)


# Sections in real rooms, with rooms trimmed and days as weekday letters.
_TRIMMED = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
MEETING_SECTIONS = f"""(
  SELECT section_id, semester, time_slot, capacity, room,
         CASE WHEN days IN ('UNKNOWN', 'UNKWN', 'ARR', 'TBA') THEN ''
              WHEN days = 'M-F' THEN 'MTWRF' ELSE days END AS days
  FROM (SELECT * REPLACE ({_TRIMMED.format('room')} AS room, upper({_TRIMMED.format('days')}) AS days)
        FROM sections)
  WHERE room IS NOT NULL AND NOT contains(room, 'Arr') AND len(string_split(room, ' ')) = 2
    AND NOT lower(room) LIKE '% arr')"""

ROOMS_OVER_CAPACITY_SQL = f"""
SELECT room, max(capacity) AS max_capacity, CAST(count(*) AS BIGINT) AS n_sections
FROM sections
WHERE semester = '{DEFAULT_SEMESTER}' AND time_slot = '{DEFAULT_TIME_SLOT}'
  AND contains(days, '{DEFAULT_WEEKDAY_LETTER}') AND capacity >= {DEFAULT_MIN_CAPACITY}
  AND NOT contains(room, 'Arr') AND len(string_split(rtrim(room, ' '), ' ')) = 2
GROUP BY room"""

BUILDING_SEMESTER_GROWTH_SQL = """
WITH totals AS (
  SELECT building, semester, CAST(sum(capacity) AS BIGINT) AS total_capacity,
         CAST(sum(least(enrolled, capacity)) AS BIGINT) AS total_enrolled,
         CAST(right(semester, 4) AS INTEGER) AS yr,
         CASE split_part(semester, ' ', 1) WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1
              WHEN 'Summer' THEN 2 ELSE 3 END AS term
  FROM (SELECT *, split_part(room, ' ', 1) AS building FROM sections
        WHERE semester IS NOT NULL AND room IS NOT NULL AND enrolled IS NOT NULL
          AND capacity IS NOT NULL AND capacity <> 0 AND enrolled >= 0 AND capacity >= 0
          AND NOT contains(room, 'Arr') AND len(string_split(rtrim(room, ' '), ' ')) = 2
          AND regexp_full_match(semester, '(Winter|Spring|Summer|Fall) [0-9]{4}'))
  GROUP BY building, semester
)
SELECT building, semester, total_capacity, total_enrolled,
       total_capacity - lag(total_capacity) OVER w AS seat_change,
       total_enrolled - lag(total_enrolled) OVER w AS enrollment_change
FROM totals
WINDOW w AS (PARTITION BY building ORDER BY yr, term)"""

# Hour band parts of a time slot, for the free-room lookup's reference SQL.
_SLOT_PARTS = (r"regexp_extract(time_slot, '^\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*-\s*"
               r"(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*$', ['h1', 'm1', 'p1', 'h2', 'm2', 'p2'])")

ROOMS_FREE_ON_DATE_SQL = f"""
WITH in_semester AS (
  SELECT * FROM {MEETING_SECTIONS} WHERE semester = 'Fall 2026'
), rooms AS (
  SELECT room, max(capacity) AS seats FROM in_semester GROUP BY room
  HAVING max(capacity) >= {DEFAULT_MIN_CAPACITY}
), parts AS (
  SELECT room, {_SLOT_PARTS} AS p FROM in_semester WHERE contains(days, 'T')
), spans AS (
  SELECT room,
         (TRY_CAST(p.h1 AS INTEGER) % 12 + CASE WHEN upper(p.p1) = 'PM' THEN 12 ELSE 0 END) * 60
           + TRY_CAST(p.m1 AS INTEGER) AS start_minute,
         (TRY_CAST(p.h2 AS INTEGER) % 12 + CASE WHEN upper(p.p2) = 'PM' THEN 12 ELSE 0 END) * 60
           + TRY_CAST(p.m2 AS INTEGER) AS end_minute
  FROM parts
  WHERE TRY_CAST(p.h1 AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.m1 AS INTEGER) BETWEEN 0 AND 59
    AND TRY_CAST(p.h2 AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.m2 AS INTEGER) BETWEEN 0 AND 59
), busy AS (
  SELECT DISTINCT room FROM spans
  WHERE start_minute <= {DEFAULT_FREE_HOUR * 60 + 59} AND end_minute >= {DEFAULT_FREE_HOUR * 60}
)
SELECT room, split_part(room, ' ', 1) AS building, seats, 'Fall 2026' AS semester,
       DATE '{DEFAULT_FREE_DATE}' AS on_date, {DEFAULT_FREE_HOUR} AS hour
FROM rooms WHERE room NOT IN (SELECT room FROM busy)"""


# Time slots that say a class has no fixed hour.
UNTIMED_SLOTS = ("Unknown", "UNKWN", "Arr", "ARR", "TBA")


def build_room_double_bookings(sections: DataFrame) -> DataFrame:
    """Rooms holding more than one section at the same semester, weekday and
    hour band.

    Sections count once each (exact repeats of an extract row share their
    ``section_id``). Rows need a real two-part room, a semester and days, and
    an hour band that is not empty or a placeholder; day strings are read
    letter by letter. The distinct count is planned as two aggregations, each
    with a partial step, keyed by room, so no hot building is gathered whole.
    """
    usable = (sections
              .where(F.col("semester").isNotNull() & F.col("days").isNotNull()
                     & F.col("time_slot").isNotNull() & (F.col("time_slot") != F.lit(""))
                     & ~F.col("time_slot").isin(list(UNTIMED_SLOTS)))
              .transform(in_real_rooms)
              .transform(with_meeting_days)
              .select("semester", "room", "days", "time_slot", "section_id"))
    meetings = explode_weekdays(usable).drop("days")
    per_slot = meetings.groupBy("semester", "room", "weekday", "time_slot").agg(
        F.countDistinct("section_id").alias("n_sections"),
        F.min("section_id").alias("first_section_id"),
        F.max("section_id").alias("last_section_id"))
    return per_slot.where(F.col("n_sections") > 1)


def room_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms booked by two or more sections at the same weekly hour."""
    return build_room_double_bookings(section_rows(spark, tables_dir))


ROOM_DOUBLE_BOOKINGS_SQL = f"""
SELECT semester, room, weekday, time_slot, CAST(count(DISTINCT section_id) AS BIGINT) AS n_sections,
       min(section_id) AS first_section_id, max(section_id) AS last_section_id
FROM (
  SELECT semester, room, time_slot, section_id,
         CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                     WHEN 'R' THEN 'Thursday' ELSE 'Friday' END AS weekday
  FROM (SELECT *, unnest(regexp_extract_all(days, '[MTWRF]')) AS letter FROM {MEETING_SECTIONS}
        WHERE semester IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL
          AND time_slot NOT IN ('', 'Unknown', 'UNKWN', 'Arr', 'ARR', 'TBA')))
GROUP BY semester, room, weekday, time_slot
HAVING count(DISTINCT section_id) > 1"""


def build_building_slot_utilization(sections: DataFrame) -> DataFrame:
    """Share of a building's rooms in use per semester, weekday and hour band.

    A building's rooms in a semester are the real two-part rooms with a
    section that semester; a room is in use at a weekday and hour band when a
    section there meets then (day strings read letter by letter; empty and
    placeholder hour bands do not meet). Rooms count once however many
    sections they hold.

    No join: each section gives one marker row for its room and one row
    per weekly meeting; a single count of distinct rooms per (semester,
    building, weekday, time_slot) gives the rooms in use, and the marker group
    (no weekday) gives the building's room count, spread to its hour bands by
    a window over the aggregated rows only.
    """
    rooms = (sections
             .where(F.col("semester").isNotNull())
             .transform(in_real_rooms)
             .transform(with_meeting_days)
             .select("semester", "room", "days", "time_slot")
             .transform(with_building))
    timed = (F.col("days").isNotNull() & (F.col("time_slot") != F.lit(""))
             & ~F.col("time_slot").isin(list(UNTIMED_SLOTS)))
    marker = F.array(F.lit(None).cast("string"))
    letters = F.when(timed, F.concat(marker, meeting_letters(F.col("days")))).otherwise(marker)
    distinct_rooms = (rooms.withColumn("weekday", F.explode(F.transform(letters, weekday_name)))
                           .withColumn("time_slot", F.when(F.col("weekday").isNotNull(), F.col("time_slot")))
                           .drop("days").distinct())
    counts = distinct_rooms.groupBy("semester", "building", "weekday", "time_slot").agg(
        F.count(F.lit(1)).alias("n_rooms"))
    per_building = Window.partitionBy("semester", "building")
    with_total = counts.withColumn(
        "rooms", F.max(F.when(F.col("weekday").isNull(), F.col("n_rooms"))).over(per_building))
    return with_total.where(F.col("weekday").isNotNull()).select(
        "semester", "building", "weekday", "time_slot",
        F.col("n_rooms").alias("rooms_in_use"), "rooms",
        (F.col("n_rooms") / F.col("rooms")).alias("share_in_use"))


def building_slot_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each building's rooms in use at each weekly hour, per semester."""
    return build_building_slot_utilization(section_rows(spark, tables_dir))


BUILDING_SLOT_UTILIZATION_SQL = f"""
WITH rooms AS (
  SELECT semester, split_part(room, ' ', 1) AS building, room, days, time_slot FROM {MEETING_SECTIONS}
  WHERE semester IS NOT NULL
), meetings AS (
  SELECT DISTINCT semester, building, room, time_slot,
         CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                     WHEN 'R' THEN 'Thursday' ELSE 'Friday' END AS weekday
  FROM (SELECT *, unnest(regexp_extract_all(days, '[MTWRF]')) AS letter FROM rooms
        WHERE days IS NOT NULL AND time_slot IS NOT NULL
          AND time_slot NOT IN ('', 'Unknown', 'UNKWN', 'Arr', 'ARR', 'TBA'))
), totals AS (
  SELECT semester, building, count(DISTINCT room) AS rooms FROM rooms GROUP BY ALL
)
SELECT m.semester, m.building, m.weekday, m.time_slot,
       CAST(count(*) AS BIGINT) AS rooms_in_use, CAST(t.rooms AS BIGINT) AS rooms,
       count(*) / t.rooms AS share_in_use
FROM meetings m JOIN totals t USING (semester, building)
GROUP BY m.semester, m.building, m.weekday, m.time_slot, t.rooms"""


def build_department_seat_fill(sections: DataFrame) -> DataFrame:
    """Seats offered and filled per semester and named department, with the
    filled share as a whole percentage (truncated).

    Sections need a semester, a named department and both counts, seats
    offered, and no negative count; enrollment is capped at capacity so an
    overbooked section cannot hide empty seats elsewhere. One aggregation,
    with a partial step before its shuffle.
    """
    usable = (one_row_per_section(sections, "semester", "department", "enrolled", "capacity")
              .transform(keep_non_null, ("semester", "department", "enrolled", "capacity"))
              .where(F.col("department") != F.lit(""))
              .transform(drop_zero_capacity)
              .transform(drop_negative_counts)
              .transform(clamp_enrollment))
    totals = usable.groupBy("semester", "department").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum(F.col("capacity").cast("long")).alias("seats_offered"),
        F.sum(F.col("enrolled").cast("long")).alias("seats_filled"))
    return totals.withColumn(
        "fill_percent", truncated_div(F.col("seats_filled") * 100, F.col("seats_offered")).cast("int"))


def department_seat_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of offered seats filled per department and semester."""
    return build_department_seat_fill(section_rows(spark, tables_dir))


def build_course_offering_trend(sections: DataFrame) -> DataFrame:
    """Enrollment and capacity of each course per semester, with the change
    in enrollment from the course's previous offering.

    A course is its course code; semesters must be written exactly
    ``<Term> <yyyy>`` and are ordered by year, then Winter, Spring, Summer,
    Fall. Sections need both counts and seats offered. The window runs per
    course over one row per semester it was offered, never over sections.
    """
    term_pattern = r"^(" + "|".join(TERM_ORDER) + r") [0-9]{4}\z"
    usable = (one_row_per_section(sections, "course_code", "semester", "enrolled", "capacity")
              .transform(keep_non_null, ("semester", "enrolled", "capacity"))
              .where(F.col("semester").rlike(term_pattern))
              .transform(drop_zero_capacity)
              .transform(drop_negative_counts))
    offerings = usable.groupBy("course_code", "semester").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum(F.col("enrolled").cast("long")).alias("total_enrolled"),
        F.sum(F.col("capacity").cast("long")).alias("total_capacity"))
    w = Window.partitionBy("course_code").orderBy(
        F.substring("semester", -4, 4).cast("int"), term_rank(F.substring_index("semester", " ", 1)))
    return offerings.select(
        "course_code", "semester", "n_sections", "total_enrolled", "total_capacity",
        F.lag("semester").over(w).alias("previous_semester"),
        (F.col("total_enrolled") - F.lag("total_enrolled").over(w)).alias("enrollment_change"))


def course_offering_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's enrollment per semester and its change since the last offering."""
    return build_course_offering_trend(section_rows(spark, tables_dir))


DEPARTMENT_SEAT_FILL_SQL = """
SELECT semester, department, CAST(count(*) AS BIGINT) AS n_sections,
       CAST(sum(capacity) AS BIGINT) AS seats_offered,
       CAST(sum(least(enrolled, capacity)) AS BIGINT) AS seats_filled,
       CAST(sum(least(enrolled, capacity)) * 100 // sum(capacity) AS INTEGER) AS fill_percent
FROM (SELECT DISTINCT section_id, semester, department, enrolled, capacity FROM sections)
WHERE semester IS NOT NULL AND department IS NOT NULL AND enrolled IS NOT NULL
  AND capacity IS NOT NULL AND department <> '' AND capacity <> 0 AND enrolled >= 0 AND capacity >= 0
GROUP BY semester, department"""

COURSE_OFFERING_TREND_SQL = """
WITH offerings AS (
  SELECT course_code, semester, CAST(count(*) AS BIGINT) AS n_sections,
         CAST(sum(enrolled) AS BIGINT) AS total_enrolled,
         CAST(sum(capacity) AS BIGINT) AS total_capacity,
         CAST(right(semester, 4) AS INTEGER) AS yr,
         CASE split_part(semester, ' ', 1) WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1
              WHEN 'Summer' THEN 2 ELSE 3 END AS term
  FROM (SELECT DISTINCT section_id, course_code, semester, enrolled, capacity FROM sections)
  WHERE semester IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL AND capacity <> 0
    AND enrolled >= 0 AND capacity >= 0
    AND regexp_full_match(semester, '(Winter|Spring|Summer|Fall) [0-9]{4}')
  GROUP BY course_code, semester
)
SELECT course_code, semester, n_sections, total_enrolled, total_capacity,
       lag(semester) OVER w AS previous_semester,
       total_enrolled - lag(total_enrolled) OVER w AS enrollment_change
FROM offerings
WINDOW w AS (PARTITION BY course_code ORDER BY yr, term)"""


DEFAULT_OVERBOOKED_PERCENT = 5


def build_overbooked_sections(sections: DataFrame,
                              over_percent: int = DEFAULT_OVERBOOKED_PERCENT) -> DataFrame:
    """Per semester and named department, the sections enrolled more than
    ``over_percent`` percent beyond their capacity.

    Sections need a semester, a named department, both counts and seats
    offered (capacity above 0). A section is overbooked when
    ``100 * enrolled > (100 + over_percent) * capacity`` (integer arithmetic,
    no rounding). Only groups with an overbooked section are reported; one
    aggregation with a partial step before its shuffle.
    """
    usable = (one_row_per_section(sections, "semester", "department", "enrolled", "capacity")
              .transform(keep_non_null, ("semester", "department", "enrolled", "capacity"))
              .where((F.col("department") != F.lit("")) & (F.col("capacity") > 0)))
    over = (F.col("enrolled").cast("long") * 100
            > F.col("capacity").cast("long") * (100 + over_percent))
    per_group = usable.groupBy("semester", "department").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.count(F.when(over, F.lit(1))).alias("n_overbooked"),
        F.max(F.when(over, F.col("enrolled") - F.col("capacity"))).alias("most_students_over"))
    return per_group.where(F.col("n_overbooked") > 0)


def overbooked_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments with sections enrolled well beyond capacity, per semester."""
    return build_overbooked_sections(section_rows(spark, tables_dir))


OVERBOOKED_SECTIONS_SQL = f"""
SELECT semester, department, CAST(count(*) AS BIGINT) AS n_sections,
       CAST(count(*) FILTER (WHERE CAST(enrolled AS BIGINT) * 100
                                   > CAST(capacity AS BIGINT) * {100 + DEFAULT_OVERBOOKED_PERCENT})
            AS BIGINT) AS n_overbooked,
       max(enrolled - capacity) FILTER (WHERE CAST(enrolled AS BIGINT) * 100
                                        > CAST(capacity AS BIGINT) * {100 + DEFAULT_OVERBOOKED_PERCENT})
           AS most_students_over
FROM (SELECT DISTINCT section_id, semester, department, enrolled, capacity FROM sections)
WHERE semester IS NOT NULL AND department IS NOT NULL AND enrolled IS NOT NULL
  AND capacity IS NOT NULL AND department <> '' AND capacity > 0
GROUP BY semester, department
HAVING count(*) FILTER (WHERE CAST(enrolled AS BIGINT) * 100
                              > CAST(capacity AS BIGINT) * {100 + DEFAULT_OVERBOOKED_PERCENT}) > 0"""
