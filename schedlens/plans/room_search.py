"""Where else could it be held: free rooms, and rooms that fit a class or exam better.

- ``free_rooms_for_event``: large rooms without a class or an exam in a span of hours.
- ``large_room_bookings``: how often large rooms are booked at the same hours each week.
- ``overfull_section_moves``: a larger free room for each class with more students than seats.
- ``exam_hall_moves``: another free hall for each exam session.

The last two never pair a class or session with every room. They collect the rooms
taken at its time and look the others up in its building's list of rooms by size,
which is as long as the building has rooms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.calendar import TERM_ORDER, meeting_letters, semester_of_date, weekday_letter_of_date
from schedlens.functions.text import first_word, trim_control
from schedlens.plans.export_lines_sql import TRIM_CONTROL
from schedlens.plans.inputs import section_rows
from schedlens.plans.planning import MEETING_SECTIONS, in_real_rooms, one_row_per_section, slot_minutes, with_meeting_days
from schedlens.sources.tables import EXAMS, SECTION_DATES, table_path

EVENT_START = "2016-05-09 19:00"
EVENT_END = "2016-05-09 23:00"
LARGE_ROOM_SEATS = 200
EVENING_START = 17 * 60
EVENING_END = 18 * 60 + 20
TERM_PATTERN = rf"^({'|'.join(TERM_ORDER)}) [0-9]{{4}}\z"
HOUR_BAND_PATTERN = r"^[0-9]{1,2}:[0-9]{2}[AP]M - [0-9]{1,2}:[0-9]{2}[AP]M\z"


def single_spaced(value: Column) -> Column:
    """``value`` without outer spaces and with one space where there were several."""
    return F.regexp_replace(trim_control(value), " +", " ")


def overlaps(time_slot: Column, start: int, end: int) -> Column:
    """Whether an hour band overlaps a span of minutes of the day; unreadable bands do not."""
    band = slot_minutes(time_slot)
    return F.coalesce((band["start"] < end) & (band["end"] > start), F.lit(False))


def rooms_by_size(sizes: DataFrame) -> DataFrame:
    """Each building's ``rooms`` from the smallest to the largest, from ``room`` and ``size``."""
    rooms = F.array_sort(F.collect_list(F.struct("size", "room")))
    return sizes.where("size is not null").groupBy(first_word(F.col("room")).alias("building")).agg(rooms.alias("rooms"))


def best_fit(seats: str) -> Column:
    """The first of ``rooms`` with enough ``seats`` that is not ``taken``."""
    fits = lambda room: (room["size"] >= F.col(seats)) & ~F.array_contains("taken", room["room"])
    return F.get(F.filter("rooms", fits), F.lit(0))


def build_free_rooms(sections: DataFrame, section_dates: DataFrame, exams: DataFrame,
                     starts: str, ends: str, over_seats: int) -> DataFrame:
    """Rooms with over ``over_seats`` seats that nothing occupies from ``starts`` to ``ends``.

    Both times lie on one day and are campus time. A class occupies its room if it
    meets on that weekday at an overlapping hour and the day lies within its
    dates; where one of these is unknown, its semester decides. An exam does if it
    starts in the span, or before it and ends after the span's start.
    """
    start, end = (dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in (starts, ends))
    letter = weekday_letter_of_date(start.date()) or "-"
    minute = lambda t: t.hour * 60 + t.minute
    rooms = sections.transform(in_real_rooms)
    meeting = (rooms.transform(with_meeting_days)
                    .where(F.col("days").contains(letter) & overlaps(F.col("time_slot"), minute(start), minute(end)))
                    .select("section_id", "room", "semester")
                    .join(section_dates.select("section_id", "first_day", "last_day"), "section_id", "left"))
    on_day = F.coalesce(F.lit(start.date()).between(F.col("first_day"), F.col("last_day"))
                        & F.col("first_day").isNotNull() & F.col("last_day").isNotNull(), F.lit(False))
    undated = F.col("first_day").isNull() | F.col("last_day").isNull()
    in_semester = F.lower(single_spaced(F.col("semester"))) == semester_of_date(start.date()).lower()
    span_start, span_end = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end))
    held = F.col("starts_at").between(span_start, span_end) & (F.col("starts_at") < span_end)
    held = held | ((F.col("starts_at") < span_start) & F.coalesce(F.col("ends_at") > span_start, F.lit(False)))
    halls = exams.withColumnRenamed("hall", "room").transform(in_real_rooms)
    uses = (rooms.select("room", "capacity", F.lit(False).alias("busy"))
            .union(halls.select("room", "hall_capacity", F.coalesce(held, F.lit(False))))
            .union(meeting.where(on_day | (undated & in_semester)).select("room", F.lit(None).cast("int"), F.lit(True))))
    return (uses.groupBy("room").agg(F.max("capacity").alias("capacity"), F.max("busy").alias("busy"))
                .where((F.col("capacity") > over_seats) & ~F.col("busy")).drop("busy"))


def free_rooms_for_event(spark: SparkSession, tables_dir: str, starts: str = EVENT_START, ends: str = EVENT_END,
                         over_seats: int = LARGE_ROOM_SEATS) -> DataFrame:
    """Large rooms that neither a class nor an exam occupies during an event."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_free_rooms(section_rows(spark, tables_dir), read(SECTION_DATES), read(EXAMS), starts, ends, over_seats)


def build_large_room_bookings(sections: DataFrame, start: int, end: int, over_seats: int) -> DataFrame:
    """Per semester and large room, its classes on Mondays and Wednesdays between two minutes of the day.

    A room's capacity is the largest that any semester shows for it. Sections
    without a readable semester are left out.
    """
    semester = F.initcap(single_spaced(F.col("semester")))
    kept = (one_row_per_section(sections, "semester", "room", "days", "time_slot", "capacity")
            .withColumn("semester", semester).where(F.col("semester").rlike(TERM_PATTERN))
            .transform(in_real_rooms).transform(with_meeting_days))
    meets = lambda letter: F.coalesce(F.col("days").contains(letter), F.lit(False)) & overlaps(F.col("time_slot"), start, end)
    per_semester = kept.groupBy("semester", "room").agg(
        F.max("capacity").alias("capacity"),
        F.count_if(meets("M")).alias("monday_sections"), F.count_if(meets("W")).alias("wednesday_sections"))
    largest = F.max("capacity").over(Window.partitionBy("room"))
    return per_semester.withColumn("capacity", largest).where(F.col("capacity") > over_seats)


def large_room_bookings(spark: SparkSession, tables_dir: str, start: int = EVENING_START, end: int = EVENING_END,
                        over_seats: int = LARGE_ROOM_SEATS) -> DataFrame:
    """Large rooms and their early evening classes on Mondays and Wednesdays."""
    return build_large_room_bookings(section_rows(spark, tables_dir), start, end, over_seats)


def build_overfull_section_moves(sections: DataFrame) -> DataFrame:
    """The smallest free room of its building that holds each section with more students than seats.

    A room is free if no section of the semester meets there in the same hour band
    on one of the section's weekdays. Each section is judged alone.
    """
    rooms = (one_row_per_section(sections, "semester", "room", "days", "time_slot", "enrolled", "capacity")
             .transform(in_real_rooms).transform(with_meeting_days).withColumn("building", first_word(F.col("room"))))
    sizes = rooms.groupBy("room").agg(F.max("capacity").alias("size")).transform(rooms_by_size)
    time = ["building", "semester", "time_slot", "letter"]
    timed = (rooms.withColumns({"semester": F.initcap(single_spaced(F.col("semester"))), "time_slot": F.upper(single_spaced(F.col("time_slot")))})
                  .where(F.col("semester").rlike(TERM_PATTERN) & F.col("time_slot").rlike(HOUR_BAND_PATTERN))
                  .withColumn("letter", F.explode(F.array_distinct(meeting_letters(F.col("days"))))))
    taken = timed.groupBy(time).agg(F.collect_set("room").alias("taken"))
    overfull = timed.where("enrolled > capacity and capacity > 0").join(taken, time)
    section = ["section_id", "building", "room", "enrolled"]
    return (overfull.groupBy(section).agg(F.flatten(F.collect_list("taken")).alias("taken"))
                    .join(sizes, "building", "left").withColumn("best", best_fit("enrolled"))
                    .select("section_id", "room", "enrolled", F.col("best.room").alias("new_room"), F.col("best.size").alias("new_size")))


def overfull_section_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A better room for each class with more students than seats."""
    return build_overfull_section_moves(section_rows(spark, tables_dir))


def build_exam_hall_moves(exams: DataFrame) -> DataFrame:
    """The smallest other hall of its building that is free during each exam session and holds it.

    Exams in one hall that start together are a session. Sessions meet those of the
    building that share an hour with them, so only overlapping ones are paired.
    """
    once = exams.select("exam_id", trim_control(F.col("hall")).alias("room"), "starts_at", "ends_at", "seats", "hall_capacity").distinct()
    assigned = once.where((F.col("room") != "") & (F.lower(F.substring_index("room", " ", -1)) != "arr"))
    sizes = assigned.groupBy("room").agg(F.max("hall_capacity").alias("size")).transform(rooms_by_size)
    sessions = (assigned.where("ends_at > starts_at").groupBy("room", "starts_at")
                        .agg(F.max("ends_at").alias("ends_at"), F.sum(F.coalesce("seats", F.lit(0))).alias("seats"))
                        .withColumn("building", first_word(F.col("room"))))
    hour = lambda time: F.floor(F.unix_micros(time) / 3_600_000_000)
    hourly = sessions.withColumn("hour", F.explode(F.sequence(hour(F.col("starts_at")), hour(F.col("ends_at")))))
    others = hourly.select("building", "hour", F.col("room").alias("other"), F.col("starts_at").alias("other_start"), F.col("ends_at").alias("other_end"))
    together = (F.col("starts_at") < F.col("other_end")) & (F.col("other_start") < F.col("ends_at"))
    first_shared_hour = F.col("hour") == hour(F.greatest("starts_at", "other_start"))
    taken = (hourly.join(others, ["building", "hour"]).where(together & first_shared_hour)
                   .groupBy("building", "room", "starts_at", "ends_at", "seats").agg(F.collect_set("other").alias("taken")))
    return (taken.join(sizes, "building", "left").withColumn("best", best_fit("seats"))
                 .select(F.col("room").alias("hall"), "starts_at", "ends_at", "seats", F.col("best.room").alias("new_hall")))


def exam_hall_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Another hall to which each exam session could move."""
    return build_exam_hall_moves(spark.read.parquet(table_path(tables_dir, EXAMS)))


def _minutes(time: str) -> str:
    return f"(hour({time}) * 60 + minute({time}))"


_BAND_START, _BAND_END = (f"try_strptime(split_part(time_slot, ' - ', {i}), '%I:%M%p')" for i in (1, 2))
_SINGLE_SPACED = "regexp_replace(trim({0}), ' +', ' ', 'g')"
_READABLE_TERM = "regexp_full_match(semester, '(winter|spring|summer|fall) [0-9]{4}')"

FREE_ROOMS_FOR_EVENT_SQL = f"""
WITH halls AS (
  SELECT trim(hall) AS room, hall_capacity AS capacity, starts_at AT TIME ZONE 'UTC' AS s, ends_at AT TIME ZONE 'UTC' AS e FROM exams
  WHERE len(string_split(trim(hall), ' ')) = 2 AND NOT contains(hall, 'Arr') AND NOT lower(trim(hall)) LIKE '% arr'
), classes AS (
  SELECT * FROM {MEETING_SECTIONS} LEFT JOIN section_dates USING (section_id)
), busy AS (
  SELECT room FROM halls
  WHERE (s >= '{EVENT_START}:00'::TIMESTAMP AND s < '{EVENT_END}:00'::TIMESTAMP)
     OR (s < '{EVENT_START}:00'::TIMESTAMP AND e > '{EVENT_START}:00'::TIMESTAMP)
  UNION
  SELECT room FROM classes
  WHERE contains(days, 'M') AND {_minutes(_BAND_START)} < 23 * 60 AND {_minutes(_BAND_END)} > 19 * 60
    AND CASE WHEN first_day IS NULL OR last_day IS NULL THEN lower({_SINGLE_SPACED.format('semester')}) = 'spring 2016'
             ELSE DATE '2016-05-09' BETWEEN first_day AND last_day END
)
SELECT room, max(capacity) AS capacity
FROM (SELECT room, capacity FROM halls UNION ALL SELECT room, capacity FROM classes)
WHERE room NOT IN (SELECT room FROM busy)
GROUP BY room HAVING max(capacity) > {LARGE_ROOM_SEATS}"""

LARGE_ROOM_BOOKINGS_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM (SELECT * REPLACE (lower({_SINGLE_SPACED.format('semester')}) AS semester) FROM {MEETING_SECTIONS})
  WHERE {_READABLE_TERM}
), evening AS (
  SELECT section_id FROM kept WHERE {_minutes(_BAND_START)} < {EVENING_END} AND {_minutes(_BAND_END)} > {EVENING_START}
), large AS (
  SELECT room, max(capacity) AS capacity FROM kept GROUP BY room HAVING max(capacity) > {LARGE_ROOM_SEATS}
)
SELECT upper(semester[1]) || semester[2:] AS semester, room, large.capacity,
       count(*) FILTER (contains(days, 'M') AND section_id IN (FROM evening)) AS monday_sections,
       count(*) FILTER (contains(days, 'W') AND section_id IN (FROM evening)) AS wednesday_sections
FROM kept JOIN large USING (room) GROUP BY ALL"""

OVERFULL_SECTION_MOVES_SQL = f"""
WITH kept AS (
  SELECT DISTINCT section_id, room, split_part(room, ' ', 1) AS building, enrolled, capacity,
         lower({_SINGLE_SPACED.format('semester')}) AS semester, upper({_SINGLE_SPACED.format('time_slot')}) AS time_slot,
         regexp_extract_all(coalesce(days, ''), '[MTWRF]') AS letters
  FROM {MEETING_SECTIONS} JOIN (SELECT DISTINCT section_id, enrolled FROM sections) USING (section_id)
), sizes AS (
  SELECT building, room AS new_room, max(capacity) AS new_size FROM kept GROUP BY ALL
), overfull AS (
  SELECT * FROM kept
  WHERE enrolled > capacity AND capacity > 0 AND {_READABLE_TERM} AND len(letters) > 0
    AND regexp_full_match(time_slot, '[0-9]{{1,2}}:[0-9]{{2}}[AP]M - [0-9]{{1,2}}:[0-9]{{2}}[AP]M')
), taken AS (
  SELECT DISTINCT o.section_id, k.room AS new_room
  FROM overfull o JOIN kept k ON k.building = o.building AND k.semester = o.semester AND k.time_slot = o.time_slot AND list_has_any(k.letters, o.letters)
), best AS (
  SELECT section_id, first(new_room ORDER BY new_size, new_room) AS new_room, min(new_size) AS new_size
  FROM overfull JOIN sizes USING (building) ANTI JOIN taken USING (section_id, new_room)
  WHERE new_size >= enrolled GROUP BY section_id
)
SELECT section_id, room, enrolled, new_room, new_size FROM overfull LEFT JOIN best USING (section_id)"""

EXAM_HALL_MOVES_SQL = f"""
WITH kept AS (
  SELECT *, split_part(hall, ' ', 1) AS building
  FROM (SELECT DISTINCT * REPLACE ({TRIM_CONTROL.format('hall')} AS hall) FROM exams)
  WHERE hall <> '' AND lower(split_part(hall, ' ', -1)) <> 'arr'
), sizes AS (
  SELECT building, hall AS new_hall, max(hall_capacity) AS size FROM kept GROUP BY ALL
), sessions AS (
  SELECT building, hall, starts_at, max(ends_at) AS ends_at, CAST(sum(coalesce(seats, 0)) AS BIGINT) AS seats
  FROM kept WHERE ends_at > starts_at GROUP BY ALL
), taken AS (
  SELECT DISTINCT a.hall, a.starts_at, b.hall AS new_hall
  FROM sessions a JOIN sessions b ON a.building = b.building AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
), best AS (
  SELECT hall, starts_at, first(new_hall ORDER BY size, new_hall) AS new_hall
  FROM sessions JOIN sizes USING (building) ANTI JOIN taken USING (hall, starts_at, new_hall)
  WHERE size >= seats GROUP BY ALL
)
SELECT hall, starts_at, ends_at, seats, new_hall FROM sessions LEFT JOIN best USING (hall, starts_at)"""
