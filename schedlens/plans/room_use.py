"""How much rooms are really used.

- ``room_calendar``: minutes booked and minutes double-booked per room and date.
- ``classroom_use_cube``: rooms, seats offered and seats filled with all subtotals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.calendar import WEEKDAY_LETTERS, meeting_letters
from schedlens.functions.text import first_word, trim_control
from schedlens.plans.inputs import section_rows
from schedlens.plans.planning import MEETING_SECTIONS, in_real_rooms, one_row_per_section, slot_minutes, with_meeting_days
from schedlens.plans.room_search import TERM_PATTERN, single_spaced
from schedlens.sources.tables import EXAMS, SECTION_DATES, table_path

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
ALL = "*"
UNKNOWN_DEPARTMENT = "Unknown"


def class_bookings(sections: DataFrame, section_dates: DataFrame) -> DataFrame:
    """Weekly meetings of classes: ``room``, the ``first`` and ``last`` day, and ``start`` and ``end`` in microseconds of the day.

    An hour band such as ``7:00PM - 7:59PM`` lasts until the full hour.
    """
    rooms = one_row_per_section(sections, "room", "days", "time_slot").transform(in_real_rooms).transform(with_meeting_days)
    band = slot_minutes(single_spaced(F.col("time_slot")))
    timed = rooms.select("section_id", "room", "days", (band["start"].cast("long") * F.lit(MINUTE)).alias("start"), ((band["end"].cast("long") + 1) * F.lit(MINUTE)).alias("end")).where("end > start")
    letters = F.array_distinct(meeting_letters(F.col("days")))
    dated = timed.join(section_dates.select("section_id", "first_day", "last_day"), "section_id").withColumn("letter", F.explode(letters))
    # The first such weekday on or after the first day; Sunday is 1, so Monday is 2.
    weekday = F.instr(F.lit("-" + "".join(WEEKDAY_LETTERS)), F.col("letter"))
    first = F.date_add("first_day", F.pmod(weekday - F.dayofweek("first_day"), F.lit(7)))
    return dated.withColumn("first", first).where("first <= last_day").select("room", "first", F.col("last_day").alias("last"), "start", "end", F.lit(1).alias("n_classes"), F.lit(0).alias("n_exams"))


def exam_bookings(exams: DataFrame) -> DataFrame:
    """Each exam as a booking of its hall; one that goes on after midnight books each date for its part."""
    once = exams.select("exam_id", F.col("hall").alias("room"), "starts_at", "ends_at").distinct().transform(in_real_rooms).where("ends_at > starts_at")
    times = once.select("room", F.unix_micros("starts_at").alias("from"), F.unix_micros("ends_at").alias("to"))
    day = lambda time: F.floor(time / F.lit(DAY)).cast("int")
    dated = times.withColumn("day", F.explode(F.sequence(day(F.col("from")), day(F.col("to") - 1))))
    midnight = F.col("day").cast("long") * F.lit(DAY)
    date = F.date_from_unix_date("day")
    return dated.select(
        "room", date.alias("first"), date.alias("last"),
        F.greatest(F.col("from") - midnight, F.lit(0).cast("long")).alias("start"), F.least(F.col("to") - midnight, F.lit(DAY)).alias("end"),
        F.lit(0).alias("n_classes"), F.lit(1).alias("n_exams"))


def with_spans(bookings: DataFrame) -> DataFrame:
    """Weekly ``bookings`` by ``weekday`` and by each span of weeks (``week`` to before ``until``) in which their room's bookings stay the same.

    A room has at most as many spans on a weekday as the calendar has weeks.
    """
    day = F.unix_date("first")
    weeks = F.floor(day / F.lit(7)).cast("int")
    weekly = bookings.withColumns({"weekday": F.pmod(day, F.lit(7)), "week": weeks, "until": weeks + F.floor(F.date_diff("last", "first") / F.lit(7)).cast("int") + 1})
    of_room = Window.partitionBy("room", "weekday")
    changes = F.array_sort(F.array_union(F.collect_set("week").over(of_room), F.collect_set("until").over(of_room)))
    spans = F.transform(F.slice("changes", 1, F.size("changes") - 1), lambda change, i: F.struct(change.alias("week"), F.get("changes", i + 1).alias("until")))
    own = F.filter("spans", lambda span: (span["week"] >= F.col("week")) & (span["week"] < F.col("until")))
    spread = weekly.withColumn("changes", changes).withColumn("spans", spans).withColumn("span", F.explode(own))
    return spread.select("room", "weekday", "span.week", "span.until", "start", "end", "n_classes", "n_exams")


def build_room_calendar(sections: DataFrame, section_dates: DataFrame, exams: DataFrame) -> DataFrame:
    """Bookings of every room and date, with the minutes in which it has one or more, and two or more.

    Each booking adds one when it starts and takes one off when it ends. In the
    order of time, the sum says how many bookings run until the next change. That
    is worked out once for all weeks in which a room's bookings are the same.
    """
    bookings = with_spans(class_bookings(sections, section_dates).unionByName(exam_bookings(exams)))
    span = ["room", "weekday", "week", "until"]
    edge = lambda time, step, *counts: F.struct(F.col(time).alias("time"), F.lit(step).alias("step"), *counts)
    none = [F.lit(0).alias(name) for name in ("n_classes", "n_exams")]
    edges = bookings.select(*span, F.explode(F.array(edge("start", 1, F.col("n_classes"), F.col("n_exams")), edge("end", -1, *none))).alias("edge"))
    steps = edges.groupBy(*span, "edge.time").agg(*(F.sum(f"edge.{name}").alias(name) for name in ("step", "n_classes", "n_exams")))
    in_time = Window.partitionBy(*span).orderBy("time")
    running = steps.withColumns({"running": F.sum("step").over(in_time), "lasts": F.lead("time").over(in_time) - F.col("time")})
    minutes = lambda least: F.floor(F.sum(F.when(F.col("running") >= least, F.col("lasts")).otherwise(0)) / F.lit(MINUTE))
    spans = running.groupBy(*span).agg(
        F.sum("n_classes").alias("n_classes"), F.sum("n_exams").alias("n_exams"), minutes(1).alias("booked_minutes"), minutes(2).alias("clash_minutes"))
    dated = spans.withColumn("week", F.explode(F.sequence("week", F.col("until") - 1)))
    return dated.select("room", F.date_from_unix_date(F.col("week") * 7 + F.col("weekday")).alias("date"), "n_classes", "n_exams", "booked_minutes", "clash_minutes")


def room_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long classes and exams occupy each room on each date, and how long they collide."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_room_calendar(section_rows(spark, tables_dir), read(SECTION_DATES), read(EXAMS))


def build_classroom_use_cube(sections: DataFrame) -> DataFrame:
    """Use of the classrooms by building, department and semester, with ``*`` for all of one.

    A section offers and fills its seats once per weekday; more students than seats
    fill no more than these. Sections without students or seats stated are left out.
    """
    rooms = one_row_per_section(sections, "room", "days", "semester", "department", "enrolled", "capacity").transform(in_real_rooms).transform(with_meeting_days)
    days = F.size(F.array_distinct(meeting_letters(F.col("days"))))
    department = F.coalesce(F.nullif(trim_control(F.col("department")), F.lit("")), F.lit(UNKNOWN_DEPARTMENT))
    used = rooms.where("enrolled >= 0 and capacity > 0").select(
        "room", first_word(F.col("room")).alias("building"), department.alias("department"), F.initcap(single_spaced(F.col("semester"))).alias("semester"),
        days.cast("long").alias("days"), "capacity", F.least("enrolled", "capacity").alias("filled")).where((F.col("days") > 0) & F.col("semester").rlike(TERM_PATTERN))
    # Rooms first, so that the subtotals are made from one row per room instead of its sections.
    keys = ["building", "department", "semester"]
    per_room = used.groupBy(*keys, "room").agg(
        F.sum("days").alias("meetings"), F.sum(F.col("days") * F.col("capacity")).alias("offered"), F.sum(F.col("days") * F.col("filled")).alias("filled"))
    cube = per_room.cube(*keys).agg(
        F.count_distinct("room").alias("n_rooms"), F.sum("meetings").alias("meetings"), F.sum("offered").alias("seats_offered"), F.sum("filled").alias("seats_filled"))
    return cube.select(*(F.coalesce(key, F.lit(ALL)).alias(key) for key in keys), "n_rooms", "meetings", "seats_offered", "seats_filled").where("n_rooms > 0")


def classroom_use_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who uses the classrooms, how much and how full, with every subtotal."""
    return build_classroom_use_cube(section_rows(spark, tables_dir))


_SINGLE_SPACED = "regexp_replace(trim({0}), ' +', ' ', 'g')"
_BAND = f"string_split({_SINGLE_SPACED.format('upper(time_slot)')}, ' - ')"
_MINUTES = "date_diff('minute', TIMESTAMP '1900-01-01', try_strptime({0}, '%I:%M%p'))"

ROOM_CALENDAR_SQL = f"""
WITH classes AS (
  SELECT DISTINCT section_id, room, days, {_MINUTES.format(f'{_BAND}[1]')} AS s, {_MINUTES.format(f'{_BAND}[2]')} + 1 AS e
  FROM {MEETING_SECTIONS}
), bookings AS (
  SELECT room, d::DATE AS date, d + to_minutes(s) AS s, d + to_minutes(e) AS e, true AS is_class
  FROM (SELECT *, unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM classes JOIN section_dates USING (section_id))
  WHERE e > s AND contains(days, ['S', 'M', 'T', 'W', 'R', 'F', 'S'][dayofweek(d) + 1]) AND dayofweek(d) BETWEEN 1 AND 5
  UNION ALL
  SELECT room, d::DATE, greatest(s, d), least(e, d + INTERVAL 1 DAY), false
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
        FROM (SELECT DISTINCT exam_id, trim(hall) AS room, starts_at AT TIME ZONE 'UTC' AS s, ends_at AT TIME ZONE 'UTC' AS e FROM exams
              WHERE ends_at > starts_at AND len(string_split(trim(hall), ' ')) = 2 AND NOT contains(hall, 'Arr') AND NOT lower(trim(hall)) LIKE '% arr'))
), edges AS (
  SELECT DISTINCT room, date, unnest([s, e]) AS t FROM bookings
), parts AS (
  SELECT *, lead(t) OVER (PARTITION BY room, date ORDER BY t) AS until FROM edges
), depths AS (
  SELECT p.room, p.date, p.t, epoch_us(until) - epoch_us(p.t) AS lasts, count(*) AS n
  FROM parts p JOIN bookings b ON b.room = p.room AND b.date = p.date AND b.s <= p.t AND b.e > p.t GROUP BY ALL
), minutes AS (
  SELECT room, date, (sum(lasts) // {MINUTE})::BIGINT AS booked_minutes, (coalesce(sum(lasts) FILTER (n > 1), 0) // {MINUTE})::BIGINT AS clash_minutes
  FROM depths GROUP BY ALL
)
SELECT room, date, count(*) FILTER (is_class) AS n_classes, count(*) FILTER (NOT is_class) AS n_exams, booked_minutes, clash_minutes
FROM bookings JOIN minutes USING (room, date) GROUP BY ALL"""

CLASSROOM_USE_CUBE_SQL = f"""
WITH used AS (
  SELECT DISTINCT section_id, room, split_part(room, ' ', 1) AS building, s.enrolled, capacity,
         coalesce(nullif(trim(s.department), ''), '{UNKNOWN_DEPARTMENT}') AS department,
         lower({_SINGLE_SPACED.format('semester')}) AS semester, len(list_distinct(regexp_extract_all(days, '[MTWRF]'))) AS days
  FROM {MEETING_SECTIONS} JOIN (SELECT DISTINCT section_id, enrolled, department FROM sections) s USING (section_id)
)
SELECT coalesce(building, '*') AS building, coalesce(department, '*') AS department,
       coalesce(upper(semester[1]) || semester[2:], '*') AS semester, count(DISTINCT room) AS n_rooms,
       sum(days)::BIGINT AS meetings, sum(days * capacity)::BIGINT AS seats_offered, sum(days * least(enrolled, capacity))::BIGINT AS seats_filled
FROM used
WHERE enrolled >= 0 AND capacity > 0 AND days > 0 AND regexp_full_match(semester, '(winter|spring|summer|fall) [0-9]{{4}}')
GROUP BY CUBE (building, department, semester) HAVING count(*) > 0"""
