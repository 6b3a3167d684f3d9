"""Planning and exam reports on made-up rows with the dirt that registrars' exports hold."""

from __future__ import annotations

from schedlens.plans import exams, planning, room_search

COLUMNS = ("section_id long, course_code string, semester string, department string, room string, "
           "days string, time_slot string, enrolled int, capacity int")
TEN = "10:00AM - 10:59AM"


def _sections(spark, *rows):
    whole = [(i, "BIO 1", "Fall 2026", "BIO", room, days, TEN, enrolled, capacity)
             for i, room, days, enrolled, capacity in rows]
    return spark.createDataFrame(whole, COLUMNS)


def test_free_rooms_leave_out_occupied_and_unassigned_ones(spark):
    sections = _sections(
        spark,
        (1, "Oak 1", "MW", 20, 90), (2, "Oak 1", "T", 20, None),  # no stated capacity, but occupied
        (3, "Oak 2", "MW", 20, 90), (4, "Oak 2 ", "T", 20, 90),  # one room, padded once
        (5, "Oak arr", "MW", 20, 90),
        (6, "Oak 3", "M-F", 20, 90), (7, "Oak 4", "mtw", 20, 90),
        (8, "Oak 5", "TBA", 20, 90), (9, "Oak 6", "M", 20, 90))
    free = planning.build_rooms_free_on_date(sections, "2026-10-06", 10, 50)
    assert sorted(r.room for r in free.collect()) == ["Oak 5", "Oak 6"]


def test_placeholder_days_book_no_room(spark):
    sections = _sections(spark, (1, "Oak 1", "TBA", 20, 90), (2, "Oak 1", "T", 20, 90), (3, "Oak 1 ", "TR", 20, 90))
    (clash,) = planning.build_room_double_bookings(sections).collect()
    assert (clash.weekday, clash.first_section_id, clash.last_section_id) == ("Tuesday", 2, 3)
    usage = planning.build_building_slot_utilization(sections).collect()
    assert {(r.weekday, r.rooms_in_use, r.rooms) for r in usage} == {("Tuesday", 1, 1), ("Thursday", 1, 1)}


def test_copies_of_a_section_count_once(spark):
    once = _sections(spark, (1, "Oak 1", "T", 95, 90), (2, "Oak 1", "T", 99, 90), (3, "Oak 1", "T", -5, 90))
    for build in (planning.build_department_seat_fill, planning.build_course_offering_trend, planning.build_overbooked_sections):
        assert build(once.union(once)).collect() == build(once).collect()
    assert planning.build_course_offering_trend(once).first().total_enrolled == 194


def test_exam_day_spread_counts_dates_and_assigned_halls(spark):
    rows = [(1, "20239", "BIO 1", "Oak 1", "2023-12-01 10:00:00"), (1, "20239", "BIO 1", "Oak 1", "2023-12-01 10:00:00"),
            (2, "20239", "BIO 1 ", "Oak arr", "2023-12-02 10:00:00"), (3, "20239", "BIO 2", None, None)]
    table = spark.createDataFrame(rows, "exam_id long, term string, course string, hall string, starts_at string")
    spread = exams.build_exam_day_spread(table.withColumn("starts_at", table.starts_at.cast("timestamp")))
    assert {tuple(r) for r in spread.collect()} == {("20239", "BIO 1", 2, 1), ("20239", "BIO 2", 0, 0)}


def test_event_rooms_heed_dates_exams_and_unknown_capacities(spark):
    seven = "7:00PM - 7:59PM"
    rooms = [(1, "Oak 1", "M", None), (2, "Oak 1", "W", 300), (3, "Oak 2", "M", 300), (4, "Oak 3 ", "M-F", 300), (5, "Oak 4", "TBA", 300),
             (6, "Oak arr", "W", 300), (7, "Oak 5", "W", 200), (8, "Oak 6", "W", 300), (9, "Oak 7", "W", 300)]
    sections = spark.createDataFrame([(i, "spring  2016", room, days, seven, seats) for i, room, days, seats in rooms],
                                     "section_id long, semester string, room string, days string, time_slot string, capacity int")
    # The class in Oak 2 ended in March; the others have no dates, so their semester decides.
    dates = spark.createDataFrame([(3, "2016-02-01", "2016-03-31")], "section_id long, first_day string, last_day string")
    dates = dates.selectExpr("section_id", "date(first_day) as first_day", "date(last_day) as last_day")
    times = [("Oak 6", "2016-05-09 18:00:00", "2016-05-09 20:00:00"), ("Oak 7", "2016-05-09 17:00:00", "2016-05-09 19:00:00"), ("Oak 7", None, None)]
    held = spark.createDataFrame(times, "hall string, s string, e string").selectExpr(
        "hall", "timestamp(s) as starts_at", "timestamp(e) as ends_at", "50 as hall_capacity")
    free = room_search.build_free_rooms(sections, dates, held, "2016-05-09 19:00", "2016-05-09 23:00", 200)
    assert sorted(r.room for r in free.collect()) == ["Oak 2", "Oak 4", "Oak 7"]


def test_exam_sessions_move_to_the_smallest_free_hall(spark):
    rows = [(1, "Oak 1", 10, 12, 40, 50), (1, "Oak 1", 10, 12, 40, 50), (2, "Oak 1", 10, 12, 30, 90), (3, "Oak 2", 11, 13, 5, 80),
            (4, "Oak 3", 12, 14, 5, 85), (5, "Elm 9", 10, 12, None, 500), (6, "Oak arr", 10, 12, 5, 70)]
    exam = spark.createDataFrame(rows, "exam_id long, hall string, s int, e int, seats int, hall_capacity int").selectExpr(
        "exam_id", "hall", "timestamp_seconds(s * 3600) as starts_at", "timestamp_seconds(e * 3600) as ends_at", "seats", "hall_capacity")
    moves = {r.hall: (r.seats, r.new_hall) for r in room_search.build_exam_hall_moves(exam).collect()}
    assert moves == {"Oak 1": (70, "Oak 3"), "Oak 2": (5, None), "Oak 3": (5, "Oak 1"), "Elm 9": (0, None)}
