"""Room planning tables against brute-force Python on small made-up sections."""

from __future__ import annotations

import datetime as dt
import re

from schedlens.plans.planning import (
    build_building_semester_growth,
    build_rooms_free_on_date,
    build_rooms_over_capacity,
)
from tests.conftest import rows_of

SCHEMA = ("section_id bigint, semester string, room string, days string, time_slot string, "
          "enrolled int, capacity int")

# Made-up sections, with placeholders, nulls, padding, repeats and odd bands.
SECTIONS = [
    (1, "Fall 2026", "Oak 101", "TR", "10:00AM - 10:59AM", 40, 60),
    (2, "Fall 2026", "Oak 101", "T", "10:00AM - 10:59AM", 70, 80),
    (2, "Fall 2026", "Oak 101", "T", "10:00AM - 10:59AM", 70, 80),
    (3, "Fall 2026", "Oak 102", "TBA", "10:00AM - 10:59AM", 10, 50),
    (4, "Fall 2026", "Oak 103", "MW", "10:00AM - 10:59AM", 10, 90),
    (5, "Fall 2026", "Oak Arr", "T", "10:00AM - 10:59AM", 10, 90),
    (6, "Fall 2026", "Elm 1 ", "t", "10:00AM - 10:59AM", 10, 90),
    (7, "Fall 2026", "Elm 2", "T", "10:00am - 10:59am", 10, 90),
    (8, "Fall 2026", "Elm 3", "T", "10:00AM - 10:59AM", 10, 49),
    (9, "Fall 2026", None, "T", "10:00AM - 10:59AM", 10, 90),
    (10, "Fall 2026", "Elm 4", "T", "9:00AM - 9:59AM", 5, 120),
    (11, "Fall 2026", "Elm 5", "T", "TBA", 5, 120),
    (12, "Fall 2026", "Elm  6", "T", "10:00AM - 10:59AM", 5, 120),
    (13, "Spring 2026", "Elm 7", "T", "10:00AM - 10:59AM", 5, 120),
    (14, "Fall 2026", "Elm 8", "MWF", "10:00AM - 11:59AM", 5, None),
    (15, "Fall 2025", "Oak 101", "TR", "8:00AM - 8:59AM", 30, 60),
    (16, "Winter 2026", "Oak 101", "TR", "8:00AM - 8:59AM", 90, 60),
    (17, "Fall 2026", "Oak 104", "W", "10:00AM - 10:59AM", -3, 60),
    (18, "FALL 2026", "Oak 105", "W", "10:00AM - 10:59AM", 3, 60),
    (19, "Fall 2026", "Oak 106", "W", "10:00AM - 10:59AM", 3, 0),
]


def _two_parts(room):
    return room is not None and "Arr" not in room and len(room.rstrip(" ").split(" ")) == 2


def _real_room(room):
    """The trimmed name of an assigned room, else None."""
    room = room.strip() if room else ""
    return room if _two_parts(room) and "arr" not in room.lower().split(" ") else None


def _weekdays(days):
    days = (days or "").strip().upper()
    return {"UNKNOWN": "", "UNKWN": "", "ARR": "", "TBA": "", "M-F": "MTWRF"}.get(days, days)


def _sections(spark):
    return spark.createDataFrame(SECTIONS, SCHEMA)


def test_rooms_over_capacity_brute_force(spark):
    expected = {}
    for _, sem, room, days, slot, _, cap in SECTIONS:
        if None in (sem, room, days, slot, cap):
            continue
        if sem == "Fall 2026" and slot == "10:00AM - 10:59AM" and "T" in days and cap >= 50 \
                and _two_parts(room):
            best, n = expected.get(room, (cap, 0))
            expected[room] = (max(best, cap), n + 1)
    got = rows_of(build_rooms_over_capacity(_sections(spark), "Fall 2026", "T", "10:00AM - 10:59AM", 50))
    assert got == sorted(((r, c, n) for r, (c, n) in expected.items()), key=repr)
    assert ("Oak 101", 80, 3) in got and ("Oak 102", 50, 1) in got


def _term_key(semester):
    term, year = semester.split(" ")
    return int(year), ["Winter", "Spring", "Summer", "Fall"].index(term)


def test_building_semester_growth_brute_force(spark):
    totals = {}
    for _, sem, room, _, _, enr, cap in SECTIONS:
        if None in (sem, room, enr, cap) or cap == 0 or enr < 0 or cap < 0 or not _two_parts(room):
            continue
        if not re.fullmatch(r"(Winter|Spring|Summer|Fall) [0-9]{4}", sem):
            continue
        key = (room.split(" ")[0], sem)
        c, e = totals.get(key, (0, 0))
        totals[key] = (c + cap, e + min(enr, cap))
    expected = []
    for building in {b for b, _ in totals}:
        sems = sorted((s for b, s in totals if b == building), key=_term_key)
        prev = None
        for s in sems:
            c, e = totals[(building, s)]
            expected.append((building, s, c, e, None if prev is None else c - prev[0],
                             None if prev is None else e - prev[1]))
            prev = (c, e)
    got = rows_of(build_building_semester_growth(_sections(spark)))
    assert got == sorted(expected, key=repr)


def _minutes(slot):
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*", slot)
    if not m:
        return None
    def one(h, mi, half):
        return (int(h) % 12 + (12 if half.upper() == "PM" else 0)) * 60 + int(mi)
    return one(*m.group(1, 2, 3)), one(*m.group(4, 5, 6))


def _free_rooms(on_date, hour, min_seats):
    day = dt.date.fromisoformat(on_date)
    term = "Winter" if day.month == 1 else "Spring" if day.month <= 5 else "Summer" if day.month <= 8 else "Fall"
    semester = f"{term} {day.year}"
    letter = "MTWRF"[day.weekday()] if day.weekday() < 5 else None
    seats, busy = {}, set()
    for _, sem, room, days, slot, _, cap in SECTIONS:
        room, days = _real_room(room), _weekdays(days)
        if sem != semester or room is None:
            continue
        if cap is not None:
            seats[room] = max(seats.get(room, cap), cap)
        span = _minutes(slot) if slot else None
        if letter and days and letter in days and span and span[0] <= hour * 60 + 59 and span[1] >= hour * 60:
            busy.add(room)
    return sorted(r for r, s in seats.items() if s >= min_seats and r not in busy)


def test_rooms_free_on_date_brute_force(spark):
    for on_date, hour, seats in [("2026-10-06", 10, 50), ("2026-10-07", 10, 50),
                                 ("2026-10-06", 9, 10), ("2026-10-10", 10, 50)]:
        got = build_rooms_free_on_date(_sections(spark), on_date, hour, seats)
        assert sorted(r.room for r in got.collect()) == _free_rooms(on_date, hour, seats), on_date
    tuesday = sorted(r.room for r in build_rooms_free_on_date(_sections(spark), "2026-10-06", 10, 50).collect())
    assert "Oak 101" not in tuesday and "Oak 103" in tuesday and "Elm 4" in tuesday


def test_room_double_bookings_brute_force(spark):
    from schedlens.plans.planning import build_room_double_bookings
    # Made-up sections: a real clash, an exact repeat that is not a clash, a
    # TBA slot, a placeholder room and a shared weekday through 'MWF' / 'W'.
    rows = [
        (1, "Fall 2026", "Oak 1", "MWF", "8:00AM - 8:59AM", 1, 1),
        (2, "Fall 2026", "Oak 1", "W", "8:00AM - 8:59AM", 1, 1),
        (3, "Fall 2026", "Oak 2", "TR", "9:00AM - 9:59AM", 1, 1),
        (3, "Fall 2026", "Oak 2", "TR", "9:00AM - 9:59AM", 1, 1),
        (4, "Fall 2026", "Oak 3", "T", "TBA", 1, 1),
        (5, "Fall 2026", "Oak 3", "T", "TBA", 1, 1),
        (6, "Fall 2026", "Arr Arr", "M", "8:00AM - 8:59AM", 1, 1),
        (7, "Fall 2026", "Arr Arr", "M", "8:00AM - 8:59AM", 1, 1),
        (8, "Spring 2026", "Oak 1", "M", "8:00AM - 8:59AM", 1, 1),
        (9, "Fall 2026", "Oak 1", "m", "8:00AM - 8:59AM", 1, 1),
        (10, None, "Oak 1", "M", "8:00AM - 8:59AM", 1, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    names = {"M": "Monday", "T": "Tuesday", "W": "Wednesday", "R": "Thursday", "F": "Friday"}
    slots = {}
    for sid, sem, room, days, slot, _, _ in rows:
        room, days = _real_room(room), _weekdays(days)
        if None in (sem, room, slot) or slot in ("", "Unknown", "UNKWN", "Arr", "ARR", "TBA"):
            continue
        for letter in days:
            if letter in names:
                slots.setdefault((sem, room, names[letter], slot), set()).add(sid)
    expected = sorted(((*k, len(v), min(v), max(v)) for k, v in slots.items() if len(v) > 1), key=repr)
    assert rows_of(build_room_double_bookings(df)) == expected
    assert expected == [("Fall 2026", "Oak 1", "Monday", "8:00AM - 8:59AM", 2, 1, 9),
                        ("Fall 2026", "Oak 1", "Wednesday", "8:00AM - 8:59AM", 2, 1, 2)]


def test_building_slot_utilization_brute_force(spark):
    from schedlens.plans.planning import build_building_slot_utilization
    df = _sections(spark)
    names = {"M": "Monday", "T": "Tuesday", "W": "Wednesday", "R": "Thursday", "F": "Friday"}
    rooms, in_use = {}, {}
    for _, sem, room, days, slot, _, _ in SECTIONS:
        room, days = _real_room(room), _weekdays(days)
        if sem is None or room is None:
            continue
        building = room.split(" ")[0]
        rooms.setdefault((sem, building), set()).add(room)
        if days is None or slot is None or slot in ("", "Unknown", "UNKWN", "Arr", "ARR", "TBA"):
            continue
        for letter in days:
            if letter in names:
                in_use.setdefault((sem, building, names[letter], slot), set()).add(room)
    expected = sorted(((s, b, w, t, len(r), len(rooms[(s, b)]), len(r) / len(rooms[(s, b)]))
                       for (s, b, w, t), r in in_use.items()), key=repr)
    assert rows_of(build_building_slot_utilization(df)) == expected


DEPT_SCHEMA = "section_id bigint, course_code string, semester string, department string, enrolled int, capacity int"

# Made-up sections without their ids: two alike, overbooking, nulls, zero and negative
# counts, an empty department and malformed semesters.
DEPT_ROWS = [
    ("BIO 1", "Fall 2025", "BIO", 30, 40),
    ("BIO 1", "Fall 2025", "BIO", 30, 40),
    ("BIO 2", "Fall 2025", "BIO", 50, 40),
    ("BIO 1", "Spring 2026", "BIO", 20, 40),
    ("BIO 1", "Winter 2026", "BIO", 5, 10),
    ("GEO 1", "Fall 2025", "GEO", None, 40),
    ("GEO 1", "Fall 2025", "GEO", 10, 0),
    ("GEO 1", "Fall 2025", "GEO", -1, 10),
    ("GEO 1", "Fall 2025", "", 10, 10),
    ("GEO 1", "FALL 2025", "GEO", 10, 20),
    ("GEO 1", "Fall 2025 ", "GEO", 7, 20),
    ("GEO 1", None, "GEO", 7, 20),
]


def _numbered(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], DEPT_SCHEMA)


def test_department_seat_fill_brute_force(spark):
    from schedlens.plans.planning import build_department_seat_fill
    totals = {}
    for _, sem, dept, enr, cap in DEPT_ROWS:
        if None in (sem, dept, enr, cap) or dept == "" or cap == 0 or enr < 0 or cap < 0:
            continue
        n, offered, filled = totals.get((sem, dept), (0, 0, 0))
        totals[(sem, dept)] = (n + 1, offered + cap, filled + min(enr, cap))
    expected = sorted(((s, d, n, o, f, f * 100 // o) for (s, d), (n, o, f) in totals.items()), key=repr)
    got = rows_of(build_department_seat_fill(_numbered(spark, DEPT_ROWS)))
    assert got == expected
    assert ("Fall 2025", "BIO", 3, 120, 100, 83) in got


def test_course_offering_trend_brute_force(spark):
    from schedlens.plans.planning import build_course_offering_trend
    offerings = {}
    for course, sem, _, enr, cap in DEPT_ROWS:
        if None in (sem, enr, cap) or cap <= 0 or enr < 0 or not re.fullmatch(r"(Winter|Spring|Summer|Fall) [0-9]{4}", sem):
            continue
        n, e, c = offerings.get((course, sem), (0, 0, 0))
        offerings[(course, sem)] = (n + 1, e + enr, c + cap)
    expected = []
    for course in {c for c, _ in offerings}:
        previous = None
        for sem in sorted((s for c, s in offerings if c == course), key=_term_key):
            n, e, c = offerings[(course, sem)]
            expected.append((course, sem, n, e, c, previous and previous[0],
                             None if previous is None else e - previous[1]))
            previous = (sem, e)
    got = rows_of(build_course_offering_trend(_numbered(spark, DEPT_ROWS)))
    assert got == sorted(expected, key=repr)
    assert ("BIO 1", "Spring 2026", 1, 20, 40, "Winter 2026", 15) in got


def test_overbooked_sections_brute_force(spark):
    from schedlens.plans.planning import DEFAULT_OVERBOOKED_PERCENT, build_overbooked_sections
    # Made-up rows: exactly at the limit (not overbooked), just over it, and odd rows.
    rows = DEPT_ROWS + [("CHM 1", "Fall 2025", "CHM", 105, 100), ("CHM 2", "Fall 2025", "CHM", 106, 100),
                        ("CHM 3", "Fall 2025", "CHM", 2, 1), ("CHM 4", "Fall 2025", "CHM", 9, -3)]
    groups = {}
    for _, sem, dept, enr, cap in rows:
        if None in (sem, dept, enr, cap) or dept == "" or cap <= 0:
            continue
        n, n_over, most = groups.get((sem, dept), (0, 0, None))
        over = 100 * enr > (100 + DEFAULT_OVERBOOKED_PERCENT) * cap
        if over:
            most = max(most, enr - cap) if most is not None else enr - cap
        groups[(sem, dept)] = (n + 1, n_over + over, most)
    expected = sorted(((s, d, n, o, m) for (s, d), (n, o, m) in groups.items() if o > 0), key=repr)
    got = rows_of(build_overbooked_sections(_numbered(spark, rows)))
    assert got == expected
    # The negative capacity leaves CHM with three sections.
    assert ("Fall 2025", "CHM", 3, 2, 6) in got and ("Fall 2025", "BIO", 3, 1, 10) in got
