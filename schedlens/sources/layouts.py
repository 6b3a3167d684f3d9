"""Field layouts of the registrar's delimited exports.

Positions are zero-based. Positions not named here are never read, but they
still count toward a line's field count.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ExportLayout:
    """Where each column sits in a delimited export line."""

    name: str
    delimiter: str
    width: int
    text_fields: dict[str, int] = field(default_factory=dict)
    count_fields: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        ordered = sorted({**self.text_fields, **self.count_fields}.items(), key=lambda kv: kv[1])
        return [name for name, _ in ordered]


# Current class export: registration number, course code, section, semester,
# department, room, days, time slot, course title, enrolled, capacity.
CLASS_SCHEDULE = ExportLayout(
    name="class_schedule",
    delimiter=",",
    width=11,
    text_fields={"semester": 3, "department": 4, "room": 5, "days": 6,
                 "time_slot": 7, "course_name": 8},
    count_fields={"enrolled": 9, "capacity": 10},
)

# Legacy class export: registration number, semester, room, course code,
# section, days, time slot, enrolled, capacity (capacity often missing).
CLASS_SCHEDULE_V1 = ExportLayout(
    name="class_schedule_v1",
    delimiter=",",
    width=9,
    text_fields={"semester": 1, "room": 2},
    count_fields={"enrolled": 7, "capacity": 8},
)

# Exam export, tab-separated: term code, course, section, title, hall, date,
# weekday, start time, end time, proctor, seats, campus, note.
EXAM_SCHEDULE = ExportLayout(
    name="exam_schedule",
    delimiter="\t",
    width=13,
    text_fields={"term": 0, "hall": 4, "start_time": 7},
)

# The exam export with the fields that identify an exam session: term, course,
# section, hall, date (MM/DD/YYYY) and start time, plus its proctor, seat count
# and campus.
EXAM_SESSIONS = ExportLayout(
    name="exam_sessions",
    delimiter="\t",
    width=13,
    text_fields={"term": 0, "course": 1, "section": 2, "hall": 4, "exam_date": 5,
                 "start_time": 7, "proctor": 9, "campus": 11},
    count_fields={"seats": 10},
)
