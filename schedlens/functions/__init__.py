"""Column expressions: field splitting, text rules, calendar and measures."""

from schedlens.functions.calendar import (
    TERM_ORDER,
    WEEKDAY_LETTERS,
    explode_weekdays,
    meeting_letters,
    semester_of_date,
    term_rank,
    weekday_letter_of_date,
    weekday_name,
    year_start,
)
from schedlens.functions.fields import field_at, field_count, parse_count, split_fields
from schedlens.functions.measures import (
    DEMAND_BANDS,
    NO_DEMAND,
    demand_label,
    percent_vacant,
    truncated_div,
)
from schedlens.functions.text import (
    BUILDING_PLACEHOLDERS,
    SCHEDULE_PLACEHOLDERS,
    UNASSIGNED_HALL,
    first_word,
    is_assigned_room,
    is_inside_placeholder,
    is_placeholder,
    space_parts,
    trim_control,
    year_of_semester,
)

__all__ = [
    "BUILDING_PLACEHOLDERS", "DEMAND_BANDS", "NO_DEMAND", "SCHEDULE_PLACEHOLDERS",
    "TERM_ORDER", "UNASSIGNED_HALL", "WEEKDAY_LETTERS", "demand_label",
    "explode_weekdays", "field_at", "field_count", "first_word", "is_assigned_room",
    "is_inside_placeholder", "is_placeholder", "meeting_letters", "parse_count",
    "percent_vacant", "space_parts", "semester_of_date", "split_fields", "term_rank",
    "trim_control", "truncated_div", "weekday_letter_of_date", "weekday_name",
    "year_of_semester", "year_start",
]
