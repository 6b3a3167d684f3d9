"""Where the schedule tables live inside a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

- ``section_lines``: lines of the current 11-field class export
- ``legacy_section_lines``: lines of the legacy 9-field class export
- ``exam_lines``: lines of the tab-separated exam export
- ``sections``: the typed registrar extract
- ``section_dates``: first and last meeting day of its sections
- ``exams``: the typed exam schedule
- ``registrations``: students registered for its exams
"""

from __future__ import annotations

SECTION_LINES = "section_lines"
LEGACY_SECTION_LINES = "legacy_section_lines"
EXAM_LINES = "exam_lines"
SECTIONS = "sections"
SECTION_DATES = "section_dates"
EXAMS = "exams"
REGISTRATIONS = "registrations"


def table_path(tables_dir: str, table: str) -> str:
    """Path of a table's Parquet dataset in a table folder."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"
