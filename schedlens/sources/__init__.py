"""Sources (raw exports, typed extract, table folders) and text sinks."""

from schedlens.sources.exports import (
    parse_export,
    read_class_schedule,
    read_class_schedule_v1,
    read_exam_schedule,
    read_lines_table,
    read_text_lines,
)
from schedlens.sources.extract import read_sections
from schedlens.sources.layouts import (
    CLASS_SCHEDULE,
    CLASS_SCHEDULE_V1,
    EXAM_SCHEDULE,
    ExportLayout,
)
from schedlens.sources.sinks import order_report, render_tsv, write_lines, write_report
from schedlens.sources.tables import table_path

__all__ = [
    "CLASS_SCHEDULE", "CLASS_SCHEDULE_V1", "EXAM_SCHEDULE", "ExportLayout",
    "order_report", "parse_export", "read_class_schedule", "read_class_schedule_v1",
    "read_exam_schedule", "read_lines_table", "read_sections", "read_text_lines",
    "render_tsv", "table_path", "write_lines", "write_report",
]
