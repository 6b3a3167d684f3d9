"""Text export: headerless TSV in key order, never over an existing folder."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from schedlens.plans import departments, vacancy
from schedlens.sources.sinks import write_lines, write_report


def _read_text(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_write_report_orders_and_refuses_overwrite(spark, small_tables, tmp_path):
    out = str(tmp_path / "vacancy")
    df = vacancy.building_vacancy(spark, small_tables)
    write_report(df, out, ["building"])
    lines = _read_text(out)
    expected = sorted((r.building, r.percent_vacant) for r in df.collect())
    assert lines == [f"{b}\t{p}" for b, p in expected]
    with pytest.raises(AnalysisException):
        write_report(df, out, ["building"])


def test_dates_are_written_month_first(spark, small_tables, tmp_path):
    out = str(tmp_path / "dated")
    write_lines(departments.top_department_dated_lines(spark, small_tables), out, ["year"])
    lines = _read_text(out)
    rows = sorted(departments.top_department_dated(spark, small_tables).collect(), key=lambda r: r.year)
    assert len(lines) == len(rows)
    for line, row in zip(lines, rows):
        start, dept, total = line.split("\t")
        assert (dept, int(total)) == (row.department, row.total_enrolled)
        assert start == (f"01-01-{row.year}" if row.year_start else "")


def test_vacancy_lines_in_building_order(spark, small_tables, tmp_path):
    out = str(tmp_path / "lines")
    write_lines(vacancy.vacancy_report_lines_by_building(spark, small_tables), out, ("building",))
    lines = _read_text(out)
    buildings = [line.split("\t")[0] for line in lines]
    assert buildings == sorted(buildings, key=lambda b: b.encode("utf-8"))
    assert all(line.endswith("%") for line in lines)


def test_shared_folder_comes_from_the_session(spark):
    from schedlens.session import shared_dir
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == expected.rstrip("/")
