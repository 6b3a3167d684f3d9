"""Every report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from schedlens.catalog import REPORTS

TABLES = ("section_lines", "legacy_section_lines", "exam_lines", "sections", "section_dates", "exams", "registrations")
WITH_SQL = sorted(name for name, report in REPORTS.items() if report.sql)


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def _sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_reference_sql(spark, tables, name):
    folder, con = tables
    report = REPORTS[name]
    df = report.query(spark, folder)
    expected = con.sql(report.sql)
    assert df.columns == list(expected.columns)
    assert _sorted_rows(df.collect()) == _sorted_rows(expected.fetchall())
