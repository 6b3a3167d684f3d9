"""Random export lines: Spark's parsing against a plain Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schedlens.functions.fields import parse_count, split_fields
from schedlens.functions.text import is_inside_placeholder, trim_control

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def split_rule(line: str, delimiter: str) -> list[str]:
    """Split at every delimiter, drop trailing empty fields; '' stays one field."""
    if line == "":
        return [""]
    parts = line.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def count_rule(value):
    if value is None or not re.fullmatch(r"[+-]?[0-9]+", value, flags=re.ASCII):
        return None
    number = int(value)
    return number if INT_MIN <= number <= INT_MAX else None


pieces = st.sampled_from(["", ",", ",,", "\t", " ", "\r", "a", "Oak 1", "7", "+3", "-0",
                          "2147483648", "٢٤", "5.0", "1_0", "n/a", "é", "数据", "\x0b"])
lines = st.lists(st.lists(pieces, max_size=14).map("".join), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_split_and_counts_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(line,) for line in batch], "line string")
    rows = df.select(
        "line",
        split_fields(F.col("line"), ",").alias("comma"),
        split_fields(F.col("line"), "\t").alias("tab"),
        parse_count(F.col("line")).alias("count"),
        trim_control(F.col("line")).alias("trimmed"),
        is_inside_placeholder(F.col("line"), ("Unknown", "UNKWN", "Arr")).alias("inside"),
    ).collect()
    for r in rows:
        assert r.comma == split_rule(r.line, ","), r.line
        assert r.tab == split_rule(r.line, "\t"), r.line
        assert r["count"] == count_rule(r.line), r.line
        assert r.trimmed == r.line.strip("".join(chr(c) for c in range(0x21))), r.line
        assert r.inside == any(r.line in p for p in ("Unknown", "UNKWN", "Arr")), r.line
