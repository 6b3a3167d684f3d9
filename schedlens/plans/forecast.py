"""How many students will a course have?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.calendar import term_rank
from schedlens.functions.text import trim_control
from schedlens.plans.export_lines_sql import TRIM_CONTROL
from schedlens.plans.inputs import section_rows
from schedlens.plans.planning import one_row_per_section
from schedlens.plans.room_search import TERM_PATTERN, single_spaced

FORECAST_YEAR = 2026
#: A course's own history weighs as much as the usual enrollment after so many semesters.
USUAL_SEMESTERS = 4


def course_enrollments(sections: DataFrame) -> DataFrame:
    """Students ``enrolled`` per ``course_code`` and ``semester``, with its ``year``; unreadable semesters and counts are left out."""
    once = one_row_per_section(sections, "course_code", "semester", "enrolled").where("enrolled >= 0")
    named = once.select(trim_control(F.col("course_code")).alias("course_code"), F.initcap(single_spaced(F.col("semester"))).alias("semester"), "enrolled")
    readable = named.where(F.col("semester").rlike(TERM_PATTERN) & term_rank(F.substring_index("semester", " ", 1)).isNotNull())
    return (readable.groupBy("course_code", "semester").agg(F.sum("enrolled").alias("enrolled"))
                    .withColumn("year", F.substring_index("semester", " ", -1).cast("int")))


def build_enrollment_forecast(sections: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """The expected and actual enrollment of each course in the semesters of ``year``, from earlier years alone.

    A course is expected to enroll its median semester, drawn towards the median of
    all courses the more, the fewer semesters it has been offered. Medians keep one
    odd semester from deciding, and courses without a history are left out.
    """
    totals = course_enrollments(sections)
    earlier = totals.where(F.col("year") < year)
    usual = earlier.agg(F.median("enrolled").alias("usual"))
    history = earlier.groupBy("course_code").agg(F.median("enrolled").alias("median"), F.count("*").alias("semesters"))
    usual = F.lit(USUAL_SEMESTERS) * usual.scalar()
    expected = (F.col("semesters") * F.col("median") + usual) / (F.col("semesters") + USUAL_SEMESTERS)
    return totals.where(F.col("year") == year).join(history, "course_code").select("course_code", "semester", expected.alias("forecast"), "enrolled")


def enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected enrollment per course and semester of the coming year."""
    return build_enrollment_forecast(section_rows(spark, tables_dir))


ENROLLMENT_FORECAST_SQL = f"""
WITH once AS (
  SELECT DISTINCT section_id, {TRIM_CONTROL.format('course_code')} AS course_code, enrolled,
         lower(regexp_replace(trim(semester), ' +', ' ', 'g')) AS semester
  FROM sections WHERE enrolled >= 0
), totals AS (
  SELECT course_code, upper(semester[1]) || semester[2:] AS semester, TRY_CAST(right(semester, 4) AS INTEGER) AS year, CAST(sum(enrolled) AS BIGINT) AS enrolled
  FROM once WHERE regexp_full_match(semester, '(winter|spring|summer|fall) [0-9]{{4}}') GROUP BY ALL
), history AS (
  SELECT course_code, median(enrolled) AS median, count(*) AS n FROM totals WHERE year < {FORECAST_YEAR} GROUP BY course_code
)
SELECT course_code, semester,
       (n * median + {USUAL_SEMESTERS} * (SELECT median(enrolled) FROM totals WHERE year < {FORECAST_YEAR})) / (n + {USUAL_SEMESTERS}) AS forecast, enrolled
FROM totals JOIN history USING (course_code) WHERE year = {FORECAST_YEAR}"""
