"""Exams from the students' side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.text import trim_control
from schedlens.plans.export_lines_sql import TRIM_CONTROL
from schedlens.sources.tables import EXAMS, REGISTRATIONS, table_path


def current_registrations(registrations: DataFrame) -> DataFrame:
    """Each student and exam once, if a registration has not been withdrawn."""
    current = registrations.where("withdrawn_at is null and student_id is not null and exam_id is not null")
    return current.select("student_id", "exam_id").distinct()


def build_student_exam_clashes(exams: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pairs of exams of different courses that one student would sit at the same time.

    Exams are paired per student, so the pairs are bounded by what one student
    takes. Exams that only touch do not clash; those without a valid start and end
    are left out.
    """
    timed = exams.where("ends_at > starts_at").select("exam_id", trim_control(F.col("course")).alias("course"), "starts_at", "ends_at").distinct()
    sits = current_registrations(registrations).join(timed, "exam_id")
    side = lambda name: sits.select("student_id", *(F.col(c).alias(f"{name}_{c}") for c in ("exam_id", "course", "starts_at", "ends_at")))
    clash = (
        (F.col("first_exam_id") < F.col("second_exam_id")) & (F.col("first_course") != F.col("second_course"))
        & (F.col("first_starts_at") < F.col("second_ends_at")) & (F.col("second_starts_at") < F.col("first_ends_at"))
    )
    return side("first").join(side("second"), "student_id").where(clash).select(
        "student_id", "first_exam_id", "second_exam_id",
        F.greatest("first_starts_at", "second_starts_at").alias("clash_starts_at"), F.least("first_ends_at", "second_ends_at").alias("clash_ends_at"))


def student_exam_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who would have to sit two exams at once."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_student_exam_clashes(read(EXAMS), read(REGISTRATIONS))


STUDENT_EXAM_CLASHES_SQL = f"""
WITH sits AS (
  SELECT DISTINCT student_id, exam_id, {TRIM_CONTROL.format('course')} AS course, starts_at, ends_at
  FROM registrations JOIN exams USING (exam_id)
  WHERE withdrawn_at IS NULL AND student_id IS NOT NULL AND ends_at > starts_at
)
SELECT a.student_id, a.exam_id AS first_exam_id, b.exam_id AS second_exam_id,
       greatest(a.starts_at, b.starts_at) AS clash_starts_at, least(a.ends_at, b.ends_at) AS clash_ends_at
FROM sits a JOIN sits b ON a.student_id = b.student_id AND a.exam_id < b.exam_id AND a.course <> b.course
  AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at"""
