"""What students take together, and what follows for exams and departments.

- ``exam_timetable``: a slot for each course's exam, so that no student has two at once.
- ``courses_taken_together``: sets of courses that many students take in one term.
- ``department_headcounts``: different students per department over any span of terms.
"""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.text import first_word, trim_control
from schedlens.plans.export_lines_sql import TRIM_CONTROL
from schedlens.plans.students import current_registrations
from schedlens.sources.tables import EXAMS, REGISTRATIONS, table_path

LEAST_STUDENTS = 3
#: A set of courses must be taken by one in so many of the term's students.
STUDENTS_PER_SET = 500


def exam_courses(exams: DataFrame) -> DataFrame:
    """The ``term`` and ``course`` of each exam."""
    return exams.select("exam_id", *(trim_control(F.col(name)).alias(name) for name in ("term", "course"))).distinct()


def courses_of_students(exams: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each ``term``, ``student_id`` and ``course`` once, if the student is registered for one of its exams."""
    return current_registrations(registrations).join(exam_courses(exams), "exam_id").select("term", "student_id", "course").distinct()


def course_conflicts(taken: DataFrame) -> DataFrame:
    """The courses (``others``) that share a student with each course of a term.

    Courses are paired per student, so there are no more pairs than what single
    students take, and a pair counts once however many share it.
    """
    other = taken.select("term", "student_id", F.col("course").alias("other"))
    pairs = taken.join(other, ["term", "student_id"]).where("course != other").select("term", "course", "other").distinct()
    return pairs.groupBy("term", "course").agg(F.collect_list("other").alias("others"))


def place_exams(courses: pd.DataFrame) -> pd.DataFrame:
    """Give each course of a term the first slot that none of its ``others`` has, those with most conflicts first."""
    courses = courses.sort_values(["n_conflicts", "course"], ascending=[False, True])
    slots: dict[str, int] = {}
    for course, others in zip(courses["course"], courses["others"], strict=True):
        taken = {slots.get(other) for other in others}
        slots[course] = next(slot for slot in range(1, len(taken) + 2) if slot not in taken)
    return courses.assign(slot=courses["course"].map(slots))[["term", "course", "slot", "n_conflicts"]]


def build_exam_timetable(exams: DataFrame, registrations: DataFrame) -> DataFrame:
    """A slot for the exam of every course, different from those of all courses that share a student with it.

    No course could move to an earlier slot. Spark finds the conflicts; the courses
    of a term are then placed one after the other in one task, which holds the
    term's catalog and its conflicts, however many students there are.
    """
    courses = exam_courses(exams).select("term", "course").distinct()
    conflicts = course_conflicts(courses_of_students(exams, registrations))
    others = F.coalesce("others", F.array().cast("array<string>"))
    placed = courses.join(conflicts, ["term", "course"], "left").select("term", "course", others.alias("others"), F.size(others).cast("long").alias("n_conflicts"))
    return placed.groupBy("term").applyInPandas(place_exams, "term string, course string, slot int, n_conflicts long")


def exam_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An exam timetable for every term in which no student has two exams at once."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_exam_timetable(read(EXAMS), read(REGISTRATIONS))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, so that later steps neither repeat nor replan what made it.

    A local session without such a folder gets a temporary one; a cluster must set
    ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir() and context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="schedlens-"))
    return df.checkpoint()


def build_courses_taken_together(exams: DataFrame, registrations: DataFrame, least: int = LEAST_STUDENTS, one_in: int = STUDENTS_PER_SET) -> DataFrame:
    """Every set of two or more courses of a term that at least ``least`` and one in ``one_in`` of its students take.

    Sets grow by one course at a time, and only those that enough students take
    grow on: a larger set cannot have more students than its parts. This ends with
    the largest such set, so the number of steps does not depend on the data's size.
    """
    taken = checkpointed(courses_of_students(exams, registrations))
    needed = checkpointed(taken.groupBy("term").agg(F.greatest(F.lit(least), F.ceil(F.count_distinct("student_id") / one_in)).alias("needed")))

    def enough(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sets with enough students, and who takes them."""
        counts = sets.groupBy("term", "courses").agg(F.count("*").alias("n_students")).join(needed, "term").where("n_students >= needed")
        counts = checkpointed(counts.select("term", "courses", "n_students"))
        return counts, checkpointed(sets.join(counts.select("term", "courses"), ["term", "courses"]))

    _, sets = enough(taken.select("term", "student_id", F.array("course").alias("courses")))
    single = sets.select("term", "student_id", F.col("courses")[0].alias("course"))
    found = None
    while True:
        longer = sets.join(single, ["term", "student_id"]).where(F.col("course") > F.element_at("courses", -1))
        counts, sets = enough(longer.select("term", "student_id", F.array_append("courses", F.col("course")).alias("courses")))
        found = counts if found is None else found.union(counts)
        if counts.isEmpty():
            return found


def courses_taken_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of courses that many students take in the same term."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_courses_taken_together(read(EXAMS), read(REGISTRATIONS))


def build_department_headcounts(exams: DataFrame, registrations: DataFrame) -> DataFrame:
    """Different students that each department teaches from one term to another, for all spans of terms.

    A student counts for a span if their first term from its start on is not after
    its end. So each student is counted once per term taught, between the term
    before and this one, and everything else adds up these few numbers.
    """
    terms = exam_courses(exams).select("term").distinct().select("term", F.row_number().over(Window.orderBy("term")).alias("number"), F.count("*").over(Window.partitionBy()).alias("last"))
    taught = (courses_of_students(exams, registrations).join(terms, "term")
              .select(first_word(F.col("course")).alias("department"), "student_id", "number").distinct())
    before = F.lag("number", 1, 0).over(Window.partitionBy("department", "student_id").orderBy("number"))
    first_taught = taught.withColumn("before", before).groupBy("department", "before", "number").agg(F.count("*").alias("n"))
    by_start = (first_taught.withColumn("start", F.explode(F.sequence(F.col("before") + 1, F.col("number"))))
                .groupBy("department", "start", "number").agg(F.sum("n").alias("n")))
    span = Window.partitionBy("department", "start").orderBy("number")
    steps = by_start.select("department", "start", "number", F.sum("n").over(span).alias("n_students"), F.lead("number").over(span).alias("next"))
    ends = F.explode(F.sequence(F.col("number").cast("long"), F.coalesce(F.col("next").cast("long") - 1, F.col("last"))))
    spans = steps.join(terms.select("number", "last"), "number").select("department", "start", ends.alias("end"), "n_students")
    named = lambda number, name: terms.select(F.col("number").alias(number), F.col("term").alias(name))
    return (spans.join(named("start", "first_term"), "start").join(named("end", "last_term"), "end")
                 .select("department", "first_term", "last_term", "n_students"))


def department_headcounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different students per department for every span of terms."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    return build_department_headcounts(read(EXAMS), read(REGISTRATIONS))


_TAKEN = f"""
taken AS (
  SELECT DISTINCT {TRIM_CONTROL.format('term')} AS term, {TRIM_CONTROL.format('course')} AS course, student_id
  FROM registrations JOIN exams USING (exam_id)
  WHERE withdrawn_at IS NULL AND student_id IS NOT NULL
)"""

COURSES_TAKEN_TOGETHER_SQL = f"""
WITH RECURSIVE {_TAKEN}, sets AS (
  SELECT term, student_id, [course] AS courses FROM taken
  UNION ALL
  SELECT term, student_id, list_append(courses, course) FROM sets JOIN taken USING (term, student_id) WHERE course > courses[-1]
), sizes AS (
  SELECT term, count(DISTINCT student_id) AS students FROM taken GROUP BY term
)
SELECT term, courses, count(*) AS n_students FROM sets JOIN sizes USING (term)
WHERE len(courses) > 1
GROUP BY term, courses, students HAVING count(*) >= {LEAST_STUDENTS} AND count(*) * {STUDENTS_PER_SET} >= students"""

DEPARTMENT_HEADCOUNTS_SQL = f"""
WITH {_TAKEN}, terms AS (SELECT DISTINCT {TRIM_CONTROL.format('term')} AS term FROM exams)
SELECT split_part(course, ' ', 1) AS department, a.term AS first_term, b.term AS last_term, count(DISTINCT student_id) AS n_students
FROM terms a JOIN terms b ON a.term <= b.term JOIN taken t ON t.term BETWEEN a.term AND b.term
GROUP BY ALL"""
