"""Timetables and course sets on made-up registrations, against their laws and plain counting."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from schedlens.plans import student_courses

EXAMS = "exam_id long, term string, course string"
REGISTRATIONS = "registration_id long, student_id long, exam_id long, withdrawn_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    """Three terms, one of them of a single course; with copies, withdrawals, nulls and unknown exams."""
    dice = random.Random(8)
    exams = [(i, f" {'abz'[i % 2 if i < 60 else 2]}", f"{'BIO' if i % 3 else 'ART'} {100 + i % 17} ") for i in range(61)]
    rows = [(s * 10 + k, s, dice.choice(exams)[0]) for s in range(120) for k in range(dice.randint(1, 6))]
    registrations = [(*row, dt.datetime(2020, 1, 1) if row[0] % 11 == 0 else None) for row in rows]
    registrations += [registrations[1], (9990, None, 1, None), (9991, 5, None, None), (9992, 5, 999, None)]
    takes = defaultdict(set)
    names = {i: (term.strip(), course.strip()) for i, term, course in exams}
    for _, student, exam, withdrawn in registrations:
        if student is not None and exam in names and withdrawn is None:
            takes[names[exam][0], student].add(names[exam][1])
    return spark.createDataFrame([*exams, exams[0]], EXAMS), spark.createDataFrame(registrations, REGISTRATIONS), takes, set(names.values())


def test_no_student_has_two_exams_at_once_and_none_could_be_earlier(tables):
    exams, registrations, takes, courses = tables
    conflicts = defaultdict(set)
    for (term, _), taken in takes.items():
        for one in taken:
            conflicts[term, one] |= taken - {one}
    rows = student_courses.build_exam_timetable(exams, registrations).collect()
    slots = {(r.term, r.course): r.slot for r in rows}
    assert len(rows) == len(slots) and slots.keys() == courses
    assert {(r.term, r.course): r.n_conflicts for r in rows} == {c: len(conflicts[c]) for c in courses}
    for (term, course), slot in slots.items():
        others = {slots[term, other] for other in conflicts[term, course]}
        assert slot not in others and others >= set(range(1, slot))


def test_sets_of_courses_equal_counting_all(tables):
    exams, registrations, takes, _ = tables
    counts = defaultdict(int)
    students = defaultdict(set)
    for (term, student), taken in takes.items():
        students[term].add(student)
        for size in range(2, len(taken) + 1):
            for courses in combinations(sorted(taken), size):
                counts[term, courses] += 1
    for one_in in (500, 30):
        found = {(r.term, tuple(r.courses)): r.n_students for r in student_courses.build_courses_taken_together(exams, registrations, 2, one_in).collect()}
        assert found == {key: n for key, n in counts.items() if n >= 2 and n * one_in >= len(students[key[0]])} and found
    assert student_courses.build_courses_taken_together(exams.limit(0), registrations).count() == 0


def test_every_student_counts_once_per_span(tables):
    exams, registrations, takes, courses = tables
    expected = {}
    terms = sorted({term for term, _ in courses})
    for i, first in enumerate(terms):
        for last in terms[i:]:
            heads = defaultdict(set)
            for (term, student), taken in takes.items():
                if first <= term <= last:
                    for course in taken:
                        heads[course.split()[0]].add(student)
            expected |= {(department, first, last): len(found) for department, found in heads.items()}
    assert {tuple(r)[:3]: r.n_students for r in student_courses.build_department_headcounts(exams, registrations).collect()} == expected
