"""Hash trees against a plain recursive construction on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from schedlens.llm.manifest import prove_documents

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def _levels(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for level in levels[:-1]:
        start = at // 8 * 8
        path.append(("".join(level[start:at]), "".join(level[at + 1 : start + 8])))
        at //= 8
    return path


@pytest.mark.parametrize("sizes", [{None: 3, "de": 1, "en": 75, "é": 8, "": 9}, {"en": 1}, {f"l{i:02}": 1 for i in range(11)}])
def test_trees_equal_a_plain_construction(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for k in range(n):
            rows.append((i * 7 % 1009, "s" if k % 2 else None, lang, None if k % 5 == 0 else k, [None, "", "Text É", "plain"][k % 4], "a clashing column"))
            i += 1
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = {r.doc_id: r for r in prove_documents(table, F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))).collect()}
    assert len(found) == len(rows)
    by_lang = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in sizes}
    trees = {lang: _levels([_leaf(r) for r in group]) for lang, group in by_lang.items()}
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = _levels([trees[lang][-1][0] for lang in langs])
    for lang, group in by_lang.items():
        for at, row in enumerate(group):
            path = _siblings(trees[lang], at) + _siblings(top, langs.index(lang))
            reached = _leaf((*row[:4], row[4].lower() if row[4] and row[0] % 2 == 0 else row[4]))
            for left, right in path:
                reached = _hash(left, reached, right)
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (_leaf(row), trees[lang][-1][0], top[-1][0])
            assert (got.proof_sha256, got.folded_root) == (_hash(*(left + right for left, right in path)), reached)
            assert got.verified == (row[0] % 2 == 1 or row[4] != "Text É")


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, None, None, None, None, None)] * 2 + [(5, "s", "en", 1, "a", None)] * 9
    table = spark.createDataFrame(rows, COLUMNS)
    found = prove_documents(table, F.col("text")).collect()
    assert len(found) == 11 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert prove_documents(table.limit(0), F.col("text")).count() == 0
