"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rest string"


def _text(dice: random.Random, words: list[str], count: int) -> str:
    return " ".join(dice.choices(words, k=count))


@pytest.fixture
def folder(spark, tmp_path):
    dice = random.Random(1)
    english = "the and of to in that was with his they which from have not were there".split() + ["".join(dice.choices("etaoinshr", k=6)) for _ in range(400)]
    german = "der die und das nicht ist ein mit auf den von sich auch wird eine".split() + ["".join(dice.choices("enisratdhuü", k=7)) for _ in range(400)]
    passage = _text(dice, english, 60)
    rows = [(i, _text(dice, german if i % 3 == 0 else english, 80), "de" if i % 3 == 0 else "en") for i in range(150)]
    rows += [(i, f"{_text(dice, english, 60)} grobian {_text(dice, english, 20)}", "en") for i in range(200, 260)]  # "grobian" stands for an insult
    original = _text(dice, english, 100)
    rows += [(300, original, "en"), (301, original, "en"), (302, f"{original} more", "en")]
    rows += [(310 + i, f"{_text(dice, english, 90)} {passage} {_text(dice, english, 90)}", "en") for i in range(3)]
    rows += [(400, None, "en"), (401, "", None), (402, "12 34", "en")]
    documents = [(i, text, lang, f"s{i % 4}", len(text or ""), "a clashing column") for i, text, lang in rows]
    spark.createDataFrame([*documents, documents[1]], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(200 <= i < 260), 1) for i, *_ in rows if i < 260]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), passage


def test_every_stage_takes_effect(spark, folder, tmp_path):
    tables, passage = folder
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    clean = {*range(150), *range(300, 303), *range(310, 313)}
    assert ids["toxicity"] == clean | {400, 401, 402}
    assert ids["language"] == clean
    assert ids["near_duplicates"] == clean - {301, 302}
    assert sum(r.doc_id == 1 for r in kept["near_duplicates"]) == 2
    texts = {r.doc_id: r.text for r in kept["repeated_passages"]}
    assert texts.keys() == ids["near_duplicates"] and not any(passage in text for text in texts.values())
    assert all(r.n_chars == len(r.text) for r in kept["repeated_passages"])
    assert {r.doc_id for r in kept["packing"]} == set(texts)


def test_no_documents(spark, folder, tmp_path):
    tables, _ = folder
    empty = str(tmp_path / "empty")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
