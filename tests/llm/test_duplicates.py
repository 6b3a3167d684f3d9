"""Duplicate, language and toxicity operators against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from schedlens.llm import near_duplicates, repeated_passages, suffix_array, toxicity
from schedlens.llm.language import identify_languages


def _words(seed: int, count: int) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choices("abcdefghij", k=dice.randint(2, 7))) for _ in range(count)]


@pytest.mark.parametrize("step_cost", [0, 10**9])
def test_suffix_array_sorts_all_suffixes(step_cost, monkeypatch):
    monkeypatch.setattr(suffix_array, "STEP_COST", step_cost)
    dice = random.Random(1)
    for _ in range(300):
        text = bytes(dice.choices(b"abc"[: dice.randint(1, 3)], k=dice.randint(0, 40)))
        assert suffix_array.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_go_byte_for_byte(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", 2)  # the passage's regions are dealt to several shards
    shared = " ".join(_words(0, 60))
    texts = [f"{' '.join(_words(i, 30))} {shared[i:]}é{' '.join(_words(-i, 30))}" for i in range(1, 9)] + [None, "", "ab" * 300, shared[:199]]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.id]
        gone = {j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_near_duplicates_share_a_group(spark):
    base = _words(7, 200)
    edited = [*base[:50], "new", *base[51:120], *base[122:]]
    rows = [(5, " ".join(base)), (2, " ".join(edited)), (9, " ".join(base).upper()), (1, " ".join(_words(8, 200))), (3, None), (4, ""), (6, "one"), (7, "one")]
    rows += [(8, " ".join(base[100:] + base[:100]))]  # the same words in another order
    groups = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "id long, text string"))
    assert {r.id: r.group_id for r in groups.collect()} == {5: 2, 2: 2, 9: 2, 1: 1, 3: 3, 4: 4, 6: 6, 7: 6, 8: 8}


def test_passages_repeated_in_one_shard_go_from_the_others(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", 3)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 1)  # every shard is searched by itself
    shared = "".join(_words(0, 100))[:260]
    texts = [f"{' '.join(_words(i, 30))} {shared} {' '.join(_words(-i, 30))}" for i in range(1, 8)]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    assert all(shared[:200].encode() not in bytes(r.kept) and len(r.kept) <= r.n_bytes - len(shared) for r in rows)


def test_filled_in_templates_are_not_similar():
    base = _words(7, 200)
    filled = [f"new{i}" if i % 10 == 5 else word for i, word in enumerate(base)]
    assert not near_duplicates.similar(base, filled)
    assert near_duplicates.similar(base, [*base[:50], "new", *base[51:]])
    assert not near_duplicates.similar(base, base[100:] + base[:100])


def test_edited_copies_meet_an_original_that_is_not_the_first(spark):
    base = _words(7, 200)
    dice = random.Random(2)
    rows = [(1000, " ".join(base))]
    for i in range(60):
        at = dice.randrange(200)
        rows.append((i, " ".join(base[:at] + _words(100 + i, 38) + base[at:])))
    groups = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "id long, text string"))
    assert {r.group_id for r in groups.collect()} == {0}


def test_language_evidence_is_combined(spark):
    english, german = "the cat and the dog were here", "der Hund und die Katze sind hier"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de", None, None, "e" if i % 2 else "d") for i in range(40)]
    rows += [(100, german, "en", None, None, "d"), (101, None, None, None, None, None), (102, "12 34", "de", None, None, "d")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, domain string, host string")
    found = {r.id: (r.language, r.kept) for r in identify_languages(table).collect()}
    assert found[1] == ("en", True) and found[0] == found[100] == ("de", True)
    assert not found[101][1] and not found[102][1] and len(found) == len(rows)
    assert identify_languages(table.limit(0)).count() == 0


def test_rare_languages_are_told_apart(spark):
    texts = {"en": "the cat and the dog were here", "de": "der Hund und die Katze sind hier", "fi": "kissa ja koira olivat täällä eilen illalla"}
    rows = [(i, texts[language], language) for i, language in enumerate(["en"] * 2000 + ["de"] * 2000 + ["fi"] * 15)]
    table = spark.createDataFrame([(*row, None, None, None) for row in rows], "id long, text string, declared string, suffix string, domain string, host string")
    assert {r.id: r.language for r in identify_languages(table).collect()} == {i: language for i, _, language in rows}


def test_toxicity_learns_from_labels_and_sees_through_disguise(spark):
    # Made-up texts; "grobian" stands for an insult.
    rows = [(i, " ".join(_words(i, 20) + ["grobian"] * (i % 3 == 0))) for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, "you gr0b1an"), (901, None), (902, "you friend"), (903, "you g r o b i a n"), (904, "you grob ian")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(documents, labels).collect()}
    assert all(found[i].predicted == int(i % 3 == 0) for i in range(300))
    assert [found[i].predicted for i in (900, 901, 902, 903, 904)] == [1, 0, 0, 1, 1]
