"""The byte model and word scores against their definitions on made-up texts."""

from __future__ import annotations

import zlib
from collections import Counter
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest

from schedlens.llm import context_trees, language_model


def _weighted(counts: Counter, context: tuple, depth: int) -> float:
    """Log probability that the tree below ``context`` gives to ``counts`` of (bytes before, nearest first; choice)."""
    here = Counter()
    longer = set()
    for (before, choice), n in counts.items():
        if before[: len(context)] == context:
            here[choice] += n
            longer.add(before[: len(context) + 1])
    own = lgamma(here[0] + 0.5) + lgamma(here[1] + 0.5) - lgamma(here[0] + here[1] + 1) - log(pi)
    if len(context) == depth:
        return own
    below = sum(_weighted(counts, one, depth) for one in longer)
    return log(0.5) + max(own, below) + log(1 + exp(-abs(own - below)))


def _coded(text: bytes) -> Counter:
    padded = bytes(context_trees.DEPTH) + text
    return Counter((padded[i - 5 : i][::-1], padded[i]) for i in range(5, len(padded)))


def _codes(pairs) -> np.ndarray:
    return np.array([int.from_bytes(before + bytes([byte]), "big") for before, byte in pairs], np.uint64)


def test_byte_model_is_the_weighted_trees_next_step(spark):
    """The chance of a byte is what one more of it adds to the probability of the counted text."""
    seen = _coded(b"the tree at the gate that the tart ate")
    rows = [(int(code), n) for code, n in zip(_codes(seen), seen.values(), strict=True)]
    model = {r.code: r.value for r in context_trees.byte_model(spark.createDataFrame(rows, "code long, n long")).collect()}
    assert len(model) == len(seen)
    for (before, byte), code in zip(list(seen)[::4], _codes(list(seen)[::4]), strict=True):
        expected = 0.0
        for choice in range(8):
            same = Counter()
            for (other, b), n in seen.items():
                if b >> (8 - choice) == byte >> (8 - choice):
                    same[tuple(other), b >> (7 - choice) & 1] += n
            more = same + Counter({(tuple(before), byte >> (7 - choice) & 1): 1})
            expected += _weighted(more, (), 5) - _weighted(same, (), 5)
        assert model[int(code)] == pytest.approx(expected / log(10), abs=1e-9)


def test_chances_of_all_bytes_add_up_to_one(spark):
    seen = _coded(b"the tree at the gate that the tart ate")
    for before in (b" eht ", b"zzzzz", b"eh???"):
        judged = seen + Counter()
        rows = {int(c): n for c, n in zip(_codes(judged), judged.values(), strict=True)}
        asked = _codes((before, byte) for byte in range(256)).tolist()
        table = spark.createDataFrame([(c, rows.get(c, 0)) for c in {*rows, *asked}], "code long, n long")
        model = {r.code: r.value for r in context_trees.byte_model(table).collect()}
        assert sum(10 ** model[c] for c in asked) == pytest.approx(1)


def test_documents_are_scored_by_words_and_bytes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    texts = [None, "", "The cat \x0b THE cat\n", "été ÉTÉ x", *(f"the cat sat on mat {i % 7} and the catalog" for i in range(200)), "a" * 5000]
    rows = [(i, text, "a clashing column") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()}
    assert len(found) == len(rows)
    tokens = {i: [*(text or "").encode().lower().split(), b"\n"] for i, text, _ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i, words in tokens.items() if not held[i] for token in words)
    n = sum(counts.values())
    for i, words in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words))
        assert row.score < 0 and row.bits_per_byte > 0
    usual = [i for i in range(4, 204) if held[i]]
    assert sum(found[i].score for i in usual) > sum(found[i].base_score for i in usual)


def test_no_documents_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert language_model.score_texts(table).count() == 4
    assert language_model.score_texts(table.limit(0)).count() == 0
