"""Phrase mining against counting every phrase of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from schedlens.llm import phrases


def _expected(rows: list[tuple]) -> dict[tuple, tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text, _ in rows:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", plain):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in count.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:40], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, n, -score)
    return found


def test_phrases_equal_counting_them_all(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_WORDS", 500)  # several counts per task
    dice = random.Random(3)
    words = ["The", "old", "GARDEN", "gate", "été", "x", "of", "tree\x1c", "ÉTÉ", "10", "wall"]
    text = lambda: "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(dice.randint(0, 60)))
    copied = text() + text()
    rows = [(dice.choice(["en", "en", "fr", None]), dice.choice([text(), copied, f"{text()} {copied}"]), i) for i in range(150)]
    rows += [("en", None, 1), ("en", "", 1), (None, " \t.", 1), ("de", "one two", 1), ("fr", "gate " * 3000, 1)]
    table = spark.createDataFrame(rows, "lang string, text string, n int")
    found = {(r.lang, r.rank): tuple(r)[2:] for r in phrases.mine_phrases(table, 40).collect()}
    assert found == _expected(rows) and len({lang for lang, _ in found}) == 3
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    table = spark.createDataFrame([(3 * 10**12 + 1, 4 * 10**12 + 7, 5 * 10**12 + 3)], "a long, l long, r long")
    a, left, right = table.first()
    assert table.select(phrases.association("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)


def test_every_word_begins_in_one_chunk():
    dice = random.Random(5)
    text = " ".join("".join(dice.choices("abcdef", k=dice.randint(1, 6))) for _ in range(2000)).encode()
    chunks = phrases.cut_text(text)
    assert len(chunks) > 50
    assert b"".join(chunk.split(phrases.SEAM)[0] for chunk in chunks).split() == text.split()
    assert all(len(chunk.split(phrases.SEAM)[1].split()) == phrases.MOST_WORDS - 1 for chunk in chunks[:-1] if chunk is not chunks[-2])
