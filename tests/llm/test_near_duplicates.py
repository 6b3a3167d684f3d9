"""Near-duplicate groups against comparing all pairs of made-up texts."""

from __future__ import annotations

import random
import sys
from itertools import combinations

import numpy as np

from schedlens.llm import near_duplicates as nd


def _words(dice: random.Random, count: int) -> list[str]:
    return ["".join(dice.choices("abcdefghij", k=dice.randint(2, 7))) for _ in range(count)]


def _edited(dice: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = dice.randrange(len(words))
        words[at : at + dice.randint(0, 1)] = _words(dice, dice.randint(0, 2))
    return words


def _components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        one, other = sorted((find(a), find(b)))
        root[other] = one
    return {i: find(i) for i in ids}


def _jaccard(a: list[str], b: list[str]) -> float:
    one, other = ({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} for words in (a, b))
    return len(one & other) / len(one | other)


def test_groups_equal_comparing_all_pairs(spark):
    """Families of all sizes, chains of edits, and a passage that unlike texts share."""
    dice = random.Random(11)
    passage = _words(dice, 60)
    texts = [_words(dice, 80) + passage for _ in range(60)]
    for size in (2, 3, 5, 9, 40):
        original = _words(dice, dice.randint(60, 250))
        texts += [_edited(dice, original, dice.randint(0, len(original) // 40)) for _ in range(size)]
    chained = _words(dice, 200)
    for _ in range(12):
        texts.append(chained := _edited(dice, chained, 2))
    dice.shuffle(texts)
    rows = list(enumerate(texts))
    found = {r.id: r.group_id for r in nd.group_near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "id long, text string")).collect()}
    links = [(i, j) for (i, a), (j, b) in combinations(rows, 2) if _jaccard(a, b) >= 0.8]
    expected = _components([i for i, _ in rows], links)
    together = {(i, j) for i, j in combinations(sorted(expected), 2) if expected[i] == expected[j]}
    ours = {(i, j) for i, j in combinations(sorted(found), 2) if found[i] == found[j]}
    assert len(together) > 800
    assert ours <= together and len(ours) >= 0.9 * len(together)


def test_words_are_told_apart_by_their_hashes_alone():
    """Made-up words of all lengths, among them some that share their first and last letters, between all kinds of white space."""
    dice = random.Random(12)
    spaces = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
    words = ["a" * n for n in range(1, 40)] + [f"{'é' * 8}{i}{'Ü' * 8}" for i in range(20)] + ["\0", "a\0", "\0a", "İ", "ß", "ΟΔΟΣ"] + _words(dice, 500)
    texts = ["".join(dice.choice(spaces) * dice.randint(1, 3) + word for word in dice.choices(words, k=dice.randint(1, 400))) for _ in range(300)]
    texts += [None, "", " \n", "one", " one ", "one\u3000TWO"]
    hashes = [text.tolist() for text in nd.word_hashes(texts)]
    expected = [(text or "").lower().split() for text in texts]
    assert [len(text) for text in hashes] == [len(text) for text in expected]
    pairs = {pair for one, other in zip(expected, hashes, strict=True) for pair in zip(one, other, strict=True)}
    assert len(pairs) == len({word for word, _ in pairs}) == len({number for _, number in pairs}) > 500


def test_alignment_equals_the_edit_distance_of_copies():
    dice = random.Random(4)
    number = nd.WordNumbers().__getitem__
    as_numbers = lambda words: np.fromiter(map(number, words), np.uint64, len(words))
    for _ in range(50):
        original = _words(dice, dice.randint(20, 300))
        copy = _edited(dice, original, len(original) // 25)
        exact = nd.word_distance(original, copy, len(original) + len(copy))
        assert exact <= nd.aligned_distance(as_numbers(original), as_numbers(copy)) <= exact + 2


def test_long_texts_in_another_order_are_told_apart_at_once():
    words = [f"w{i}" for i in range(200_000)]
    moved = words[120_000:] + words[:120_000]
    assert not nd.similar(words, moved)
    assert nd.similar(words, words[1000:])
    assert nd.longest_rise(np.array([3, 1, 4, 0, 5, 9, 2, 6])).tolist() in ([0, 2, 4, 7], [1, 2, 4, 7], [0, 2, 4, 5], [1, 2, 4, 5])


def test_null_ids_no_rows_and_other_columns(spark):
    table = spark.createDataFrame([(None, "a b c", 1), (1, "a b c", 1), (1, "a b c", 2), (2, None, 3)], "id long, text string, root long")
    groups = sorted(((r.id, r.group_id) for r in nd.group_near_duplicates(table).collect()), key=str)
    assert groups == [(1, 1), (1, 1), (2, 2), (None, 1)]
    assert nd.group_near_duplicates(table.limit(0)).count() == 0


def test_copies_are_linked_however_many_texts_share_all_sketches(spark):
    """Twenty pairs of copies in one bucket, which nothing but their words tells apart."""
    dice = random.Random(3)
    passage = _words(dice, 60)
    originals = [_words(dice, 60) + passage for _ in range(20)]
    texts = [text for original in originals for text in (original, _edited(dice, original, 2))]
    classes = spark.createDataFrame([(i, len(text), list(range(nd.SKETCHES))) for i, text in enumerate(texts)], "id long, n_words long, sketches array<long>")
    found = nd.link_classes(classes, spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "id long, text string"))
    assert sorted((r.id, r.root) for r in found.collect()) == [(i + 1, i) for i in range(0, 40, 2)]


def test_copies_without_a_common_sketch_are_linked(spark):
    """Songs, made up for the test, whose long refrains differ in every fifth syllable."""
    dice = random.Random(6)
    rows = []
    for i in range(0, 8, 2):
        la, hey = f"la{i}", f"hey{i}"
        verses = [_words(dice, 20) for _ in range(10)]
        plain = [word for verse in verses for word in verse + [la] * 59]
        changed = [word for verse in verses for word in verse + [la, la, la, la, hey] * 11 + [la] * 4]
        number = nd.WordNumbers().__getitem__
        one, other = (set(nd.sketch(np.fromiter(map(number, song), np.uint64, len(song))).tolist()) for song in (plain, changed))
        assert nd.similar(plain, changed) and not one & other
        rows += [(i, " ".join(plain)), (i + 1, " ".join(changed))]
    found = nd.group_near_duplicates(spark.createDataFrame(rows, "id long, text string"))
    assert {r.id: r.group_id for r in found.collect()} == {i: i - i % 2 for i in range(8)}


def test_all_texts_of_a_repeated_id_are_compared(spark):
    dice = random.Random(8)
    one, other = _words(dice, 100), _words(dice, 100)
    rows = [(1, one), (1, other), (1, []), (2, [*one, "more"]), (3, [*other, "more"])]
    found = nd.group_near_duplicates(spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "id long, text string"))
    assert {(r.id, r.group_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 1)}


def test_texts_that_share_too_few_rare_shingles_do_not_meet(spark):
    """Letters, made up for the test, of common paragraphs; two with other paragraphs share a rare sentence."""
    dice = random.Random(9)
    paragraphs = [_words(dice, 30) for _ in range(10)]
    letters = []
    for _ in range(20):
        order, sentence = dice.sample(paragraphs, 10), _words(dice, 10)
        one, other = (sum(half, []) + sentence for half in (order[:5], order[5:]))
        letters += [one, other, [*one[:80], "new", *one[81:]]]
    texts = spark.createDataFrame([(i, " ".join(letter)) for i, letter in enumerate(letters)], "id long, text string")
    met = {(r.a, r.b) for r in nd.pairs_between_groups(texts.select("id"), spark.createDataFrame([], "id long, root long"), texts).collect()}
    similar = {(j, i) for (i, a), (j, b) in combinations(enumerate(letters), 2) if _jaccard(a, b) >= 0.8}
    assert len(similar) >= 20 and similar <= met
    assert not met & {(i + 1, i) for i in range(0, 60, 3)}
