"""Restoring disguised words: l3tters as digits, s p a c e d and repeeeated letters.

A disguised word is a noisy reading of a plain one. Each character opens a few
readings (itself, the letters it imitates, or nothing), and a Viterbi search
takes the reading that a letter model of the corpus finds likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np

#: Letters that a character may stand for; an empty string drops it.
IMITATIONS = {
    "0": ("o",), "1": ("i", "l"), "2": ("z",), "3": ("e",), "4": ("a",), "5": ("s",), "6": ("g", "b"), "7": ("t",), "8": ("b",), "9": ("g",),
    "@": ("a",), "$": ("s",), "!": ("i", "l"), "|": ("i", "l"), "+": ("t",), "(": ("c",), "€": ("e",), "£": ("l",), "%": ("",), "#": ("",), "&": ("",),
    "*": ("a", "e", "i", "o", "u", ""), ".": ("",), "-": ("",), "_": ("",), "'": ("",), ",": ("",), "/": ("",), "~": ("",), "^": ("",), ":": ("",), ";": ("",),
}
#: Plain words have double letters and gaps between them, so a second letter or a gap is dropped less readily than a third letter.
READING_COST = {"": 0.5, "letter": 0.0, "imitation": 1.0, "repetition": 1.0, "twice": 5.0, "joint": 3.0}
MODEL_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
#: Log probability of a letter after two that were never seen together.
UNSEEN = -log(len(MODEL_LETTERS) + 1)
BOUNDARY = " "
#: Stands in a reading where a gap was read as nothing.
JOINT = "\n"
ALPHABET = BOUNDARY + "".join(sorted(MODEL_LETTERS))
#: The code of characters that are neither model letters nor white space.
FOREIGN = len(ALPHABET)
LETTER_CODES = bytes(0 if chr(b).isspace() else ALPHABET.find(chr(b)) % (FOREIGN + 1) for b in range(256))
#: Two or more short pieces in a row, each with a space after it, which may be one word.
PIECES = re.compile(r"(?<![^ ])[^ ]{1,4} (?:[^ ]{1,4} )+")
#: Characters that a reading can only keep out of a word.
DROPPED = str.maketrans("", "", "".join(c for c, letters in IMITATIONS.items() if letters == ("",)))
REPEATED = re.compile(r"(.)\1+")
EDGES = re.compile(r"^[^\w@$]+|[\W_]+$")


def letter_trigrams(texts: list[str]) -> Counter[str]:
    """Letter trigrams of the words of lower-case ``texts`` with their counts; a space marks a word's ends.

    Only words of Latin letters count, so there are at most 59 cubed trigrams.
    """
    codes = np.frombuffer(f"  {' '.join(texts)} ".encode("latin-1", "replace").translate(LETTER_CODES), np.uint8).astype(np.int32)
    word = np.cumsum(codes == 0, dtype=np.int32)
    foreign = np.zeros(word[-1] + 1, bool)
    foreign[word[codes == FOREIGN]] = True
    first, middle, last = codes[:-2], codes[1:-1], codes[2:]
    counted = ((middle > 0) | (last > 0)) & ~foreign[word[2:] - (last == 0)]
    trigrams = (np.where(middle > 0, first, 0) * FOREIGN + middle) * FOREIGN + last
    counts = np.bincount(trigrams[counted])
    found = np.flatnonzero(counts)
    return Counter({ALPHABET[t // FOREIGN**2] + ALPHABET[t // FOREIGN % FOREIGN] + ALPHABET[t % FOREIGN]: n for t, n in zip(found.tolist(), counts[found].tolist(), strict=True)})


def letter_model(trigrams: dict[str, int]) -> dict[str, float]:
    """Log probability of each trigram's last letter after its first two.

    The entry of the two letters alone stands for all letters not seen after them.
    """
    after: Counter[str] = Counter()
    for trigram, n in trigrams.items():
        after[trigram[:2]] += n
    letters = len(MODEL_LETTERS) + 1
    model = {pair: log(0.1 / (n + 0.1 * letters)) for pair, n in after.items()}
    model.update((t, log((n + 0.1) / (after[t[:2]] + 0.1 * letters))) for t, n in trigrams.items())
    return model


def likeliest_reading(characters: str, model: dict[str, float]) -> str:
    """The likeliest plain reading of lower-case ``characters``.

    A gap is read as the end of a word, or as nothing, which leaves a ``JOINT``.
    """
    paths: dict[str, tuple[float, tuple]] = {BOUNDARY * 2: (0.0, ())}
    before, times = "", 0
    for character in characters:
        readings = [(letter, READING_COST["imitation" if letter else ""]) for letter in IMITATIONS.get(character, ())]
        if character == BOUNDARY:
            readings = [(BOUNDARY, 0.0), (JOINT, READING_COST["joint"])]
        elif character.isalpha() or not readings:
            readings.append((character, READING_COST["letter"]))
        times = times + 1 if character == before else 1
        if times > 1 and character != BOUNDARY:
            readings.append(("", READING_COST["twice" if times == 2 else "repetition"]))
        before = character
        following: dict[str, tuple[float, tuple]] = {}
        for last, (score, read) in paths.items():
            for letter, cost in readings:
                state, reached = last, score - cost
                if letter and letter != JOINT:
                    reached += model.get(last + letter, model.get(last, UNSEEN))
                    state = BOUNDARY * 2 if letter == BOUNDARY else last[1] + letter
                if state not in following or following[state][0] < reached:
                    following[state] = (reached, (read, letter) if letter else read)
        paths = following
    read = max(paths.items(), key=lambda path: path[1][0] + model.get(path[0] + BOUNDARY, model.get(path[0], UNSEEN)))[1][1]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def is_stretched(word: str, model: dict[str, float]) -> bool:
    """Whether dropping a repeated letter of ``word`` can make it likelier."""
    padded = f"{BOUNDARY}{word}{BOUNDARY}"
    for repeated in REPEATED.finditer(word):
        start, end = repeated.span()
        around = (padded[start : start + 3], padded[start + 1 : start + 4])
        if end - start > 2 or sum(model.get(t, model.get(t[:2], UNSEEN)) for t in around) < -READING_COST["twice"]:
            return True
    return False


def plain_word(token: str, model: dict[str, float]) -> str:
    """The word that a lower-case ``token`` holds, restored if it is disguised."""
    word = EDGES.sub("", token)
    if word.isalpha():
        return likeliest_reading(word, model) if is_stretched(word, model) else word
    return likeliest_reading(word, model) if any(map(str.isalpha, word)) else ""


def spaced_words(pieces: str, model: dict[str, float]) -> list[str]:
    """Words that are spread over several of the lower-case ``pieces`` between spaces."""
    return [word.replace(JOINT, "") for word in likeliest_reading(pieces.strip(), model).split(BOUNDARY) if JOINT in word]
