"""Token ids of texts, computed word by word with the tokenizers library.

Both vocabularies split a text into pieces before they merge letters into
tokens, and no piece reaches across a space into the next word. A word's ids
therefore never depend on its neighbours, and each worker remembers the ids of
the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array

import regex
from tokenizers import Tokenizer

BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
REMEMBERED_WORDS = 800_000
LAST_LATIN = "\u024f"
SPACE_RUN = re.compile(r" \s")
BEFORE_WORD = re.compile(r"(?= \S)")


def tokenizer_folder() -> str:
    """The folder of vocabulary files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordMemory(dict):
    """Ids of words as little-endian unsigned 32-bit integers, by word."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class ByteTokenizer:
    """Byte-level tokens: the whole text, white space included, can be restored."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._merge = tokenizer.model.tokenize
        self._pieces = regex.compile(BYTE_PIECES).findall
        self._characters = byte_characters()
        self._after_space = WordMemory(lambda word: self._encode(" " + word))
        byte_of = {c: b for b, c in self._characters.items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            # A special token's name holds only characters that stand for themselves.
            self.token_bytes[i] = bytes(byte_of[c] for c in token)

    def _encode(self, text: str) -> bytes:
        mapped = (piece.encode().decode("latin-1").translate(self._characters) for piece in self._pieces(text))
        return array("I", [token.id for piece in mapped for token in self._merge(piece)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        after_space = self._after_space.__getitem__
        if SPACE_RUN.search(text):
            first, *rest = BEFORE_WORD.split(text)
            return self._encode(first) + b"".join([after_space(word[1:]) for word in rest])
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(after_space, rest))

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


class WordTokenizer:
    """Lower-case word tokens; white space is dropped."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._merge = tokenizer.model.tokenize
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = regex.compile(WORD_PIECES).findall
        self._characters = byte_characters()
        self._piece_ids = WordMemory(self._merge_piece)
        self._word_ids = WordMemory(self._encode)

    def _merge_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self._characters)
        return self._merge_mapped(piece)

    def _merge_mapped(self, mapped: str) -> bytes:
        return array("I", [token.id for token in self._merge(mapped)]).tobytes()

    def _encode(self, word: str) -> bytes:
        word = word.lower() if word.isascii() else self._normalize(word)
        if word and max(word) > LAST_LATIN:
            # Letters that are new in Unicode: only the library's own splitter knows which it takes for letters.
            return b"".join(self._merge_mapped(mapped) for mapped, _ in self._split(word))
        if word.isalpha():
            return self._merge_piece(word)
        return b"".join(map(self._piece_ids.__getitem__, self._pieces(word)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._word_ids.__getitem__, text.split(" ")))
