"""Token, packing, page and quality operators against plain restatements on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from math import inf

import numpy as np
import pytest
from tokenizers import Tokenizer

from schedlens.llm import byte_tokens, deobfuscation, host_quality, packing, page_text, tokens, warc
from schedlens.llm.deobfuscation import letter_model, letter_trigrams, plain_word, spaced_words

TEXTS = [None, "", " ", "a  b \n c", "Straße, it's 1234! <|endoftext|>", "日本語 \x1c Σας", "x" * 5000, "the cat " * 3000, "the cat"]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")


def test_byte_tokens_match_the_library_and_decode_to_the_text(texts):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encoded = byte_tokens.encode_texts(texts, path, offsets=True)
    decoded = {r.id: bytes(r.decoded) for r in byte_tokens.decode_tokens(encoded, path).collect()}
    for row in encoded.collect():
        text = TEXTS[row.id] or ""
        expected = library.encode(text, add_special_tokens=False)
        assert row.token_ids == expected.ids
        assert decoded[row.id] == text.encode()
        assert all(0 <= a < b <= len(text) for a, b in zip(row.char_starts, row.char_ends, strict=True))


def test_word_tokens_match_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ours = tokens.WordTokenizer(path)
    for text in filter(None, TEXTS):
        assert np.frombuffer(ours.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = packing.pack_pieces(packing.cut_into_pieces(texts, path, 64), 64).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.id, []).append((r.start, r.length, r.doc_tokens))
    for places in (*sequences.values(), *([(s, n) for s, n, _ in d] for d in documents.values())):
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
    assert all(sum(n for _, n in s) <= 64 for s in sequences.values())
    assert {i: sum(n for _, n, _ in d) for i, d in documents.items()} == {i: d[0][2] for i, d in documents.items()}
    assert len(documents) == len(TEXTS)


def test_archive_gives_back_what_was_written(spark, tmp_path):
    long = "<p>" + "é" * 100
    pages = [(3, "http://a/", long), (1, None, long), (2, "http://b/", "short"), (4, "c", "short"), (5, "d", None)]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r.page_id: r for r in warc.read_pages(index, str(tmp_path)).collect()}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest, rows[page_id].url) == (len(payload), hashlib.sha256(payload).hexdigest(), url)
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None}
    assert warc.read_archive(index.where("url = 'http://b/'"), str(tmp_path)).first().payload == b"short"


def test_site_template_goes_and_the_text_stays(spark):
    # Made-up site: the same box on every page, in pages that declare no article.
    page = "<body><nav>Menu</nav><div>Our <b>shop</b></div><p>Text&nbsp;{0} &amp; more<br>on<p>Last {0}<div class='comments'>Hi</div><script>'</p>'</script>"
    rows = [(i, f"http://site/{i}", page.format(i)) for i in range(12)] + [(12, "http://other/", page.format(12)), (13, None, None)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3 & more on\nLast 3"
    assert found[12] == "Our shop\nText 12 & more on\nLast 12"
    assert found[13] == ""


def test_repeated_words_are_counted_once(spark):
    texts = [None, "", "a b", "a b c a b c", "x x x x x", "a b c d a b c d\n\na\na"]
    rows = [(i, t, "host" if i % 2 else None) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words, found[i].kept) == (len(words), len(covered), False)
    assert found[5].n_dup_lines == 1


def test_disguised_words_are_restored():
    model = letter_model(letter_trigrams(["garden " * 50, "water " * 40, "tree " * 30 + "the " * 90]))
    assert [plain_word(w, model) for w in ("g4rd3n", "w.a.t.e.r", "gaaaarden", "tree,", "12")] == ["garden", "water", "garden", "tree", ""]
    assert [spaced_words(pieces, model) for pieces in ("the w a t e r", "gar den", "the g a r d 3 n the", "the tree")] == [["water"], ["garden"], ["garden"], []]


def _readings(characters: str) -> dict[str, float]:
    """Every reading of ``characters`` with its least cost."""
    found, cost = {"": 0.0}, deobfuscation.READING_COST
    for i, character in enumerate(characters):
        options = {letter: cost["imitation" if letter else ""] for letter in deobfuscation.IMITATIONS.get(character, ())}
        if character == " ":
            options = {" ": 0.0, deobfuscation.JOINT: cost["joint"]}
        elif character.isalpha():
            options[character] = cost["letter"]
            if characters[:i].endswith(character):
                options[""] = cost["repetition" if characters[:i].endswith(character * 2) else "twice"]
        longer: dict[str, float] = {}
        for read, spent in found.items():
            for letter, more in options.items():
                longer[read + letter] = min(longer.get(read + letter, inf), spent + more)
        found = longer
    return found


def test_the_chosen_reading_is_the_likeliest_of_all():
    model = letter_model(letter_trigrams(["stupid man " * 9, "a mad tutor sat " * 5, "utter mess " * 3]))

    def likelihood(reading: str) -> float:
        words = [f"  {word} " for word in reading.replace(deobfuscation.JOINT, "").split(" ")]
        trigrams = [word[i : i + 3] for word in words for i in range(len(word) - 2)]
        return sum(model.get(t, model.get(t[:2], deobfuscation.UNSEEN)) for t in trigrams)

    for characters in ("a s t u p", "stu pid", "stuupid", "sstuppp", "5 tu p1d", "m@ddd m4n", "u t t e", "m*d tu", "a.s at"):
        scores = {reading: likelihood(reading) - cost for reading, cost in _readings(characters).items()}
        assert scores[deobfuscation.likeliest_reading(characters, model)] == pytest.approx(max(scores.values())), characters
    assert spaced_words("a s t u p i d man", model) == ["stupid"]
    assert [plain_word(word, model) for word in ("stuupid", "sstupid", "utter", "mess")] == ["stupid", "stupid", "utter", "mess"]


def test_letter_trigrams_leave_out_words_with_other_characters():
    texts = ["ab  über\tab", "", "x1 ab, 日本 ab", " y\n", "l'été"]
    padded = [f"  {word} " for word in ("ab", "über", "ab", "ab", "y")]
    assert letter_trigrams(texts) == Counter(word[i : i + 3] for word in padded for i in range(len(word) - 2))
    assert not letter_trigrams([]) and not letter_trigrams([""])
