"""Toxicity scores for texts whose insults may be disguised.

Letter statistics of all texts restore disguised words. Labelled texts then show
which words and word beginnings go with toxic texts, and a logistic curve turns
a text's strongest evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.deobfuscation import DROPPED, PIECES, letter_model, letter_trigrams, plain_word, spaced_words
from schedlens.llm.storage import keep

#: The classifier learns from this many labelled texts at most.
TRAINING_TEXTS = 20_000
TRAINING_FOLDS = 5
PREFIX_LETTERS = range(3, 9)
LEAST_TOXIC_TEXTS = 3
COUNTED_WORDS = 4
LEAST_WEIGHT = 1.0
REMEMBERED_WORDS = 400_000
ROWS_AT_ONCE = 256
REPEATS = re.compile(r"(.)\1+")
START_LETTERS = 5
#: Labelled texts teach words whose letters stand apart, but none from longer pieces, which are mostly words of their own.
LETTERS_APART = re.compile(r"(?<!\S)\S \S \S(?!\S)")
JUDGED = pa.schema([("toxic", pa.int32()), ("best", pa.float64()), ("others", pa.float64())])


def word_features(word: str) -> list[str]:
    """A word's beginnings and, marked by its end, the word itself."""
    return [word[:n] for n in PREFIX_LETTERS if n <= len(word)] + [f"{word}$"] if len(word) > 1 else []


def counted_features(features: Iterable[str]) -> list[str]:
    """Distinct ``features`` of a text's words, each again as ``2<feature>``, ``3<feature>``... if several words have it."""
    counts = Counter(features)
    return [*counts, *(f"{n}{f}" for f, most in counts.items() if most > 1 for n in range(2, min(most, COUNTED_WORDS) + 1))]


class TellingStarts(dict):
    """Whether a token that starts like this can have one of some features.

    Letters stand for themselves, once or several times. So a token's first
    letters already rule out most words before they are restored.
    """

    def __init__(self, features: Iterable[str]):
        super().__init__()
        once = {REPEATS.sub(r"\1", feature.rstrip("$")) for feature in features}
        self.known = {feature[:n] for feature in once for n in range(1, START_LETTERS + 1)}

    def __missing__(self, start: str) -> bool:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = start.translate(DROPPED)
        telling = self[start] = not letters.isalpha() or REPEATS.sub(r"\1", letters) in self.known
        return telling


def tokens_and_pieces(text: str) -> tuple[set[str], set[str]]:
    """Distinct lower-case tokens of ``text``, and its runs of short ones, which may hold spaced words."""
    tokens = text.lower().split()
    return set(tokens), set(PIECES.findall(" ".join([*tokens, ""])))


def may_join(pieces: str, telling: Callable[[str], bool]) -> bool:
    """Whether a word that begins in one of ``pieces`` and ends in a later one can be telling."""
    parts = pieces.split()
    for first, second in pairwise(parts):
        if telling((first + second)[: max(3, len(first) + 1)]):
            return True
    return False


def count_trigrams(texts: DataFrame) -> dict[str, int]:
    """Letter trigrams of all ``texts`` (``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                total.update(letter_trigrams([(text.as_py() or "").lower() for text in part["text"]]))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["trigram", "n"])

    counted = texts.select("text").mapInArrow(count, "trigram string, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    return {row["trigram"]: row["n"] for row in counted.collect()}


def weight(toxic: float, clean: float, prior: float) -> float:
    """How much more often a feature's texts are toxic than texts are in general, as log odds."""
    return log((toxic + prior) / (clean + 1.0)) - log(prior)


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Coefficients of a slightly damped logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return beta


def evidence(weights: list[float]) -> tuple[float, float]:
    """A text's strongest weight, and the strength of the others together."""
    strong = [w for w in weights if w >= LEAST_WEIGHT]
    return (max(strong), log(len(strong))) if strong else (0.0, 0.0)


def words_of_texts(labelled: DataFrame, model: dict[str, float]) -> DataFrame:
    """Distinct restored words of each labelled text."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = lru_cache(REMEMBERED_WORDS)(lambda token: plain_word(token, model))
        for batch in batches:
            found = []
            for text in batch["text"]:
                tokens, runs = tokens_and_pieces(text.as_py() or "")
                letters_apart = [pieces for pieces in runs if LETTERS_APART.search(pieces)]
                found.append(sorted({*map(plain, tokens), *(word for pieces in letters_apart for word in spaced_words(pieces, model))}))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    return labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(words, "toxic int, words array<string>")


def features_of(words: list[str]) -> list[str]:
    return counted_features(f for word in words for f in word_features(word))


def count_features(texts: DataFrame, only: Container[str] | None = None) -> DataFrame:
    """In how many ``texts`` (``words``) each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for words in batch["words"].to_pylist():
                total.update(f for f in features_of(words) if only is None or f in only)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["feature", "n"])

    return texts.select("words").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, model: dict[str, float]) -> tuple[dict[str, float], np.ndarray]:
    """Feature weights and curve from ``labelled`` texts (``text``, ``toxic``).

    The curve is fitted on weights that leave out the text at hand, as new texts
    have no share in the weights either. What reaches the driver is bounded by
    the number of labelled texts.
    """
    texts = keep(words_of_texts(labelled, model), "labelled-words")
    n_toxic, n = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return {}, np.array([30.0 if n_toxic else -30.0, 0.0, 0.0])
    prior = n_toxic / (n - n_toxic)
    in_toxic = {row["feature"]: row["n"] for row in count_features(texts.where("toxic = 1")).where(F.col("n") >= LEAST_TOXIC_TEXTS).collect()}
    in_clean = {row["feature"]: row["n"] for row in count_features(texts.where("toxic = 0"), in_toxic).collect()}
    counts = {f: (pos, in_clean.get(f, 0)) for f, pos in in_toxic.items() if weight(pos, in_clean.get(f, 0), prior) >= LEAST_WEIGHT}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist(), strict=True):
                known = [counts[f] for f in features_of(words) if f in counts]
                rows.append((toxic, *evidence([weight(pos - toxic, neg - 1 + toxic, prior) for pos, neg in known])))
            yield pa.RecordBatch.from_pylist([dict(zip(("toxic", "best", "others"), row, strict=True)) for row in rows], JUDGED)

    judged = np.array([tuple(row) for row in texts.mapInArrow(judge, "toxic int, best double, others double").collect()], float)
    return {f: weight(pos, neg, prior) for f, (pos, neg) in counts.items()}, logistic_fit(judged[:, 1:], judged[:, 0])


def score_texts(texts: DataFrame, model: dict[str, float], weights: dict[str, float], curve: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to ``texts`` (``id``, ``text``).

    A null or empty text has no evidence and gets the score of such texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, weights, [float(b) for b in curve]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights, (level, slope, slope_others) = shared.value
        single = {f.lstrip("234") for f in weights}
        telling = TellingStarts(single).__getitem__
        memory: dict[str, tuple[str, ...]] = {}

        def strong(token: str) -> tuple[str, ...]:
            """Telling features of a token, or of the words spread over several."""
            known = memory.get(token)
            if known is None:
                if len(memory) >= REMEMBERED_WORDS:
                    memory.clear()
                words = spaced_words(token, model) if " " in token else [plain_word(token, model)]
                known = memory[token] = tuple(f for word in words for f in word_features(word) if f in single)
            return known

        for batch in batches:
            scores = []
            for text in batch["text"]:
                tokens, runs = tokens_and_pieces(text.as_py() or "")
                found = [f for token in tokens if telling(token[:3]) for f in strong(token)]
                found += [f for pieces in runs if may_join(pieces, telling) for f in strong(pieces)]
                best, others = evidence([weights[f] for f in counted_features(found) if f in weights])
                scores.append(1 / (1 + exp(-max(-30.0, min(30.0, level + slope * best + slope_others * others)))))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    return texts.select("id", "text").mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % TRAINING_FOLDS == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) by what ``labels`` (``doc_id``, ``toxic``) teach."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    model = letter_model(count_trigrams(documents))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    weights, curve = train(labelled, model)
    return score_texts(documents.select(F.col("doc_id").alias("id"), "text"), model, weights, curve).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    read = lambda table: spark.read.parquet(f"{tables_dir}/{table}.parquet")
    return score_documents(read("documents"), read("labels"))
