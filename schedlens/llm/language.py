"""The language of a text, from the text and from what surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely the text is in each
language, the language its markup declares, the suffix of its address, and the
languages of its host. What the last three are worth is counted on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.page_text import extract_main_text
from schedlens.llm.storage import keep

TRIGRAM_SLOTS = 1 << 16
#: A language is told apart when the texts that declare it have this many characters together.
LEAST_CHARACTERS = 500
#: Weight of all languages' trigrams in each one's, so that what a rare language has not shown yet is no evidence for it.
COMMON_WEIGHT = 0.1
#: Neighbouring trigrams share letters, so a text says less than their sum.
TEXT_TRUST = 1 / 3
PRIOR_TEXTS = 10.0
LEAST_CONFIDENCE = 0.5
BROADCAST_ROWS = 100_000
ROWS_AT_ONCE = 256


def trigram_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all byte trigrams of lower-case ``texts``, and how many each text has.

    Texts are padded with spaces; one without a letter has no trigrams.
    """
    padded = [f" {text.lower()} ".encode() if text and any(map(str.isalpha, text)) else b"" for text in texts]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint32)
    slots = (data[:-2] * 0x9E37 + data[1:-1] * 0x79B1 + data[2:] * 0x85EB) % TRIGRAM_SLOTS if len(data) > 2 else data[:0]
    lengths = np.array([len(p) for p in padded])
    inside = np.ones(len(data), bool)
    ends = np.cumsum(lengths)[lengths > 0]
    inside[ends - 1] = inside[ends - 2] = False
    return slots[inside[: len(slots)]], np.maximum(lengths - 2, 0)


def count_trigrams(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Trigram counts (language, slot) of ``texts`` (``text``, ``declared``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), TRIGRAM_SLOTS), np.int64)
        place = {language: i for i, language in enumerate(languages)}
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                slots, lengths = trigram_slots(part["text"].to_pylist())
                declared = np.repeat([place[d] for d in part["declared"].to_pylist()], lengths)
                total += np.bincount(declared * TRIGRAM_SLOTS + slots, minlength=total.size).reshape(total.shape)
        language, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(slot), pa.array(total[language, slot])], ["language", "slot", "n"])

    rows = texts.where(F.col("declared").isin(languages)).select("text", "declared").mapInArrow(count, "language long, slot long, n long")
    counts = np.zeros((len(languages), TRIGRAM_SLOTS))
    found = rows.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["language"].to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def text_likelihoods(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``likelihoods``: its log likelihood per language, null without letters."""
    common = counts.sum(axis=0) + 0.5
    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixed = (1 - COMMON_WEIGHT) * own + COMMON_WEIGHT * common / common.sum()
    shared = texts.sparkSession.sparkContext.broadcast((TEXT_TRUST * np.log(mixed)).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                slots, lengths = trigram_slots(part["text"].to_pylist())
                some = lengths > 0
                starts = (np.cumsum(lengths) - lengths)[some]
                scores = np.zeros((len(part), len(shared.value)))
                if some.any():
                    for i, table in enumerate(shared.value):
                        scores[some, i] = np.add.reduceat(table[slots], starts, dtype=np.float64)
                found = pa.array([list(s) if there else None for s, there in zip(scores, some, strict=True)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["key"], found], ["key", "likelihoods"])

    key = F.struct(*[c for c in texts.columns if c != "text"]).alias("key")
    rows = texts.select(key, "text")
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, likelihoods array<double>").select("key.*", "likelihoods")


def _join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    table = keep(table, f"language-by-{key}")
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, key, "left")


def identify_languages(texts: DataFrame) -> DataFrame:
    """Language of ``texts`` (``id``, ``text``, ``declared``, ``suffix``, ``domain``, ``host``).

    Any of the last four may be null; such evidence says nothing. Returns ``id``,
    ``language``, ``confidence`` and ``kept``: whether the text has letters and one
    language is likelier than all others together. When no text declares a
    language, there is nothing to learn from: ``language`` is null and texts with
    letters are kept.
    """
    declared = texts.where("declared is not null").groupBy("declared").agg(F.sum(F.length("text")).alias("n"))
    languages = [row["declared"] for row in declared.where(F.col("n") >= LEAST_CHARACTERS).orderBy("declared").collect()]
    if not languages:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return texts.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), letters.alias("kept"))
    each = range(len(languages))
    rows = keep(text_likelihoods(texts, count_trigrams(texts, languages)), "text-likelihoods")
    rows = rows.withColumn("guess", F.array_position("likelihoods", F.array_max("likelihoods")) - 1)
    known = rows.where("guess is not null")
    tally = [F.sum((F.col("guess") == i).cast("double")).alias(f"n{i}") for i in each]
    overall = known.agg(*tally).first()
    overall = [overall[i] or 0.0 for i in each]

    def normal(counts: list[Column], prior: list[Column | float]) -> list[Column]:
        size = reduce(lambda a, b: a + b, counts)
        return [(n + PRIOR_TEXTS * p) / (size + PRIOR_TEXTS) for n, p in zip(counts, prior, strict=True)]

    # How common each language is: everywhere, then in the domain, then on the host.
    common = [(n + 1) / (sum(overall) + len(languages)) for n in overall]
    for level in ("domain", "host"):
        rows = _join(rows, known.where(F.col(level).isNotNull()).groupBy(level).agg(*tally), level)
        narrower = normal([F.coalesce(f"n{i}", F.lit(0.0)) for i in each], [F.lit(common[i]) if level == "domain" else F.col(f"prior{i}") for i in each])
        rows = rows.withColumns({f"prior{i}": narrower[i] for i in each}).drop(*(f"n{i}" for i in each))
    evidence = [F.coalesce(F.element_at("likelihoods", i + 1), F.lit(0.0)) + F.log(f"prior{i}") for i in each]
    # How often each language's texts have this declaration and this suffix.
    for name in ("declared", "suffix"):
        table = known.where(F.col(name).isNotNull()).groupBy(name).agg(*tally)
        share = [F.log((F.col(f"n{i}") + 0.5) / (overall[i] + 1)).alias(f"{name}{i}") for i in each]
        rows = _join(rows, table.select(name, *share), name)
        evidence = [e + F.coalesce(f"{name}{i}", F.lit(0.0)) for i, e in enumerate(evidence)]
    rows = rows.select("id", "likelihoods", F.array(*evidence).alias("evidence")).withColumn("best", F.array_max("evidence"))
    confidence = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.exp(e - F.col("best")))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("evidence", F.col("best")).cast("int"))
    return rows.select(
        "id", language.alias("language"), confidence.alias("confidence"), (F.col("likelihoods").isNotNull() & (confidence >= LEAST_CONFIDENCE)).alias("kept")
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents have no address: their source is the host."""
    nothing = F.lit(None).cast("string")
    return documents.select(
        F.col("doc_id").alias("id"), "text", F.lower("lang").alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(document_evidence(documents)).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its main text, markup, address and host."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    part = lambda text, pattern: F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))
    declared = pages.select("page_id", part("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)").alias("declared")).groupBy("page_id").agg(F.first("declared").alias("declared"))
    host = part("url", r"^[a-zA-Z]+://([^/?#:]+)")
    texts = extract_main_text(pages).join(declared, "page_id", "left").select(
        F.col("page_id").alias("id"), "text", "declared",
        part(host, r"\.([a-z]+)$").alias("suffix"), part(host, r"([^.]+\.[^.]+)$").alias("domain"), host.alias("host"),
    )
    return identify_languages(texts).withColumnRenamed("id", "page_id")
