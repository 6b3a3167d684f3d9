"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
one before it kept. All but the last return documents with the columns of the
``documents`` table; the last returns the packed pieces.

Documents with a null or empty text are never toxic and have no copies or repeated
passages; they go with the languages, as theirs cannot be told. Repeated rows with
one ``doc_id`` share their fate, and rows without one are kept by every stage that
drops whole documents. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.language import document_evidence, identify_languages
from schedlens.llm.near_duplicates import group_near_duplicates
from schedlens.llm.packing import pack_documents
from schedlens.llm.repeated_passages import remove_repeated_passages
from schedlens.llm.storage import keep
from schedlens.llm.tokens import tokenizer_folder
from schedlens.llm.toxicity import score_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    scores = score_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    rejected = identify_languages(document_evidence(docs)).where(~F.col("kept")).select(F.col("id").alias("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = group_near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    return docs.join(groups.where("id != group_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that still occur more than once.

    A character whose first or last bytes went with a passage goes too.
    """
    cut = remove_repeated_passages(docs.select(F.col("doc_id").alias("id"), "text"), whole_characters=True).where("n_spans > 0")
    cut = cut.select("id", F.col("kept").cast("string").alias("text")).dropDuplicates(["id"])
    joined = docs.alias("docs").join(cut.alias("cut"), F.col("docs.doc_id") == F.col("cut.id"), "left")
    text = F.coalesce("cut.text", "docs.text")
    changed = {"text": text, "n_chars": F.coalesce(F.length("cut.text").cast(docs.schema["n_chars"].dataType), F.col("docs.n_chars"))}
    return joined.select(*(changed.get(name, F.col(f"docs.`{name}`")).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, f"{tokenizer_folder()}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
