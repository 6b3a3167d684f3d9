"""How likely is a text? Scores by word counts and by a byte model of the corpus.

Documents are dealt to blocks of bounded size. A block's different words and byte
contexts are counted once, and a block gets back the counts and probabilities of
just those, however large the vocabulary of the corpus is. Its texts then stream
past them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log2, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.context_trees import DEPTH, byte_model
from schedlens.llm.storage import keep

BLOCK_BYTES = 24 << 20
SLICE_BYTES = 1 << 22
#: Texts that are scored at once; their numbers take 16 bits beside the 48 of a context.
SLICE_TEXTS = 1 << 12
FOLDS, HELD_OUT_FOLD = 7, 2
END = b"\n"
WORD, CONTEXT, DOCUMENT = range(3)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven, by the checksum of its id; those without an id too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def text_tokens(text: str | None) -> list[bytes]:
    """The words of a text and its end. Only A to Z become small letters, and only ASCII white space parts words."""
    return [*(text or "").encode().lower().split(), END]


def slices(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """Tokens of ``texts``, a few megabytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text_tokens(text))
        size += len(text or "")
        if size >= SLICE_BYTES or len(part) == SLICE_TEXTS:
            yield part
            part, size = [], 0
    if part:
        yield part


def context_codes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of ``texts``, whose tokens are parted by single spaces, after those before it; and each text's length."""
    gap = bytes(DEPTH)
    joined = [gap + b" ".join(tokens) for tokens in texts]
    lengths = np.array([len(text) for text in joined])
    data = np.frombuffer(b"".join(joined), np.uint8)
    codes = np.zeros(len(data) - DEPTH, np.uint64)
    for distance in (*range(1, DEPTH + 1), 0):
        codes <<= np.uint64(8)
        codes |= data[DEPTH - distance : len(data) - distance]
    inside = np.ones(len(codes), bool)
    for i in range(DEPTH):
        inside[np.cumsum(lengths)[:-1] - DEPTH + i] = False
    return codes[inside], lengths - DEPTH


def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``codes`` in order, each with the sum of its ``counts``."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def deal_to_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``documents`` (``doc_id``, ``text``) with a ``block``, and the number of blocks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    return documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")), blocks


def count_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """The words and byte contexts of each ``block``; ``n`` counts them in the texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        met: set[bytes] = set()
        found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        block = 0
        for batch in batches:
            block = batch["block"][0].as_py() if len(batch) else block
            for held in (False, True):
                for part in slices(text.as_py() for text in batch.filter(pc.equal(batch["held_out"], held))["text"]):
                    for tokens in part:
                        (met if held else words).update(tokens)
                    codes, counts = np.unique(context_codes(part)[0], return_counts=True)
                    found[0].append(codes)
                    found[1].append(counts * (not held))
        met.difference_update(words)
        codes, counts = add_up(*map(np.concatenate, found))
        constant = lambda n: pa.array(np.full(n, block, np.int32))
        names = ["block", "word", "code", "n"]
        numbers = pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), np.zeros(len(met), np.int64)]))
        yield pa.RecordBatch.from_arrays([constant(len(numbers)), pa.array([*words, *met], pa.binary()), pa.nulls(len(numbers), pa.int64()), numbers], names)
        yield pa.RecordBatch.from_arrays([constant(len(codes)), pa.nulls(len(codes), pa.binary()), pa.array(codes.view(np.int64)), pa.array(counts)], names)

    return documents.repartitionById(blocks, "block").select("block", held_out().alias("held_out"), "text").mapInArrow(count, "block int, word binary, code long, n long")


class Scorer:
    """Scores texts by a block's words, each with log10(count + 1), and its byte probabilities."""

    def __init__(self) -> None:
        self.words: dict[bytes, float] = {}
        self.codes = [np.zeros(0, np.uint64)]
        self.values = [np.zeros(0)]

    def learn(self, kind: int, rows: pa.RecordBatch) -> None:
        if kind == WORD:
            self.words.update(zip(rows["text"].to_pylist(), np.log10(rows["value"].to_numpy() + 1).tolist(), strict=True))
        else:
            self.codes.append(rows["code"].to_numpy().view(np.uint64))
            self.values.append(rows["value"].to_numpy())

    def score(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Per text: tokens, tokens learned from, sum of log10(count + 1), log probability by the byte model, and bytes."""
        if len(self.codes) > 1:
            codes, values = np.concatenate(self.codes), np.concatenate(self.values)
            order = np.argsort(codes)
            self.codes, self.values = [codes[order]], [values[order]]
        lengths = np.array([len(tokens) for tokens in texts])
        logs = np.fromiter(map(self.words.__getitem__, chain.from_iterable(texts)), float, lengths.sum())
        starts = np.cumsum(lengths) - lengths
        codes, sizes = context_codes(texts)
        # Sorted, equal contexts are looked up once; the number of the text goes along in the lowest bits.
        codes = np.sort((codes << np.uint64(16)) | np.repeat(np.arange(len(texts), dtype=np.uint64), sizes))
        owner = (codes & np.uint64(0xFFFF)).astype(np.int64)
        codes >>= np.uint64(16)
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        values = np.repeat(self.values[0][np.searchsorted(self.codes[0], codes[first])], np.diff(np.append(first, len(codes))))
        return [lengths, np.add.reduceat((logs > 0).astype(np.int64), starts), np.add.reduceat(logs, starts), np.bincount(owner, values, len(texts)), sizes]


def score_blocks(documents: DataFrame, known: DataFrame, blocks: int) -> DataFrame:
    """Score ``documents`` by what is ``known`` (``block``, ``kind``, ``text``, ``code``, ``value``) in their blocks."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer()
        for batch in batches:
            words, contexts, end = np.searchsorted(batch["kind"].to_numpy(), [CONTEXT, DOCUMENT, DOCUMENT + 1]).tolist()
            for kind, rows in ((WORD, batch.slice(0, words)), (CONTEXT, batch.slice(words, contexts - words))):
                if len(rows):
                    scorer.learn(kind, rows)
            at = contexts
            for texts in slices(text.as_py() for text in batch["text"].slice(at, end - at).cast(pa.string())):
                arrays = [batch["doc_id"].slice(at, len(texts)), *map(pa.array, scorer.score(texts))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "n_known", "log_counts", "score", "n_bytes"])
                at += len(texts)

    texts = documents.select("block", F.lit(DOCUMENT).alias("kind"), "doc_id", F.col("text").cast("binary").alias("text"), F.lit(None).cast("long").alias("code"), F.lit(None).cast("double").alias("value"))
    rows = texts.unionByName(known.withColumn("doc_id", F.lit(None).cast(id_type)))
    columns = f"doc_id {id_type}, n_tokens long, n_known long, log_counts double, score double, n_bytes long"
    return rows.repartitionById(blocks, "block").sortWithinPartitions("kind").select("kind", "doc_id", "text", "code", "value").mapInArrow(score, columns)


def score_texts(documents: DataFrame) -> DataFrame:
    """Log probabilities of ``documents`` (``doc_id``, ``text``), learned from those that are not held out.

    ``base_score`` takes each word by its count, ``score`` spells the text out with
    the byte model, and ``bits_per_byte`` is the latter's code length. A null text
    is empty and consists of its end. Repeated rows are scored each.
    """
    documents, blocks = deal_to_blocks(documents)
    counted = keep(count_blocks(documents, blocks), "block-counts")
    same_word = Window.partitionBy("word")
    words = counted.where("word is not null").select("block", "word", "n", F.sum("n").over(same_word).alias("count"), (F.min("block").over(same_word) == F.col("block")).alias("first"))
    words = keep(words, "block-words")
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("first") & (F.col("count") > 0), 1))).first()
    contexts = keep(counted.where("code is not null").groupBy("code").agg(F.sum("n").alias("n")), "contexts")
    model = keep(byte_model(contexts), "byte-model")
    known = words.select("block", F.lit(WORD).alias("kind"), F.col("word").alias("text"), F.lit(None).cast("long").alias("code"), F.col("count").cast("double").alias("value")).unionByName(
        counted.where("code is not null").join(model, "code").select("block", F.lit(CONTEXT).alias("kind"), F.lit(None).cast("binary").alias("text"), "code", "value")
    )
    scored = score_blocks(documents, known, blocks)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log10(tokens + different + 1)).alias("base_score"),
        "score",
        (-log2(10) * F.col("score") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by word counts and by the byte model."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
