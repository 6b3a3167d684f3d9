"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The
histogram of the remaining lengths, at most one entry per possible length, is
packed on its own: the longest lengths go first, each into the emptiest packs
that exist. The plan says which ranks of a length go to which sequences, and a
join by rank brings it back to the documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.storage import keep
from schedlens.llm.tokens import WordTokenizer, tokenizer_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
RANK_BLOCKS = 64
BROADCAST_RUNS = 200_000
PIECE_COLUMNS = "id {id}, start long, length long, ids_crc32 long, doc_tokens long"
RUN_COLUMNS = "length long, rank_from long, rank_to long, first_sequence long, offset long"


@cache
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_into_pieces(texts: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``texts`` (``id``, ``text``) and cut each into pieces of one sequence at most.

    A null or empty text is the end-of-document token alone. Repeated rows are
    cut each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path).encode
        width = 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [batch["id"].type, *[pa.int64()] * 4], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts.mapInArrow(cut, PIECE_COLUMNS.format(id=texts.schema["id"].dataType.simpleString()))


def pack_histogram(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts`` pieces of each length; returns runs of equal placements.

    A run (length, rank_from, rank_to, first_sequence, offset) puts the pieces of
    that length whose rank is in [rank_from, rank_to) into consecutive sequences.
    """
    runs = []
    groups: list[tuple[int, int, int]] = []  # (-free tokens, first sequence, sequences): packs filled alike
    next_sequence = 0
    for length in sorted(counts, reverse=True):
        rank, count, filled = 0, counts[length], []
        while rank < count and groups and -groups[0][0] >= length:
            free, first, size = heapq.heappop(groups)
            taken = min(size, count - rank)
            runs.append((length, rank, rank + taken, first, sequence_tokens + free))
            filled.append((free + length, first, taken))
            if taken < size:
                filled.append((free, first + taken, size - taken))
            rank += taken
            if not (groups and -groups[0][0] >= length):
                for group in filled:
                    heapq.heappush(groups, group)
                filled = []
        if rank < count:
            runs.append((length, rank, count, next_sequence, 0))
            filled.append((length - sequence_tokens, next_sequence, count - rank))
            next_sequence += count - rank
        for group in filled:
            if group[0]:
                heapq.heappush(groups, group)
    return runs


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counting the pieces of each length from 0.

    A common length is ranked in blocks, each shifted by the sizes of those before it.
    """
    blocks = pieces.withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(RANK_BLOCKS)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.groupBy("length", "block").agg(F.count("*").alias("n")).select(
        "length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")
    )
    within = Window.partitionBy("length", "block").orderBy("id", "start")
    return (
        blocks.withColumn("place", F.row_number().over(within) - 1)
        .join(shifts, ["length", "block"])
        .withColumn("rank", F.col("place") + F.col("shift"))
        .drop("block", "place", "shift")
    )


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``id``, ``start``, ``length``, ...).

    Only the length histogram reaches the driver: ``sequence_tokens`` rows at most.
    """
    pieces = keep(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    placed = pack_histogram(counts, sequence_tokens)
    runs = pieces.sparkSession.createDataFrame(placed, RUN_COLUMNS)
    return (
        rank_within_length(pieces)
        .join(F.broadcast(runs) if len(placed) <= BROADCAST_RUNS else runs, "length")
        .where((F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("rank_from"))
        .drop("rank", "rank_from", "rank_to", "first_sequence")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = cut_into_pieces(documents.select(F.col("doc_id").alias("id"), "text"), tokenizer_path)
    return pack_pieces(pieces).select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, f"{tokenizer_folder()}/word_bpe_49k.json")
