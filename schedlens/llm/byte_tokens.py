"""Byte-level BPE: texts to token ids with character offsets, and back to bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.tokens import ByteTokenizer, tokenizer_folder

ROWS_AT_ONCE = 256


@cache
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def character_offsets(text_bytes: bytes, token_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the character after its last one.

    A character whose bytes are split between tokens belongs to each of them.
    """
    starts_character = (np.frombuffer(text_bytes, np.uint8) & 0xC0) != 0x80
    character = np.cumsum(starts_character, dtype=np.int32) - 1
    ends = np.cumsum(token_lengths)
    return character[ends - token_lengths], character[ends - 1] + 1


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def encode_texts(texts: DataFrame, path: str, offsets: bool = False) -> DataFrame:
    """Encode the ``text`` column of ``texts`` (``id``, ``text``).

    Returns ``id``, ``token_ids``, and with ``offsets`` also ``char_starts`` and
    ``char_ends`` per token. A null text has no tokens, like an empty one;
    repeated rows are encoded each. Special tokens' names are ordinary text.
    """
    columns = ["token_ids", *(["char_starts", "char_ends"] if offsets else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(path)
        lengths = np.array([len(b) for b in tok.token_bytes], np.int32)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                whole = [text or "" for text in part["text"].to_pylist()]
                ids = [np.frombuffer(tok.encode(text), np.int32) for text in whole]
                arrays = [part["id"], _lists(ids)]
                if offsets:
                    spans = [character_offsets(t.encode(), lengths[i]) for t, i in zip(whole, ids, strict=True)]
                    arrays += [_lists([s[0] for s in spans]), _lists([s[1] for s in spans])]
                yield pa.RecordBatch.from_arrays(arrays, ["id", *columns])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, ", ".join([f"id {id_type}", *(f"{c} array<int>" for c in columns)]))


def decode_tokens(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to ``id`` and ``token_ids``.

    The bytes of a character that is split between tokens come together again;
    ids of a cut text may end inside a character, so the result is binary.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(path)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                texts = [tok.decode(ids.values.to_numpy().tolist()) if len(ids) else b"" for ids in part["token_ids"]]
                yield pa.RecordBatch.from_arrays([part["id"], part["token_ids"], pa.array(texts, pa.binary())], ["id", "token_ids", "decoded"])

    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "token_ids").mapInArrow(decode, f"id {id_type}, token_ids array<int>, decoded binary")


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids: token count and digests of both."""
    path = f"{tokenizer_folder()}/byte_bpe_50k.json"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode_texts(documents.select(F.col("doc_id").alias("id"), "text"), path)
    return decode_tokens(encoded, path).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
