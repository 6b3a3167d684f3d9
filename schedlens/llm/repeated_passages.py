"""Removal of passages that occur more than once in a corpus, byte for byte.

Every 200-byte window contains an anchor, the part of it with the smallest hash,
and equal windows have equal anchors. So texts are cut into regions of windows
with one anchor, and only regions that share an anchor can share a window. Equal
regions are collapsed; the different ones of an anchor meet in a shard, whose
suffix array shows the windows that occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.storage import keep
from schedlens.llm.suffix_array import common_prefixes, suffix_array

PASSAGE_BYTES = 200
ANCHOR_WINDOWS = 128
ANCHOR_BYTES = PASSAGE_BYTES - ANCHOR_WINDOWS + 1
SHARD_BYTES = 1 << 20
#: Different regions of one anchor that share a shard; more are dealt to several shards.
SHARD_REGIONS = 2048
SLICE_BYTES = 1 << 17
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


class RollingHash:
    """64-bit hashes of any part of a text, from sums over its beginnings."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self.powers) < n:
            for name, factor in (("powers", MULTIPLIER), ("inverses", INVERSE)):
                values = np.full(2 * n, factor, np.uint64)
                values[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(values))
        terms = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * self.powers[: n - 1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverses[start]
        value = (value ^ (value >> np.uint64(32))) * MULTIPLIER
        return value ^ (value >> np.uint64(29))


def anchored_regions(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Regions of ``texts``: number of the text, anchor, hash, start and end within it."""
    data = b"".join(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    if not (lengths >= PASSAGE_BYTES).any():
        return (np.zeros(0, np.int64),) * 5
    text_end = np.repeat(np.cumsum(lengths), lengths)
    hashed = RollingHash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    smallest, place = hashed(at, at + ANCHOR_BYTES), at
    reach = 1
    while reach < ANCHOR_WINDOWS:
        later = smallest[reach:] < smallest[:-reach]
        smallest, place = np.where(later, smallest[reach:], smallest[:-reach]), np.where(later, place[reach:], place[:-reach])
        reach *= 2
    window = np.arange(len(smallest))
    inside = window + PASSAGE_BYTES <= text_end[: len(window)]
    new = np.concatenate([[True], (place[1:] != place[:-1]) | ~inside[:-1] | (text_end[1 : len(window)] != text_end[: len(window) - 1])])
    start = np.flatnonzero(new & inside)
    end = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + PASSAGE_BYTES
    number = np.searchsorted(np.cumsum(lengths), start, side="right")
    shift = (np.cumsum(lengths) - lengths)[number]
    return number, smallest[start].view(np.int64), hashed(start, end).view(np.int64), start - shift, end - shift


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about 128 KB of text each; nulls are empty."""
    start, size, texts = 0, 0, []
    for i, value in enumerate(batch[column]):
        texts.append(value.as_py() or b"")
        size += len(texts[-1])
        if size >= SLICE_BYTES or i == len(batch) - 1:
            yield batch.slice(start, i + 1 - start), texts
            start, size, texts = i + 1, 0, []


def find_regions(texts: DataFrame) -> DataFrame:
    """Regions of ``texts`` (``id``, ``data``) with their anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in _slices(batch, "data"):
                number, *rest = anchored_regions(data)
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(number)), *map(pa.array, rest)], ["id", "anchor", "region", "start", "end"])

    return texts.mapInArrow(find, "id long, anchor long, region long, start long, end long")


def repeated_windows(regions: list[bytes]) -> list[np.ndarray]:
    """Per region, which of its windows occur again in ``regions``."""
    text = b"\xff".join(regions) + b"\xff"  # no UTF-8 text has this byte
    order = suffix_array(np.frombuffer(text, np.uint8))
    shared = common_prefixes(text, order, PASSAGE_BYTES) >= PASSAGE_BYTES
    again = shared.copy()
    again[order[:-1]] |= shared[order[1:]]
    found, at = [], 0
    for region in regions:
        found.append(again[at : at + len(region) - PASSAGE_BYTES + 1])
        at += len(region) + 1
    return found


def ranges(marked: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges that a region's marked windows cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1 + PASSAGE_BYTES) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def search_shards(regions: DataFrame) -> DataFrame:
    """Repeated ``ranges`` of ``regions`` (``anchor``, ``region``, ``shards``, ``data``).

    Where an anchor's regions are dealt to several shards, the windows that are
    not repeated in their own are returned as ``open`` by position and hash, and
    the hashes of the repeated ones as ``settled``, each once.
    """
    pairs = pa.list_(pa.struct([("at", pa.int64()), ("to", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0

        def results() -> pa.RecordBatch:
            found, unsettled, settled = [], [], []
            known: set[tuple[int, int]] = set()
            for row, marked in zip(rows, repeated_windows([row["data"] for row in rows]), strict=True):
                found.append([{"at": a, "to": b} for a, b in ranges(marked)])
                at = np.arange(len(marked) if row["shards"] > 1 else 0)
                hashes = RollingHash(row["data"])(at, at + PASSAGE_BYTES).view(np.int64) if len(at) else at
                marked = marked[: len(at)]
                unsettled.append([{"at": a, "to": b} for a, b in zip(at[~marked].tolist(), hashes[~marked].tolist(), strict=True)])
                new = {(row["anchor"], h) for h in hashes[marked].tolist()} - known
                known |= new
                settled.append([h for _, h in new])
            keys = [pa.array([row[name] for row in rows], pa.int64()) for name in ("anchor", "region")]
            arrays = [*keys, pa.array(found, pairs), pa.array(unsettled, pairs), pa.array(settled, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(arrays, ["anchor", "region", "ranges", "open", "settled"])

        last = None
        for batch in batches:
            for row in (r for i in range(0, len(batch), 512) for r in batch.slice(i, 512).to_pylist()):
                if size >= SHARD_BYTES and (row["anchor"], row["shard"]) != last:
                    yield results()
                    rows, size = [], 0
                last = (row["anchor"], row["shard"])
                rows.append(row)
                size += len(row["data"])
        if rows:
            yield results()

    shard = F.pmod(F.col("region"), F.col("shards"))
    schema = "anchor long, region long, ranges array<struct<at:long,to:long>>, open array<struct<at:long,to:long>>, settled array<long>"
    return regions.withColumn("shard", shard).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(search, schema)


def cut_regions(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``data``, the bytes between ``start`` and ``end``, to ``wanted`` regions."""
    by_text = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "region", "shards", "start", "end")).alias("parts"))
    return texts.join(by_text, "id").select("data", F.explode("parts").alias("part")).select(
        "part.anchor", "part.region", "part.shards", F.substring("data", F.col("part.start").cast("int") + 1, (F.col("part.end") - F.col("part.start")).cast("int")).alias("data")
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated byte ranges of ``texts`` (``id``, ``data``) per ``id``; they may overlap.

    What is counted per anchor or region is written before it is joined back, as
    Spark splits the rows of a common anchor only where both sides come from a scan.
    """
    regions = keep(find_regions(texts), "regions")
    common = keep(regions.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "common-anchors")
    shared = keep(regions.join(common, "anchor"), "shared-regions")
    different = keep(shared.groupBy("anchor", "region").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "end")).alias("first")), "different-regions")
    anchors = keep(different.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "contested-anchors")
    # A region that occurs again is repeated as a whole; the shards need it for the sake of the others.
    contested = keep(
        different.join(anchors, "anchor").select("anchor", "region", "copies", "first.*", F.ceil(F.col("n") / SHARD_REGIONS).alias("shards")), "contested-regions"
    )
    searched = keep(search_shards(cut_regions(texts, contested)), "searched-regions")
    unsettled = searched.select("anchor", "region", F.explode("open").alias("window")).select("anchor", "region", "window.at", F.col("window.to").alias("hash"))
    # An open window is repeated if another shard has it, be it once or more often.
    settled = searched.select("anchor", F.explode("settled").alias("hash"))
    again = unsettled.select("anchor", "hash").union(settled).groupBy("anchor", "hash").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "hash")
    parts = searched.select("anchor", "region", F.explode("ranges").alias("range")).select("anchor", "region", "range.*").union(
        unsettled.join(again, ["anchor", "hash"]).select("anchor", "region", "at", F.col("at") + PASSAGE_BYTES)
    )
    single = contested.where("copies = 1").select("anchor", "region")
    parts = parts.join(single, ["anchor", "region"]).groupBy("anchor", "region").agg(F.collect_list(F.struct("at", "to")).alias("ranges"))
    ranges_or_none = F.coalesce("ranges", F.array().cast("array<struct<at:long,to:long>>"))
    some = keep(single.join(parts, ["anchor", "region"], "left").select("anchor", "region", ranges_or_none.alias("ranges")), "region-ranges")
    spans = shared.join(some, ["anchor", "region"], "left").select(
        "id",
        F.explode(
            F.when(F.col("ranges").isNull(), F.array(F.struct(F.col("start").alias("at"), F.col("end").alias("to")))).otherwise(
                F.transform("ranges", lambda r: F.struct((r["at"] + F.col("start")).alias("at"), (r["to"] + F.col("start")).alias("to")))
            )
        ).alias("span"),
    )
    return spans.groupBy("id").agg(F.collect_list("span").alias("spans"))


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without ``spans``, and how many separate runs were removed."""
    kept, at, runs = [], -1, 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(data[max(at, 0) : start])
            runs += 1
        at = max(at, end)
    kept.append(data[max(at, 0) :])
    return b"".join(kept), runs


def remove_repeated_passages(texts: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``id``, ``n_bytes``, ``n_spans`` and ``kept`` bytes of ``texts`` (``id``, ``text``).

    Rows with equal ids are taken for copies of one text and lose the same
    passages; a null id keeps its text. A null text is empty. Where a passage
    ends inside a character, the kept bytes hold the rest of it, or with
    ``whole_characters`` nothing of it.
    """
    texts = texts.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in _slices(batch, "data"):
                kept = [cut_out(text, [(s["at"], s["to"]) for s in spans or ()]) for text, spans in zip(data, part["spans"].to_pylist(), strict=True)]
                if whole_characters:
                    kept = [(text.decode(errors="ignore").encode(), runs) for text, runs in kept]
                arrays = [part["id"], pa.array(map(len, data), pa.int64()), pa.array([runs for _, runs in kept], pa.int64()), pa.array([text for text, _ in kept], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "n_bytes", "n_spans", "kept"])

    return texts.join(keep(repeated_spans(texts), "repeated-spans"), "id", "left").mapInArrow(cut, "id long, n_bytes long, n_spans long, kept binary")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when repeated passages of 200 bytes or more are removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = remove_repeated_passages(documents.select(F.col("doc_id").alias("id"), "text"))
    return kept.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
