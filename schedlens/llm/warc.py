"""Web archives: write pages as WARC records behind an index, read them back by it.

Every record is a gzip member of its own, so any record can be read from its
offset alone. The index (a table of path, offset, length, URL and digest) decides
what counts: a file left by a task that was lost or repeated is never looked at.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.storage import keep, new_path

REVISIT_FROM_BYTES = 100
ROWS_AT_ONCE = 256
READ_BLOCK_BYTES = 32 << 20
READ_GAP_BYTES = 64 << 10
COMPRESSION_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_COLUMNS = "path string, offset long, length long, record_id string, url string, payload_digest string"
RECORD_COLUMNS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload binary"


def record_bytes(record_id: str, url: str | None, digest: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record, compressed. A revisit names its response and has no payload."""
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
        payload = b""
    fields.append(("Content-Length", str(len(payload))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + payload + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict[str, object]:
    """Fields of a compressed record, by the names of ``RECORD_COLUMNS``."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": rest[: int(fields["Content-Length"])],
    }


def write_archive(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as one WARC file per partition of ``folder``; returns the index.

    ``records`` has ``record_id``, ``url``, ``payload_digest``, ``payload`` and
    ``refers_to``. ``folder`` is a path or URI that every executor reaches.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                index = []
                for row in (r for i in range(0, len(batch), ROWS_AT_ONCE) for r in batch.slice(i, ROWS_AT_ONCE).to_pylist()):
                    member = record_bytes(row["record_id"], row["url"], row["payload_digest"], row["payload"], row["refers_to"])
                    out.write(member)
                    index.append((path, offset, len(member), row["record_id"], row["url"], row["payload_digest"]))
                    offset += len(member)
                if index:
                    yield _batch(index, INDEX_COLUMNS)

    return keep(records.mapInArrow(write, INDEX_COLUMNS), "warc-index")


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [column.split() for column in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])


def read_ranges(store: fs.FileSystem, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of sorted (path, offset, length) ranges; near ones come in one read."""

    def read(path: str, run: list[tuple[int, int]]) -> Iterator[bytes]:
        start, end = run[0][0], run[-1][0] + run[-1][1]
        with store.open_input_file(path) as file:
            data = file.read_at(end - start, start)
        return (data[offset - start : offset - start + length] for offset, length in run)

    current, run = "", []
    for path, offset, length in ranges:
        near = run and path == current and offset - sum(run[-1]) <= READ_GAP_BYTES and offset + length - run[0][0] <= READ_BLOCK_BYTES
        if run and not near:
            yield from read(current, run)
            run = []
        current = path
        run.append((offset, length))
    if run:
        yield from read(current, run)


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, all or a selection, from their offsets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        ranges = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("path", "offset", "length")), strict=True))
        rows: list[tuple] = []
        for member in read_ranges(store, ranges):
            rows.append(tuple(parse_record(member).values()))
            if len(rows) == ROWS_AT_ONCE:
                yield _batch(rows, RECORD_COLUMNS)
                rows = []
        if rows:
            yield _batch(rows, RECORD_COLUMNS)

    block = F.floor(F.col("offset") / READ_BLOCK_BYTES)
    return index.select("path", "offset", "length").repartition("path", block).sortWithinPartitions("path", "offset").mapInArrow(read, RECORD_COLUMNS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, null for that page itself.

    Payloads under 100 bytes never refer to another. A page id that occurs twice
    with the same payload is a response each time.
    """
    digests = pages.where(F.col("payload_bytes") >= REVISIT_FROM_BYTES)
    first = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = (
        digests.select("page_id", "payload_digest")
        .join(first, "payload_digest")
        .where("page_id > first_id")
        .select("page_id", "payload_digest", "first_id")
        .distinct()
    )
    return pages.join(again, ["page_id", "payload_digest"], "left").withColumnRenamed("first_id", "refers_to")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns the index.

    A null html is an empty payload; a null page id is written as ``urn:page:``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = mark_revisits(
        pages.select("page_id", "url", payload.alias("payload")).withColumns(
            {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")}
        )
    )
    return write_archive(
        records.select(
            F.coalesce(_record_id(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
            "url", "payload_digest", "payload", _record_id(F.col("refers_to")).alias("refers_to"),
        ),
        folder,
    )


def read_pages(index: DataFrame, folder: str) -> DataFrame:
    """One row per archived page; a revisit gets its payload's size from the response it refers to."""
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).cast("long")
    records = keep(
        read_archive(index, folder).select(
            page("record_id").alias("page_id"), "url", "record_type", "payload_digest",
            page("refers_to").alias("refers_to"), F.length("payload").cast("long").alias("bytes_here"),
        ),
        "warc-records",
    )
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("bytes_here").alias("bytes_there"))
    return records.join(responses, ["refers_to", "payload_digest"], "left").select(
        "page_id",
        F.when(F.col("record_type") == "revisit", F.col("bytes_there")).otherwise(F.col("bytes_here")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", "url",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archive back."""
    folder = new_path(spark, "warc")
    index = archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_pages(index, folder)
