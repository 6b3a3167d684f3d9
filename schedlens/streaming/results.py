"""Result tables kept current by a streaming aggregation.

A running total (lectures per slot, sums per course, ...) is a streaming
``groupBy`` whose state lives in Spark's checkpointed state store. Each
micro-batch writes only the rows whose totals it changed, as a new part of the
result folder, and then adds a pointer that names all parts to read. Readers take
the newest pointer and, per key, the row published last. Parts and pointers get
names of their own and are never overwritten, so readers see whole batches and
never go back to an older result. A batch that is replayed after a failure
publishes the same totals once more, which changes nothing.

After ``PARTS_BEFORE_MERGE`` parts, they are merged into one. Those that this run
wrote are deleted at the merge after that, when readers have moved on.

A result folder belongs to one checkpoint: totals that start again from nothing
must not mix with it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PARTS_BEFORE_MERGE = 32
PUBLISHED = "published"
# Table of pointers; the leading underscore keeps it out of the result folder's own listing.
POINTERS = "_latest"
POINTER_SCHEMA = f"{PUBLISHED} long, stream string, parts array<string>"


def _read_if_there(reader, path: str) -> DataFrame | None:
    try:
        return reader(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_pointer(spark: SparkSession, result_dir: str) -> Row | None:
    """The pointer published last, or None when nothing was published yet."""
    pointers = _read_if_there(spark.read.schema(POINTER_SCHEMA).parquet, f"{result_dir}/{POINTERS}")
    return pointers and pointers.agg(F.max_by(F.struct(*pointers.columns), PUBLISHED).alias("newest")).first()["newest"]


def _checkpoint_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """The id that Spark gave the stream of a checkpoint, or None if it is new."""
    metadata = _read_if_there(spark.read.text, f"{checkpoint_dir.rstrip('/')}/metadata")
    return metadata and metadata.select(F.get_json_object("value", "$.id")).first()[0]


def _latest_rows(spark: SparkSession, result_dir: str, parts: list[str], keys: tuple[str, ...]) -> DataFrame:
    """The row published last for each key."""
    rows = spark.read.parquet(*(f"{result_dir}/{part}" for part in parts))
    totals = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*totals), PUBLISHED).alias("totals")).select(*keys, "totals.*")


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


class _Publisher:
    """Adds the changed rows of each micro-batch to a result folder."""

    def __init__(self, result_dir: str, keys: tuple[str, ...], newest: Row | None):
        self.result_dir, self.keys = result_dir, keys
        self.stream: Future[str] = Future()
        self.parts = list(newest["parts"]) if newest else []
        self.number = newest[PUBLISHED] if newest else -1
        self.written: set[str] = set()
        self.merged: list[str] = []

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        part = self._write(changed.withColumn(PUBLISHED, F.lit(self.number + 1).cast("long")), f"batch-{batch_id}")
        self._point_to(spark, [*self.parts, part])
        if len(self.parts) >= PARTS_BEFORE_MERGE:
            replaced = self.parts
            self._point_to(spark, [self._write(_latest_rows(spark, self.result_dir, replaced, self.keys), "merged")])
            for old in self.merged:
                _delete(spark, f"{self.result_dir}/{old}")
            self.merged = [old for old in replaced if old in self.written]

    def _write(self, rows: DataFrame, name: str) -> str:
        part = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.result_dir}/{part}")
        self.written.add(part)
        return part

    def _point_to(self, spark: SparkSession, parts: list[str]) -> None:
        self.number += 1
        pointer = spark.createDataFrame([(self.number, self.stream.result(), parts)], POINTER_SCHEMA)
        pointer.coalesce(1).write.mode("append").parquet(f"{self.result_dir}/{POINTERS}")
        self.parts = parts


def start_result_stream(aggregated: DataFrame, keys: tuple[str, ...], result_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the totals of a streaming aggregation by ``keys`` current in ``result_dir``.

    With ``available_now`` the query reads everything that has landed, in bounded
    micro-batches, and stops; otherwise it runs on ``processing_time`` triggers. A
    result folder that another checkpoint's stream has written is an error.
    """
    result_dir = result_dir.rstrip("/")
    spark = aggregated.sparkSession
    newest = _newest_pointer(spark, result_dir)
    if newest and newest["stream"] != _checkpoint_id(spark, checkpoint_dir):
        raise ValueError(f"{result_dir} belongs to another checkpoint; start a new result folder")
    publisher = _Publisher(result_dir, keys, newest)
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(publisher)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    publisher.stream.set_result(query.id)
    return query


def current_result(spark: SparkSession, keys: tuple[str, ...], result_dir: str) -> DataFrame:
    """The current totals of a result folder, one row per key."""
    result_dir = result_dir.rstrip("/")
    newest = _newest_pointer(spark, result_dir)
    if newest is None:
        raise FileNotFoundError(f"no result in {result_dir}")
    return _latest_rows(spark, result_dir, newest["parts"], keys).drop(PUBLISHED)
