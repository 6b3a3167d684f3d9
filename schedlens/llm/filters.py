"""Filters of fixed size for sets that may be too large to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a filter in words of 64 bits: 16 MB, whatever the set.
FILTER_WORDS = 1 << 21


def build_filter(hashes: DataFrame) -> np.ndarray:
    """A filter that every ``hash`` of ``hashes`` passes.

    Others pass too, the more the larger the set is. So a filter saves work and
    never decides a result.
    """
    place = F.pmod(F.shiftrightunsigned("hash", 6), F.lit(FILTER_WORDS)).alias("place")
    set_bits = hashes.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[set_bits["place"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the set."""
    return (bits[(hashes >> np.uint64(6)) % np.uint64(len(bits))] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def rows_of(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The ``rows`` whose ``column`` is in that of ``ids``; the others mostly stay where they are read."""
    bits = rows.sparkSession.sparkContext.broadcast(build_filter(ids.select(F.xxhash64(column).alias("hash"))))

    def keep_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = passes(bits.value, batch["hash"].to_numpy().view(np.uint64))
            yield batch.filter(pa.array(likely)).drop_columns(["hash"])

    return rows.withColumn("hash", F.xxhash64(column)).mapInArrow(keep_likely, rows.schema).join(ids.select(column), column, "left_semi")
