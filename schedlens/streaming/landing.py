"""Export files as they land, read as a stream.

The landing folder receives export files over time, possibly years after the
semester they describe. The file source picks up new files in the order they
arrive (oldest modification time first) and remembers which files it has
read in the query's checkpoint, so a restarted job neither skips nor re-reads
a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def landed_lines(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines table of the files in ``landing_dir``.

    ``fmt="parquet"`` expects lines tables (``file_name, line_no, line,
    landed_at``); ``fmt="text"`` reads raw export files, taking the file name
    and landing time from the file's metadata. ``max_files_per_trigger``
    bounds how much one micro-batch reads.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(LINES_SCHEMA).parquet(landing_dir)
    if fmt == "text":
        raw = reader.text(landing_dir)
        return raw.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    raise ValueError(f"unknown landing format {fmt!r}; use 'parquet' or 'text'")
