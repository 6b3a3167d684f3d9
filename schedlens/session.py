"""Spark session settings suited to the schedule reports, and the shared folder.

The reports only read, aggregate and rank, so the settings that matter are the
ones that keep shuffles right-sized: adaptive execution coalesces the small
post-aggregation partitions and splits skewed ones, and Arrow is on for any
pandas hand-off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming totals keep one state row per key; RocksDB keeps that state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "schedlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given, so the same code
    runs on a laptop and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A folder on one machine's disk would not survive the loss of that
    machine, so there is no fallback: an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None
