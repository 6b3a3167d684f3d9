"""Quality rules for documents, tempered by how often their host breaks them.

Every rule is counted inside its own row with built-in functions, so texts are
never shuffled. Hosts are then judged by their rate of failing documents, drawn
towards the rate of all hosts by a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.storage import keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]"
BROADCAST_HOSTS = 100_000


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read instead of computing it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _repeated_words(windows: Column) -> Column:
    """Words inside 3-word windows that occur at least twice.

    ``windows`` are (hash, position) structs in order. A window that equals a
    neighbour is repeated; in order of position, each repeated window adds the
    words that the one before it did not reach.
    """
    repeated = F.filter(
        windows,
        lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]),
    )
    starts = F.array_sort(F.transform(repeated, lambda w: w["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"), at.alias("last")),
        lambda done: done["words"].cast("long"),
    )


def text_measures(documents: DataFrame) -> DataFrame:
    """Count words, symbols and repetition of ``documents`` (``doc_id``, ``text``, ``host``).

    A null text has no words. Windows are compared by 64-bit hashes of their words.
    """
    rows = _once(
        documents.select("doc_id", "host", F.coalesce("text", F.lit("")).alias("text")),
        "words",
        F.filter(F.split("text", WHITE_SPACE), lambda word: word != ""),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.explode(F.array(lines)).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    rows = _once(rows, "hash", F.col("hashes")).drop("hashes")
    windows = F.when(
        F.col("n_words") >= 3,
        F.array_sort(
            F.transform(
                F.slice("hash", 1, F.greatest(F.size("hash") - 2, F.lit(0))),
                lambda word, i: F.struct(F.xxhash64(word, F.get("hash", i + 1), F.get("hash", i + 2)).alias("hash"), i.alias("at")),
            )
        ),
    )
    rows = _once(rows, "windows", windows).drop("hash")
    return rows.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("windows")), F.lit(0).cast("long"))).drop("windows")


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Failure rate per ``host``, drawn towards all hosts, and whether it is acceptable.

    The beta prior has the mean and variance of the hosts' own rates (method of
    moments); when they vary no more than chance allows, every host gets nearly
    the common rate. Documents without a host form a host of their own.
    """
    hosts = keep(
        judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failed")), "host-failures"
    )
    mean, strength = fit_prior(hosts)
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("host_failure_rate"), (shrunk <= MAX_HOST_FAILURE_RATE).alias("host_kept"))


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (in documents) of the beta prior over ``hosts`` (``n``, ``failed``)."""
    n, failed = F.col("n"), F.col("failed")
    s = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(failed).alias("failed"), F.sum(n * n).alias("nn"), F.sum(failed * failed / n).alias("ff")).first()
    if not s["failed"] or s["failed"] == s["n"]:
        return (s["failed"] or 0) / (s["n"] or 1), 1.0
    mean = s["failed"] / s["n"]
    chance = mean * (1 - mean)
    between = s["ff"] - s["n"] * mean * mean
    variance = (between - (s["hosts"] - 1) * chance) / max(s["n"] - s["nn"] / s["n"], 1.0)
    return mean, max(chance / max(variance, chance * 1e-6) - 1, 1.0)


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``documents`` (``doc_id``, ``text``, ``host``)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = keep(text_measures(documents).withColumn("base_failed", failed), "text-measures")
    verdicts = host_verdicts(judged)
    few = verdicts.count() <= BROADCAST_HOSTS
    return (
        judged.join((F.broadcast if few else lambda df: df)(verdicts.withColumnRenamed("host", "of_host")), F.col("host").eqNullSafe(F.col("of_host")))
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its own text and by the record of its source."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(documents.select("doc_id", "text", F.col("source").alias("host"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate"
    )
