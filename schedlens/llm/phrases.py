"""Words that keep company: phrases that occur more often than their parts suggest.

A text is cut into chunks where its own words say so, and each chunk also holds
the first words of the next. Copied text so gives equal chunks wherever it stands,
and only the dictionary of different chunks is searched, each weighted by how often
it occurs. A phrase counts for the chunk that its first word belongs to, so the
overlap loses none and counts none twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.filters import build_filter, passes
from schedlens.llm.storage import keep

LEAST_COUNT = 10
MOST_WORDS = 3
#: A phrase goes if a longer one makes up this percentage of its occurrences.
ABSORBED_PERCENT = 50
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

#: One word in so many opens a chunk.
CHUNK_WORDS = 16
SLICE_BYTES = 1 << 21
COUNTED_WORDS = 5_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: No word has a line feed, and the other two occur in no plain text.
SPACE, BREAK, SEAM, END = b" ", b"\n", b"\r", b"\f"
#: Capitals become small letters, tabs spaces, and all that ends a piece a line feed.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def cut_text(text: bytes) -> list[bytes]:
    """Chunks of a text; behind its seam each has the words that a phrase begun before it may still need.

    A word opens a chunk by its first four bytes alone, wherever it stands.
    """
    plain = text.translate(PLAIN) + SPACE
    data = np.frombuffer(plain + SPACE * 3, np.uint8)
    gap = (data == SPACE[0]) | (data == BREAK[0])
    starts = np.flatnonzero(~gap[: len(plain)] & np.concatenate([[True], gap[: len(plain) - 1]]))
    if not len(starts):
        return []
    begins = np.zeros(len(starts), np.uint64)
    for i in range(4):
        begins = (begins << np.uint64(8)) | data[starts + i]
    opening = np.flatnonzero(mix(begins) % np.uint64(CHUNK_WORDS) == 0)
    first = np.union1d(opening, [0])
    cuts = np.append(starts, len(plain))
    start, end = cuts[first], cuts[np.append(first[1:], len(starts))]
    reach = cuts[np.minimum(np.append(first[1:], len(starts)) + MOST_WORDS - 1, len(starts))]
    return [plain[a:b] + SEAM + plain[b:c] for a, b, c in zip(start.tolist(), end.tolist(), reach.tolist(), strict=True)]


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """The different ``chunk``s of ``texts`` (``lang``, ``text``) per language, with their number ``n``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chunks, size = [], [], 0
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found = cut_text((text.as_py() or "").encode())
                chunks += found
                langs += [lang.as_py()] * len(found)
                size += len(found) * CHUNK_WORDS
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], ["lang", "chunk"])
                    langs, chunks, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], ["lang", "chunk"])

    return texts.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, from the hashes of the words."""
    hashes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        hashes = mix(hashes + words[i : i + len(hashes)])
    return hashes


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A filter that all ``phrases`` (``phrase``) pass. In a very large corpus many others pass too, which changes no count."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = (phrase.encode().split(SPACE) for phrase in batch["phrase"].to_pylist())
            hashes = [phrase_hashes(np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64), len(words))[0] for words in split]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, np.uint64).view(np.int64))], ["hash"])

    return build_filter(phrases.select("phrase").mapInArrow(hashed, "hash long"))


class WordNumbers(dict):
    """Numbers of words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class ChunkWords:
    """The words of many chunks as numbers, to count the phrases that begin in each chunk's own part."""

    def __init__(self) -> None:
        self.numbers = WordNumbers({SEAM: 0, BREAK: 1, END: 2, b"": 3})
        self.ids: list[np.ndarray] = []
        self.weights: list[np.ndarray] = []
        self.size = 0

    def add(self, chunks: list[bytes], weights: np.ndarray) -> None:
        joined = b" \f ".join([*chunks, b""]).replace(SEAM, b" \r ").replace(BREAK, b" \n ").split(SPACE)
        ids = np.fromiter(map(self.numbers.__getitem__, joined), np.int64, len(joined))
        self.ids.append(ids[ids != 3])
        self.weights.append(weights)
        self.size += len(joined)

    def count(self, size: int, frequent: np.ndarray | None) -> tuple[pa.Array, pa.Array]:
        """Phrases of ``size`` words and their weighted counts.

        With a ``frequent`` filter, only those that it passes without their last
        and without their first word.
        """
        ids, weights = np.concatenate(self.ids), np.concatenate(self.weights)
        chunk = np.cumsum(ids == 2)
        own = (np.cumsum(ids == 0) == chunk)[ids != 0]
        chunk, ids = chunk[ids != 0], ids[ids != 0]
        begins = own[: max(0, len(ids) - size + 1)].copy()
        for i in range(size):
            begins &= ids[i : i + len(begins)] > 3
        if frequent is not None:
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in self.numbers], np.uint64)
            known = passes(frequent, phrase_hashes(hashes[ids], size - 1))
            begins &= known[:-1] & known[1:]
        places = np.flatnonzero(begins)
        code = ids[places]
        for i in range(1, size):
            code = np.unique(code << 32 | ids[places + i], return_inverse=True)[1]
        _, first, code = np.unique(code, return_index=True, return_inverse=True)
        counts = np.zeros(len(first), np.int64)
        np.add.at(counts, code, weights[chunk[places]])
        names = pa.array(list(self.numbers), pa.binary())
        words = [names.take(pa.array(ids[places[first] + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, SPACE).cast(pa.string()), pa.array(counts)


def count_phrases(dictionary: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases of ``size`` words in a ``dictionary`` of chunks."""
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, ChunkWords] = {}

        def counted(lang: str) -> pa.RecordBatch:
            phrases, counts = by_lang.pop(lang).count(size, shared.value)
            return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int64))), phrases, counts], ["lang", "phrase", "n"])

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                by_lang.setdefault(lang, ChunkWords()).add(rows["chunk"].to_pylist(), rows["n"].to_numpy())
            if sum(words.size for words in by_lang.values()) >= COUNTED_WORDS:
                yield counted(max(by_lang, key=lambda lang: by_lang[lang].size))
        for lang in list(by_lang):
            yield counted(lang)

    return dictionary.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def association(a: str, left: str, right: str) -> Column:
    """How often a phrase occurs against its parts: a x a / (left x right), scaled and rounded down, in whole numbers of 38 digits."""
    whole = lambda name: f"cast({name} as decimal(19,0))"
    return F.expr(f"(cast({SCORE_SCALE} as decimal(7,0)) * ({whole(a)} * {whole(a)})) div ({whole(left)} * {whole(right)})")


def weakest_cuts(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut that says least for each candidate; among equals the first one."""
    cuts = candidates.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    weakest = F.min(F.struct(association("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(candidates: DataFrame) -> DataFrame:
    """Drop candidates that mostly occur within one longer candidate."""
    longer = candidates.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    for name, least, most in (("length", F.lit(2), F.size("words") - 1), ("start", F.lit(1), F.size("words") - F.col("length") + 1)):
        longer = longer.withColumn(name, F.explode(F.sequence(least, most)))
    holders = longer.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longest"))
    absorbed = F.coalesce(100 * F.col("longest") >= ABSORBED_PERCENT * F.col("a"), F.lit(False))
    return candidates.join(holders, ["lang", "phrase"], "left").where(~absorbed).drop("longest")


def mine_phrases(texts: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language in ``texts`` (``lang``, ``text``), by how much their words belong together.

    ``a`` is a phrase's count, ``l`` and ``r`` those of its parts and ``n`` all
    words of the language. Null and empty texts have no words; texts without a
    language share one of their own. Repeated rows count each.
    """
    dictionary = keep(chunk_dictionary(texts), "chunks")
    words = keep(count_phrases(dictionary, 1), "words")
    levels = [words.where(F.col("n") >= LEAST_COUNT)]
    for size in range(2, MOST_WORDS + 1):
        counted = count_phrases(dictionary, size, frequent_filter(levels[-1]))
        levels.append(keep(counted.where(F.col("n") >= LEAST_COUNT), f"phrases-{size}"))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.union(level)
    candidates = frequent.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    scored = weakest_cuts(without_fragments(candidates), frequent)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language of the documents that say most together."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
