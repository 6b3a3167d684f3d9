"""Groups of documents that are copies of each other but for a few words.

Order MinHash: among a text's 5-word shingles, each labelled with how often it
occurred before, a sketch takes the smallest few by a random order and keeps them
in the order of the text. Texts that differ by few edits share most sketches;
texts with the same words in another order do not. Texts that share a sketch first
meet the one among them that has most in common with the others, which links most
families of copies at once. Texts that are still apart, with or without a common
sketch, meet wherever they share one of their rarest shingles, as all copies do. Each
pair is compared by its shingles and a banded alignment.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.components import connected_components
from schedlens.llm.filters import rows_of
from schedlens.llm.storage import keep

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
SKETCH_SHINGLES = 3
REMEMBERED_WORDS = 600_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, np.uint64) | np.uint64(1)
SEQUENCE_BYTES = 64 << 20
ROWS_AT_ONCE = 256
#: Shingles are counted in so many slots to tell rare from frequent ones.
SLOTS = 1 << 18
#: Counts of so many slots travel in one row.
BLOCK_SLOTS = 1 << 10
#: Words between two shared shingles that are aligned one by one.
BAND_WORDS = 64
#: Marks each byte that is white space by itself.
SPACE_BYTES = bytes(byte < 128 and chr(byte).isspace() for byte in range(256))
#: White space that takes several bytes.
WIDE_SPACES = [chr(code) for code in range(128, sys.maxunicode + 1) if chr(code).isspace()]
#: Texts of about so many bytes are hashed together.
BYTES_AT_ONCE = 1 << 18


class WordNumbers(dict):
    """Words by their 64-bit hashes."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Hashes of the words of each text in lower case."""
    joined, size = [], 0
    for text in texts:
        text = (text or "").lower()
        if not text.isascii():
            for space in WIDE_SPACES:
                text = text.replace(space, " ")
        joined.append(text.encode())
        size += len(joined[-1])
        if size >= BYTES_AT_ONCE:
            yield from hash_words(joined)
            joined, size = [], 0
    if joined:
        yield from hash_words(joined)


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words of each text.

    Up to 16 bytes, the first and the last eight and the length tell a word from all others.
    """
    data = b" ".join([b" " * 7, *texts, b" " * 7])
    spaces = np.frombuffer(data.translate(SPACE_BYTES), bool)
    edges = np.flatnonzero(spaces[1:] != spaces[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = (ends - starts).astype(np.uint64)
    eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # from each place on
    others = np.uint64(64) - np.uint64(8) * np.minimum(lengths, np.uint64(8))
    hashes = mix(mix((eight_bytes[starts] << others) + lengths) + (eight_bytes[ends - 8] >> others))
    for word in np.flatnonzero(lengths > 16).tolist():
        hashes[word] = xxhash.xxh64_intdigest(data[starts[word] : ends[word]])
    following = np.cumsum([len(text) + 1 for text in texts]) + 8
    return np.split(hashes, np.searchsorted(starts, following[:-1]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values`` in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each shingle of a text's word hashes; a text with fewer words is one shingle."""
    size = min(SHINGLE_WORDS, len(words))
    shingles = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        shingles *= MULTIPLIER
        shingles += words[i : i + len(shingles)]
    return mix(shingles)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hash of each shingle together with the number of equal ones before it."""
    shingles = shingle_hashes(words)
    ranked = np.sort(shingles)
    if (ranked[1:] == ranked[:-1]).any():
        order = np.argsort(shingles, kind="stable")
        ranked = shingles[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        place = np.arange(len(shingles))
        earlier = place - np.maximum.accumulate(np.where(new, place, 0))
        shingles[order] = mix(ranked + earlier.astype(np.uint64))
    return shingles


def sketch(words: np.ndarray) -> np.ndarray:
    """Order MinHash sketches of a text's word hashes."""
    shingles = labelled_shingles(words)
    taken = min(SKETCH_SHINGLES, len(shingles))
    sketches = np.empty(SKETCHES, np.uint64)
    step = max(1, SEQUENCE_BYTES // (8 * len(shingles)))
    for start in range(0, SKETCHES, step):
        ranks = shingles[None, :] * SEEDS[start : start + step, None]
        rows = np.arange(len(ranks))
        places = np.empty((len(ranks), taken), np.int64)
        for i in range(taken):
            places[:, i] = ranks.argmin(axis=1)
            ranks[rows, places[:, i]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        places.sort(axis=1)
        key = SEEDS[start : start + step].copy()
        for i in range(taken):
            key = key * MULTIPLIER + shingles[places[:, i]]
        sketches[start : start + step] = mix(key)
    return sketches


def word_distance(a: Sequence, b: Sequence, most: int) -> int | None:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``, or None above ``most``.

    Only diagonals within the distance reached so far are followed, so nearly
    equal texts take little more than one pass.
    """
    if abs(len(a) - len(b)) > most or max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > most:
        return None

    def slide(i: int, j: int) -> int:
        while i < len(a) and a[i : i + 32] == b[j : j + 32] and j + 32 <= len(b) and i + 32 <= len(a):
            i, j = i + 32, j + 32
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        return i

    goal = len(a) - len(b)
    reached = {0: slide(0, 0)}
    for distance in range(most + 1):
        if reached.get(goal, -1) >= len(a):
            return distance
        following = {}
        for k in range(max(-distance - 1, -len(b)), min(distance + 1, len(a)) + 1):
            i = max(reached.get(k, -2) + 1, reached.get(k - 1, -2) + 1, reached.get(k + 1, -1))
            i = min(i, len(a), len(b) + k)
            if i >= max(0, k):
                following[k] = slide(i, i - k)
        reached = following
    return None


def longest_rise(values: np.ndarray) -> np.ndarray:
    """Places of the longest increasing series within different ``values``."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    ends: list[int] = []
    places: list[int] = []
    before = []
    for place, value in enumerate(values.tolist()):
        length = bisect_left(ends, value)
        before.append(places[length - 1] if length else -1)
        if length == len(ends):
            ends.append(value)
            places.append(place)
        else:
            ends[length], places[length] = value, place
    rise = [places[-1]]
    while before[rise[-1]] >= 0:
        rise.append(before[rise[-1]])
    return np.array(rise[::-1])


def aligned_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Edits that turn the words ``a`` into ``b`` in an alignment along the shingles that both have in the same order.

    Between two such shingles, few words are aligned one by one, and of many the
    longer side counts in full. The time so grows with the length of the texts,
    also where their passages stand in another order.
    """
    _, at, to = np.intersect1d(labelled_shingles(a), labelled_shingles(b), assume_unique=True, return_indices=True)
    size = min(SHINGLE_WORDS, len(a), len(b))
    if not len(at):
        return max(len(a), len(b))
    order = np.argsort(at)
    at, to = at[order], to[order]
    rise = longest_rise(to)
    at, to = np.append(at[rise], len(a)), np.append(to[rise], len(b))
    start_a, start_b = np.append(0, at[:-1] + size), np.append(0, to[:-1] + size)
    gap_a, gap_b = at - start_a, to - start_b
    distance = 0
    for i in np.flatnonzero((gap_a != gap_b) | (gap_a > 0)).tolist():
        one, other = int(gap_a[i]), int(gap_b[i])
        if min(one, other) <= 0:
            distance += abs(one - other)
        elif max(one, other) > BAND_WORDS:
            distance += max(one, other)
        else:
            distance += word_distance(a[start_a[i] : at[i]].tolist(), b[start_b[i] : to[i]].tolist(), max(one, other))
    return distance


def similar(a: Sequence[str], b: Sequence[str], numbers: WordNumbers | None = None) -> bool:
    """Whether two texts share four fifths of their shingles, and as much of the longer one's words is aligned.

    Shingles tell copies from texts that fill in one template, the alignment
    from texts with the same passages in another order. A text without words is
    similar to none.
    """
    if not a or not b:
        return False
    number = (WordNumbers() if numbers is None else numbers).__getitem__
    a, b = (np.fromiter(map(number, words), np.uint64, len(words)) for words in (a, b))
    one, other = distinct(shingle_hashes(a)), distinct(shingle_hashes(b))
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both >= SIMILARITY * (len(one) + len(other) - both) and aligned_distance(a, b) <= (1 - SIMILARITY) * max(len(a), len(b)) + 1e-9


def sketch_texts(texts: DataFrame) -> DataFrame:
    """``id``, ``content`` (a digest of the words), ``n_words`` and ``sketches`` of ``texts``; null without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                contents, lengths, sketches = [], [], []
                for words in word_hashes(text.as_py() for text in part["text"]):
                    contents.append(xxhash.xxh3_128_digest(words) if len(words) else None)
                    lengths.append(len(words) or None)
                    sketches.append(sketch(words).view(np.int64) if len(words) else None)
                arrays = [part["id"], pa.array(contents, pa.binary()), pa.array(lengths, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "content", "n_words", "sketches"])

    return texts.select("id", "text").mapInArrow(sketched, "id long, content binary, n_words long, sketches array<long>")


def shared_sketches(classes: DataFrame) -> DataFrame:
    """``classes`` (``id``, ``n_words``, ``sketches``) by each sketch (``key``) that others have too.

    A text's ``weight`` says how many texts it shares a sketch with.
    """
    members = keep(classes.select("id", "n_words", F.explode("sketches").alias("key")), "sketch-members")
    sizes = keep(members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    shared = keep(members.join(sizes, "key"), "shared-sketches")
    weights = keep(shared.groupBy("id").agg(F.sum("size").alias("weight")), "weights")
    return keep(shared.drop("size").join(weights, "id"), "weighted-sketches")


def heaviest(*columns: str) -> Column:
    """The member of a bucket that shares most sketches with others, the smallest id among equals."""
    return F.max_by(F.struct(*columns), F.struct("weight", -F.col("id"))).alias("heaviest")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Different pairs (``a`` > ``b``) of ``one`` and ``other``, without those whose lengths already rule a copy out."""
    alike = F.least("one.n_words", "other.n_words") >= SIMILARITY * F.greatest("one.n_words", "other.n_words") - 1e-6
    return pairs.where(alike & (F.col("one.id") != F.col("other.id"))).select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct()


def pairs_with_heaviest(buckets: DataFrame, *columns: str) -> DataFrame:
    """Each member of a bucket (``key``) as ``one``, with the heaviest as ``other``."""
    centres = keep(buckets.groupBy("key").agg(heaviest(*columns)), "bucket-centres")
    return buckets.join(centres, "key").select(F.struct(*columns).alias("one"), F.col("heaviest").alias("other"))


def distinct_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The different shingles of each text; none without words."""
    for words in word_hashes(text.as_py() for text in texts):
        yield distinct(shingle_hashes(words)) if len(words) else words


def slots(shingles: np.ndarray) -> np.ndarray:
    """The slot in which each shingle is counted."""
    return (shingles % np.uint64(SLOTS)).view(np.int64)


def slot_counts(texts: DataFrame) -> np.ndarray:
    """In how many ``texts`` the shingles of each slot occur, of which there is a fixed number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for shingles in distinct_shingles(batch["text"]):
                np.add.at(counts, slots(shingles), 1)
        blocks = np.arange(SLOTS // BLOCK_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(list(counts.reshape(-1, BLOCK_SLOTS)))], ["block", "counts"])

    blocks = texts.select("text").mapInArrow(count, "block long, counts array<long>").repartition("block")
    found = blocks.select("block", F.posexplode("counts").alias("place", "n")).groupBy("block", "place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["block"].to_numpy() * BLOCK_SLOTS + found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and the rarest shingles (``keys``, rarest first) of ``texts``.

    All texts order their shingles alike, by the count of the slot. Two that share
    four fifths of them then have one in common before either has passed a fifth.
    """
    shared = texts.sparkSession.sparkContext.broadcast(slot_counts(texts))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                sizes, keys = [], []
                for shingles in distinct_shingles(part["text"]):
                    order = np.argsort(shared.value[slots(shingles)], kind="stable")
                    sizes.append(len(shingles))
                    keys.append(shingles[order[: int((1 - SIMILARITY) * len(shingles) + 1e-6) + 1]].view(np.int64))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "keys"])

    return texts.select("id", "text").mapInArrow(choose, "id long, n_shingles long, keys array<long>")


def pairs_between_groups(classes: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of ``classes`` whose ``texts`` may be similar and are not linked yet.

    They meet by their rarest shingles, so a passage that many texts share brings
    no unlike ones together. Only shingles of several groups matter, and the
    members of a shingle's largest group do not meet each other.
    """
    chosen = keep(rarest_shingles(texts).join(classes.select("id"), "id", "left_semi"), "rarest-shingles")
    rare = with_roots(chosen, roots).select("id", "root", "n_shingles", F.posexplode("keys").alias("place", "key"))
    divided = rare.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    rare = keep(rows_of(rare, keep(divided.select("key"), "divided-shingles"), "key"), "rare-shingles")
    largest = rare.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    rare = keep(rare.join(largest, "key").withColumn("left", F.col("n_shingles") - F.col("place")), "rare-shingles-apart")
    both = F.least("one.left", "other.left")
    may_be_similar = (1 + SIMILARITY) * both >= SIMILARITY * (F.col("one.n_shingles") + F.col("other.n_shingles")) - 1e-6
    once = (F.col("other.root") == F.col("other.largest")) | (F.col("one.id") > F.col("other.id"))
    meet = (F.col("one.key") == F.col("other.key")) & (F.col("one.root") != F.col("other.root")) & once & may_be_similar
    pairs = rare.where("root != largest").alias("one").join(rare.alias("other"), meet)
    pairs = pairs.select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct()
    return sharing_enough(keep(pairs, "meeting-pairs"), chosen)


def sharing_enough(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those of ``pairs`` that are similar if they share all shingles but the rarest, of which ``chosen`` tells.

    Two bytes of each shingle are compared. Different ones that look alike let more pairs pass, never fewer.
    """
    short = chosen.select("id", "n_shingles", F.transform("keys", lambda key: F.shiftright(key, 48).cast("short")).alias("keys"))
    rows = texts_of(pairs, short)
    side = lambda name: rows.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("keys").alias(f"keys_{name}"))
    shared = F.size("keys_a") - F.size(F.array_except("keys_a", "keys_b"))
    others = F.greatest(F.col("n_a") - F.size("keys_a"), F.col("n_b") - F.size("keys_b"))
    enough = (1 + SIMILARITY) * (shared + others) >= SIMILARITY * (F.col("n_a") + F.col("n_b")) - 1e-6
    return pairs.join(side("b"), "b").join(side("a"), "a").where(enough).select("a", "b").distinct()


def aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose ``texts`` (``id``, ``text``) are similar, for ids with several texts any of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                split = lambda name, part=part: (text.as_py().lower().split() for text in part[name])
                yield part.select(["a", "b"]).filter(pa.array([similar(a, b, numbers) for a, b in zip(split("text_a"), split("text_b"), strict=True)], pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each id, which is its own where nothing links it."""
    return rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The different ``texts`` (``id``, ``text``) of all ids in ``pairs``, few of which have a partner."""
    ids = keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    return keep(rows_of(texts, ids).distinct(), "paired-texts")


def link_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and ``root`` of all ``classes`` that are linked to a smaller id."""
    texts = texts.select("id", "text")
    first = keep(ordered_pairs(pairs_with_heaviest(shared_sketches(classes), "id", "n_words")), "first-pairs")
    links = keep(aligned(first, texts_of(first, texts)), "near-links")
    apart = keep(pairs_between_groups(classes, connected_components(links), texts).join(first, ["a", "b"], "left_anti"), "further-pairs")
    return connected_components(links.union(keep(aligned(apart, texts_of(apart, texts)), "near-links")))


def group_near_duplicates(texts: DataFrame) -> DataFrame:
    """``id`` and ``group_id`` of ``texts`` (``id``, ``text``), one row per row.

    The group's id is its smallest member. Case and white space do not count. A
    text without words is alone in its group.
    """
    sketched = keep(sketch_texts(texts), "sketches")
    classes = keep(
        sketched.where("content is not null and id is not null")
        .groupBy("content")
        .agg(F.min_by("sketches", "id").alias("sketches"), F.min("id").alias("first_id"), F.first("n_words").alias("n_words")),
        "classes",
    )
    roots = link_classes(classes.select(F.col("first_id").alias("id"), "n_words", "sketches"), texts)
    groups = classes.join(roots.withColumnRenamed("id", "first_id"), "first_id", "left").select("content", F.coalesce("root", "first_id").alias("group_id"))
    return sketched.join(groups, "content", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the first document of each group is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = group_near_duplicates(documents.select(F.col("doc_id").alias("id"), "text"))
    return groups.select(F.col("id").alias("doc_id"), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))
