"""Context-tree weighting over bytes: how likely is a byte after those before it?

Each byte is eight binary choices. For every choice, the bytes before it open a
path through a tree of contexts, from none to the last ``DEPTH`` bytes. Every node
has a Krichevsky-Trofimov estimate from its own counts, and weighs it against what
the longer contexts below it say; the weights come from how well either would have
coded the counted text.

A context and the byte after it are one number: the nearest byte is the highest, so
sorted numbers have the contexts of every depth side by side, and the byte itself
is the lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
#: Trees are cut at this depth: the nodes below it are weighed in many tasks, the few above it at once.
CUT = 2
ROWS_AT_ONCE = 2_000_000
BYTE, LOW = np.uint64(8), np.uint64(255)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive ``x``, by Stirling's series from ``x`` + 6 on."""
    y = x + 6.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) + 1 / (1188 * y**9)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones in a row."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def parents(nodes: np.ndarray) -> np.ndarray:
    """Nodes without the farthest byte of their context; the lowest byte holds the choices made so far."""
    return (nodes >> (BYTE + BYTE) << BYTE) | (nodes & LOW)


class Levels:
    """Nodes of one binary choice from depth ``DEPTH`` up to ``CUT``, with counts and weights."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, choice: int):
        byte = codes & LOW
        self.one = (byte >> np.uint64(7 - choice)) & np.uint64(1) == 1
        # The choices so far follow a leading 1, which tells how many they are.
        nodes = (codes >> BYTE << BYTE) | (byte >> np.uint64(8 - choice)) | np.uint64(1 << choice)
        ones, zeros = counts * self.one, counts * ~self.one
        self.places, self.zeros, self.ones, self.weighted, self.share = [], [], [], [], []
        for depth in range(DEPTH, CUT - 1, -1):
            nodes, place = np.unique(nodes if depth == DEPTH else parents(nodes), return_inverse=True)
            zeros, ones = np.bincount(place, zeros, len(nodes)), np.bincount(place, ones, len(nodes))
            own = log_coded(zeros, ones)
            weighted = own if depth == DEPTH else np.logaddexp(own, np.bincount(place, self.weighted[-1], len(nodes))) - np.log(2)
            self.places.append(place)
            self.zeros.append(zeros)
            self.ones.append(ones)
            self.weighted.append(weighted)
            self.share.append(np.exp(own - np.log(2) - weighted))
        self.nodes = nodes

    def chance_of_one(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per code: its node at depth ``CUT``, the chance of a one there, and whether the node was ever seen."""
        at = self.places[0]
        chance = seen = None
        for level, (zeros, ones) in enumerate(zip(self.zeros, self.ones, strict=True)):
            at = self.places[level][at] if level else at
            total = (zeros + ones)[at]
            estimate = (ones[at] + 0.5) / (total + 1)
            if level:
                share = self.share[level][at]
                # A context that was never seen says nothing, so the search for longer ones ends before it.
                estimate = np.where(seen, share * estimate + (1 - share) * chance, estimate)
            chance, seen = estimate, total > 0
        return self.nodes[at], chance, seen


class Crown:
    """The nodes above ``CUT``: for each node of depth 1, how the chance from below counts in the end."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        near = [np.zeros(1 << 16) for _ in range(3)]
        for held, values in zip(near, (zeros, ones, below), strict=True):
            held[nodes] = values
        zeros, ones, below = near
        own = log_coded(zeros, ones)
        weighted = np.logaddexp(own, below) - np.log(2)
        share, estimate = np.exp(own - np.log(2) - weighted), (ones + 0.5) / (zeros + ones + 1)
        over = lambda values: values.reshape(256, 256).sum(axis=0)
        root_own = log_coded(over(zeros), over(ones))
        root_share = np.tile(np.exp(root_own - np.logaddexp(root_own, over(weighted))), 256)
        root = np.tile((over(ones) + 0.5) / (over(zeros + ones) + 1), 256)
        seen = zeros + ones > 0
        self.fixed = np.where(seen, root_share * root + (1 - root_share) * share * estimate, root)
        self.passed = np.where(seen, (1 - root_share) * (1 - share), 0.0)
        self.alone = np.where(seen, root_share * root + (1 - root_share) * estimate, root)

    def chance_of_one(self, nodes: np.ndarray, chance: np.ndarray, seen: np.ndarray) -> np.ndarray:
        near = parents(nodes).astype(np.int64)
        return np.where(seen, self.fixed[near] + self.passed[near] * chance, self.alone[near])


def log_probabilities(codes: np.ndarray, counts: np.ndarray, crown: Crown) -> np.ndarray:
    """Decimal logarithm of each code's last byte after its context.

    All codes that share their nearest ``CUT`` bytes must be given together.
    """
    total = np.zeros(len(codes))
    for choice in range(8):
        levels = Levels(codes, counts, choice)
        one = crown.chance_of_one(*levels.chance_of_one())
        total += np.log10(np.where(levels.one, one, 1 - one))
    return total


def whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted ``code`` and ``n`` in large parts that end where the nearest ``CUT`` bytes change."""
    codes, counts = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        codes = np.concatenate([codes, batch["code"].to_numpy().view(np.uint64)])
        counts = np.concatenate([counts, batch["n"].to_numpy().astype(float)])
        if len(codes) >= ROWS_AT_ONCE:
            branch = codes >> np.uint64(8 * (DEPTH + 1 - CUT))
            end = int(np.searchsorted(branch, branch[-1]))
            if end:
                yield codes[:end], counts[:end]
                codes, counts = codes[end:], counts[end:]
    if len(codes):
        yield codes, counts


def by_branch(contexts: DataFrame) -> DataFrame:
    branch = F.shiftright("code", 8 * (DEPTH + 1 - CUT))
    return contexts.select("code", "n", branch.alias("branch")).repartition("branch").sortWithinPartitions("code").select("code", "n")


def weigh_crown(contexts: DataFrame) -> Crown:
    """Weigh the trees of ``contexts`` (``code``, ``n``) down to ``CUT``; the driver gets 65,536 nodes at most."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, counts in whole_branches(batches):
            for choice in range(8):
                levels = Levels(codes, counts, choice)
                near = parents(levels.nodes).view(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (near, levels.zeros[-1], levels.ones[-1], levels.weighted[-1]))], ["node", "zeros", "ones", "below"])

    sums = by_branch(contexts).mapInArrow(weigh, "node long, zeros double, ones double, below double").groupBy("node")
    near = sums.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "below"))).toArrow()
    return Crown(*(near[name].to_numpy() for name in ("node", "zeros", "ones", "below")))


def byte_model(contexts: DataFrame) -> DataFrame:
    """``code`` and ``value``, the decimal log probability of its last byte, for ``contexts`` (``code``, ``n``).

    A code with ``n`` = 0 is not learned from, only judged.
    """
    crown = weigh_crown(contexts)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, counts in whole_branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(log_probabilities(codes, counts, crown))], ["code", "value"])

    return by_branch(contexts).mapInArrow(judge, "code long, value double")
