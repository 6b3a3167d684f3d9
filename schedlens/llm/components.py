"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.llm.storage import keep


def _hang(links: DataFrame, from_larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node next to it.

    ``from_larger`` moves a node's larger neighbours, otherwise its smaller ones
    and itself move; alternating the two keeps every component connected.
    """
    if from_larger:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        moved = near.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked to, for each linked id but the roots.

    ``links`` has ``a`` and ``b``. Every round hangs nodes on smaller neighbours;
    the number of rounds grows with the logarithm of the longest chain.
    """
    current = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        current = keep(_hang(_hang(current, True), False), "links")
