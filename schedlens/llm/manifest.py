"""A hash tree over a corpus, with a proof for every document that it belongs to the tree.

The documents of a language are the leaves of its tree, in order of their ids; the
trees' roots are the leaves of one tree above them. Every node is labelled with
the interval of leaf ranks that it covers. Intervals nest, so a node's ancestor is
the node of a higher level whose interval contains it, and its siblings cover what
is left of the parent's interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.storage import keep

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The tree whose leaves are the roots of all others.
WHOLE = "*"


def digest_of(*values: Column) -> Column:
    """Lower-case hex SHA-256 of all values one after the other."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields; each has its length before it, so that no two documents read alike."""
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field), F.lit("-")) for field in fields))


def rank_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``first``, a leaf's rank in its ``tree`` by ``key``, and the tree's ``size``.

    Leaves are sorted over all tasks; a task then needs only the number of leaves
    that earlier tasks hold of the same tree.
    """
    order = ("tree", "key", "digest")
    sorted_leaves = keep(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("place", 33).alias("part")
    runs = sorted_leaves.groupBy("tree", part).agg(F.min("place").alias("start"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    return sorted_leaves.withColumn("part", part).join(shifts, ["tree", "part"]).withColumn("first", F.col("place") + F.col("shift")).drop("part", "place", "shift", "key")


def bucket(level: int) -> Column:
    """The number of the interval that contains a node's on ``level``."""
    return F.floor(F.col("first") / F.lit(FAN_OUT**level)).alias("bucket")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of all trees, level by level, each with the nodes of its interval as ``members``.

    A tree ends with the level on which one node covers all its leaves.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves.withColumn("last", F.col("first")), []
    while FAN_OUT ** len(levels) < most:
        level = len(levels) + 1
        member = F.struct(*(name for name in ("first", "last", "digest", "item") if name in nodes.columns))
        members = nodes.where(F.col("size") > FAN_OUT ** (level - 1)).groupBy("tree", "size", bucket(level)).agg(F.array_sort(F.collect_list(member)).alias("members"))
        nodes = keep(
            members.select(
                "tree", "size", F.col("members")[0]["first"].alias("first"), F.element_at("members", -1)["last"].alias("last"), digest_of(F.array_join("members.digest", "")).alias("digest"), "members"
            ),
            f"nodes-{level}",
        )
        levels.append(nodes)
        nodes = nodes.drop("members")
    return levels


def covers_tree() -> Column:
    return (F.col("first") == 0) & (F.col("last") == F.col("size") - 1)


def tree_roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the node that covers each tree; a lone leaf is its own root."""
    roots = leaves.where("size = 1").select("tree", "digest")
    for nodes in levels:
        roots = roots.union(nodes.where(covers_tree()).select("tree", "digest"))
    return roots


def siblings(members: Column, own: Column) -> Column:
    """Digests of what the parent's interval holds before and after ``own``."""
    join = lambda part: F.array_join(F.transform(part, lambda node: node["digest"]), "")
    return F.struct(join(F.filter(members, lambda m: m["last"] < own["first"])).alias("left"), join(F.filter(members, lambda m: m["first"] > own["last"])).alias("right"))


def attach_ancestors(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``digest``, ``item``, ``path`` and ``root`` of every leaf.

    ``roots`` has the ``path`` and ``root`` with which each ``tree`` begins. From
    the top down, every node inherits the path of the one that contains it, behind
    its own siblings.
    """
    found = leaves.where("size = 1").join(roots, "tree").select("digest", "item", "path", "root")
    above = None
    for level in range(len(levels), 0, -1):
        nodes = levels[level - 1].select("tree", "size", "first", "last", "members")
        placed = nodes.where(covers_tree()).join(roots, "tree").select("tree", "members", "path", "root")
        if above is not None:
            inner = nodes.where(~covers_tree()).withColumn("bucket", bucket(level))
            contained = (F.col("above.first") <= F.col("inner.first")) & (F.col("inner.last") <= F.col("above.last"))
            same = (F.col("above.tree") == F.col("inner.tree")) & (F.col("above.bucket") == F.col("inner.bucket"))
            joined = inner.alias("inner").join(above.withColumn("bucket", bucket(level)).alias("above"), same & contained)
            placed = placed.union(joined.select("inner.tree", "inner.members", "above.path", "above.root"))
        each = placed.select("tree", "members", "path", "root", F.explode("members").alias("own"))
        path = F.concat(F.array(siblings(F.col("members"), F.col("own"))), F.col("path")).alias("path")
        above = each.select("tree", "own.*", path, "root")
    return found if above is None else found.union(above.select("digest", "item", "path", "root"))


def fold(digest: Column, path: Column) -> Column:
    """The root that ``digest`` and the siblings on its ``path`` lead to."""
    return F.aggregate(path, digest, lambda reached, level: digest_of(level["left"], reached, level["right"]))


def prove_documents(documents: DataFrame, altered_text: Column) -> DataFrame:
    """Each document's leaf, tree roots and proof, and whether ``altered_text`` would still pass for it.

    Nulls are part of a leaf; a null language is a tree of its own, before the
    others. Repeated rows are a leaf each. An empty table has no rows.
    """
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-")).alias("tree"),
        F.col("doc_id").alias("key"),
        leaf_digest().alias("digest"),
        F.struct("doc_id", leaf_digest(text=altered_text).alias("altered")).alias("item"),
    )
    leaves = keep(rank_leaves(keep(leaves, "leaves")), "ranked-leaves")
    levels = build_levels(leaves)
    subroots = tree_roots(leaves, levels)
    tops = keep(rank_leaves(subroots.select(F.lit(WHOLE).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("item"))), "subroots")
    top_levels = build_levels(tops)
    path_type = "array<struct<left:string,right:string>>"
    whole = tree_roots(tops, top_levels).select("tree", F.array().cast(path_type).alias("path"), F.col("digest").alias("root"))
    starts = attach_ancestors(tops, top_levels, whole).select("item.tree", "path", F.struct("item.subroot", "root").alias("root"))
    proved = attach_ancestors(leaves, levels, keep(starts, "tree-proofs"))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return proved.select(
        "item.doc_id", F.col("digest").alias("leaf"), "root.subroot", "root.root", digest_of(proof).alias("proof_sha256"), fold(F.col("item.altered"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, a third of them after their capital letters were changed to small ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return prove_documents(documents, F.when(changed, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text")))
