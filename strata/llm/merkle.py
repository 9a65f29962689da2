"""A Merkle manifest of a table: one digest for all rows, one per source, and a proof for each row.

Rows are the leaves of one tree per source, and the roots of these trees are the leaves
of a last one.  On every level, runs of ``ARITY`` neighbouring nodes have a common parent,
the digest of their digests.  A node's siblings have computed places, so a level joins
itself on them, once for each other slot of a run; the nodes in slot zero then know the
whole run and emit the parent.

A row's proof lists what stands before and behind it in its run, and so for every
ancestor.  Folding a leaf with its proof gives the root, or another digest if the row has
changed since.  Proofs are handed down from parents to children, so a row is joined once,
however high its tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.operators.ordered import with_positions

#: Neighbouring nodes under one parent.
ARITY = 3
#: Columns of a document that its leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels over ``nodes (tree, place, digest, ..)``, the leaves first.

    Each has the columns of its nodes and ``before``, ``behind``: the digests of the
    siblings on both sides, and ``top``: whether the node is the root of its tree.
    """
    levels = []
    while True:
        slot = F.col("place") % ARITY
        level = nodes
        for k in range(ARITY - 1):  # the k-th of the other slots in the run
            other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{k}"))
            at = F.col("place") - slot + F.when(slot <= k, k + 1).otherwise(k)
            level = level.join(other, (F.col("tree") == F.col("_tree")) & (at == F.col("_place")), "left").drop("_tree", "_place")
        sides = [F.concat(*[F.when(side, F.col(f"_{k}")).otherwise("") for k, side in enumerate(sides)]) for sides in (
            [slot > k for k in range(ARITY - 1)], [(slot <= k) & F.col(f"_{k}").isNotNull() for k in range(ARITY - 1)],
        )]
        level = stored(
            level.select(*nodes.columns, sides[0].alias("before"), sides[1].alias("behind"), ((F.col("place") == 0) & F.col("_0").isNull()).alias("top")),
            "tree-level",
        )
        levels.append(level)
        parents = level.where((F.col("place") % ARITY == 0) & ~F.col("top"))
        if parents.isEmpty():
            return levels
        nodes = parents.select("tree", (F.col("place") / ARITY).cast("long").alias("place"), F.sha2(F.concat("digest", "behind"), 256).alias("digest"))


def with_proofs(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The leaves with ``proof``: an array of what stands before and behind each ancestor, lowest first.

    ``above (tree, level, proof, ..)`` continues the proofs of trees that end on a level;
    its other columns are handed down as well.
    """
    empty = F.array().cast("array<struct<before:string,behind:string>>")
    known = None
    for i in reversed(range(len(levels))):
        level = levels[i]
        if above is None:
            tops = level.where("top").select("tree", F.lit(0).cast("long").alias("parent"), F.lit(True).alias("above_top"), empty.alias("proof"))
        else:
            tops = above.where(F.col("level") == i).drop("level").withColumns({"parent": F.lit(0).cast("long"), "above_top": F.lit(True)})
        known = tops if known is None else known.unionByName(tops)
        known = known.select(F.col("tree").alias("_tree"), *[c for c in known.columns if c != "tree"])
        parent = F.when(F.col("top"), 0).otherwise((F.col("place") / ARITY).cast("long"))
        same = (F.col("tree") == F.col("_tree")) & (parent == F.col("parent")) & (F.col("top") == F.col("above_top"))
        step = F.array(F.struct("before", "behind"))
        handed = [c for c in known.columns if c not in ("_tree", "parent", "above_top", "proof")]
        proof = F.when(F.col("top"), F.col("proof")).otherwise(F.concat(step, "proof")).alias("proof")
        joined = level.join(known, same)
        if i == 0:
            return joined.select(*level.columns[:-3], *handed, proof)
        known = joined.select("tree", F.col("place").alias("parent"), F.lit(False).alias("above_top"), *handed, proof)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["behind"]), 256))


def merkle_manifest(rows: DataFrame, tree_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` of every row.

    ``leaf_col`` has a row's digest.  The rows of a tree stand in the order of
    ``order_col``, nulls first and equal ones by digest; trees stand in bytewise order,
    null first.  Repeated rows are leaves of their own.  An empty table has no root and
    gives no rows.
    """
    own = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))  # null is a tree of its own
    leaves = rows.select(tree.alias("tree"), F.col(order_col).alias("rank"), F.col(leaf_col).alias("digest"), own)
    levels = tree_levels(with_positions(leaves, ["rank", "digest"], ["tree"], "place"))
    tops = reduce(DataFrame.unionByName, [
        level.where("top").select(F.col("tree").alias("name"), F.lit(i).alias("level"), "digest") for i, level in enumerate(levels)
    ])
    last = tree_levels(with_positions(tops, ["name"], name="place").withColumn("tree", F.lit("")))
    root = last[-1].where("top").select("digest").first()
    above = stored(with_proofs(last).select(F.col("name").alias("tree"), "level", F.col("digest").alias("subroot"), "proof"), "tree-tops")
    return with_proofs(levels, above).select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "proof")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document, and what it says about a copy in which half of the texts lost their line feeds.

    ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``.  The altered
    documents are those whose id has an even CRC-32; one with a null id stays as it is.
    ``folded_root`` follows from the copy's leaf and the stored proof.
    """
    docs = documents(spark, tables_dir)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = [text if c == "text" else F.col(c) for c in COVERED]
    leaves = docs.select("doc_id", "source", leaf_digest([F.col(c) for c in COVERED]).alias("leaf"), leaf_digest(copy).alias("copied"))
    manifest = merkle_manifest(leaves, "source", "doc_id", "leaf")
    listed = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["behind"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(listed, 256).alias("proof_sha256"),
        folded(F.col("copied"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
