"""A Merkle tree over a dataset, to prove that a document is unchanged.

Every source has a tree whose leaves are its documents; the tops of these trees
are the leaves of one more tree, which ends in the root of the whole dataset.
Each node is labelled with the interval of leaf numbers that it covers.  The
ancestors of a node are the nodes whose intervals contain its own, and its
siblings are what its parent's interval holds besides its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.llm.numbering import numbered
from setpoint.session import stored

RUN = 3  # nodes per parent
DATASET = ""  # the tree over the sources; that of a source is "=" and its name, or "-" for NULL


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def document_digest(text: str = "text") -> Column:
    """The digest of a document's five fields, each led by its length, so that no two documents read alike."""
    values = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars", text)]
    fields = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return _hash(*[F.coalesce(field, F.lit("-")) for field in fields])


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, one table per level: tree, size, the interval [low, high), digest and run.

    ``leaves`` has tree, number, size and digest; its other columns stay in level
    0.  The run of a node is its children.  A tree ends where one node covers it.
    """
    levels, width = [leaves.withColumnRenamed("number", "low").withColumn("high", F.col("low") + 1)], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        unfinished, width = levels[-1].where(F.col("size") > width), width * RUN
        runs = unfinished.groupBy("tree", "size", (F.col("low") - F.col("low") % width).alias("low")).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("run")
        )
        high = F.element_at("run", -1)["high"]
        levels.append(stored(
            runs.select("tree", "size", "low", high.alias("high"), _hash(_joined(F.col("run"))).alias("digest"), "run"),
            "manifest-level",
        ))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The digest of the node that covers each whole tree."""
    return reduce(DataFrame.union, [
        nodes.where(F.col("size") <= RUN**level).select("tree", "digest") for level, nodes in enumerate(levels)
    ])


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``path``: the digests on the left and right of the leaf and of each of its ancestors.

    Goes down level by level: every node is joined to the one node of the level
    above whose interval contains it, and so to that node's path.
    """
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    placed = levels[-1].withColumn("path", nothing)
    for level in range(len(levels) - 2, -1, -1):
        width = RUN ** (level + 1)
        above = placed.select(
            F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.col("run").alias("_run"), F.col("path").alias("_path")
        )
        left = F.filter("_run", lambda node: node["high"] <= F.col("low"))
        right = F.filter("_run", lambda node: node["low"] >= F.col("high"))
        beside = F.array(F.struct(_joined(left).alias("left"), _joined(right).alias("right")))
        inside = (F.col("tree") == F.col("_tree")) & (F.col("low") - F.col("low") % width == F.col("_low"))
        placed = levels[level].join(above, inside, "left").withColumn(
            "path", F.coalesce(F.concat(beside, "_path"), nothing)
        ).drop("_tree", "_low", "_run", "_path")
    return placed


@dataclass
class Manifest:
    """The levels of the sources' trees and of the tree over the sources."""

    sources: list[DataFrame]
    dataset: list[DataFrame]

    def nodes(self) -> DataFrame:
        """Every node: tree, level, the interval [low, high) of leaves that it covers, and digest."""
        return reduce(DataFrame.union, [
            nodes.select("tree", F.lit(level).alias("level"), "low", "high", "digest")
            for levels in (self.sources, self.dataset) for level, nodes in enumerate(levels)
        ])

    def checked(self) -> DataFrame:
        """Check every delivered document against the root.

        Returns per document doc_id, leaf, subroot (of its source), root,
        proof_sha256 (the digest of all siblings from the leaf to the root),
        folded_root (what the delivered document and these siblings give) and
        verified (whether that is the root).
        """
        roots = _tops(self.dataset).select("tree", F.col("digest").alias("root"))
        subroots = _with_paths(self.dataset).join(roots, "tree").select(
            F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper_path")
        )
        # Stored, so that its size is known to the join and the documents of a large source can be split over tasks.
        leaves = _with_paths(self.sources).join(stored(subroots, "manifest-subroots"), "tree")
        path = F.concat("path", "upper_path")
        siblings = F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
        folded = F.aggregate(path, F.col("delivered"), lambda digest, step: _hash(step["left"], digest, step["right"]))
        return leaves.select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "root", _hash(siblings).alias("proof_sha256"),
            folded.alias("folded_root"),
        ).withColumn("verified", F.col("folded_root") == F.col("root"))


def build_manifest(docs: DataFrame, delivered: str = "text") -> Manifest:
    """Build the trees over all ``docs`` (doc_id, source, lang, n_chars, text).

    ``delivered`` names the column with the text that arrived, if that is not the
    text that the manifest is made of; ``Manifest.checked`` tells whether they agree.

    Within a source, documents are ordered by doc_id, NULL first; rows that repeat
    a doc_id are leaves of their own, ordered by digest.  A NULL source is a source
    of its own and comes first.  NULL fields differ from empty ones.  An empty table
    has no nodes.  Other columns are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = docs.select(
        "doc_id", tree.alias("tree"), document_digest().alias("digest"),
        F.when(F.col(delivered).eqNullSafe(F.col("text")), F.lit(None)).otherwise(document_digest(delivered)).alias("delivered"),
    ).withColumn("delivered", F.coalesce("delivered", "digest"))
    sources = _tree_levels(numbered(leaves, "tree", "doc_id", "digest"))
    tops = _tops(sources).select(F.lit(DATASET).alias("tree"), F.col("tree").alias("source_tree"), "digest")
    return Manifest(sources, _tree_levels(numbered(tops, "tree", "source_tree")))
