"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Each task searches one block of vectors for some of the anchors.  The block is
cut into buckets of similar length.  The score that a row must reach to matter
bounds its angle to the anchor, and the angle bounds each of its coordinates.
Sorted lists of coordinates give the rows within these bounds, and only those
are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setpoint.llm.numbering import numbered
from setpoint.session import stored

SCALE = 256
BLOCK, ANCHORS, BUCKET = 4096, 512, 1024  # rows and anchors of a task, rows of a bucket
FOCUS = 4  # coordinates looked up per anchor
SLACK = 1e-9  # for rounding in the bounds


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones padded with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


@dataclass
class Bucket:
    """Vectors of similar length with a sorted list of every coordinate of their directions."""

    vectors: np.ndarray
    rows: pd.DataFrame

    def __post_init__(self) -> None:
        lengths = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.longest = lengths.max()
        self.directions = self.vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The rows whose inner product with ``anchor`` can be ``least`` or more."""
        length = np.linalg.norm(anchor.astype(float))
        if least <= 0:
            return np.arange(len(self.vectors))
        if least > length * self.longest * (1 + SLACK):
            return np.arange(0)
        # A row within this angle of the anchor has each coordinate within the same angle of the anchor's.
        angle = np.arccos(min(1.0, least / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        starts = [np.searchsorted(self.sorted[:, f], x) for f, x in zip(focus, low)]
        ends = [np.searchsorted(self.sorted[:, f], x, "right") for f, x in zip(focus, high)]
        shortest = int(np.argmin(np.subtract(ends, starts)))
        found = self.order[starts[shortest]:ends[shortest], focus[shortest]]
        for f, x, y in zip(focus, low, high):
            coordinate = self.directions[found, f]
            found = found[(coordinate >= x) & (coordinate <= y)]
        return found


def _best_rows(
    buckets: list[Bucket], allowed: list[np.ndarray], anchor: np.ndarray, targets: list, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and scores of the ``count`` best allowed rows of each target, a range of scores."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(targets)
    least = np.array([target["low"] for target in targets])
    for bucket, mask in zip(buckets, allowed):
        near = bucket.candidates(anchor, least.min())
        near = near[mask[near]]
        scores, ids = bucket.vectors[near] @ anchor, bucket.rows["vec_id"].to_numpy()[near]
        for i, target in enumerate(targets):
            inside = (scores >= least[i]) & (scores <= target["high"])
            if inside.any():
                found, points = np.append(best[i][0], ids[inside]), np.append(best[i][1], scores[inside])
                order = np.lexsort((found, -points))[:count]
                best[i] = found[order], points[order]
                if len(order) == count:
                    least[i] = points[order[-1]]
    yield from best


def _search(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """(anchor, target, place, vec_id, score): the ``count`` best rows for every target of every anchor.

    ``rows`` has number, vec_id, label and vector, ``anchors`` also targets.  Rows
    have the anchor's label, but are not the anchor itself, or another label.
    """
    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found, labelled = [], {}
        if len(block) and len(asked):
            width = max(block["vector"].map(len).max(), asked["vector"].map(len).max())
            block = block.sort_values("number")  # longest first
            parts = [block.iloc[start:start + BUCKET] for start in range(0, len(block), BUCKET)]
            buckets = [Bucket(_matrix(part["vector"], width), part) for part in parts]
            numbers = [part["number"].to_numpy() for part in parts]
            for number, label, anchor, targets in zip(
                asked["number"], asked["label"], _matrix(asked["vector"], width), asked["targets"]
            ):
                if label not in labelled:
                    labelled[label] = [((part["label"] == label) == same_label).to_numpy() for part in parts]
                allowed = [fits & (others != number) for fits, others in zip(labelled[label], numbers)]
                for target, (ids, scores) in enumerate(_best_rows(buckets, allowed, anchor, targets, count)):
                    found.append((np.full(len(ids), number), np.full(len(ids), target), ids, scores))
        # One table for all anchors: a small one for each would take longer than the search.
        columns = [np.concatenate(column) for column in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pd.DataFrame(dict(zip(["anchor", "target", "vec_id", "score"], columns)))

    blocks, shares = max(1, -(-rows.count() // BLOCK)), max(1, -(-anchors.count() // ANCHORS))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    index = rows.select("*", F.floor(F.col("number") / BLOCK).alias("block"), every(shares).alias("share"))
    asked = anchors.select("*", F.pmod(F.xxhash64("number"), F.lit(shares)).alias("share"), every(blocks).alias("block"))
    found = index.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInPandas(
        search, "anchor long, target int, vec_id long, score long"
    )
    best_first = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is an expression on
    vec_id.  A component x counts as floor(SCALE * x), and a row's score is its inner
    product with the anchor, exact while it fits into 64 bits.  The positives are the
    ``positives`` best other rows of the anchor's label.  The negatives of a positive
    are the ``negatives`` best rows of other labels that score between ``low`` and
    ``high`` per cent of it.  Ties go to the smaller vec_id.

    Rows with a NULL id, label or vector, or with NULL or non-finite components, take no
    part.  Shorter vectors count as padded with zeros.  Rows that repeat a vec_id are rows
    of their own.  Other columns are left out.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label", F.transform(embedding, lambda x: F.floor(x * SCALE)).alias("vector"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = numbered(usable.withColumn("shorter", -length).withColumn("all", F.lit(0)), "all", "shorter", "vec_id")
    rows = stored(rows.select("number", "vec_id", "label", "vector"), "scaled-vectors")

    def target(least: Column, most: Column) -> Column:
        return F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"))

    anchors = rows.toDF(*rows.columns).where(is_anchor)
    anything = F.array(target(F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_search(rows, anchors.withColumn("targets", anything), positives, same_label=True), "positives")
    ranges = near.groupBy(F.col("anchor").alias("number")).agg(
        F.sort_array(F.collect_list(F.struct("place", "score"))).alias("near")
    ).select("number", F.transform("near", lambda row: target(row["score"] * low / 100, row["score"] * high / 100)).alias("targets"))
    hard = _search(rows, anchors.join(ranges, "number"), negatives, same_label=False)
    named = near.select(
        "anchor", (F.col("place") - 1).alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).join(anchors.select(F.col("number").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return hard.join(named, ["anchor", "target"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
