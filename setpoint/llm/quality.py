"""Quality scores learned from preferences between documents.

The Bradley-Terry model says that document a is preferred to b with the
probability sigmoid(score(a) - score(b)).  With a score that is linear in the
features, fitting it is a logistic regression on feature differences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.labelled_documents import fold, in_few_tasks, with_labels
from setpoint.llm.numbering import numbered
from setpoint.llm.text_batches import map_texts
from setpoint.session import stored

THRESHOLD = 0.7
PARTNERS = 3
LETTER, DIGIT, CAPITAL, SPACE, STOP, OTHER_MARK = range(1, 7)
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[ord("a"):ord("z") + 1] = LETTER
BYTE_CLASSES[128:] = LETTER
BYTE_CLASSES[ord("0"):ord("9") + 1] = DIGIT
BYTE_CLASSES[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASSES[[ord(c) for c in " \t\r\n"]] = SPACE
BYTE_CLASSES[[ord(c) for c in ".,;:?!'\"-"]] = STOP
BYTE_CLASSES[[c for c in range(33, 127) if not BYTE_CLASSES[c]]] = OTHER_MARK


def text_features(text: str) -> list[float]:
    """Shares of character kinds, word statistics and repetition of one whole text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(BYTE_CLASSES[raw], minlength=7)[1:7] / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    count, distinct = max(1, len(words)), set(words)
    longest_run = sum(a == b for a, b in zip(words, words[1:])) / count
    return [
        *kinds, np.log1p(count), len(distinct) / count, np.log1p(len(distinct)) / np.log(count + 1.5), longest_run,
        sum(map(len, distinct)) / max(1, len(distinct)), len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
        text.count(". ") / count,
    ]


def _feature_matrix(texts: list[str | None]) -> np.ndarray:
    return np.array([text_features(text or "") for text in texts], float).reshape(len(texts), -1)


@dataclass
class PreferenceModel:
    """Weights over scaled features and their squares, and the score that separates good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cutoff: float

    @staticmethod
    def expand(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - mean) / scale, -5, 5)
        return np.hstack([scaled, scaled**2])

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; a document at the cutoff gets THRESHOLD."""
        above = self.expand(features, self.mean, self.scale) @ self.weights - self.cutoff
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _expanded(features: Column, mean: np.ndarray, scale: np.ndarray) -> Column:
    """``PreferenceModel.expand`` for a column of arrays."""
    moments = F.array(*[F.struct(F.lit(float(m)).alias("mean"), F.lit(float(s)).alias("scale")) for m, s in zip(mean, scale)])
    scaled = F.zip_with(features, moments, lambda x, m: F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (x - m["mean"]) / m["scale"])))
    return F.concat(scaled, F.transform(scaled, lambda x: x * x))


def _preferences(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs (good, bad) of features: each document of the more frequent label with PARTNERS of the other.

    The partners are taken in turn, so every document is in a pair.
    """
    many, few = (1, 0) if good >= bad else (0, 1)
    placed = numbered(rows, "label", F.xxhash64("doc_id", "features"))
    # A prime step, so that the partners of a document are not neighbours.
    turn = F.explode(F.array(*[F.pmod(F.col("number") + 7919 * i, F.lit(min(good, bad))) for i in range(PARTNERS)]))
    names = {1: "good", 0: "bad"}
    asked = placed.where(F.col("label") == many).select(F.col("features").alias(names[many]), turn.alias("number"))
    return asked.join(placed.where(F.col("label") == few).select("number", F.col("features").alias(names[few])), "number")


def fit_quality(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> PreferenceModel | None:
    """Fit on all labelled documents except the quarter of the ids that is held out.

    The cutoff leaves as large a share of the documents above it as the labels
    call good.  None if the labels are not of both kinds.
    """
    def build(texts: list[str | None]) -> dict[str, pa.Array]:
        return {"features": pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))}

    texts = docs.where(F.col("text").isNotNull() & (fold(F.col("doc_id"), 4) != 2)).select("doc_id", "text")
    rows = stored(with_labels(map_texts(texts, lambda: build, "features array<double>"), labels, "quality"), "quality-features")
    values = [F.col("features")[i] for i in range(len(text_features("")))]
    good, bad, *moments = rows.agg(
        F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1)), *map(F.avg, values), *map(F.stddev_pop, values)
    ).first()
    if not good or not bad:
        return None
    mean, scale = np.array(moments, float).reshape(2, -1)
    scale += 1e-9
    pairs = _preferences(rows.where(F.col("label").isin(0, 1)), good, bad)
    difference = F.zip_with(_expanded(F.col("good"), mean, scale), _expanded(F.col("bad"), mean, scale), lambda a, b: a - b)
    # Turning a difference and its label round leaves the loss as it is, and the regression sees both labels.
    turned = pairs.select(difference.alias("d"), F.pmod(F.hash("good", "bad"), F.lit(2)).alias("label")).select(
        array_to_vector(F.transform("d", lambda x: x * (2 * F.col("label") - 1))).alias("features"), F.col("label").cast("double")
    )
    regression = LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty, tol=1e-9)
    weights = regression.fit(in_few_tasks(turned, PARTNERS * max(good, bad))).coefficients.toArray()
    products = F.zip_with(_expanded(F.col("features"), mean, scale), F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    # Halfway between the last document below the cutoff and the first one above it.
    around = F.percentile_approx(F.aggregate(products, F.lit(0.0), lambda a, b: a + b), [(bad + i) / (good + bad) for i in (-0.5, 0.5)], 100_000)
    return PreferenceModel(mean, scale, weights, float(np.mean(rows.where(F.col("label").isin(0, 1)).agg(around).first()[0])))


def score_quality(docs: DataFrame, model: PreferenceModel | None, text: str = "text") -> DataFrame:
    """Add score (0 to 1) to every document, from its whole text; all columns stay.

    A NULL text is scored as an empty one.  Without a model every score is 0.  A
    column already named score is replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    if model is None:
        return docs.select(*own, F.lit(0.0).alias("score"))

    def score(texts: list[str | None]) -> dict[str, pa.Array]:
        return {"score": pa.array(model.score(_feature_matrix(texts)))}

    packed = docs.select(F.struct(*own).alias("doc"), F.col(text).alias("text"))
    return map_texts(packed, lambda: score, "score double").select("doc.*", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is high enough to keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
