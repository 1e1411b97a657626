"""Toxicity scores from boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.labelled_documents import fold, in_few_tasks, with_labels
from setpoint.llm.text_batches import map_texts
from setpoint.session import cut

THRESHOLD = 0.7
LEXICON_SIZE = 1000
STEM_LENGTHS = (4, 5, 6, 12)
NEAR = 40  # characters between a lexicon word and a form of address

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = [
    "you", "your", "yours", "yourself", "u", "ur",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tú", "ti", "tus", "usted", "ustedes", "vosotros",
]
FEATURES = [
    "strong_density", "weak_density", "strong_hits", "near_second_person", "second_person", "capitals",
    "punctuation", "exclamations", "obfuscation", "log_words",
]
# Digits or signs in place of letters, and letters split by dots, stars or dashes.
OBFUSCATED = re.compile(r"[a-z][0-9@$*!|]+[a-z]|\b[a-z](?:[.*_-][a-z]){2,}\b", re.IGNORECASE)
CAPITAL, MARK = 1, 2
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum()]] = MARK


def learn_lexicon(texts: DataFrame, size: int = LEXICON_SIZE, min_documents: int = 5, min_share: float = 0.005) -> dict[str, float]:
    """The word beginnings that most set toxic documents apart, with their log odds (at most ``size``).

    ``texts`` has the columns text and label.  A beginning counts once per document,
    and must be in ``min_documents`` toxic documents and ``min_share`` of all of them:
    a large corpus has any number of rare words that occur in toxic documents by chance.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= min(STEM_LENGTHS)),
        lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS]),
    )))
    totals = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    found = (
        texts.select("label", F.explode(stems).alias("stem")).groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(F.col("toxic") >= max(min_documents, min_share * toxic)).select("stem", odds.alias("odds")).where("odds > 1.5")
        .orderBy(F.col("odds").desc(), "stem").limit(size).collect()
    )
    return {row["stem"]: row["odds"] for row in found}


def _automaton(lexicon: dict[str, float]):
    """Finds lexicon entries at the start of words, and whole second-person pronouns."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for stem, odds in lexicon.items():
        automaton.add_word(f" {stem}", 2 if odds > 3 else 1)
    for word in SECOND_PERSON:
        automaton.add_word(f" {word} ", 0)
    automaton.make_automaton()
    return automaton


def text_features(text: str, automaton) -> list[float]:
    """The values of FEATURES for one whole text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(BYTE_CLASSES[raw], minlength=3) / max(1, len(raw))
    plain = f" {text.lower()} ".replace("\n", " ")
    words = plain.count(" ")
    found: tuple[set, set, list] = (set(), set(), [])
    for end, kind in automaton.iter(plain):
        if kind:
            found[kind - 1].add(plain.rfind(" ", 0, end))
        else:
            found[2].append(end)
    weak, strong, addressed = found
    near = 0
    if strong and addressed:
        spots, places = np.array(sorted(strong)), np.array(addressed)
        after = np.searchsorted(places, spots)
        gaps = np.minimum(np.abs(places[np.minimum(after, len(places) - 1)] - spots), np.abs(places[np.maximum(after - 1, 0)] - spots))
        near = int((gaps <= NEAR).sum())
    return [
        len(strong) / words, len(weak) / words, len(strong), near, len(addressed) / words, kinds[CAPITAL],
        kinds[MARK], text.count("!") / words, len(OBFUSCATED.findall(text)) / words, float(np.log(words)),
    ]


def add_features(docs: DataFrame, lexicon: dict[str, float], keep_text: bool = False) -> DataFrame:
    """Replace the column text (NULL counts as empty) by the columns of FEATURES and a vector of them.

    With ``keep_text`` the text stays as well.
    """
    def compute():
        automaton = _automaton(lexicon)

        def build(texts: list[str | None]) -> dict[str, pa.Array]:
            values = np.array([text_features(text or "", automaton) for text in texts], float)
            return {name: pa.array(column) for name, column in zip(FEATURES, values.reshape(-1, len(FEATURES)).T)}

        return build

    built = map_texts(docs, compute, ", ".join(f"{name} double" for name in FEATURES), keep_text)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(built)


class ToxicityModel:
    """A lexicon, boosted trees and a calibration, each fitted on its own part of the labelled documents."""

    def __init__(self, texts: DataFrame, labels: DataFrame) -> None:
        # Copies of a text are in the same part.
        parts = texts.select("doc_id", "text", F.pmod(F.xxhash64("text"), F.lit(5)).alias("part"))
        self.lexicon = learn_lexicon(with_labels(parts.where("part < 2"), labels, "toxic"))
        rows = cut(with_labels(add_features(parts.where("part >= 2"), self.lexicon), labels, "toxic"))
        rows = in_few_tasks(rows, rows.count())
        both = [r["label"] for r in rows.where("part < 4").select("label").distinct().collect()]
        self.trees = self.calibration = None
        if len(both) == 2:
            self.trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1, labelCol="label").fit(rows.where("part < 4"))
            raw = self._raw(rows.where("part = 4"))
            if not raw.isEmpty():
                self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction"
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add score (0 to 1) to every document, from its whole text; all columns stay.

        A NULL text is scored as an empty one.  Without labels of both kinds every
        score is 0.  A column already named score is replaced.
        """
        own = [c for c in docs.columns if c != "score"]
        if self.trees is None:
            return docs.select(*[F.col(f"`{c}`") for c in own], F.lit(0.0).alias("score"))
        # The text is not packed with the other columns, so Python gets it once.
        others = F.struct(*[F.col(f"`{c}`") for c in own if c != text])
        packed = docs.select(others.alias("doc"), F.col(f"`{text}`").alias("text"))
        scored = self._raw(add_features(packed, self.lexicon, text in own).select("doc", *["text"] * (text in own), "features"))
        calibrated = F.col("raw")
        if self.calibration is not None:
            scored, calibrated = self.calibration.transform(scored), F.col("prediction")
        # A thousandth of the trees' own probability keeps the order within a step of the calibration.
        kept = [F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in own]
        return scored.select(*kept, (0.999 * calibrated + 0.001 * F.col("raw")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents except the third of the ids that is held out."""
    return ToxicityModel(docs.where(F.col("text").isNotNull() & (fold(F.col("doc_id"), 3) != 1)), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it is high enough to reject it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
