"""Finding personal data in texts by combining several weak labelers.

Patterns propose spans.  For each span a format check, lists of known prefixes
and endings, the words before it and its edges vote for or against.
Expectation-maximisation estimates how reliable each labeler is, without any
labels, and a logistic regression learns from its estimates which further
spans to report.  Spans in the strict formats are always reported.

Plain DataFrame expressions throughout: no Python runs on the executors.  Only
the number of spans per combination of votes comes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.session import stored

KINDS = ["email", "ip", "card", "phone"]
# Guards on the left keep a search from starting again inside a run of characters that it has already tried.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Runs of 13 to 19 digits; of these, 16 or more with a right check digit are in the strict format.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
# Spans that only the votes can confirm: "name (at) host.org" and numbers without a country code.
SPELLED_EMAIL = r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[A-Z0-9-]{1,63}+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Z0-9-]{1,63}+){1,8}+"
LOCAL_PHONE = r"(?<![0-9+(./-])(?<![0-9+)] )\(?0[0-9]{1,5}+\)?[ /-][0-9](?:[ /-]?[0-9]){4,11}+(?![ /-]?[0-9])"

DOMAIN_ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "at", "ch", "fr", "es", "it", "nl", "pl", "uk", "us"]
# Country codes with a leading +, and the trunk prefix of national numbers.
DIAL_PREFIXES = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0[1-9])"
CARD_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
PRIVATE_NETWORKS = r"^(?:0|10|127|192\.168|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|2[3-5][0-9])\."
# Words in English, German, French and Spanish that announce each kind, and words that announce other numbers.
CUES = {
    "email": r"mail|correo|courriel|contact|kontakt",
    "ip": r"\bip\b|host|server|address|adresse",
    "card": r"card|karte|carte|tarjeta|visa|credit|kredit|crédit",
    "phone": r"phone|\btel|telef|téléph|mobil|móvil|handy|\bfax|\bcall",
}
OTHER_CUES = r"order|invoice|isbn|token|version|serial|bestell|rechnung|commande|facture|pedido|factura"
CONTEXT = 32  # characters before a span
LABELERS = ["format", "gazetteer", "context", "edges"]


def _located(text: Column, pattern: str) -> Column:
    """The matches of a pattern in order: start and stop in characters, value, and the text before each."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    nothing = F.array().cast("array<struct<start: int, stop: int, value: string, before: string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.length(part["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    located = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), located).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_check_digit(digits: Column) -> Column:
    """Luhn: every second digit from the right is doubled, less 9 if that gives two digits."""
    backwards = F.reverse(digits)

    def weight(place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    weights = F.transform(F.sequence(F.lit(1), F.length(digits)), weight)
    return F.aggregate(weights, F.lit(0), lambda total, x: total + x) % 10 == 0


def _vote(agree: Column, disagree: Column) -> Column:
    return F.when(agree, 1).when(disagree, -1).otherwise(0)


def _judged(text: Column, spans: Column, kind: str, strict, known, wrong=lambda span: F.lit(False)) -> Column:
    """The spans with the labelers' votes.  ``strict``, ``known`` and ``wrong`` test a span's format and lists."""
    def judge(span: Column) -> Column:
        around = F.concat(F.right(span["before"], F.lit(1)), F.lit(" "), F.substring(text, span["stop"] + 1, F.lit(1)))
        size = F.length(_digits(span["value"]))
        return F.struct(
            span["start"].alias("start"), span["stop"].alias("stop"), strict(span).alias("strict"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.when(size > 15, 3).when(size > 11, 2).when(size > 7, 1).otherwise(0)).alias("shape"),
            _vote(strict(span), wrong(span)).alias("format"),
            _vote(known(span), F.lit(True)).alias("gazetteer"),
            _vote(span["before"].rlike(f"(?i){CUES[kind]}"), span["before"].rlike(f"(?i){OTHER_CUES}")).alias("context"),
            _vote(~around.rlike(r"[\p{L}0-9_=#$%&*]"), F.lit(True)).alias("edges"),
        )

    return F.transform(spans, judge)


def _candidates(text: Column) -> Column:
    """All proposed spans of a text with their votes, by kind and then by start."""
    always, never = (lambda span: F.lit(True)), (lambda span: F.lit(False))
    ending = F.array(*map(F.lit, DOMAIN_ENDINGS))

    def known_domain(span: Column) -> Column:
        return F.array_contains(ending, F.lower(F.regexp_extract(span["value"], r"([A-Za-z0-9-]+)$", 1)))

    def address(span: Column) -> Column:
        return F.forall(F.split(span["value"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))

    def card(span: Column) -> Column:
        return (F.length(_digits(span["value"])) >= 16) & _has_check_digit(_digits(span["value"]))

    def dialled(span: Column) -> Column:
        return F.length(_digits(span["value"])).between(8, 15)

    def prefix(pattern: str):
        return lambda span: F.regexp_replace(span["value"], "[ -]", "").rlike(pattern)

    # A run of digits after a plus sign belongs to a phone number.
    cards = F.filter(_located(text, CARD), lambda span: card(span) | ~span["before"].endswith("+"))
    found = [
        _judged(text, _located(text, EMAIL), "email", always, known_domain),
        _judged(text, _located(text, SPELLED_EMAIL), "email", never, known_domain),
        _judged(text, F.filter(_located(text, IP), address), "ip", always, lambda span: ~span["value"].rlike(PRIVATE_NETWORKS)),
        _judged(text, cards, "card", card, prefix(CARD_PREFIXES), wrong=lambda span: ~card(span)),
        _judged(text, F.filter(_located(text, PHONE), dialled), "phone", always, prefix(DIAL_PREFIXES)),
        _judged(text, F.filter(_located(text, LOCAL_PHONE), dialled), "phone", never, prefix(DIAL_PREFIXES)),
    ]
    return F.concat(*found)


@dataclass
class SpanClassifier:
    """Weights of a logistic regression over the votes, kind and shape of a span."""

    reliability: dict[str, float]  # by labeler, the share of its votes that agree with the estimated truth
    weights: dict[str, list[float]]  # by feature, one weight per value

    @staticmethod
    def fit(patterns: list[dict], rounds: int = 50) -> SpanClassifier | None:
        """Learn from the number (``spans``) of spans with each combination of votes, kind and shape."""
        if not patterns:
            return None
        counts = np.array([p["spans"] for p in patterns], float)
        votes = np.array([[p[name] + 1 for name in LABELERS] for p in patterns])
        others = np.array([[p["kind"], p["shape"]] for p in patterns])
        cells = np.eye(3)[votes]  # pattern, labeler, vote
        truth = 1 / (1 + np.exp(-(votes - 1).sum(axis=1)))  # to start with, the labelers count alike
        for _ in range(rounds):
            log_odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1))
            for side, sign in ((truth, 1), (1 - truth, -1)):
                table = np.einsum("p,plv->lv", side * counts, cells) + 1
                log_odds = log_odds + sign * np.einsum("plv,lv->p", cells, np.log(table / table.sum(axis=1, keepdims=True)))
            truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        cast = (votes != 1) * counts[:, None]
        agreed = np.where(votes == 2, truth[:, None], 1 - truth[:, None]) * cast
        features = np.hstack([cells.reshape(len(cells), -1), np.eye(4)[others].reshape(len(cells), -1)])
        weights = np.zeros(features.shape[1])
        for _ in range(25):  # Newton steps on the penalised logistic loss
            guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            slope = features.T @ (counts * (truth - guess)) - weights
            curve = (features * (counts * guess * (1 - guess))[:, None]).T @ features + np.eye(len(weights))
            weights = weights + np.linalg.solve(curve, slope)
        named = np.split(weights, [3, 6, 9, 12, 16])
        return SpanClassifier(
            dict(zip(LABELERS, (agreed.sum(axis=0) / np.maximum(cast.sum(axis=0), 1)).tolist())),
            {name: part.tolist() for name, part in zip([*LABELERS, "kind", "shape"], named)},
        )

    def accepts(self, span: Column) -> Column:
        """Whether a span is more likely personal data than not."""
        total = F.lit(0.0)
        for name, weights in self.weights.items():
            first = -1 if name in LABELERS else 0
            total = total + F.element_at(F.array(*map(F.lit, weights)), span[name] - first + 1)
        return total > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all ``docs`` (doc_id, text).

    Returns doc_id and spans: kind, start and stop (in characters, stop not
    included) and strict (whether the strict format alone decided), ordered by
    kind as in KINDS and then by start.  Spans of one kind in the strict format
    never overlap.

    A NULL text counts as empty.  Rows that repeat a doc_id are texts of their own.
    Other columns are left out.  An empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    proposed = F.when(text.rlike("[0-9@(\\[]"), _candidates(text))
    found = stored(docs.select("doc_id", proposed.alias("proposed")), "proposed-spans")
    columns = ["kind", "shape", *LABELERS]
    # At most 4 kinds x 4 shapes x 3 votes of each of 4 labelers.
    patterns = found.select(F.inline("proposed")).groupBy(*columns).agg(F.count(F.lit(1)).alias("spans")).collect()
    model = SpanClassifier.fit([row.asDict() for row in patterns])
    kept = F.filter("proposed", lambda span: span["strict"] | (model.accepts(span) if model else F.lit(False)))
    spans = F.transform(F.array_sort(F.transform(kept, lambda span: F.struct(span["kind"], span["start"], span["stop"], span["strict"]))),
                        lambda span: F.struct(
                            F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1).alias("kind"),
                            span["start"].alias("start"), span["stop"].alias("stop"), span["strict"].alias("strict")))
    empty = F.array().cast("array<struct<kind: string, start: int, stop: int, strict: boolean>>")
    return found.select("doc_id", F.coalesce(spans, empty).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: how many spans are in the strict formats, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    strict = F.filter("spans", lambda span: span["strict"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(strict).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
