"""Merkle manifests, hard negatives and personal data against plain Python, over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from setpoint.llm import hard_negatives, personal_data
from setpoint.llm.hard_negatives import mine_hard_negatives
from setpoint.llm.merkle_manifest import build_manifest
from setpoint.llm.personal_data import find_personal_data

DRAW = np.random.default_rng(11)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(row, text):
    values = ["-" if v is None else str(v) for v in (*row[:4], text)]
    return digest(*["-" if v is None else f"{len(s.encode())}:{s}" for v, s in zip((*row[:4], text), values)])


def plain_tree(digests):
    """The top of a tree and the (left, right) siblings of each leaf on the way to it."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
            above.append((digest(*[d for d, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows):
    """rows: doc_id, source, lang, n_chars, text, delivered text."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row, leaf_digest(row, row[4])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda pair: (pair[0][0] is not None, pair[0][0] or 0, pair[1]))
        trees.append(plain_tree([leaf for _, leaf in groups[name]]))
    root, upper = plain_tree([top for top, _ in trees])
    out = []
    for name, (top, paths), above in zip(names, trees, upper):
        for (row, leaf), path in zip(groups[name], paths):
            folded = leaf_digest(row, row[5])
            for left, right in path + above:
                folded = digest(left, folded, right)
            out.append((row[0], leaf, top, root, digest(*[a + b for a, b in path + above]), folded, folded == root))
    return sorted(out, key=str)


DOCS = "doc_id long, source string, lang string, n_chars long, text string, arrived string, tree string"


def test_manifest_equals_plain_python(spark):
    sizes = {None: 1, "": 2, "-": 3, "b": 28, "a": 10, "é": 4, "=": 1}
    rows = [(i, source, "en", i, f"{source} {i}", f"{source} {i}") for source, size in sizes.items() for i in range(size)]
    rows += [(3, "b", None, None, None, None), (3, "b", None, None, None, None), (None, "b", "", 0, "", ""), (5, "b", "en", 1, "x" * 300_000, "x")]
    rows += [(900, "a", "en", 1, "a\nb", "ab"), (901, "a", "en", 1, None, ""), (902, "a", "en", 1, "", None)]
    manifest = build_manifest(spark.createDataFrame([(*row, "other") for row in rows], DOCS), delivered="arrived")
    got = sorted(map(tuple, manifest.checked().collect()), key=str)
    assert got == plain_manifest(rows)
    assert sum(not row[-1] for row in got) == 4
    # The leaves and every other level of a source cover its documents once.
    covered = manifest.nodes().where("tree = '=b'").groupBy("level").agg(F.sum(F.col("high") - F.col("low")).alias("n")).collect()
    assert {row.level: row.n for row in covered} == {level: 32 for level in range(5)}


def test_manifest_of_one_and_of_no_document(spark):
    one = [(1, "a", "en", 1, "x", "x")]
    frame = spark.createDataFrame([(*one[0], "other")], DOCS)
    assert list(map(tuple, build_manifest(frame).checked().collect())) == plain_manifest(one)
    assert build_manifest(frame.limit(0)).checked().count() == 0


def plain_negatives(rows):
    width = max(len(vector) for _, _, vector in rows)
    points = np.array([[int(np.floor(256 * x)) for x in vector] + [0] * (width - len(vector)) for _, _, vector in rows])
    ids, labels, out = np.array([i for i, _, _ in rows]), np.array([label for _, label, _ in rows]), []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            most = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 30 * most <= 100 * scores[i] <= 90 * most][:10]
            out += [(ids[anchor], ids[positive], n + 1, ids[i], most, scores[i]) for n, i in enumerate(hard)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("block", [4096, 50])
def test_hard_negatives_equal_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "BUCKET", 20)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    centres = DRAW.standard_normal((5, 12))
    rows = [(i, i % 4, (centres[i % 5] * DRAW.uniform(0.2, 3) + 0.5 * DRAW.standard_normal(12)).tolist()) for i in range(230)]
    rows += [(300 + i, i % 2, rows[10][2]) for i in range(30)] + [(400, 1, [0.0] * 12), (401, 2, [1.0, 2.0]), (10, 3, rows[11][2])]
    odd = [(500, None, rows[0][2]), (510, 1, None), (520, 1, [float("nan")] * 12), (530, 1, [None] * 12), (None, 1, rows[0][2])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("number", F.lit("other"))
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_rows_without_a_number_as_label_are_negatives_only(spark):
    rows = [(0, 1.0, [2.0]), (10, float("nan"), [2.0]), (1, 1.0, [1.0]), (2, float("nan"), [0.5]), (3, 2.0, [0.75]), (3, 2.0, [0.75])]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label double, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in got.collect()) == [(0, 1, 1, 3), (0, 1, 2, 3), (0, 1, 3, 2)]


def test_a_task_builds_one_table_of_results(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", lambda self, search, schema: tasks.append(search) or spark.createDataFrame([], schema))
    hard_negatives._search(spark.range(1).selectExpr("id AS number"), spark.range(1).selectExpr("id AS number"), 1, True)
    block = pd.DataFrame({"number": range(9), "vec_id": range(9), "label": 1, "vector": [[i + 1] for i in range(9)]})
    asked = block.assign(targets=[[{"low": 0.0, "high": 99.0}]] * 9)
    built, table = [], pd.DataFrame
    monkeypatch.setattr(hard_negatives.pd, "DataFrame", lambda *data, **more: built.append(1) or table(*data, **more))
    found = tasks[0](block, asked)
    assert len(built) == 1 and found["vec_id"].tolist() == [8] * 8 + [7]


def plain_spans(text):
    """The spans in the strict formats by the plainest patterns."""
    def digits(value):
        return re.sub("[^0-9]", "", value)

    def checked(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    tests = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v: checked(digits(v))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, test in tests for m in re.finditer(pattern, text) if test(m[0])]


# Made-up addresses and numbers, and texts that nearly hold some.
TEXTS = [
    "mail: a.b@c-d.example.org, x@y@z.example.com a@b a@b.c%d@e.example é漢𝄞 q@r.s._t@u.v",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111 and 1 4111111111111111 and 4111  1111 1111 1111",
    "1.2.3.4.5.6.7.8 300.1.2.3.4 0001.2.3.4 99999999999999999999.1.1.1 1.2.3 10.0.0.255",
    "+49 (30) 123-4567, +1 2 3, +12345678901234567, ++1 (555) 010-9999. +1 4111 1111 1111 1111",
    "", None, "no data", "@ . +", "9" * 5_000, "a" * 5_000 + "@", "a@b" + ".c" * 20_000, "1.1.1.1 " * 500,
    "write to jo (at) host [dot] example (dot) com or call 030 123-45678",
]


def test_strict_spans_equal_plain_patterns(spark):
    rows = list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, "a@b.example")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("other"))).collect()
    got = sorted(((r.doc_id, [(s.kind, s.start, s.stop) for s in r.spans if s.strict]) for r in found), key=str)
    assert got == sorted(((i, plain_spans(text or "")) for i, text in rows), key=str)


def test_votes_confirm_further_spans(spark):
    good = [f"phone 030 {n}-45{n} or mail jo{n} (at) host.example.com" for n in range(100, 140)]
    good += [f"phone +49 30 {n}-45{n} or mail jo{n}@host.example.com" for n in range(100, 180)]
    bad = [f"order x4000{n}1111111{n % 7}#" for n in range(10000, 10080)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs).collect()}
    assert all(spans[i] == ["email", "phone"] for i in range(len(good)))
    strict = {i for i, text in enumerate(good + bad) if plain_spans(text)}
    assert not any(spans[i] for i in range(len(good), len(good + bad)) if i not in strict)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_labelers_that_agree_with_the_others_count_as_reliable():
    votes = [(1, 1, 1, 1, 60), (-1, -1, -1, 1, 40), (1, 1, 0, -1, 30), (-1, -1, 0, 1, 30), (-1, 1, -1, -1, 5)]
    patterns = [dict(zip(["format", "gazetteer", "context", "edges", "spans"], row), kind=0, shape=0) for row in votes]
    reliability = personal_data.SpanClassifier.fit(patterns).reliability
    assert reliability["format"] > 0.9 > 0.6 > reliability["edges"]
    assert personal_data.SpanClassifier.fit([]) is None
