"""Classifiers, embeddings, chat templates and URL rules over small rows made up for these tests."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from setpoint.llm import toxicity
from setpoint.llm.chat_format import BODY, END, TURN, escape, format_conversations, mask_tokens, read_back, unescape
from setpoint.llm.quality import fit_quality, score_quality
from setpoint.llm.text_batches import map_texts
from setpoint.llm.tokenizing import BYTE_TOKENIZER, tokenizer_path
from setpoint.llm.toxicity import fit_toxicity
from setpoint.llm.url_rules import PAGE_URL_VERDICTS_SQL, judge_urls, page_url_verdicts
from setpoint.llm.vector_duplicates import Quantizer, near_duplicate_vectors

DRAW = np.random.default_rng(5)


def labelled(spark, bad_text, label, bad):
    """600 documents, every third of them spoiled, with a label for each."""
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru") for b in ("ben", "dor", "sil", "tan", "vex")]
    rows = [(i, " ".join(DRAW.choice(words, 60)).capitalize() + ".", i % 3 == 0) for i in range(600)]
    docs = [(i, bad_text(text) if spoiled else text) for i, text, spoiled in rows]
    labels = [(i, bad if spoiled else 1 - bad) for i, _, spoiled in rows] + [(None, 1), (5, None)]
    return (spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string").withColumn("score", F.lit("old")),
            spark.createDataFrame(labels, f"doc_id long, {label} int"))


def accuracy(scored, labels, label):
    both = scored.join(labels, "doc_id").where(F.col(label).isNotNull())
    return both.agg(F.avg(((F.col("score") >= 0.7) == (F.col(label) == 1)).cast("double"))).first()[0]


def test_toxicity_separates_insults(spark):
    docs, labels = labelled(spark, lambda t: t.replace(" ", " you idiot ", 3).replace(" ", " stupidly ", 2), "toxic", 1)
    scored = fit_toxicity(docs, labels).score(docs)
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == 602
    assert scored.where("score between 0 and 1").count() == 602
    assert accuracy(scored, labels, "toxic") > 0.95
    unlabelled = fit_toxicity(docs, labels.limit(0)).score(docs)
    assert unlabelled.agg(F.max("score")).first()[0] == 0


def test_toxicity_sends_each_text_to_python_once(spark, monkeypatch):
    docs, labels = labelled(spark, lambda t: t.replace(" ", " you idiot ", 3), "toxic", 1)
    model, sent = fit_toxicity(docs, labels), []
    monkeypatch.setattr(toxicity, "map_texts", lambda rows, *more: sent.append(rows.schema) or map_texts(rows, *more))
    renamed = docs.select("score", F.col("text").alias("the.body"), "doc_id", F.lit("kept").alias("text"))
    scored = model.score(renamed, "the.body")
    assert sent[0].simpleString() == "struct<doc:struct<doc_id:bigint,text:string>,text:string>"
    assert scored.columns == ["the.body", "doc_id", "text", "score"]
    assert sorted(scored.select("doc_id", "`the.body`", "text").collect()) == sorted(renamed.select("doc_id", "`the.body`", "text").collect())
    plain = {r["doc_id"]: r["score"] for r in model.score(docs).collect()}
    assert {r["doc_id"]: r["score"] for r in scored.collect()} == plain
    assert model.score(docs.select("text")).columns == ["text", "score"] and model.score(docs.select("text")).count() == 602


def test_quality_separates_repetition(spark):
    docs, labels = labelled(spark, lambda t: (t[:20] + " | ") * 12, "quality", 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "score"] and scored.where("score between 0 and 1").count() == 602
    assert accuracy(scored, labels, "quality") > 0.95
    assert fit_quality(docs, labels.limit(0)) is None and score_quality(docs, None).count() == 602


def test_quality_learns_from_every_labelled_document(spark):
    docs, labels = labelled(spark, lambda t: (t[:20] + " | ") * 12, "quality", 0)
    copies = spark.range(60).withColumnRenamed("id", "copy")
    many = docs.where("doc_id < 600").crossJoin(copies).withColumn("doc_id", F.col("doc_id") + 1000 * F.col("copy"))
    marks = labels.where("quality is not null").crossJoin(copies).withColumn("doc_id", F.col("doc_id") + 1000 * F.col("copy"))
    # 36,000 documents, of which those outside the held-out quarter count.
    counted = many.join(marks.where("doc_id is not null"), "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    words = counted.agg(F.avg(F.log1p(F.size(F.split(F.trim("text"), r"\s+"))))).first()[0]
    assert fit_quality(many, marks).mean[6] == pytest.approx(words, rel=1e-9)


def test_vectors_equal_brute_force(spark):
    centres = DRAW.standard_normal((12, 16))
    vectors = [(i, (centres[i % 12] + 0.15 * DRAW.standard_normal(16)).tolist()) for i in range(200)]
    vectors += [(200 + i, vectors[0][1]) for i in range(5)] + [(300, [2 * x for x in vectors[1][1]])]
    vectors += [(301, [1e-200 * x for x in vectors[2][1]]), (302, [1e200 * x for x in vectors[2][1]])]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, []), (405, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("node", F.lit("other"))
    units = np.array([v for _, v in vectors])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    ids = np.array([i for i, _ in vectors])
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(linked, component, 10**6).min(axis=1))
    want = [(int(i), int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component)]
    want += [(i, 0, i, True) for i, _ in odd]
    assert sorted(map(tuple, near_duplicate_vectors(frame).collect())) == want
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_large_group_of_near_copies_keeps_all_links(spark):
    vectors = DRAW.standard_normal((4000, 16))
    vectors[1000:] = DRAW.standard_normal(16) + 0.2 * DRAW.standard_normal((3000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert want[1000:].mean() > 1500
    got = near_duplicate_vectors(frame).orderBy("vec_id").toPandas()["n_links"]
    assert got.tolist() == want.tolist()


@pytest.mark.parametrize("text", [END, "<\\|end|>", f"<\\\\|end|> {TURN}<|endoftext|>", "a\\b<|<|turn|>", "</s>[INST]"])
def test_escaping_is_reversible(text):
    path = tokenizer_path(BYTE_TOKENIZER)
    escaped = escape(text, path)
    assert unescape(escaped, path) == text
    assert not any(mark in escaped for mark in (TURN, BODY, END, "<|endoftext|>"))


def test_mask_takes_tokens_that_touch_a_span():
    offsets = np.array([(0, 3), (3, 5), (5, 9), (9, 10)])
    assert mask_tokens(offsets, [(3, 5), (9, 10)]).tolist() == [False, True, False, True]
    assert mask_tokens(offsets, []).sum() == 0 and len(mask_tokens(offsets[:0], [(0, 1)])) == 0


def test_conversations_read_back(spark):
    # Made-up chat turns, some of which imitate control strings.
    turns = [
        (1, 0, "user", "hi <|end|>"), (1, 1, "assistant", f"é 漢字 {BODY} ok "), (1, 2, "assistant", ""), (1, 2, "assistant", None),
        (2, None, None, None), (2, 0, "assistant", " leading"), (None, 0, "user", "x"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit(1))
    path, digest = tokenizer_path(BYTE_TOKENIZER), lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in read_back(format_conversations(frame, path), path).collect()}
    for conv_id in (1, 2, None, 3):
        own = [(r or "", t or "") for _, _, r, t in sorted((x for x in turns if x[0] == conv_id), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv_id][1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    assert format_conversations(frame.limit(0), path).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("a.org/x", "block"), ("org/", "allow"), ("a.org/x/y", "allow"), ("b.com", "block"), ("b.com", "allow"), (None, "block")],
        "rule string, verdict string",
    )
    want = {
        "http://w.A.org/xy?q": ("a.org/x", "block"), "http://a.org/x/yz#f": ("a.org/x/y", "allow"), "http://ba.org/x": ("org/", "allow"),
        "http://a.org": (None, "allow"), "https://b.com": ("b.com", "block"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in want] + [("https://b.com", "old")], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(want) + 1 and {r.url: (r.rule, r.verdict) for r in got} == want
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_verdicts_equal_sql(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    want = con.execute(PAGE_URL_VERDICTS_SQL).fetchall()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in page_url_verdicts(spark, folder).collect())


def test_table_distances_stay_within_the_quantisation_error():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 10))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer(vectors[:200], 12)
    encoded = quantizer.encode(vectors)
    products = quantizer.products(vectors, encoded["list"], encoded["codes"])
    table = np.sqrt(np.maximum(1 + encoded["square"][:, None] - 2 * products, 0))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (np.abs(table - exact) <= encoded["error"][:, None] + 1e-3).all()
    assert encoded["error"].mean() < 0.5
