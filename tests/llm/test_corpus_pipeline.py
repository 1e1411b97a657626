"""The whole cleaning pipeline, and line dedup against plain Python, over small texts made up for these tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from setpoint.llm.boilerplate_lines import drop_boilerplate_lines
from setpoint.llm.tokenizing import WORD_TOKENIZER, tokenizer_path

DRAW = np.random.default_rng(11)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("ben", "dor", "sil", "tan", "vex", "zu")]
FOOTER = "subscribe to our weekly letter"


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS, n))


BODIES, ITEM = [prose(80) for _ in range(12)], prose(30)
DOCUMENTS = [(i, f"{body}\n{FOOTER}", "en", "a", 0) for i, body in enumerate(BODIES)] + [
    (100, BODIES[3] + " ending otherwise", "en", "b", 0), (101, f"Question: {ITEM}", None, "b", None),
    (102, None, None, None, None), (103, "", "en", "b", 0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders of the pipeline's tables: one with all documents and one with none."""
    folders = []
    for name, documents in (("full", DOCUMENTS), ("empty", [])):
        folder = str(tmp_path_factory.mktemp(name))
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
        labels = [(row[0], 1, 0) for row in documents]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("item", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        folders.append(folder)
    return folders


def test_pipeline_packs_the_clean_documents(spark, tables):
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, tables[0]).collect():
        pieces[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    # Documents 3 and 100 are near copies, and 101 holds the benchmark text.
    assert set(pieces) == {*range(12), 102, 103}
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc, parts in pieces.items():
        text = BODIES[doc] + (f"\n{FOOTER}" if doc == 0 else "") if doc < 100 else ""
        ids = [i for _, part in sorted(parts) for i in part]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_pipeline_without_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables[1]).count() == 0


def without_frequent_lines(rows, share, least):
    pages, holders, first = defaultdict(set), defaultdict(set), {}
    for doc, text, host in rows:
        if text is not None:
            pages[host].add(text)
            for line in text.split("\n"):
                holders[host, line].add(text)
                first[host, line] = min(doc, first.get((host, line), doc))

    def stays(doc, line, host):
        n = len(holders[host, line])
        frequent = n >= least and n > share * len(pages[host])
        repeated_passage = n > 1 and len(line.split()) > 50
        return not line.strip() or first[host, line] == doc or not (frequent or repeated_passage)

    for doc, text, host in rows:
        old = [] if text is None else text.split("\n")
        kept = [line for line in old if stays(doc, line, host)]
        yield doc, None if text is None else "\n".join(kept), host, len(old) - len(kept)


def test_line_dedup_equals_plain_python(spark):
    lines = [prose(4) for _ in range(30)] + [prose(60) for _ in range(5)] + ["", "  "]
    chance = np.arange(len(lines), 0, -1) ** 2.0
    rows = [
        (doc, "\n".join(DRAW.choice(lines, DRAW.integers(1, 9), p=chance / chance.sum())), ["a", "a", "b", None][doc % 4])
        for doc in range(120)
    ]
    rows += [(200 + doc, text, host) for doc, text, host in rows[:20]] + [(300, None, "a"), (301, "", "b"), (5, "again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share, least in ((0.1, 5), (0.02, 2)):
        got = drop_boilerplate_lines(docs, max_share=share, min_pages=least).collect()
        assert sorted(map(tuple, got), key=str) == sorted(without_frequent_lines(rows, share, least), key=str)
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0
