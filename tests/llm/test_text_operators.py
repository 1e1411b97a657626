"""Operators on documents, against plain Python versions over small rows made up for these tests."""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from setpoint import session
from setpoint.llm.benchmark_overlap import (
    benchmark_overlap, index_postings, is_contaminated, item_terms, proximity_matches, without_benchmark_texts,
)
from setpoint.llm.boilerplate_lines import drop_boilerplate_lines
from setpoint.llm.curve_packing import hilbert_keys, pack_documents
from setpoint.llm.shingle_duplicates import InvertedLists, _joining_links, near_duplicate_documents, without_near_duplicates
from setpoint.llm.text_batches import BATCH_BYTES, map_texts
from setpoint.llm.token_counts import add_token_counts
from setpoint.llm.tokenizing import WORD_TOKENIZER, load_encoder, tokenizer_path
from setpoint.session import work_folder

SCHEMA = "doc_id long, text string, source string"
DRAW = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ru", "té") for b in ("ben", "dor", "sil", "tan", "vex", "zu")]


def prose(n: int) -> list[str]:
    return DRAW.choice(WORDS, n).tolist()


BASE, PHRASE = prose(200), prose(20)
ROWS = [
    (1, " ".join(BASE), "a"), (2, " ".join(BASE), "a"), (3, " ".join(BASE[:190] + prose(10)), "b"),
    (4, " ".join(BASE[20:] + prose(5)), None), (5, " ".join(prose(30) + PHRASE + prose(10)), "a"),
    (6, "one two", "a"), (7, "One  two\n", "a"), (8, None, "a"), (9, "", "a"), (10, " \n ", "b"),
    (11, " ".join(prose(6000)), "b"), (12, "don't stop, <|endoftext|> Σας é", "b"), (12, "again", "b"), (6, "one two", "a"),
    (None, "nameless text with no id at all", "a"), (13, " ".join(PHRASE[:13]), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def key(rows):
    return sorted(rows, key=str)


def test_hilbert_neighbours_touch():
    for points in (np.array(list(np.ndindex(8, 8))), np.array(list(np.ndindex(4, 4, 4)))):
        keys = hilbert_keys(points, 3 if points.shape[1] == 2 else 2)
        assert sorted(keys) == list(range(len(points)))
        assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_packing_places_every_token_once(spark, docs):
    path = tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, length=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total == 256 or total < 256 and total & (total - 1) == 0
    want = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want[doc_id, len(ids)].append(ids.tobytes())
    assert {k: len(b"".join(v)) for k, v in want.items()} == {k: sum(len(i) for _, i in v) for k, v in documents.items()}
    for k, texts in want.items():
        if len(texts) == 1:
            assert b"".join(ids for _, ids in sorted(documents[k])) == texts[0]
    assert pack_documents(docs.limit(0), path).count() == 0


def test_token_counts_reuse_the_cache(spark, docs):
    path, cache = tokenizer_path(WORD_TOKENIZER), work_folder(spark, "test-cache")
    tokenizer = Tokenizer.from_file(path)
    want = key((d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in ROWS)
    clashing = docs.withColumn("n_tokens", F.lit("old"))
    for _ in range(2):
        got = add_token_counts(clashing, path, cache).select("doc_id", "n_bytes", "n_tokens").collect()
        assert key(map(tuple, got)) == want
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() < len(ROWS)
    assert add_token_counts(docs.limit(0), path, cache).count() == 0


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoders_equal_the_library(name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    odd = ["", "  ", "a.b's,C'S Σας ΑΣ. <|endoftext|> <|ENDOFTEXT|>x İ é x\x85z\x1cq 12,3. 'S ...'s A.. b!?", " a b"]
    odd += ["It's 5's 12.5 (A),'S b'LL. x—,y ÄÖÜ×ß÷ÿ!? µª «É».", "<|ENDOFTEXT|> A, <|endoftext|>. B", "I\u0307 e\u0301, ΑΣ, K"]
    texts = odd + [t or "" for _, t, _ in ROWS]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert load_encoder(path).encode(texts) == want


def test_forgotten_words_are_encoded_again():
    encoder = load_encoder(tokenizer_path(WORD_TOKENIZER))
    small = type(encoder)(encoder._encode_batch, encoder._encode_plain_word, [], limit=8)
    texts = [" ".join(prose(5)) for _ in range(50)]
    assert small.encode(texts) == encoder.encode(texts)
    assert len(small._known) <= 16


def test_tokenizers_that_keep_capitals(tmp_path):
    with open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        spec = json.load(file) | {"normalizer": None}
    path = tmp_path / "capitals.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    want = Tokenizer.from_file(str(path)).encode("Hello WORLD", add_special_tokens=False).ids
    assert load_encoder(str(path)).encode(["Hello WORLD"]) == [np.array(want, "<u4").tobytes()]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("limit", "sent"), [(1, False), (1000, True)])
def test_short_lists_are_sent_to_the_texts(docs, monkeypatch, limit, sent):
    monkeypatch.setattr(session, "SHORT_ROWS", limit)
    joined = docs.join(session.sent_if_short(docs.select("doc_id").distinct()), "doc_id")
    assert ("strategy=broadcast" in joined._jdf.queryExecution().toString()) == sent


def test_near_duplicates_equal_brute_force(spark, docs):
    sets = [shingles(t) for _, t, _ in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, j in combinations(range(len(ROWS)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    ids = lambda i: [ROWS[j][0] for j in range(len(ROWS)) if group[j] == group[i] and ROWS[j][0] is not None]
    want = key((r[0], len(sets[i]), min(ids(i), default=None)) for i, r in enumerate(ROWS))
    assert key(map(tuple, near_duplicate_documents(docs).collect())) == want
    kept = [r.doc_id for r in without_near_duplicates(docs).collect()]
    assert key(kept) == key([1, 5, 6, 8, 9, 10, 11, 12, 12, None, 13])
    assert near_duplicate_documents(docs.limit(0)).count() == 0


def test_long_lists_are_probed():
    common = np.arange(1000, 1100, dtype=np.uint64)
    sets = [np.union1d(common, np.arange(i * 10, i * 10 + 10, dtype=np.uint64)) for i in range(50)]
    sets.append(np.arange(0, 10, dtype=np.uint64))
    lists = InvertedLists(sets)
    for query in (sets[0], sets[7], sets[-1], np.arange(5000, 5010, dtype=np.uint64)):
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(query, s)) >= 75 * len(np.union1d(query, s))]
        assert sorted(lists.similar(query)) == want


def test_only_sets_that_can_join_groups_are_probed(monkeypatch):
    probed = []
    probe = InvertedLists._probe
    monkeypatch.setattr(InvertedLists, "_probe", lambda self, lists, owners: probed.extend(owners) or probe(self, lists, owners))
    copies = [np.arange(i, 400 + i, dtype=np.uint64) for i in range(20)]
    block = pd.DataFrame({"node": range(20), "component": [0] * 10 + [1] * 9 + [2], "shingles": [s.tobytes() for s in copies]})
    assert list(map(tuple, _joining_links(block).to_numpy())) == [(0, 10), (0, 19)]
    assert sorted(probed) == list(range(10, 20))
    assert _joining_links(block.assign(component=0)).empty and len(probed) == 10


def test_boilerplate_keeps_one_copy(spark):
    pages = [(i, f"menu\nbody {i}\n\nmenu", "a") for i in range(10)] + [(20, "menu\nbody", "b"), (21, None, "a"), (22, "", None)]
    pages += [(30 + i, "a page\ncopied often", "c") for i in range(10)]
    got = drop_boilerplate_lines(spark.createDataFrame(pages, SCHEMA).withColumn("lines_dropped", F.lit("old")), max_share=0.5)
    assert got.columns == ["doc_id", "text", "source", "lines_dropped"]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in got.collect()}
    assert got[0] == ("menu\nbody 0\n\nmenu", 0) and got[5] == ("body 5\n", 2)
    assert all(got[i] == (t, 0) for i, t, s in pages if s != "a" or t is None)


def test_repeated_passages_keep_one_copy(spark):
    passage, short = " ".join(prose(51)), " ".join(prose(50))
    pages = [(i, f"body {i}\n{passage}\n{short}" if i % 1000 == 7 else f"body {i}", "large") for i in range(3000)]
    pages += [(5000 + i, f"{passage}\nbody {i}", host) for host in ("small", None) for i in range(4)]
    got = drop_boilerplate_lines(spark.createDataFrame(pages, SCHEMA)).collect()
    first = {7, 5000}
    want = [(i, t if i in first else "\n".join(line for line in t.split("\n") if line != passage), s) for i, t, s in pages]
    assert key((r.doc_id, r.text, r.source) for r in got) == key(want)
    assert sum(r.lines_dropped for r in got) == 2 + 3 + 3


def test_benchmark_overlap_equals_brute_force(spark, docs):
    items = [(1, " ".join(PHRASE).upper()), (2, " ".join(PHRASE[2:18])), (3, "Again!"), (4, None), (5, ""), (3, "Again!"), (7, "not there")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for doc_id, text, _ in ROWS:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            test = words(item)
            size = min(13, len(test))
            for i, j in ((i, j) for i in range(len(own)) for j in range(len(test) - size + 1) if size):
                if own[i:i + size] == test[j:j + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        want.append((doc_id, len(own), len(hit), len(found), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 20):
        assert key(map(tuple, benchmark_overlap(docs, table, block_words).collect())) == key(want)
    clean = without_benchmark_texts(docs, table)
    assert clean.columns == docs.columns
    dirty = [d for d, n, h, *_ in want if h and 20 * h >= n]
    assert dirty and clean.count() == len(ROWS) - len(dirty)
    assert benchmark_overlap(docs, table.limit(0)).where(is_contaminated()).count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "alpha x x beta x gamma"), (2, "alpha beta" + " x" * 30 + " gamma")], "doc_id long, text string")
    terms = item_terms(spark.createDataFrame([(9, "gamma alpha beta")], "item_id long, text string"))
    index = index_postings(docs, terms, adjacent=False)
    found = proximity_matches(index, terms, span=6).join(index, "page").select("doc_id", "item_id").collect()
    assert [tuple(r) for r in found] == [(1, "9")]


def test_python_gets_long_texts_a_few_at_a_time(spark):
    docs = spark.range(0, 100, 1, 1).select("id", F.repeat(F.lit("x"), 100_000).alias("text"))

    def together(texts):
        return {"chars": pa.array([sum(map(len, texts))] * len(texts), pa.int64())}

    rows = map_texts(docs, lambda: together, "chars long").collect()
    assert sorted(row["id"] for row in rows) == list(range(100))
    assert max(row["chars"] for row in rows) <= BATCH_BYTES + 100_000
