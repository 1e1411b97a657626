"""Finding benchmark texts inside training documents with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.llm.text_batches import map_texts
from setpoint.session import stored

WINDOW = 13
BLOCK_WORDS = 2_000_000
# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def item_terms(items: DataFrame) -> DataFrame:
    """One row per word of every distinct (item_id, text): item, item_id, offset, term, size and window.

    ``window`` is how many words in a row make a match: WINDOW, or all of a shorter text.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [[w.decode("utf-8", "replace") for w in words_of(text)] for text in batch["text"]]
            yield pd.DataFrame({"item": batch["item"], "item_id": batch["item_id"], "words": words})

    numbered = stored(items.select(F.col("item_id").cast("string"), "text").distinct().withColumn(
        "item", F.monotonically_increasing_id()), "benchmark-items")
    split_items = numbered.mapInPandas(split, "item long, item_id string, words array<string>")
    size = F.size("words")
    return split_items.select(
        "item", "item_id", size.alias("size"), F.least(size, F.lit(WINDOW)).alias("window"),
        F.posexplode("words").alias("offset", "term"),
    )


def index_postings(docs: DataFrame, terms: DataFrame, adjacent: bool = True) -> DataFrame:
    """The positional index of all documents over the terms of one block of the benchmark.

    One row per document: doc_id, page (a digest of its text), n_words, and the
    terms with their positions.  With ``adjacent``, postings that cannot be part
    of a phrase match are left out: those in a run of indexed words shorter than
    the shortest window their term belongs to.
    """
    # A block holds about BLOCK_WORDS words at most, so its vocabulary fits into every process.
    shortest = terms.groupBy("term").agg(F.min("window" if adjacent else F.lit(1)).alias("n")).collect()
    vocabulary = docs.sparkSession.sparkContext.broadcast({row["term"].encode(): row["n"] for row in shortest})

    def index(texts: list[str | None]) -> dict[str, pa.Array]:
        needed_by, rows = vocabulary.value.get, []
        for text in texts:
            words = words_of(text)
            needed = np.array([needed_by(word, 0) for word in words], np.int64)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], needed > 0, [0]])))
            runs = np.repeat(edges[1::2] - edges[::2], edges[1::2] - edges[::2])
            known = np.flatnonzero(needed)
            kept = known[needed[known] <= runs].tolist()
            page = xxhash.xxh3_128_digest((text or "").encode("utf-8", "replace"))
            rows.append((page, len(words), [words[i].decode("utf-8", "replace") for i in kept], kept))
        types = {"page": pa.binary(), "n_words": pa.int64(), "terms": pa.list_(pa.string()), "positions": pa.list_(pa.int32())}
        return {name: pa.array(column, kind) for (name, kind), column in zip(types.items(), zip(*rows))}

    documents = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(
        map_texts(documents, lambda: index, "page binary, n_words long, terms array<string>, positions array<int>"),
        "positional-index",
    )


def _postings(index: DataFrame) -> DataFrame:
    """(page, term, position), once for all copies of a text."""
    pages = index.where(F.size("terms") > 0).groupBy("page").agg(F.first(F.arrays_zip("terms", "positions")).alias("p"))
    return stored(pages.select("page", F.inline("p").alias("term", "position")), "postings")


def _with_frequency(terms: DataFrame, postings: DataFrame) -> DataFrame:
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    return terms.join(counts, "term", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))


def phrase_matches(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Where windows of benchmark texts occur exactly: (page, item_id, start, end), end excluded.

    The rarest term of each window looks up its postings.  A posting minus the
    term's offset is where the text would begin in the document; there the
    postings of all its terms are intersected, and runs of at least a window's
    length are matches.
    """
    postings = _postings(index)
    ranked = _with_frequency(terms, postings)
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, WINDOW - 1)
    rarest = (
        ranked.withColumn("rarest", F.min(F.struct("frequency", "offset", "term")).over(ahead))
        .where(F.col("offset") <= F.col("size") - F.col("window"))
        .where("rarest.frequency > 0").select("item", "rarest.term", "rarest.offset").distinct()
    )
    begins = postings.join(rarest, "term").select("page", "item", (F.col("position") - F.col("offset")).alias("begin")).distinct()
    expected = begins.join(terms, "item").withColumn("position", F.col("begin") + F.col("offset"))
    met = expected.join(postings, ["page", "position", "term"])
    in_order = Window.partitionBy("page", "item", "begin").orderBy("position")
    return (
        met.withColumn("run", F.col("position") - F.row_number().over(in_order))
        .groupBy("page", "item", "item_id", "begin", "run")
        .agg(F.min("position").alias("start"), (F.max("position") + 1).alias("end"), F.first("window").alias("window"))
        .where(F.col("end") - F.col("start") >= F.col("window")).select("page", "item_id", "start", "end")
    )


def proximity_matches(index: DataFrame, terms: DataFrame, span: int) -> DataFrame:
    """Where all terms of a text occur within ``span`` words of its rarest one: (page, item_id, position).

    ``position`` is that of the rarest term.  Needs an index built with ``adjacent=False``.
    """
    postings = _postings(index)
    distinct = _with_frequency(terms.select("item", "item_id", "term").distinct(), postings)
    rarest = distinct.groupBy("item", "item_id").agg(
        F.min_by("term", F.struct("frequency", "term")).alias("term"), F.count(F.lit(1)).alias("n"), F.min("frequency").alias("least")
    ).where("least > 0")
    anchors = postings.join(rarest, "term").select("page", "item", "item_id", "n", F.col("position").alias("anchor"))
    near = anchors.join(distinct.select("item", "term"), "item").join(postings, ["page", "term"])
    return (
        near.where(F.abs(F.col("position") - F.col("anchor")) <= span)
        .groupBy("page", "item_id", "item", "anchor", "n").agg(F.count_distinct("term").alias("met"))
        .where("met = n").select("page", "item_id", F.col("anchor").alias("position"))
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of every document consists of benchmark texts.

    ``docs`` has the columns doc_id and text, ``items`` item_id and text; others
    are left out.  WINDOW words of an item in a row, or all words of a shorter
    item, mark the document's words they match as hit.  A large benchmark is
    searched in blocks of about ``block_words`` words, each against all
    documents.  NULL and empty texts have no words, match nothing and contain
    nothing.  Items without an id mark words but are not listed.

    Returns per document: doc_id, n_words, n_hit, n_items and item_ids (distinct
    ids as text, sorted).
    """
    terms = stored(item_terms(items), "benchmark-terms")
    blocks = max(1, -(-terms.count() // block_words))
    indexes, matches = [], []
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        indexes.append(index_postings(docs, part))
        matches.append(phrase_matches(indexes[-1], part))
    found = stored(reduce(DataFrame.union, matches), "benchmark-matches")
    hits = (
        found.select("page", F.explode(F.sequence("start", F.col("end") - 1)).alias("position")).distinct()
        .groupBy("page").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    names = found.groupBy("page").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    # Stored, so that its size is known to the join and the copies of one text can be split over tasks.
    pages = stored(hits.join(names, "page"), "overlapping-pages")
    return indexes[0].select("doc_id", "page", "n_words").join(pages, "page", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words, and one at least, are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_benchmark_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that ``is_contaminated`` finds; all columns stay."""
    digest = F.xxhash64("text")
    found = benchmark_overlap(docs.select(digest.alias("doc_id"), "text"), items)
    dirty = stored(found.where(is_contaminated()).select(F.col("doc_id").alias("_digest")).distinct(), "contaminated-texts")
    return docs.join(dirty, digest == F.col("_digest"), "left_anti")


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark texts, which ones, and how much of them."""
    found = benchmark_overlap(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
