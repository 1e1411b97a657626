"""Token counts with a cache keyed by the digests of content and tokenizer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.text_batches import map_texts
from setpoint.llm.tokenizing import WORD_TOKENIZER, SpacedWordEncoder, load_encoder, tokenizer_digest, tokenizer_path
from setpoint.session import stored, work_folder

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
CONTEXT_TOKENS = 2048


def add_token_counts(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens (both long) to every document.

    ``tokenizer`` is the path of a tokenizer file and ``cache`` a folder of
    counts from earlier calls, made if it is missing.  The SHA-256 of a text and
    of the tokenizer file find its stored count.  Only distinct texts without
    one are encoded, whole, and their counts are appended to the cache.  Where
    the tokenizer ignores white space, texts that differ only in runs of spaces
    and line ends share a count.  A NULL text counts as empty.  Columns of
    ``docs`` named like an added one are replaced.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    whole = F.coalesce(F.col(text), F.lit(""))
    content = whole
    if isinstance(load_encoder(tokenizer), SpacedWordEncoder):
        content = F.regexp_replace(whole, r"[ \t\n\r]+", " ")
    digest = F.unhex(F.sha2(content, 256))

    def known_counts() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    def count():
        encoder = load_encoder(tokenizer)
        return lambda texts: {"n_tokens": pa.array([len(ids) // 4 for ids in encoder.encode(texts)], pa.int64())}

    # Appending no rows makes the folder where there is none yet.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    missing = (
        docs.select(F.lit(version).alias("tokenizer"), digest.alias("content"), whole.alias("text")).dropDuplicates(["content"])
        .join(known_counts().select("content"), "content", "left_anti").select("tokenizer", "content", "text")
    )
    map_texts(missing, count, "n_tokens long").write.mode("append").parquet(cache)
    # Two runs at once may both have stored a count.  The result is stored, so that its size
    # is known to the join and the copies of one text can be split over tasks.
    counts = stored(known_counts().groupBy(F.col("content").alias("_content")).agg(F.min("n_tokens").alias("n_tokens")), "token-counts")
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    return (
        docs.select(*[F.col(f"`{c}`") for c in kept], F.octet_length(whole).cast("long").alias("n_bytes"), digest.alias("_content"))
        .join(counts, "_content").select(*[F.col(f"`{c}`") for c in kept], "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one context window."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = add_token_counts(docs, tokenizer_path(WORD_TOKENIZER), work_folder(spark, "token-cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
