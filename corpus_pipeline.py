"""Cleaning a text corpus and packing it for training.

``run`` applies the stages in order.  Each takes the session, the documents that
the stage before it kept and the folder of the other tables.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.benchmark_overlap import without_benchmark_texts
from setpoint.llm.boilerplate_lines import drop_boilerplate_lines
from setpoint.llm.curve_packing import pack_documents
from setpoint.llm.shingle_duplicates import without_near_duplicates
from setpoint.llm.tokenizing import WORD_TOKENIZER, tokenizer_path
from setpoint.llm.toxicity import THRESHOLD, fit_toxicity
from setpoint.session import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score reaches the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).where(F.col("score") < THRESHOLD).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across a source, and the documents that hold nothing else."""
    cleaned = drop_boilerplate_lines(docs)
    changed = F.col("lines_dropped") > 0
    return (
        cleaned.where(~changed | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(*docs.columns)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs).select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark texts."""
    return without_benchmark_texts(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is stored before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
