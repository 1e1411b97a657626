"""Removing lines that recur on many pages of one site, and long passages that recur at all.

Plain DataFrame expressions throughout: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.session import stored

MAX_SHARE, MIN_PAGES = 0.02, 5
PASSAGE_WORDS = 50


def _is_passage(line: Column) -> Column:
    """Whether a line has more than PASSAGE_WORDS words; shorter texts are told by their length alone."""
    return (F.length(line) > 2 * PASSAGE_WORDS) & (F.size(F.split(F.trim(line), r"\s+")) > PASSAGE_WORDS)


def drop_boilerplate_lines(
    pages: DataFrame, host: str = "source", text: str = "text", page_id: str = "doc_id",
    max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop the lines found on more than ``max_share`` of their host's pages and on at least ``min_pages``.

    A line of more than PASSAGE_WORDS words is dropped as soon as two of its host's pages hold it.
    Pages with the same text count as one, so a page copied many times does not
    turn its own content into boilerplate.  Each dropped line stays on one page
    of the host, the one with the smallest id (with ties, on all of those), so
    no passage is lost altogether.  Blank lines are kept and never counted.
    A NULL host is a host of its own.  A NULL text stays NULL.

    Returns all columns with ``text`` replaced, plus lines_dropped (long); a
    column that already has that name is replaced.
    """
    lines = F.split(F.col("_text"), "\n", -1)
    keyed = pages.select(
        F.col(host).alias("_host"), F.col(page_id).alias("_id"), F.col(text).alias("_text")
    ).where(F.col("_text").isNotNull())
    seen = keyed.select("_host", "_id", F.xxhash64("_text").alias("_page"), F.array_distinct(lines).alias("_lines"))
    per_page = (
        seen.select("_host", "_id", "_page", F.explode("_lines").alias("_line"))
        .where(F.trim("_line") != "")
        .groupBy("_host", F.xxhash64("_line").alias("_line"), "_page")
        .agg(F.min("_id").alias("_id"), F.max(_is_passage(F.col("_line"))).alias("_passage"))
    )
    per_line = per_page.groupBy("_host", "_line").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"), F.max("_passage").alias("_passage")
    )
    totals = (
        seen.groupBy("_host", "_page").agg(F.lit(1).alias("_one"))
        .groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    )
    frequent = (F.col("_n") >= min_pages) & (F.col("_n") > F.col("_pages") * max_share)
    repeated = stored(
        per_line.where((F.col("_n") >= min_pages) | (F.col("_passage") & (F.col("_n") > 1)))
        .join(totals.withColumnRenamed("_host", "_total_host"), F.col("_host").eqNullSafe(F.col("_total_host")))
        .select("_host", "_line", "_first", frequent.alias("_frequent"), "_passage")
        .where(F.col("_frequent") | F.col("_passage")),
        "repeated-lines",
    )
    as_map = F.map_from_entries(F.collect_list(F.struct("_line", "_first")))
    # At most (lines on an average page) / max_share lines of a host are frequent.
    boilerplate = repeated.where("_frequent").groupBy(F.col("_host").alias("_boilerplate_host")).agg(as_map.alias("_boilerplate"))
    # Stored, so that its size is known to the join and the pages of a large host can be split over tasks.
    boilerplate = stored(boilerplate, "boilerplate-lines")
    # A host can have any number of the other passages, so each page gets only its own.
    rare = repeated.where(~F.col("_frequent")).select(F.col("_host").alias("_rare_host"), F.col("_line").alias("_rare"), "_first")
    passages = (
        seen.select("_host", "_page", F.explode(F.filter("_lines", _is_passage)).alias("_line"))
        .select("_host", "_page", F.xxhash64("_line").alias("_line")).distinct()
        .join(rare, F.col("_host").eqNullSafe(F.col("_rare_host")) & (F.col("_line") == F.col("_rare")))
        .groupBy(F.col("_host").alias("_passage_host"), "_page").agg(as_map.alias("_passages"))
    )
    passages = stored(passages, "repeated-passages")

    own = [c for c in pages.columns if c != "lines_dropped"]
    joined = pages.join(boilerplate, F.col(host).eqNullSafe(F.col("_boilerplate_host")), "left").join(
        passages, F.col(host).eqNullSafe(F.col("_passage_host")) & (F.xxhash64(F.col(text)) == F.col("_page")), "left"
    )
    old_lines = F.split(F.col(text), "\n", -1)
    hashes = F.transform(old_lines, lambda line: F.xxhash64(line))

    def dropped_by(first_pages: str) -> Column:
        # The page's own lines that are in the map: few, so the test of each line stays short.
        common = F.array_intersect(hashes, F.map_keys(first_pages))
        dropped = F.filter(common, lambda line: ~F.col(first_pages)[line].eqNullSafe(F.col(page_id)))
        return F.coalesce(dropped, F.array().cast("array<bigint>"))

    dropped = F.concat(dropped_by("_boilerplate"), dropped_by("_passages"))
    marked = joined.select(*[F.col(f"`{c}`") for c in own], dropped.alias("_dropped"))
    kept = F.filter(old_lines, lambda line: ~F.array_contains("_dropped", F.xxhash64(line)) | (F.trim(line) == ""))
    has_dropped = F.coalesce(F.size("_dropped") > 0, F.lit(False))
    return marked.select(
        *[F.when(has_dropped, F.array_join(kept, "\n")).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
          for c in own],
        F.when(has_dropped, F.size(old_lines) - F.size(kept)).otherwise(0).cast("long").alias("lines_dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    return drop_boilerplate_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
