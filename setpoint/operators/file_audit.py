"""Checking delivered export files: accepted or not, how many records are usable, and copies of other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setpoint.schema import MATCH_HEADER
from setpoint.sources.export_lines import classify_export_lines


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per export file of ``lines`` (file_name, line_no, line).

    Two files are copies if they hold the same text under the same line numbers.
    They are compared by two sums over 64-bit hashes of their numbered lines, which
    are independent of the order of the rows and need no file in one task.
    """
    numbered = [F.xxhash64(F.lit(salt), "line_no", "line").cast("decimal(38,0)") for salt in ("a", "b")]
    header = (F.col("line_no") == 1) & (F.col("line") == MATCH_HEADER)
    files = lines.groupBy("file_name").agg(
        F.coalesce(F.bool_or(header), F.lit(False)).alias("Accepted"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), 1)).alias("Records"),
        F.struct(F.count(F.lit(1)), *map(F.sum, numbered)).alias("_content"),
    )
    valid = classify_export_lines(lines).where("reason IS NULL").groupBy("file_name").agg(F.count(F.lit(1)).alias("Valid_Records"))
    originals = files.groupBy("_content").agg(F.min("file_name").alias("_original"))
    return files.join(valid, "file_name", "left").join(originals, "_content").select(
        "file_name", "Accepted", "Records", F.coalesce("Valid_Records", F.lit(0)).alias("Valid_Records"),
        F.when(F.col("_original") != F.col("file_name"), F.col("_original")).alias("Copy_Of"),
    )
