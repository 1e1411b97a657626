"""Numbering the rows of groups of any size without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setpoint.session import stored


def numbered(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """Add ``number``, the place from 0 of each row in the ``order`` of its group, and ``size``, the group's rows.

    ``group`` must not be NULL.  The rows are stored in order, cut into slices
    by range; a slice starts at the number of the group's rows in the slices
    before it.
    """
    placed = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_place", F.monotonically_increasing_id()),
        "numbered-rows",
    ).withColumn("_slice", F.shiftright("_place", 33))  # Spark puts the partition above bit 33.
    # One row per group and slice that holds some of it.
    slices = placed.groupBy(group, "_slice").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    until = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.select(
        group, "_slice", (F.sum("_rows").over(until) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return placed.join(slices, [group, "_slice"]).withColumn("number", F.col("_place") + F.col("_shift")).select(
        *rows.columns, "number", "size"
    )
