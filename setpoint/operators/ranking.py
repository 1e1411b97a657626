"""Ranks 1..n over aggregated tables without funnelling every row into one task.

A plain ``row_number().over(Window.orderBy(...))`` moves the whole table into a
single partition.  ``rank_by_measure`` range-partitions the table in rank order
instead, numbers the rows inside each partition, and adds the number of rows in
the partitions before it.  Rows with equal measures can lie in any number of
partitions.  The table is stored once in rank order, so every call ranks the
data as they are at that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setpoint.session import stored


def rank_by_measure(
    table: DataFrame,
    measure: str,
    name: str = "Team",
    rank_col: str = "Rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``: 1..n by ``measure`` descending, ties by ``name`` ascending, NULL name last.

    ``measure`` must be non-NULL (counts and sums that default to 0).  With
    ``partition_by`` the ranks restart within each partition (for example per
    season).  Ties in ``name`` cannot occur when ``name`` is the table's key.
    """
    parts = [F.col(c).asc_nulls_first() for c in partition_by]
    order = [*parts, F.col(measure).desc(), F.col(name).asc_nulls_last()]
    placed = stored(
        table.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "ranked-table"
    )
    # One row per slice and group: few, whatever the size of the table.
    before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(*partition_by, "_slice").agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_group_{c}") for c in partition_by], F.col("_slice").alias("_of_slice"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    same = [F.col("_slice") == F.col("_of_slice")] + [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in partition_by]
    within = Window.partitionBy("_slice", *partition_by).orderBy(F.col(measure).desc(), F.col(name).asc_nulls_last())
    return (
        placed.withColumn("_position", F.row_number().over(within))
        .join(slices, same)
        .withColumn(rank_col, (F.col("_rows_before") + F.col("_position")).cast("int"))
        .select(*table.columns, rank_col)
    )
