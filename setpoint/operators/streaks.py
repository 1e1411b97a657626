"""Longest winning streak per team without sorting a team's whole history in one task.

A team's matches are cut into chunks (one per season).  Each chunk is
summarised in parallel: its length, its opening and closing runs of wins and
its longest inner run.  The summaries, one row per team and season, are then
combined in season order: a streak that crosses chunk borders is the closing
run of one chunk, the lengths of the all-win chunks after it and the opening
run of the next chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_win_streaks(apps: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team.

    ``apps`` holds (Team, Match_Date, Chunk, Order_Key, Won): appearances with
    a date, a chunk such as the season (monotone in the date) and a key that
    orders matches of the same day.  A NULL result breaks a streak like a
    loss.  Returns (Team, Matches, Longest_Win_Streak).
    """
    won = F.coalesce(F.col("Won"), F.lit(False))
    in_chunk = Window.partitionBy("Team", "Chunk").orderBy("Match_Date", "Order_Key")
    marked = apps.withColumn("_won", won).withColumn(
        "_breaks", F.sum(F.when(won, 0).otherwise(1)).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = marked.groupBy("Team", "Chunk", "_breaks").agg(
        F.sum(F.col("_won").cast("int")).alias("_run_wins"),
        F.count(F.lit(1)).alias("_run_rows"),
    )
    # Run 0 is the opening run (before the first non-win); every other run k
    # starts with a non-win, so its wins are its rows minus one.
    chunks = runs.groupBy("Team", "Chunk").agg(
        F.sum("_run_rows").alias("size"),
        F.coalesce(F.max(F.when(F.col("_breaks") == 0, F.col("_run_wins"))), F.lit(0)).alias("opening"),
        F.max_by("_run_wins", "_breaks").alias("closing"),
        F.max("_run_wins").alias("inner"),
    )
    chunks = chunks.withColumn("all_won", F.col("opening") == F.col("size"))
    in_team = Window.partitionBy("Team").orderBy("Chunk")
    # Wins carried into a chunk: closing run of the last chunk that was not
    # all wins, plus the sizes of the all-win chunks since then.
    chunks = chunks.withColumn(
        "_island", F.sum(F.when(F.col("all_won"), 0).otherwise(1)).over(in_team.rowsBetween(Window.unboundedPreceding, 0))
    )
    island = Window.partitionBy("Team", "_island").orderBy("Chunk")
    chunks = chunks.withColumn(
        "_carry_out",
        F.first(F.when(~F.col("all_won"), F.col("closing"))).over(island.rowsBetween(Window.unboundedPreceding, 0))
        + F.sum(F.when(F.col("all_won"), F.col("size")).otherwise(0)).over(island.rowsBetween(Window.unboundedPreceding, 0)),
    )
    chunks = chunks.withColumn("_carry_out", F.coalesce("_carry_out", F.sum("size").over(
        in_team.rowsBetween(Window.unboundedPreceding, 0))))
    chunks = chunks.withColumn("_carry_in", F.coalesce(F.lag("_carry_out").over(in_team), F.lit(0)))
    best = F.greatest(F.col("inner"), F.col("_carry_in") + F.col("opening"))
    return chunks.groupBy("Team").agg(
        F.sum("size").cast("bigint").alias("Matches"),
        F.max(best).cast("bigint").alias("Longest_Win_Streak"),
    )
