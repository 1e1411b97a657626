"""Match results from the feed, each with the sets reported shortly before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH = ["Date", "HomeTeam", "AwayTeam"]
RESULT = ["T1_Score", "T2_Score", "T1_Sum", "T2_Sum", "Winner"]
SET = ["Set_No", "T1_Points", "T2_Points"]
HOURS_BEFORE = 3
SETS = f"array<struct<{', '.join(f'{c}: int' for c in SET)}>>"
REPORT = ", ".join([
    *[f"{c} string" for c in MATCH], *[f"{c} int" for c in RESULT],
    "First_Received_At timestamp", f"Sets {SETS}", "Confirmed boolean",
])


def confirmed_results(results: DataFrame, sets: DataFrame) -> DataFrame:
    """Attach to each distinct result the sets of its match, and whether they give its set score.

    ``results`` has one row per result with its First_Received_At; ``sets`` are rows
    of the set feed.  The distinct sets that arrived in the HOURS_BEFORE hours up to
    that time count.  Texts are compared exactly, and NULL equals NULL.  A result
    without sets is kept.
    """
    both = results.select(*MATCH, *RESULT, "First_Received_At", F.lit(True).alias("_is_result")).unionByName(
        sets.select(*MATCH, F.col("received_at").alias("First_Received_At"), F.struct(*SET).alias("_set"), F.lit(False).alias("_is_result")),
        allowMissingColumns=True,
    )
    # Sets that arrive at the same time as the result are in its range too.
    arrived = Window.partitionBy(*MATCH).orderBy(F.unix_micros("First_Received_At"))
    recent = arrived.rangeBetween(-HOURS_BEFORE * 3_600_000_000, Window.currentRow)
    reports = both.withColumn("Sets", F.sort_array(F.collect_set("_set").over(recent))).where("_is_result")

    def won(own: str, other: str):
        return F.size(F.filter("Sets", lambda one: one[own] > one[other]))

    agree = (won("T1_Points", "T2_Points") == F.col("T1_Score")) & (won("T2_Points", "T1_Points") == F.col("T2_Score"))
    return reports.select(*MATCH, *RESULT, "First_Received_At", "Sets", F.coalesce(agree, F.lit(False)).alias("Confirmed"))
