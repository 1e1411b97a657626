"""What single sets tell about a match: the chance of winning from each running score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH = ["Date", "HomeTeam", "AwayTeam"]
SETS_TO_WIN = 3


def complete_matches(sets: DataFrame) -> DataFrame:
    """Matches whose sets are all there: numbered 1 to n, each won by a side, the last one deciding the match.

    ``sets`` has one row per delivered set.  Equal rows are one set, and a match is
    told by date and team texts, NULL equal to NULL.  Returns the match and ``Won``,
    for each set in order whether the home side won it.
    """
    # A match that counts has at most five sets, so whatever else claims to be one is cut off early.
    distinct = sets.select(*MATCH, "Set_No", "T1_Points", "T2_Points").distinct()
    known = F.col("Set_No").isNotNull() & F.coalesce(F.col("T1_Points") != F.col("T2_Points"), F.lit(False))
    most = 2 * SETS_TO_WIN - 1
    matches = distinct.groupBy(*MATCH).agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_and(known & F.col("Set_No").between(1, most)).alias("_known"),
        F.sort_array(F.collect_set(F.when(known & F.col("Set_No").between(1, most), F.struct(
            "Set_No", (F.col("T1_Points") > F.col("T2_Points")).alias("Home")
        )))).alias("_sets"),
        F.count_distinct("Set_No").alias("_numbers"), F.max("Set_No").alias("_last"),
    ).where("_known AND _rows = _numbers AND _last = _numbers")
    won = F.transform("_sets", lambda one: one["Home"])

    def wins(results, home: bool):
        return F.size(F.filter(results, lambda result: result == F.lit(home)))

    before = F.slice("Won", 1, F.size("Won") - 1)
    decided = (F.greatest(wins(F.col("Won"), True), wins(F.col("Won"), False)) == SETS_TO_WIN) & (
        F.greatest(wins(before, True), wins(before, False)) < SETS_TO_WIN
    )
    return matches.select(*MATCH, won.alias("Won")).where(decided)


def win_chance_by_set_score(sets: DataFrame) -> DataFrame:
    """How often the home side won the match from each score in sets that a match stood at."""
    matches = complete_matches(sets).select("Won", F.element_at("Won", -1).alias("_home_won"))
    scores = F.transform(F.sequence(F.lit(0), F.size("Won") - 1), lambda played: F.struct(
        F.size(F.filter(F.slice("Won", F.lit(1), played), lambda home: home)).alias("Home_Sets"),
        F.size(F.filter(F.slice("Won", F.lit(1), played), lambda home: ~home)).alias("Away_Sets"),
    ))
    return matches.select("_home_won", F.inline(scores)).groupBy("Home_Sets", "Away_Sets").agg(
        F.count(F.lit(1)).alias("Matches"), F.count(F.when(F.col("_home_won"), 1)).alias("Home_Wins")
    ).withColumn("Home_Win_Share", F.col("Home_Wins") / F.col("Matches"))
