"""Team tables: matches, sets and points per team, and the ranked league table.

Everything is one ``groupBy("Team")`` over ``appearances``: Spark aggregates
partially on the map side, so a club that plays a large share of all matches
costs one partial row per input partition, not a skewed shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setpoint.operators.appearances import AWAY, HOME, appearances
from setpoint.operators.ranking import rank_by_measure
from setpoint.schema import TEAM_MEASURES


def _total(c: str) -> Column:
    """Sum that skips NULLs and gives 0 when there are no values."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def _count_if(test: Column) -> Column:
    return F.count(F.when(test, F.lit(1))).cast("bigint")


def team_totals(apps: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per team: appearances and the four summed measures (0 when none)."""
    return apps.groupBy(*group, "Team").agg(
        F.count(F.lit(1)).alias("Matches_Played_Total"), *[_total(c) for c in TEAM_MEASURES]
    )


def league_table(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """The ranked team table: matches, sets and points per team, ranked by matches played."""
    table = team_totals(appearances(matches, home_flag=home_flag))
    return rank_by_measure(table, "Matches_Played_Total").select(
        "Team", "Matches_Played_Total", *TEAM_MEASURES, "Rank"
    )


def top_of_table(matches: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of the ranked team table; only these are put in order."""
    order = [F.col("Matches_Played_Total").desc(), F.col("Team").asc_nulls_last()]
    top = team_totals(appearances(matches)).orderBy(*order).limit(rows)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))


def season_league_tables(matches_with_season: DataFrame) -> DataFrame:
    """The ranked team table of each season; ranks restart per season (NULL season included)."""
    apps = appearances(matches_with_season, keep=["Season"])
    table = team_totals(apps, group=["Season"])
    return rank_by_measure(table, "Matches_Played_Total", partition_by=["Season"]).select(
        "Season", "Team", "Matches_Played_Total", *TEAM_MEASURES, "Rank"
    )


def standings_by_wins(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """The team table plus wins, ranked by wins."""
    table = appearances(matches, home_flag=home_flag).groupBy("Team").agg(
        F.count(F.lit(1)).alias("Matches_Played_Total"),
        *[_total(c) for c in TEAM_MEASURES],
        _count_if(F.col("Won")).alias("Matches_Won"),
    )
    return rank_by_measure(table, "Matches_Won").select(
        "Team", "Matches_Played_Total", *TEAM_MEASURES, "Matches_Won", "Rank"
    )


def full_team_report(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Home, away and total matches, wins, sets, points and both rankings per team."""
    side = F.col("Side")
    table = appearances(matches, home_flag=home_flag).groupBy("Team").agg(
        _count_if(side == HOME).alias("Matches_Played_Home"),
        _count_if(side == AWAY).alias("Matches_Played_Away"),
        F.count(F.lit(1)).alias("Matches_Played_Total"),
        _count_if(F.col("Won")).alias("Matches_Won"),
        *[_total(c) for c in TEAM_MEASURES],
    )
    # The table is small and reused by both rankings: compute it once.
    ranked = rank_by_measure(table, "Matches_Played_Total")
    ranked = rank_by_measure(ranked, "Matches_Won", rank_col="Rank_By_Wins")
    return ranked.select(
        "Team", "Matches_Played_Home", "Matches_Played_Away", "Matches_Played_Total",
        "Matches_Won", *TEAM_MEASURES, "Rank", "Rank_By_Wins",
    )
