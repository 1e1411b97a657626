"""Reports on how a season went: the title race, rivalries, monthly form, opponents and single-match records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setpoint.functions import away_won, home_won, team_key
from setpoint.operators.appearances import appearances, side_values
from setpoint.operators.reports import head_to_head, with_season
from setpoint.schema import SIDE_STATS


def _count_if(test: Column) -> Column:
    return F.count(F.when(test, F.lit(1))).cast("bigint")


def title_race(matches: DataFrame) -> DataFrame:
    """The leader of each season after every match day, and by how many wins it leads.

    The leader has the most wins so far; ties go to the name that comes first.
    Wins never fall, so only the two best teams of each match day can ever be
    first or second: a third has two teams above it for the rest of the season.
    What is left to go through in date order is two rows per match day.
    """
    winner = F.when(home_won(), team_key("Team_1")).when(away_won(), team_key("Team_2"))
    wins = with_season(matches).select("Season", "Match_Date", winner.alias("Team")).where(
        F.col("Match_Date").isNotNull() & F.col("Team").isNotNull()
    )
    daily = wins.groupBy("Season", "Team", "Match_Date").agg(F.count(F.lit(1)).alias("Won"))
    so_far = Window.partitionBy("Season", "Team").orderBy("Match_Date")
    of_day = Window.partitionBy("Season", "Match_Date").orderBy(F.desc("Wins"), "Team")
    best = daily.withColumn("Wins", F.sum("Won").over(so_far)).withColumn("_place", F.row_number().over(of_day)).where("_place <= 2")
    days = best.groupBy("Season", "Match_Date").agg(
        F.min(F.struct((-F.col("Wins")).alias("Behind"), "Team")).alias("_first"), F.collect_list(F.struct("Team", "Wins")).alias("_best")
    )
    season = Window.partitionBy("Season").orderBy("Match_Date")
    race = days.withColumn("_leader", F.min("_first").over(season)).withColumn("_seen", F.flatten(F.collect_list("_best").over(season)))
    others = F.filter("_seen", lambda row: row["Team"] != F.col("_leader.Team"))
    second = F.coalesce(F.array_max(F.transform(others, lambda row: row["Wins"])), F.lit(0))
    leader_wins = -F.col("_leader.Behind")
    return race.select(
        "Season", "Match_Date", F.col("_leader.Team").alias("Leader"), leader_wins.alias("Leader_Wins"),
        (leader_wins - second).alias("Lead"),
    )


def opponent_strength(matches: DataFrame) -> DataFrame:
    """Each team's win rate per season and the average win rate of its opponents, weighted by meetings.

    Matches are first added up per pair of teams; only pairs are joined to the rates.
    """
    h, a = team_key("Team_1"), team_key("Team_2")
    used = with_season(matches).where(F.col("Winner").isNotNull() & (h != a))
    opponent = {"Opponent": (team_key("Team_2"), team_key("Team_1"))}
    pairs = appearances(used, extra=opponent, keep=["Season"]).groupBy("Season", "Team", "Opponent").agg(
        F.count(F.lit(1)).alias("Met"), _count_if(F.col("Won")).alias("Wins")
    )
    rates = pairs.groupBy(F.col("Season").alias("_season"), F.col("Team").alias("_team")).agg(
        (F.sum("Wins") / F.sum("Met")).alias("_rate")
    )
    same = F.col("Season").eqNullSafe(F.col("_season")) & (F.col("Opponent") == F.col("_team"))
    return pairs.join(rates, same).groupBy("Season", "Team").agg(
        F.sum("Met").alias("Matches"), (F.sum("Wins") / F.sum("Met")).alias("Win_Rate"),
        (F.sum(F.col("Met") * F.col("_rate")) / F.sum("Met")).alias("Opponent_Win_Rate"),
    )


def season_head_to_head(matches: DataFrame) -> DataFrame:
    """The record of every pair of teams in each season."""
    return head_to_head(with_season(matches), by=("Season",))


def form_by_month(matches: DataFrame) -> DataFrame:
    """Each team's matches, decided matches, wins and win rate per calendar month."""
    dated = with_season(matches).where(F.col("Match_Date").isNotNull()).withColumn("Month", F.trunc("Match_Date", "month"))
    form = appearances(dated, keep=["Month"]).groupBy("Team", "Month").agg(
        F.count(F.lit(1)).alias("Matches"), F.count("Won").alias("Decided"), _count_if(F.col("Won")).alias("Wins")
    )
    return form.withColumn("Win_Rate", F.when(F.col("Decided") > 0, F.col("Wins") / F.col("Decided")))


def season_records(matches: DataFrame) -> DataFrame:
    """The highest single-match figure of each integer statistic per season, who reached it first and how many teams did."""
    stats = [name for name, kind in SIDE_STATS if kind == "INT"]
    figures = {name: side_values(name) for name in stats} | {"Opponent": (team_key("Team_2"), team_key("Team_1"))}
    dated = with_season(matches).where(F.col("Match_Date").isNotNull())
    sides = appearances(dated, measures=False, extra=figures, keep=["Season", "Match_Date"]).where(F.col("Team").isNotNull())
    # One row per season; only appearances that reach a record go on.
    highest = sides.groupBy(F.col("Season").alias("_season")).agg(*[F.max(name).alias(f"_{name}") for name in stats])
    rows = sides.join(F.broadcast(highest), F.col("Season") == F.col("_season")).select(
        "Season", "Match_Date", "Team", "Opponent", F.inline(F.filter(F.array(*[
            F.struct(F.lit(name).alias("Statistic"), F.col(name).alias("Value"), F.col(f"_{name}").alias("_highest")) for name in stats
        ]), lambda one: one["Value"] == one["_highest"]))
    )
    # First per team, so that the teams holding a record can be counted from one row each.
    earliest = F.struct((-F.col("Value").cast("long")).alias("Behind"), "Match_Date", F.col("Opponent").isNull().alias("Unnamed"), "Opponent")
    best = rows.groupBy("Season", "Statistic", "Team").agg(F.min(earliest).alias("_best"))
    order = F.struct("_best.Behind", "_best.Match_Date", "Team", "_best.Unnamed", "_best.Opponent")
    held = best.groupBy("Season", "Statistic", "_best.Behind").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("Holders"))
    return held.groupBy("Season", "Statistic").agg(F.min(F.struct("_first", "Holders")).alias("_record")).select(
        "Season", "Statistic", (-F.col("_record._first.Behind")).cast("int").alias("Record"),
        F.col("_record._first.Match_Date").alias("Match_Date"), F.col("_record._first.Team").alias("Team"),
        F.col("_record._first.Opponent").alias("Opponent"), F.col("_record.Holders").alias("Holders"),
    )
