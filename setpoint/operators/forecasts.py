"""Training rows for match forecasts: each result with what was known of both teams before that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setpoint.functions import home_won, match_date, team_key
from setpoint.operators.reports import distinct_matches
from setpoint.session import stored

FORM_DAYS = 365


def pre_match_features(matches: DataFrame) -> DataFrame:
    """Every usable result with the form, rest and meetings of its teams before the match date.

    Form and meetings are first added up per team (or pair) and day, and windows run
    over these days, so repeated fixtures and busy teams cost one row per day.
    """
    # Stored, because form, meetings and the rows themselves would each remove repeated matches again.
    played = stored(distinct_matches(matches).select(
        match_date("Date").alias("Match_Date"), team_key("Team_1").alias("Team_1"), team_key("Team_2").alias("Team_2"),
        home_won().alias("Home_Won"),
    ).dropna().where("Team_1 != Team_2"), "played-matches")
    day = F.datediff("Match_Date", F.lit("1970-01-01").cast("date"))

    sides = played.select("Match_Date", F.inline(F.array(
        F.struct(F.col("Team_1").alias("Team"), F.col("Home_Won").alias("Won")),
        F.struct(F.col("Team_2").alias("Team"), (~F.col("Home_Won")).alias("Won")),
    )))
    team = Window.partitionBy("Team").orderBy("_day")
    year = team.rangeBetween(-FORM_DAYS, -1)
    form = sides.groupBy("Team", "Match_Date").agg(
        F.count(F.lit(1)).alias("_played"), F.count(F.when(F.col("Won"), 1)).alias("_won")
    ).withColumn("_day", day).select(
        "Team", "Match_Date", F.coalesce(F.sum("_played").over(year), F.lit(0)).alias("Matches"),
        F.coalesce(F.sum("_won").over(year), F.lit(0)).alias("Wins"), (F.col("_day") - F.lag("_day").over(team)).alias("Rest_Days"),
    )

    first, second = F.least("Team_1", "Team_2"), F.greatest("Team_1", "Team_2")
    first_won = F.col("Home_Won") == (F.col("Team_1") == first)
    before = Window.partitionBy("_first", "_second").orderBy("Match_Date").rowsBetween(Window.unboundedPreceding, -1)
    meetings = played.groupBy(first.alias("_first"), second.alias("_second"), "Match_Date").agg(
        F.count(F.lit(1)).alias("_met"), F.count(F.when(first_won, 1)).alias("_first_won")
    ).select(
        "_first", "_second", "Match_Date", F.coalesce(F.sum("_met").over(before), F.lit(0)).alias("Meetings"),
        F.coalesce(F.sum("_first_won").over(before), F.lit(0)).alias("_first_won"),
    )

    rows = played.withColumns({"_first": first, "_second": second}).join(meetings, ["_first", "_second", "Match_Date"])
    for side in ("T1", "T2"):
        known = form.select(
            F.col("Team").alias(f"Team_{side[1]}"), "Match_Date", *[F.col(c).alias(f"{side}_{c}") for c in ("Matches", "Wins", "Rest_Days")]
        )
        rows = rows.join(known, [f"Team_{side[1]}", "Match_Date"])
    own_wins = F.when(F.col("Team_1") == F.col("_first"), F.col("_first_won")).otherwise(F.col("Meetings") - F.col("_first_won"))
    return rows.select(
        "Match_Date", "Team_1", "Team_2", "Home_Won", "T1_Matches", "T1_Wins", "T1_Rest_Days", "T2_Matches", "T2_Wins", "T2_Rest_Days",
        "Meetings", own_wins.alias("T1_Meeting_Wins"),
    )
