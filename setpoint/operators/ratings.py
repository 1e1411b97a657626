"""Team ratings: least-squares (Massey) ratings and day-by-day Elo ratings.

Both start from the matches between two distinct named teams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setpoint.functions import match_date, team_key
from setpoint.operators.graph import connected_groups
from setpoint.session import cut, stored


def rated_games(matches: DataFrame) -> DataFrame:
    """Matches between two non-NULL, different (upper-cased) teams: (home, away, and the rest)."""
    home, away = team_key("Team_1"), team_key("Team_2")
    return matches.where(home.isNotNull() & away.isNotNull() & (home != away)).withColumns(
        {"home": home, "away": away}
    )


def _games_per_team(games: DataFrame) -> DataFrame:
    return (
        games.select(F.explode(F.array("home", "away")).alias("Team"))
        .groupBy("Team")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Matches"))
    )


def massey_ratings(matches: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Ratings r minimising the squared misses of r_home − r_away against point margins.

    The normal equations L r = b use the graph Laplacian L of games between
    teams (aggregated to one row per pair that met) and b, each team's summed
    margin.  They are solved by Jacobi-preconditioned conjugate gradients over
    DataFrames; the solution is then shifted so ratings sum to 0 within each
    connected group of teams, which makes it unique.

    Exact arithmetic needs at most one step per team, so the iteration runs
    until the residual is below ``tolerance`` relative to b and raises an error
    if it is not after twice as many steps.  Returns (Team, Rating, Matches).
    """
    played = rated_games(matches).where(F.col("T1_Sum").isNotNull() & F.col("T2_Sum").isNotNull()).select(
        "home", "away", (F.col("T1_Sum") - F.col("T2_Sum")).cast("double").alias("margin")
    )
    games = cut(played.groupBy("home", "away").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("m")))
    both = games.select(F.col("home").alias("i"), F.col("away").alias("j"), "n", F.col("m").alias("b")).unionByName(
        games.select(F.col("away").alias("i"), F.col("home").alias("j"), "n", (-F.col("m")).alias("b"))
    )
    adjacency = cut(both.groupBy("i", "j").agg(F.sum("n").cast("double").alias("n")))
    # Start at x = 0: residual r = b, direction p = r / deg.
    state = cut(
        both.groupBy(F.col("i").alias("v"))
        .agg(F.sum("n").cast("double").alias("deg"), F.sum("b").alias("r"))
        .select("v", "deg", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("deg")).alias("p"))
    )
    squares = [F.sum(F.col("r") * F.col("r") / F.col("deg")), F.sum(F.col("r") * F.col("r"))]
    rz, norm, teams = state.agg(*squares, F.count(F.lit(1))).first()
    goal, steps = tolerance * tolerance * (norm or 0.0), 0
    while norm and norm > goal:
        if steps > 2 * teams:
            raise ArithmeticError(f"the ratings did not converge; the squared residual is {norm}")
        neighbour = (
            adjacency.join(state.select(F.col("v").alias("j"), "p"), "j")
            .groupBy(F.col("i").alias("v"))
            .agg(F.sum(F.col("n") * F.col("p")).alias("np"))
        )
        with_ap = cut(state.join(neighbour, "v").withColumn("ap", F.col("deg") * F.col("p") - F.col("np")).drop("np"))
        alpha = rz / with_ap.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        stepped = with_ap.select(
            "v", "deg", "p",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"),
        )
        rz_before = rz
        rz, norm = stepped.agg(*squares).first()
        state = stepped.withColumn("p", F.col("r") / F.col("deg") + F.lit(rz / rz_before) * F.col("p"))
        steps += 1
    groups = connected_groups(games.select(F.col("home").alias("a"), F.col("away").alias("b")))
    solved = state.join(groups, state["v"] == groups["Team"]).select("Team", "Group_Team", "x", F.col("deg").cast("bigint").alias("Matches"))
    means = solved.groupBy("Group_Team").agg(F.avg("x").alias("mean_x"))
    return solved.join(means, "Group_Team").select("Team", (F.col("x") - F.col("mean_x")).alias("Rating"), "Matches")


ELO_START, ELO_K, ELO_SCALE = 1500.0, 20.0, 400.0
GAMES_AT_ONCE = 4_000_000
BEFORE = -(2**31)  # the "day" of ratings carried over, before every real one


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elo over games sorted by group of teams and day.

    A row of the day BEFORE gives a team's rating so far: the team as home, its rating as home_won.
    Holds the ratings of one group and the changes of one day, never the games of either.
    """
    current, rating, change = (None, None), defaultdict(lambda: ELO_START), defaultdict(float)

    def close_day() -> None:
        for team, gain in change.items():
            rating[team] += gain
        change.clear()

    def close_group() -> pd.DataFrame:
        ratings = pd.DataFrame({"Group_Team": current[0], "Team": list(rating), "Rating": list(rating.values())})
        rating.clear()
        return ratings

    for batch in batches:
        for group, day, home, away, home_won, n in batch.itertuples(index=False, name=None):
            if (group, day) != current:
                close_day()
                if group != current[0] and rating:
                    yield close_group()
                current = (group, day)
            if day == BEFORE:
                rating[home] = home_won
                continue
            expected = 1.0 / (1.0 + 10.0 ** ((rating[away] - rating[home]) / ELO_SCALE))
            gain = ELO_K * (home_won - expected) * n
            change[home] += gain
            change[away] -= gain
    close_day()
    if rating:
        yield close_group()


def _spans(per_day: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Cut (day, games) in day order into spans (first day, last day) of at most ``size`` games, or of one day."""
    spans, games = [], 0
    for day, n in per_day:
        if spans and games + n <= size:
            spans[-1], games = (spans[-1][0], day), games + n
        else:
            spans.append((day, day))
            games = n
    return spans


def elo_ratings(matches: DataFrame, home_flag: int = 1, games_at_once: int = GAMES_AT_ONCE) -> DataFrame:
    """Elo rating of every team after all dated matches, processed day by day.

    Matches of one day all use the ratings at the start of that day.  Every
    rating depends on the day before, so the games of a connected group of
    teams are read in day order by one task at a time, and groups run in
    parallel.  Each step takes the days of about ``games_at_once`` games and
    starts from the ratings of the step before, so no task sorts more than that.
    Returns (Team, Rating, Matches).
    """
    games = rated_games(matches).where(F.col("Winner").isNotNull()).withColumn("day", match_date("Date")).where(
        F.col("day").isNotNull()
    )
    games = games.select(
        "home", "away", "day", F.when(F.col("Winner") == home_flag, 1).otherwise(0).alias("home_won")
    )
    counted = cut(games.groupBy("home", "away", "day", "home_won").agg(F.count(F.lit(1)).alias("n")))
    groups = connected_groups(counted.select(F.col("home").alias("a"), F.col("away").alias("b")))
    # In files by day, so that a step reads only its own.
    placed = stored(
        counted.join(groups.select(F.col("Team").alias("home"), "Group_Team"), "home")
        .select("Group_Team", F.unix_date("day").alias("day"), "home", "away", F.col("home_won").cast("double").alias("home_won"), "n")
        .repartitionByRange("day"),
        "elo-games",
    )
    per_day = placed.groupBy("day").agg(F.count(F.lit(1)).alias("games")).orderBy("day").collect()
    ratings = matches.sparkSession.createDataFrame([], "Group_Team string, Team string, Rating double")
    for first, last in _spans([tuple(row) for row in per_day], games_at_once):
        so_far = ratings.select(
            "Group_Team", F.lit(BEFORE).alias("day"), F.col("Team").alias("home"), F.lit(None).cast("string").alias("away"),
            F.col("Rating").alias("home_won"), F.lit(1).cast("bigint").alias("n"),
        )
        ordered = placed.where(F.col("day").between(first, last)).union(so_far).repartition("Group_Team").sortWithinPartitions("Group_Team", "day")
        ratings = cut(ordered.mapInPandas(_replay, ratings.schema))
    return ratings.select("Team", "Rating").join(_games_per_team(games), "Team")
