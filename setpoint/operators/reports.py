"""Per-team, per-side, per-score and per-season reports over the match table.

Each report is a projection plus one aggregation with map-side partial
aggregation; none joins match rows to anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.functions import (
    away_won,
    blank_name,
    home_won,
    is_finished_score,
    match_date,
    percent_fraction,
    scaled_fraction,
    season_of,
    team_key,
    total_sets,
)
from setpoint.operators.appearances import AWAY, HOME, appearances, side_values
from setpoint.schema import MATCH_COLUMNS, PERCENT_COLUMNS, SCALED_COLUMNS, SIDE_STATS
from setpoint.session import stored


def _count_if(test: Column) -> Column:
    return F.count(F.when(test, F.lit(1))).cast("bigint")


def _sum_or_zero(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# -- preparation -----------------------------------------------------------

def normalize_teams(matches: DataFrame, columns: tuple[str, ...] = ("Team_1", "Team_2")) -> DataFrame:
    """Upper-case the team name columns in place (full Unicode mapping, no trimming)."""
    return matches.withColumns({c: team_key(c) for c in columns})


def to_fractions(matches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the scaled columns in place with fractions (value / 100) as DOUBLE.

    Percent text is parsed by ``percent_fraction``; numeric columns (the
    attack counts) are divided by 100.  Apply once: the result is not percent
    text any more.
    """
    kinds = dict(matches.dtypes)
    return matches.withColumns(
        {c: scaled_fraction(c, kinds[c]) for c in (columns or SCALED_COLUMNS)}
    )


def with_total_sets(matches: DataFrame) -> DataFrame:
    """Add ``Total_Sets``: both set scores added, NULL if either is NULL."""
    return matches.withColumn("Total_Sets", total_sets())


def with_winner_team(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Upper-case both names and add ``Winner_Team``: Team_1 if Winner is the home flag, else Team_2."""
    named = normalize_teams(matches)
    return named.withColumn(
        "Winner_Team", F.when(home_won("Winner", home_flag), F.col("Team_1")).otherwise(F.col("Team_2"))
    )


def with_season(matches: DataFrame) -> DataFrame:
    """Add ``Match_Date`` (parsed from Date) and ``Season``."""
    day = match_date("Date")
    return matches.withColumn("Match_Date", day).withColumn("Season", season_of("Match_Date"))


# -- counts ----------------------------------------------------------------

def match_count(matches: DataFrame) -> DataFrame:
    """One row: ``Matches``, every row counted, repeats included."""
    return matches.agg(F.count(F.lit(1)).cast("bigint").alias("Matches"))


def matches_by_total_sets(matches: DataFrame) -> DataFrame:
    """Matches per number of sets played; NULL is its own group."""
    return (
        matches.groupBy(total_sets().alias("Total_Sets"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("Matches"))
    )


def matches_per_team(matches: DataFrame, home_team: str = "Team_1", away_team: str = "Team_2") -> DataFrame:
    """Appearances per team on either side."""
    return (
        appearances(matches, home_team=home_team, away_team=away_team, measures=False)
        .groupBy("Team")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Matches_Played_Total"))
    )


def matches_on_side(matches: DataFrame, side: str) -> DataFrame:
    """Matches per team on one side: 'home' counts Team_1, 'away' counts Team_2."""
    name, out = ("Team_1", "Matches_Played_Home") if side == HOME else ("Team_2", "Matches_Played_Away")
    return matches.groupBy(team_key(name).alias("Team")).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def home_away_totals(matches: DataFrame) -> DataFrame:
    """Home, away and total matches per team; a team seen on one side gets 0 on the other.

    One aggregate over both sides replaces a full outer join of the two
    per-side counts, and the NULL team is one row.
    """
    side = F.col("Side")
    return (
        appearances(matches, measures=False)
        .groupBy("Team")
        .agg(
            _count_if(side == HOME).alias("Matches_Played_Home"),
            _count_if(side == AWAY).alias("Matches_Played_Away"),
            F.count(F.lit(1)).cast("bigint").alias("Matches_Played_Total"),
        )
    )


def wins_per_team(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Wins per team, keeping teams that never won (0)."""
    return (
        appearances(matches, home_flag=home_flag)
        .groupBy("Team")
        .agg(_count_if(F.col("Won")).alias("Matches_Won"))
    )


def side_totals(matches: DataFrame, measure: str) -> DataFrame:
    """One measure summed per (Team, Side); NULL when the group has no values."""
    return (
        appearances(matches)
        .groupBy("Team", "Side")
        .agg(F.sum(measure).cast("bigint").alias(measure))
    )


def distinct_teams_by_side(matches: DataFrame, home_team: str = "Team_1", away_team: str = "Team_2") -> DataFrame:
    """Distinct (Team, Side) pairs, NULL names included."""
    return appearances(matches, home_team=home_team, away_team=away_team, measures=False).distinct()


def team_roster(matches: DataFrame, home_team: str = "Team_1", away_team: str = "Team_2") -> DataFrame:
    """Distinct team names over both sides, NULL included as one row."""
    return (
        appearances(matches, home_team=home_team, away_team=away_team, measures=False)
        .select("Team")
        .distinct()
    )


def set_score_distribution(matches: DataFrame) -> DataFrame:
    """Matches per exact (T1_Score, T2_Score) pair, NULLs as values."""
    return matches.groupBy("T1_Score", "T2_Score").agg(F.count(F.lit(1)).cast("bigint").alias("Matches"))


# -- seasons ---------------------------------------------------------------

def matches_by_season(matches: DataFrame) -> DataFrame:
    """Matches, five-set matches and postponed matches (NULL set score) per season."""
    dated = with_season(matches)
    return dated.groupBy("Season").agg(
        F.count(F.lit(1)).cast("bigint").alias("Matches"),
        _count_if(total_sets() == 5).alias("Five_Setters"),
        _count_if(F.col("T1_Score").isNull() | F.col("T2_Score").isNull()).alias("Postponed"),
    )


def home_advantage_by_season(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Share of decided matches won by the home side, per season."""
    dated = with_season(matches)
    return (
        dated.groupBy("Season")
        .agg(
            F.count("Winner").cast("bigint").alias("Decided"),
            _count_if(home_won("Winner", home_flag)).alias("Home_Wins"),
        )
        .withColumn("Home_Win_Share", F.try_divide(F.col("Home_Wins").cast("double"), F.col("Decided")))
    )


def team_active_span(matches: DataFrame) -> DataFrame:
    """First and last match date and number of seasons per team."""
    dated = with_season(matches)
    apps = appearances(dated, measures=False, keep=["Match_Date", "Season"])
    return apps.groupBy("Team").agg(
        F.min("Match_Date").alias("First_Date"),
        F.max("Match_Date").alias("Last_Date"),
        F.countDistinct("Season").cast("bigint").alias("Seasons"),
    )


def team_recent_form(matches: DataFrame, days: int = 28, home_flag: int = 1) -> DataFrame:
    """Matches and wins of each team in the ``days`` days up to its latest dated match.

    The per-team latest date is a small aggregate; joining it back lets Spark
    broadcast it at run time instead of shuffling all appearances by team.
    """
    dated = with_season(matches).where(F.col("Match_Date").isNotNull())
    apps = appearances(dated, home_flag=home_flag, keep=["Match_Date"]).select("Team", "Match_Date", "Won")
    last = apps.groupBy(F.col("Team").alias("_team")).agg(F.max("Match_Date").alias("Last_Date"))
    recent = apps.join(last, F.col("Team").eqNullSafe(F.col("_team"))).where(
        F.col("Match_Date") >= F.date_sub(F.col("Last_Date"), days - 1)
    )
    return recent.groupBy("Team", "Last_Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("Recent_Matches"),
        _count_if(F.col("Won")).alias("Recent_Wins"),
    )


# -- per-team rates and sums ----------------------------------------------

def home_away_win_rates(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Decided matches, wins and win rate per team, separately at home and away."""
    side, won = F.col("Side"), F.col("Won")
    table = appearances(matches, home_flag=home_flag).groupBy("Team").agg(
        _count_if((side == HOME) & won.isNotNull()).alias("Home_Decided"),
        _count_if((side == HOME) & won).alias("Home_Wins"),
        _count_if((side == AWAY) & won.isNotNull()).alias("Away_Decided"),
        _count_if((side == AWAY) & won).alias("Away_Wins"),
    )
    def rate(wins: str, decided: str) -> Column:
        return F.try_divide(F.col(wins).cast("double"), F.col(decided))

    return table.select(
        "Team",
        "Home_Decided", "Home_Wins", rate("Home_Wins", "Home_Decided").alias("Home_Win_Rate"),
        "Away_Decided", "Away_Wins", rate("Away_Wins", "Away_Decided").alias("Away_Win_Rate"),
    )


def five_set_share_by_team(matches: DataFrame) -> DataFrame:
    """How often each team's scored matches went to five sets."""
    sets = (F.col("Sets_Won") + F.col("Sets_Lost"))
    return (
        appearances(matches)
        .groupBy("Team")
        .agg(_count_if(sets.isNotNull()).alias("Scored"), _count_if(sets == 5).alias("Five_Sets"))
        .withColumn("Five_Set_Share", F.try_divide(F.col("Five_Sets").cast("double"), F.col("Scored")))
    )


def points_per_set_by_team(matches: DataFrame) -> DataFrame:
    """Points won per set played, over appearances with own points and both set scores."""
    apps = appearances(matches)
    usable = F.col("Points_Won").isNotNull() & F.col("Sets_Won").isNotNull() & F.col("Sets_Lost").isNotNull()
    return (
        apps.groupBy("Team")
        .agg(
            _sum_or_zero(F.when(usable, F.col("Sets_Won") + F.col("Sets_Lost"))).alias("Sets_Played"),
            _sum_or_zero(F.when(usable, F.col("Points_Won"))).alias("Points_Won"),
        )
        .withColumn("Points_Per_Set", F.try_divide(F.col("Points_Won").cast("double"), F.col("Sets_Played")))
    )


_AVERAGED = ["Srv_Eff", "Rec_Pos", "Rec_Perf", "Att_Kill_Perc", "Att_Eff"]


def team_percent_averages(matches: DataFrame) -> DataFrame:
    """Mean of each side's own parsed percentages per team."""
    extra = {s: (percent_fraction(F.col(f"T1_{s}")), percent_fraction(F.col(f"T2_{s}"))) for s in _AVERAGED}
    apps = appearances(matches, measures=False, extra=extra)
    return apps.groupBy("Team").agg(
        F.count(F.lit(1)).cast("bigint").alias("Appearances"),
        *[F.avg(s).alias(f"Avg_{s}") for s in _AVERAGED],
    )


# Output name -> per-side statistic summed by team_skill_totals.
SKILL_TOTALS = {
    "Aces": "Srv_Ace",
    "Serve_Errors": "Srv_Err",
    "Kills": "Att_Kill",
    "Attack_Errors": "Att_Err",
    "Attacks_Blocked": "Att_Blk",
    "Blocks": "Blk_Sum",
}


def team_skill_totals(matches: DataFrame) -> DataFrame:
    """Each team's own serving, attacking and blocking counts summed over its appearances."""
    extra = {out: side_values(stat) for out, stat in SKILL_TOTALS.items()}
    apps = appearances(matches, measures=False, extra=extra)
    return apps.groupBy("Team").agg(*[_sum_or_zero(out).alias(out) for out in SKILL_TOTALS])


def head_to_head(matches: DataFrame, home_flag: int = 1, by: tuple[str, ...] = ()) -> DataFrame:
    """Record of every pair of teams that met, in either home/away order, per value of the ``by`` columns.

    Pairs are keyed by the names in code-point order; the pair aggregate is
    partial on the map side, so a frequent pairing does not skew the shuffle.
    """
    h, a = team_key("Team_1"), team_key("Team_2")
    h_first = h < a
    used = matches.where(h.isNotNull() & a.isNotNull() & (h != a))
    hw, aw = home_won("Winner", home_flag), away_won("Winner", home_flag)
    return (
        used.select(
            *by,
            F.when(h_first, h).otherwise(a).alias("Team_A"),
            F.when(h_first, a).otherwise(h).alias("Team_B"),
            F.when(h_first, hw).otherwise(aw).alias("_a_won"),
            F.when(h_first, aw).otherwise(hw).alias("_b_won"),
            F.when(h_first, F.col("T1_Score")).otherwise(F.col("T2_Score")).alias("_a_sets"),
            F.when(h_first, F.col("T2_Score")).otherwise(F.col("T1_Score")).alias("_b_sets"),
        )
        .groupBy(*by, "Team_A", "Team_B")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("Matches"),
            _count_if(F.col("_a_won")).alias("Team_A_Wins"),
            _count_if(F.col("_b_won")).alias("Team_B_Wins"),
            _sum_or_zero("_a_sets").alias("Team_A_Sets"),
            _sum_or_zero("_b_sets").alias("Team_B_Sets"),
        )
    )


# -- data quality ----------------------------------------------------------

# Up to this many hashes of repeated rows are sent to every task.
BROADCAST_HASHES = 5_000_000


def _split_repeated(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that can have an equal row, and all others, which have none.

    Equal rows have equal hashes.  Only the hashes are shuffled to count them, so
    rows of 44 columns move only where they may repeat each other.
    """
    rows = matches.select(*MATCH_COLUMNS, F.xxhash64(*MATCH_COLUMNS).alias("_hash"))
    repeated = stored(
        rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash"), "repeated-rows"
    )
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    return tuple(rows.join(repeated, "_hash", how).select(*MATCH_COLUMNS) for how in ("left_semi", "left_anti"))


def duplicate_match_rows(matches: DataFrame) -> DataFrame:
    """Groups of rows equal in all 44 columns (NULL equal to NULL), with their size, when repeated."""
    return (
        _split_repeated(matches)[0].groupBy(*MATCH_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("Copies"))
        .where(F.col("Copies") >= 2)
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row of each group of rows equal in all 44 columns."""
    repeated, single = _split_repeated(matches)
    return single.unionByName(repeated.dropDuplicates())


def invalid_reason(home_team: str = "Team_1", away_team: str = "Team_2") -> Column:
    """First failed check of a match row, or NULL: 'team', 'same_team' or 'score'."""
    return (
        F.when(blank_name(home_team) | blank_name(away_team), F.lit("team"))
        .when(team_key(home_team) == team_key(away_team), F.lit("same_team"))
        .when(~is_finished_score(), F.lit("score"))
    )


def invalid_match_rows(matches: DataFrame) -> DataFrame:
    """Rows that cannot be a finished match between two teams, with the first failed check."""
    return (
        matches.select(*MATCH_COLUMNS, invalid_reason().alias("Reason"))
        .where(F.col("Reason").isNotNull())
    )


def winner_flag_mismatch(matches: DataFrame, home_flag: int = 1) -> DataFrame:
    """Rows with a finished set score whose Winner flag is NULL or contradicts it."""
    expected = F.when(F.col("T1_Score") == 3, F.lit(1)).otherwise(F.lit(0))
    flag_home = F.col("Winner") == F.lit(home_flag)
    contradicts = F.col("Winner").isNull() | (flag_home & (expected == 0)) | (~flag_home & (expected == 1))
    return (
        matches.where(is_finished_score())
        .select(*MATCH_COLUMNS, expected.cast("int").alias("Expected_Winner"))
        .where(contradicts)
    )


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Teams written in two or more spellings that merge after upper-casing.

    Spellings are first counted per (team, raw name) with partial aggregation,
    so only the distinct spellings of a team, never its rows, are collected.
    """
    raw = matches.select(F.explode(F.array("Team_1", "Team_2")).alias("Raw")).where(F.col("Raw").isNotNull())
    per_spelling = raw.groupBy(team_key("Raw").alias("Team"), "Raw").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("Team")
        .agg(
            F.sort_array(F.collect_list("Raw")).alias("Spellings"),
            F.sum("_n").cast("bigint").alias("Appearances"),
        )
        .where(F.size("Spellings") >= 2)
    )


def percent_parse_failures(matches: DataFrame) -> DataFrame:
    """Per percentage column: non-NULL values and those that fail to parse.

    All twenty counts are one single-pass global aggregate; only its one-row
    result is unpivoted into a row per column.
    """
    counts = matches.agg(*[
        agg
        for i, c in enumerate(PERCENT_COLUMNS)
        for agg in (
            F.count(c).cast("bigint").alias(f"n{i}"),
            _count_if(F.col(c).isNotNull() & percent_fraction(c).isNull()).alias(f"f{i}"),
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("Column_Name"), F.col(f"n{i}").alias("Non_Null"), F.col(f"f{i}").alias("Failed"))
        for i, c in enumerate(PERCENT_COLUMNS)
    ])
    return counts.select(F.inline(rows))


def conflicting_reports(matches: DataFrame) -> DataFrame:
    """Matches (date, home and away team) reported with two or more different set scores."""
    score = F.concat_ws("-", "T1_Score", "T2_Score")
    complete = F.col("T1_Score").isNotNull() & F.col("T2_Score").isNotNull()
    reports = matches.select(
        match_date("Date").alias("Match_Date"), team_key("Team_1").alias("Team_1"), team_key("Team_2").alias("Team_2"),
        F.when(complete, score).alias("Score"),
    ).dropna(subset=["Match_Date", "Team_1", "Team_2"])
    return reports.groupBy("Match_Date", "Team_1", "Team_2").agg(
        F.sort_array(F.collect_set("Score")).alias("Scores"), F.count(F.lit(1)).alias("Reports")
    ).where(F.size("Scores") >= 2)


# -- what goes with winning --------------------------------------------------

def winning_factors(matches: DataFrame) -> DataFrame:
    """For each of the 19 statistics, its averages on winning and losing sides and its correlation with winning.

    The correlation is that of the home side's lead in the statistic with a home
    win; it is NULL where either never varies.  All statistics come from one scan.
    """
    def raw(side: str, name: str, kind: str) -> list[Column]:
        column, missing = F.col(f"{side}_{name}"), F.lit(None)
        return [column.cast("string"), missing.cast("double")] if kind == "STRING" else [missing.cast("string"), column.cast("double")]

    # Percent text is parsed once the statistics are rows: ten parsers would make a method too long for the JVM to compile.
    figures = F.inline(F.array(*[
        F.struct(F.lit(name), *raw("T1", name, kind), *raw("T2", name, kind)) for name, kind in SIDE_STATS
    ])).alias("Statistic", "home_text", "home_number", "away_text", "away_number")
    rows = matches.select(home_won().alias("won"), figures).select(
        "Statistic", "won", *[F.coalesce(f"{side}_number", percent_fraction(f"{side}_text")).alias(side) for side in ("home", "away")]
    ).dropna()
    # Rounded, so that equal leads stay equal: 0.46 - 0.45 and 0.45 - 0.44 differ in their last bits.
    lead, won = F.round(F.col("home") - F.col("away"), 12), F.col("won")
    result, varies = won.cast("double"), (F.min("lead") < F.max("lead")) & (F.min("won") < F.max("won"))
    factors = rows.withColumn("lead", lead).groupBy("Statistic").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.avg(F.when(won, F.col("home")).otherwise(F.col("away"))).alias("Winner_Avg"),
        F.avg(F.when(won, F.col("away")).otherwise(F.col("home"))).alias("Loser_Avg"),
        F.when(varies, F.covar_pop("lead", result) / (F.stddev_pop("lead") * F.stddev_pop(result))).alias("Correlation"),
    )
    names = matches.sparkSession.createDataFrame([(name,) for name, _ in SIDE_STATS], "Statistic string")
    return names.join(factors, "Statistic", "left").withColumn("Matches", F.coalesce("Matches", F.lit(0)))
