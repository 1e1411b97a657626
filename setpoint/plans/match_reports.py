"""Jobs over the stored match table: each reads ``match_results`` from a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; the caller decides
whether to collect, show or write it.  Ranked tables are added up and put in order
when the job is called, the others when their rows are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.operators import reports as R
from setpoint.operators import team_tables as TT
from setpoint.operators.appearances import HOME, AWAY, appearances
from setpoint.schema import MATCH_COLUMNS
from setpoint.sources.tables import match_results


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked team table of matches, sets and points from the match table."""
    return TT.league_table(match_results(spark, data_dir))


def distinct_match_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked team table after dropping rows repeated in all 44 columns."""
    return TT.league_table(R.distinct_matches(match_results(spark, data_dir)))


def standings_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of the ranked team table, by rank."""
    return TT.top_of_table(match_results(spark, data_dir), rows)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked team table of each season."""
    return TT.season_league_tables(R.with_season(match_results(spark, data_dir)))


def team_standings_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team table plus wins, ranked by wins."""
    return TT.standings_by_wins(match_results(spark, data_dir))


def team_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, away and total matches, wins, sets, points and both rankings per team."""
    return TT.full_team_report(match_results(spark, data_dir))


def winner_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with upper-cased names and the winning team named from the Winner flag."""
    return R.with_winner_team(match_results(spark, data_dir)).select(*MATCH_COLUMNS, "Winner_Team")


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match as two rows, one per side, with own and conceded sets and points and the result."""
    return appearances(match_results(spark, data_dir))


def team_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct team on either side."""
    return R.team_roster(match_results(spark, data_dir))


def distinct_teams_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct home teams and distinct away teams."""
    return R.distinct_teams_by_side(match_results(spark, data_dir))


def matches_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home matches per team."""
    return R.matches_on_side(match_results(spark, data_dir), HOME)


def matches_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away matches per team."""
    return R.matches_on_side(match_results(spark, data_dir), AWAY)


def matches_home_away_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, away and total matches per team."""
    return R.home_away_totals(match_results(spark, data_dir))


def matches_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins per team, keeping teams that never won."""
    return R.wins_per_team(match_results(spark, data_dir))


def sets_won_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own sets per team, separately at home and away."""
    return R.side_totals(match_results(spark, data_dir), "Sets_Won")


def sets_lost_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conceded sets per team, separately at home and away."""
    return R.side_totals(match_results(spark, data_dir), "Sets_Lost")


def points_won_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own points per team, separately at home and away."""
    return R.side_totals(match_results(spark, data_dir), "Points_Won")


def points_lost_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conceded points per team, separately at home and away."""
    return R.side_totals(match_results(spark, data_dir), "Points_Lost")


def set_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per exact set score."""
    return R.set_score_distribution(match_results(spark, data_dir))


def matches_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, five-setters and postponed matches per season."""
    return R.matches_by_season(match_results(spark, data_dir))


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decided matches won at home, per season."""
    return R.home_advantage_by_season(match_results(spark, data_dir))


def home_away_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away win rates per team."""
    return R.home_away_win_rates(match_results(spark, data_dir))


def five_set_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each team's scored matches that went to five sets."""
    return R.five_set_share_by_team(match_results(spark, data_dir))


def points_per_set_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points won per set played, per team."""
    return R.points_per_set_by_team(match_results(spark, data_dir))


def team_percent_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average serve, reception and attack percentages per team."""
    return R.team_percent_averages(match_results(spark, data_dir))


def team_skill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aces, serve errors, kills, attack errors, blocked attacks and blocks per team."""
    return R.team_skill_totals(match_results(spark, data_dir))


def team_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last match date and seasons played per team."""
    return R.team_active_span(match_results(spark, data_dir))


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and wins in the four weeks up to each team's latest dated match."""
    return R.team_recent_form(match_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every pair of teams that met."""
    return R.head_to_head(match_results(spark, data_dir))


def duplicate_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows that occur more than once, with their number of copies."""
    return R.duplicate_match_rows(match_results(spark, data_dir))


def invalid_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows that cannot be a finished match between two teams, with the reason."""
    return R.invalid_match_rows(match_results(spark, data_dir))


def winner_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Winner flag contradicts a finished set score."""
    return R.winner_flag_mismatch(match_results(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams written in several spellings that merge after upper-casing."""
    return R.team_name_variants(match_results(spark, data_dir))


def percent_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per percentage column, non-NULL values and parse failures."""
    return R.percent_parse_failures(match_results(spark, data_dir))


def percent_to_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table with the twelve scaled columns turned into fractions."""
    return R.to_fractions(match_results(spark, data_dir))


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table with fractions and upper-cased team names."""
    return R.normalize_teams(R.to_fractions(match_results(spark, data_dir)))


def total_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table with the number of sets played in each match."""
    return R.with_total_sets(match_results(spark, data_dir))


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of match rows, repeats included."""
    return R.match_count(match_results(spark, data_dir))


def matches_by_total_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per number of sets played."""
    return R.matches_by_total_sets(match_results(spark, data_dir))


def matches_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances per team on either side."""
    return R.matches_per_team(match_results(spark, data_dir))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, sets and points per team, without the rank."""
    return TT.team_totals(appearances(match_results(spark, data_dir)))
