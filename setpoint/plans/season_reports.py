"""Jobs over the stored match table that look at seasons, rivalries and what goes with winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.operators import reports, seasons
from setpoint.sources.tables import match_results


def season_title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who led each season after every match day, and by how many wins."""
    return seasons.title_race(match_results(spark, data_dir))


def winning_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each box-score statistic goes with winning a match."""
    return reports.winning_factors(match_results(spark, data_dir))


def opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's win rate per season next to that of its opponents."""
    return seasons.opponent_strength(match_results(spark, data_dir))


def season_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every pair of teams in each season."""
    return seasons.season_head_to_head(match_results(spark, data_dir))


def team_form_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's win rate per calendar month."""
    return seasons.form_by_month(match_results(spark, data_dir))


def season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest single-match figures of each season and who reached them first."""
    return seasons.season_records(match_results(spark, data_dir))


def conflicting_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches reported with different set scores."""
    return reports.conflicting_reports(match_results(spark, data_dir))
