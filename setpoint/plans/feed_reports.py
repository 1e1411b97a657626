"""Batch jobs over the stored feed table and the saved team table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.sources.tables import match_feed, team_stats_seed
from setpoint.streaming.feed import attach_to_seed, feed_team_totals


def seed_left_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved team table with the feed's per-team totals attached as New_ columns."""
    return attach_to_seed(team_stats_seed(spark, data_dir), feed_team_totals(match_feed(spark, data_dir)))


# Reference SQL (DuckDB) for seed_left_join_totals over views match_feed and team_stats_seed.
SEED_LEFT_JOIN_TOTALS_SQL = """
WITH apps AS (
  SELECT upper(HomeTeam) AS Team, T1_Score AS Sets_Won, T2_Score AS Sets_Lost, T1_Sum AS Points_Won, T2_Sum AS Points_Lost FROM match_feed
  UNION ALL
  SELECT upper(AwayTeam), T2_Score, T1_Score, T2_Sum, T1_Sum FROM match_feed
),
t AS (
  SELECT Team, count(*) AS New_Matches_Played,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS New_Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS New_Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS New_Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS New_Points_Lost
  FROM apps GROUP BY Team
)
SELECT s.*, t.New_Matches_Played, t.New_Sets_Won, t.New_Sets_Lost, t.New_Points_Won, t.New_Points_Lost
FROM team_stats_seed s LEFT JOIN t ON s.Team = t.Team
"""
