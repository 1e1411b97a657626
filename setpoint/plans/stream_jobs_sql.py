"""Reference SQL (DuckDB dialect) for the drained output of the streaming jobs.

Once every feed file is processed, each stream's final output equals a batch
query over all feed rows; these state it over a view named ``match_feed``
(and ``team_stats_seed``).
"""

from __future__ import annotations

from setpoint.plans.match_reports_sql import match_date_sql

_FINISHED = "((T1_Score, T2_Score) IN ((3,0),(3,1),(3,2),(0,3),(1,3),(2,3)))"

STREAM_MATCH_COUNT_SQL = "SELECT count(*) AS Matches FROM match_feed"

STREAM_MATCHES_BY_TOTAL_SETS_SQL = "SELECT T1_Score + T2_Score AS Total_Sets, count(*) AS Matches FROM match_feed GROUP BY 1"

STREAM_MATCHES_BY_TEAM_SQL = """
SELECT Team, count(*) AS Matches_Played_Total FROM (
  SELECT upper(HomeTeam) AS Team FROM match_feed UNION ALL SELECT upper(AwayTeam) FROM match_feed
) GROUP BY Team
"""

STREAM_DISTINCT_TEAMS_BY_SIDE_SQL = """
SELECT DISTINCT upper(HomeTeam) AS Team, 'home' AS Side FROM match_feed
UNION
SELECT DISTINCT upper(AwayTeam), 'away' FROM match_feed
"""

STREAM_TEAM_ROSTER_SQL = "SELECT upper(HomeTeam) AS Team FROM match_feed UNION SELECT upper(AwayTeam) FROM match_feed"

STREAM_FEED_DEDUP_SQL = """
SELECT Date, HomeTeam, AwayTeam, T1_Score, T2_Score, T1_Sum, T2_Sum, Winner,
       min(received_at) AS First_Received_At,
       arg_min(file_name, (received_at, file_name)) AS First_File,
       count(*) AS Copies
FROM match_feed GROUP BY ALL
"""

STREAM_HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at) AS Window_Start, count(DISTINCT file_name) AS Files, count(*) AS Rows
FROM match_feed GROUP BY 1
"""

STREAM_DAILY_RESULTS_SQL = f"""
SELECT {match_date_sql()} AS Match_Date, count(*) AS Matches
FROM match_feed WHERE CAST(received_at AS DATE) - {match_date_sql()} <= 14 GROUP BY 1
"""

STREAM_LATE_RESULTS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(CAST(received_at AS DATE) - {match_date_sql()} AS INTEGER) AS Days_Late FROM match_feed
) WHERE Days_Late > 7
"""

STREAM_FEED_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *,
    CASE WHEN HomeTeam IS NULL OR AwayTeam IS NULL OR regexp_matches(HomeTeam, '^\\s*$') OR regexp_matches(AwayTeam, '^\\s*$') THEN 'team'
         WHEN upper(HomeTeam) = upper(AwayTeam) THEN 'same_team'
         WHEN NOT coalesce({_FINISHED}, false) THEN 'score' END AS Reason
  FROM match_feed
) WHERE Reason IS NOT NULL
"""

TEAM_STATS_STREAM_SNAPSHOT_SQL = """
WITH apps AS (
  SELECT upper(HomeTeam) AS Team, T1_Score AS Sets_Won, T2_Score AS Sets_Lost, T1_Sum AS Points_Won, T2_Sum AS Points_Lost FROM match_feed
  UNION ALL
  SELECT upper(AwayTeam), T2_Score, T1_Score, T2_Sum, T1_Sum FROM match_feed
),
streamed AS (
  SELECT Team, count(*) AS Matches_Played_Total, coalesce(sum(Sets_Won), 0) AS Sets_Won, coalesce(sum(Sets_Lost), 0) AS Sets_Lost,
         coalesce(sum(Points_Won), 0) AS Points_Won, coalesce(sum(Points_Lost), 0) AS Points_Lost
  FROM apps GROUP BY Team
),
both_ AS (
  SELECT Team, Matches_Played_Total, Sets_Won, Sets_Lost, Points_Won, Points_Lost FROM team_stats_seed
  UNION ALL
  SELECT * FROM streamed
),
t AS (
  SELECT Team, CAST(sum(Matches_Played_Total) AS BIGINT) AS Matches_Played_Total,
         CAST(sum(Sets_Won) AS BIGINT) AS Sets_Won, CAST(sum(Sets_Lost) AS BIGINT) AS Sets_Lost,
         CAST(sum(Points_Won) AS BIGINT) AS Points_Won, CAST(sum(Points_Lost) AS BIGINT) AS Points_Lost
  FROM both_ GROUP BY Team
)
SELECT *, CAST(row_number() OVER (ORDER BY Matches_Played_Total DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank FROM t
"""

STREAM_POINTS_BY_SET_SQL = """
WITH apps AS (
  SELECT upper(HomeTeam) AS Team, Set_No, T1_Points AS won, T2_Points AS lost FROM match_set_feed
  UNION ALL SELECT upper(AwayTeam), Set_No, T2_Points, T1_Points FROM match_set_feed
)
SELECT Team, Set_No, count(*) AS Sets, CAST(sum(won) AS BIGINT) AS Points_Won, CAST(sum(lost) AS BIGINT) AS Points_Lost,
       sum(won) / count(*) AS Points_Per_Set
FROM apps WHERE won IS NOT NULL AND lost IS NOT NULL GROUP BY Team, Set_No
"""
