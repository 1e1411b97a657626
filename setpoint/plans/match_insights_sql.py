"""Reference SQL (DuckDB dialect) for the jobs of ``match_insights``, over views of the stored tables' names."""

from __future__ import annotations

from setpoint.plans.export_jobs_sql import MATCH_CSV_TYPED_READ_SQL
from setpoint.plans.match_reports_sql import match_date_sql
from setpoint.schema import MATCH_HEADER

EXPORT_FILE_AUDIT_SQL = f"""
WITH files AS (
  SELECT file_name, coalesce(bool_or(line_no = 1 AND line = '{MATCH_HEADER}'), false) AS Accepted,
         count(*) FILTER (WHERE line_no > 1 AND line <> '') AS Records, list((line_no, line) ORDER BY line_no) AS content
  FROM match_files GROUP BY file_name
),
valid AS (SELECT file_name, count(*) AS n FROM ({MATCH_CSV_TYPED_READ_SQL}) GROUP BY file_name),
named AS (SELECT *, min(file_name) OVER (PARTITION BY content) AS original FROM files)
SELECT f.file_name, Accepted, Records, coalesce(n, 0) AS Valid_Records, nullif(original, f.file_name) AS Copy_Of
FROM named f LEFT JOIN valid v ON v.file_name = f.file_name
"""

# Follows each match set by set.
WIN_CHANCE_BY_SET_SCORE_SQL = """
WITH sets AS (SELECT DISTINCT Date, HomeTeam, AwayTeam, Set_No, T1_Points, T2_Points FROM match_set_feed),
matches AS (
  SELECT Date, HomeTeam, AwayTeam, count(*) AS n FROM sets GROUP BY ALL
  HAVING min(Set_No) = 1 AND max(Set_No) = count(*) AND count(DISTINCT Set_No) = count(*) AND bool_and(coalesce(T1_Points <> T2_Points, false))
),
played AS (
  SELECT m.*, s.Set_No, T1_Points > T2_Points AS home,
         count(*) FILTER (WHERE T1_Points > T2_Points) OVER before AS h, count(*) FILTER (WHERE T1_Points < T2_Points) OVER before AS a
  FROM matches m JOIN sets s ON s.Date IS NOT DISTINCT FROM m.Date AND s.HomeTeam IS NOT DISTINCT FROM m.HomeTeam
    AND s.AwayTeam IS NOT DISTINCT FROM m.AwayTeam
  WINDOW before AS (PARTITION BY m.Date, m.HomeTeam, m.AwayTeam ORDER BY s.Set_No ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ended AS (
  SELECT *, max(h) OVER m AS most_h, max(a) OVER m AS most_a, max_by(home, Set_No) OVER m AS home_won,
         max(h + CAST(home AS INTEGER)) OVER m AS final_h, max(a + CAST(NOT home AS INTEGER)) OVER m AS final_a
  FROM played WINDOW m AS (PARTITION BY Date, HomeTeam, AwayTeam)
)
SELECT CAST(h AS INTEGER) AS Home_Sets, CAST(a AS INTEGER) AS Away_Sets, count(*) AS Matches,
       count(*) FILTER (WHERE home_won) AS Home_Wins, count(*) FILTER (WHERE home_won) / count(*) AS Home_Win_Share
FROM ended WHERE greatest(most_h, most_a) < 3 AND greatest(final_h, final_a) = 3 GROUP BY h, a
"""

# Looks up the earlier matches of both teams for every single result.
PRE_MATCH_FEATURES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM match_results),
r AS (
  SELECT row_number() OVER () AS id, d, h, a, won FROM (
    SELECT {match_date_sql()} AS d, upper(Team_1) AS h, upper(Team_2) AS a, Winner = 1 AS won FROM m
  ) WHERE d IS NOT NULL AND won IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL AND h <> a
),
sides AS (SELECT d, h AS Team, a AS Other, won FROM r UNION ALL SELECT d, a, h, NOT won FROM r),
form AS (
  SELECT r.id, s.Team, count(*) FILTER (WHERE r.d - s.d <= 365) AS n, count(*) FILTER (WHERE s.won AND r.d - s.d <= 365) AS w,
         min(r.d - s.d) AS rest
  FROM r JOIN sides s ON s.Team IN (r.h, r.a) AND s.d < r.d GROUP BY r.id, s.Team
),
met AS (SELECT r.id, count(*) AS n, count(*) FILTER (WHERE s.won) AS w FROM r JOIN sides s ON s.Team = r.h AND s.Other = r.a AND s.d < r.d GROUP BY r.id)
SELECT r.d AS Match_Date, r.h AS Team_1, r.a AS Team_2, r.won AS Home_Won, coalesce(x.n, 0) AS T1_Matches, coalesce(x.w, 0) AS T1_Wins,
       CAST(x.rest AS INTEGER) AS T1_Rest_Days, coalesce(y.n, 0) AS T2_Matches, coalesce(y.w, 0) AS T2_Wins, CAST(y.rest AS INTEGER) AS T2_Rest_Days,
       coalesce(met.n, 0) AS Meetings, coalesce(met.w, 0) AS T1_Meeting_Wins
FROM r LEFT JOIN form x ON x.id = r.id AND x.Team = r.h LEFT JOIN form y ON y.id = r.id AND y.Team = r.a LEFT JOIN met ON met.id = r.id
"""
