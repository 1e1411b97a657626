"""Reference SQL (DuckDB dialect) for the jobs of ``season_reports``, over a view named ``match_results``."""

from __future__ import annotations

from setpoint.plans.match_reports_sql import match_date_sql, percent_sql, season_sql
from setpoint.schema import SIDE_STATS

_DATED = f"""
dated AS (SELECT *, upper(Team_1) AS h, upper(Team_2) AS a, {match_date_sql()} AS d FROM match_results),
m AS (SELECT *, {season_sql('d')} AS s FROM dated)
"""

# Counts every team's wins anew for each match day.
SEASON_TITLE_RACE_SQL = f"""
WITH {_DATED},
wins AS (
  SELECT s, d, CASE WHEN Winner = 1 THEN h ELSE a END AS Team FROM m
  WHERE d IS NOT NULL AND Winner IS NOT NULL AND (CASE WHEN Winner = 1 THEN h ELSE a END) IS NOT NULL
),
days AS (SELECT DISTINCT s, d FROM wins),
totals AS (SELECT days.s, days.d, Team, count(*) AS n FROM days JOIN wins ON wins.s = days.s AND wins.d <= days.d GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY n DESC, Team) AS place FROM totals)
SELECT s AS Season, d AS Match_Date, max(Team) FILTER (WHERE place = 1) AS Leader, max(n) AS Leader_Wins,
       max(n) - coalesce(max(n) FILTER (WHERE place = 2), 0) AS Lead
FROM placed GROUP BY s, d
"""


def _factor(name: str, kind: str) -> str:
    home, away = (percent_sql(f"{side}_{name}") if kind == "STRING" else f"CAST({side}_{name} AS DOUBLE)" for side in ("T1", "T2"))
    return f"SELECT '{name}' AS Statistic, {home} AS home, {away} AS away, Winner = 1 AS won FROM match_results"


WINNING_FACTORS_SQL = f"""
WITH f AS ({" UNION ALL ".join(_factor(name, kind) for name, kind in SIDE_STATS)}),
used AS (SELECT *, round(home - away, 12) AS lead, CAST(won AS INTEGER) AS result FROM f WHERE home IS NOT NULL AND away IS NOT NULL AND won IS NOT NULL)
SELECT n.Statistic, count(u.home) AS Matches, avg(CASE WHEN won THEN home ELSE away END) AS Winner_Avg,
       avg(CASE WHEN won THEN away ELSE home END) AS Loser_Avg,
       CASE WHEN min(lead) < max(lead) AND min(result) < max(result) THEN corr(lead, result) END AS Correlation
FROM (VALUES {", ".join(f"('{name}')" for name, _ in SIDE_STATS)}) n(Statistic) LEFT JOIN used u ON u.Statistic = n.Statistic
GROUP BY n.Statistic
"""

# Joins every single match to the opponent's rate.
OPPONENT_STRENGTH_SQL = f"""
WITH {_DATED},
used AS (SELECT * FROM m WHERE Winner IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL AND h <> a),
apps AS (
  SELECT s, h AS Team, a AS Opponent, Winner = 1 AS won FROM used UNION ALL SELECT s, a, h, Winner <> 1 FROM used
),
rates AS (SELECT s, Team, avg(CAST(won AS INTEGER)) AS rate FROM apps GROUP BY s, Team)
SELECT x.s AS Season, x.Team, count(*) AS Matches, avg(CAST(won AS INTEGER)) AS Win_Rate, avg(r.rate) AS Opponent_Win_Rate
FROM apps x JOIN rates r ON r.s IS NOT DISTINCT FROM x.s AND r.Team = x.Opponent GROUP BY x.s, x.Team
"""

SEASON_HEAD_TO_HEAD_SQL = f"""
WITH {_DATED},
apps AS (
  SELECT s, h AS A, a AS B, Winner = 1 AS a_won, Winner <> 1 AS b_won, T1_Score AS a_sets, T2_Score AS b_sets FROM m WHERE h < a
  UNION ALL SELECT s, a, h, Winner <> 1, Winner = 1, T2_Score, T1_Score FROM m WHERE a < h
)
SELECT s AS Season, A AS Team_A, B AS Team_B, count(*) AS Matches, count(*) FILTER (WHERE a_won) AS Team_A_Wins,
       count(*) FILTER (WHERE b_won) AS Team_B_Wins, CAST(coalesce(sum(a_sets), 0) AS BIGINT) AS Team_A_Sets,
       CAST(coalesce(sum(b_sets), 0) AS BIGINT) AS Team_B_Sets
FROM apps GROUP BY s, A, B
"""

TEAM_FORM_BY_MONTH_SQL = f"""
WITH {_DATED},
apps AS (
  SELECT h AS Team, d, Winner = 1 AS won FROM m WHERE d IS NOT NULL UNION ALL SELECT a, d, Winner <> 1 FROM m WHERE d IS NOT NULL
)
SELECT Team, CAST(date_trunc('month', d) AS DATE) AS Month, count(*) AS Matches, count(won) AS Decided,
       count(*) FILTER (WHERE won) AS Wins, count(*) FILTER (WHERE won) / nullif(count(won), 0) AS Win_Rate
FROM apps GROUP BY ALL
"""

_RECORD_STATS = [name for name, kind in SIDE_STATS if kind == "INT"]

SEASON_RECORDS_SQL = f"""
WITH {_DATED},
sides AS ({" UNION ALL ".join(
    f"SELECT s, d, '{name}' AS Statistic, {team} AS Team, {other} AS Opponent, {side}_{name} AS v FROM m"
    for name in _RECORD_STATS for side, team, other in (("T1", "h", "a"), ("T2", "a", "h")))}),
best AS (
  SELECT *, max(v) OVER (PARTITION BY s, Statistic) AS top FROM sides WHERE d IS NOT NULL AND Team IS NOT NULL AND v IS NOT NULL
),
held AS (
  SELECT *, row_number() OVER (PARTITION BY s, Statistic ORDER BY d, Team, Opponent NULLS LAST) AS place FROM best WHERE v = top
)
SELECT s AS Season, Statistic, max(top) AS Record, min(d) AS Match_Date, max(Team) FILTER (WHERE place = 1) AS Team,
       max(Opponent) FILTER (WHERE place = 1) AS Opponent, count(DISTINCT Team) AS Holders
FROM held GROUP BY s, Statistic
"""

CONFLICTING_MATCH_REPORTS_SQL = f"""
WITH {_DATED}
SELECT d AS Match_Date, h AS Team_1, a AS Team_2, list_sort(list_distinct(list(T1_Score || '-' || T2_Score))) AS Scores, count(*) AS Reports
FROM m WHERE d IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL
GROUP BY d, h, a HAVING count(DISTINCT T1_Score || '-' || T2_Score) >= 2
"""
