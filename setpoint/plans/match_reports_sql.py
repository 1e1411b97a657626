"""Reference SQL (DuckDB dialect) for the match-table jobs.

Each constant states in plain SQL what the job of the same name in
``match_reports`` returns, over a view named ``match_results``.  The tests
run both and compare the results row for row.
"""

from __future__ import annotations

from setpoint.schema import MATCH_COLUMNS, PERCENT_COLUMNS


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def percent_sql(c: str) -> str:
    """SQL for a percent text column parsed into a fraction."""
    text = f"regexp_replace({_trim(f'CAST({c} AS VARCHAR)')}, '\\s*%$', '')"
    return f"(CASE WHEN regexp_matches({text}, '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST({text} AS DOUBLE) / 100 END)"


def match_date_sql(c: str = "Date") -> str:
    """SQL for the match date parsed from its text."""
    d = _trim(c)
    return (
        f"(CASE WHEN regexp_matches({d}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}(,\\s*\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?)?$') "
        f"THEN CAST(try_strptime(substr({d}, 1, 10), '%d.%m.%Y') AS DATE) "
        f"WHEN regexp_matches({d}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END)"
    )


def season_sql(d: str) -> str:
    """SQL for the season of a date: seasons start in July."""
    return f"CAST(CASE WHEN month({d}) >= 7 THEN year({d}) ELSE year({d}) - 1 END AS INTEGER)"


FINISHED_SQL = "((T1_Score, T2_Score) IN ((3,0),(3,1),(3,2),(0,3),(1,3),(2,3)))"

APPEARANCES_SQL = """
SELECT upper(Team_1) AS Team, 'home' AS Side, T1_Score AS Sets_Won, T2_Score AS Sets_Lost,
       T1_Sum AS Points_Won, T2_Sum AS Points_Lost, (Winner = 1) AS Won
FROM {src}
UNION ALL
SELECT upper(Team_2), 'away', T2_Score, T1_Score, T2_Sum, T1_Sum, (Winner <> 1)
FROM {src}
"""

TEAM_APPEARANCES_SQL = APPEARANCES_SQL.format(src="match_results")


def _league_table(src: str) -> str:
    return f"""
WITH apps AS ({APPEARANCES_SQL.format(src=src)}),
t AS (
  SELECT Team, count(*) AS Matches_Played_Total,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost
  FROM apps GROUP BY Team
)
SELECT *, CAST(row_number() OVER (ORDER BY Matches_Played_Total DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank
FROM t
"""


LEAGUE_TABLE_SQL = _league_table("match_results")

DISTINCT_MATCH_STANDINGS_SQL = _league_table(f"(SELECT DISTINCT {', '.join(MATCH_COLUMNS)} FROM match_results)")

STANDINGS_PREVIEW_SQL = f"SELECT * FROM ({LEAGUE_TABLE_SQL}) WHERE Rank <= 20"

SEASON_STANDINGS_SQL = f"""
WITH m AS (SELECT *, {season_sql(match_date_sql())} AS Season FROM match_results),
apps AS (
  SELECT Season, upper(Team_1) AS Team, T1_Score AS Sets_Won, T2_Score AS Sets_Lost, T1_Sum AS Points_Won, T2_Sum AS Points_Lost FROM m
  UNION ALL
  SELECT Season, upper(Team_2), T2_Score, T1_Score, T2_Sum, T1_Sum FROM m
),
t AS (
  SELECT Season, Team, count(*) AS Matches_Played_Total,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost
  FROM apps GROUP BY Season, Team
)
SELECT *, CAST(row_number() OVER (PARTITION BY Season ORDER BY Matches_Played_Total DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank
FROM t
"""

TEAM_STANDINGS_BY_WINS_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL}),
t AS (
  SELECT Team, count(*) AS Matches_Played_Total,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost,
         count(*) FILTER (WHERE Won) AS Matches_Won
  FROM apps GROUP BY Team
)
SELECT *, CAST(row_number() OVER (ORDER BY Matches_Won DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank
FROM t
"""

TEAM_FULL_REPORT_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL}),
t AS (
  SELECT Team,
         count(*) FILTER (WHERE Side = 'home') AS Matches_Played_Home,
         count(*) FILTER (WHERE Side = 'away') AS Matches_Played_Away,
         count(*) AS Matches_Played_Total,
         count(*) FILTER (WHERE Won) AS Matches_Won,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost
  FROM apps GROUP BY Team
)
SELECT *,
  CAST(row_number() OVER (ORDER BY Matches_Played_Total DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank,
  CAST(row_number() OVER (ORDER BY Matches_Won DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank_By_Wins
FROM t
"""

_OTHER_COLUMNS = ", ".join(c if c not in ("Team_1", "Team_2") else f"upper({c}) AS {c}" for c in MATCH_COLUMNS)

WINNER_TEAM_SQL = f"""
SELECT {_OTHER_COLUMNS},
       CASE WHEN Winner = 1 THEN upper(Team_1) ELSE upper(Team_2) END AS Winner_Team
FROM match_results
"""

TEAM_ROSTER_SQL = "SELECT DISTINCT upper(Team_1) AS Team FROM match_results UNION SELECT DISTINCT upper(Team_2) FROM match_results"

DISTINCT_TEAMS_BY_SIDE_SQL = """
SELECT DISTINCT upper(Team_1) AS Team, 'home' AS Side FROM match_results
UNION
SELECT DISTINCT upper(Team_2), 'away' FROM match_results
"""

MATCHES_HOME_SQL = "SELECT upper(Team_1) AS Team, count(*) AS Matches_Played_Home FROM match_results GROUP BY 1"

MATCHES_AWAY_SQL = "SELECT upper(Team_2) AS Team, count(*) AS Matches_Played_Away FROM match_results GROUP BY 1"

MATCHES_HOME_AWAY_TOTAL_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL})
SELECT Team,
       count(*) FILTER (WHERE Side = 'home') AS Matches_Played_Home,
       count(*) FILTER (WHERE Side = 'away') AS Matches_Played_Away,
       count(*) AS Matches_Played_Total
FROM apps GROUP BY Team
"""

MATCHES_WON_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL})
SELECT Team, count(*) FILTER (WHERE Won) AS Matches_Won FROM apps GROUP BY Team
"""


def _side_sum(measure: str) -> str:
    return f"""
WITH apps AS ({TEAM_APPEARANCES_SQL})
SELECT Team, Side, CAST(sum({measure}) AS BIGINT) AS {measure} FROM apps GROUP BY Team, Side
"""


SETS_WON_BY_SIDE_SQL = _side_sum("Sets_Won")
SETS_LOST_BY_SIDE_SQL = _side_sum("Sets_Lost")
POINTS_WON_BY_SIDE_SQL = _side_sum("Points_Won")
POINTS_LOST_BY_SIDE_SQL = _side_sum("Points_Lost")

SET_SCORE_DISTRIBUTION_SQL = "SELECT T1_Score, T2_Score, count(*) AS Matches FROM match_results GROUP BY ALL"

MATCHES_BY_SEASON_SQL = f"""
SELECT {season_sql(match_date_sql())} AS Season, count(*) AS Matches,
       count(*) FILTER (WHERE T1_Score + T2_Score = 5) AS Five_Setters,
       count(*) FILTER (WHERE T1_Score IS NULL OR T2_Score IS NULL) AS Postponed
FROM match_results GROUP BY 1
"""

HOME_ADVANTAGE_BY_SEASON_SQL = f"""
SELECT Season, Decided, Home_Wins, CASE WHEN Decided > 0 THEN Home_Wins / Decided END AS Home_Win_Share
FROM (
  SELECT {season_sql(match_date_sql())} AS Season, count(Winner) AS Decided,
         count(*) FILTER (WHERE Winner = 1) AS Home_Wins
  FROM match_results GROUP BY 1
)
"""

HOME_AWAY_WIN_RATES_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL}),
t AS (
  SELECT Team,
         count(*) FILTER (WHERE Side = 'home' AND Won IS NOT NULL) AS Home_Decided,
         count(*) FILTER (WHERE Side = 'home' AND Won) AS Home_Wins,
         count(*) FILTER (WHERE Side = 'away' AND Won IS NOT NULL) AS Away_Decided,
         count(*) FILTER (WHERE Side = 'away' AND Won) AS Away_Wins
  FROM apps GROUP BY Team
)
SELECT Team, Home_Decided, Home_Wins, CASE WHEN Home_Decided > 0 THEN Home_Wins / Home_Decided END AS Home_Win_Rate,
       Away_Decided, Away_Wins, CASE WHEN Away_Decided > 0 THEN Away_Wins / Away_Decided END AS Away_Win_Rate
FROM t
"""

FIVE_SET_SHARE_BY_TEAM_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL}),
t AS (
  SELECT Team, count(*) FILTER (WHERE Sets_Won IS NOT NULL AND Sets_Lost IS NOT NULL) AS Scored,
         count(*) FILTER (WHERE Sets_Won + Sets_Lost = 5) AS Five_Sets
  FROM apps GROUP BY Team
)
SELECT *, CASE WHEN Scored > 0 THEN Five_Sets / Scored END AS Five_Set_Share FROM t
"""

POINTS_PER_SET_BY_TEAM_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL}),
t AS (
  SELECT Team,
         CAST(coalesce(sum(Sets_Won + Sets_Lost) FILTER (WHERE Points_Won IS NOT NULL), 0) AS BIGINT) AS Sets_Played,
         CAST(coalesce(sum(Points_Won) FILTER (WHERE Sets_Won IS NOT NULL AND Sets_Lost IS NOT NULL), 0) AS BIGINT) AS Points_Won
  FROM apps GROUP BY Team
)
SELECT *, CASE WHEN Sets_Played > 0 THEN Points_Won / Sets_Played END AS Points_Per_Set FROM t
"""

_AVG_STATS = ["Srv_Eff", "Rec_Pos", "Rec_Perf", "Att_Kill_Perc", "Att_Eff"]


def _side_select(prefix: str, team: str, stats: list[str], parse: bool) -> str:
    cols = [f"upper({team}) AS Team"]
    for s in stats:
        expr = percent_sql(f"{prefix}_{s}") if parse else f"{prefix}_{s}"
        cols.append(f"{expr} AS {s}")
    return f"SELECT {', '.join(cols)} FROM match_results"


TEAM_PERCENT_AVERAGES_SQL = f"""
WITH apps AS (
  {_side_select('T1', 'Team_1', _AVG_STATS, True)}
  UNION ALL
  {_side_select('T2', 'Team_2', _AVG_STATS, True)}
)
SELECT Team, count(*) AS Appearances, {', '.join(f'avg({s}) AS Avg_{s}' for s in _AVG_STATS)}
FROM apps GROUP BY Team
"""

_SKILLS = {"Aces": "Srv_Ace", "Serve_Errors": "Srv_Err", "Kills": "Att_Kill",
           "Attack_Errors": "Att_Err", "Attacks_Blocked": "Att_Blk", "Blocks": "Blk_Sum"}

TEAM_SKILL_TOTALS_SQL = f"""
WITH apps AS (
  {_side_select('T1', 'Team_1', list(_SKILLS.values()), False)}
  UNION ALL
  {_side_select('T2', 'Team_2', list(_SKILLS.values()), False)}
)
SELECT Team, {', '.join(f'CAST(coalesce(sum({s}), 0) AS BIGINT) AS {o}' for o, s in _SKILLS.items())}
FROM apps GROUP BY Team
"""

_DATED = f"(SELECT *, {match_date_sql()} AS Match_Date FROM match_results)"

TEAM_ACTIVE_SPAN_SQL = f"""
WITH apps AS (
  SELECT upper(Team_1) AS Team, Match_Date FROM {_DATED}
  UNION ALL
  SELECT upper(Team_2), Match_Date FROM {_DATED}
)
SELECT Team, min(Match_Date) AS First_Date, max(Match_Date) AS Last_Date,
       count(DISTINCT {season_sql('Match_Date')}) AS Seasons
FROM apps GROUP BY Team
"""

TEAM_RECENT_FORM_SQL = f"""
WITH apps AS (
  SELECT upper(Team_1) AS Team, Match_Date, (Winner = 1) AS Won FROM {_DATED}
  UNION ALL
  SELECT upper(Team_2), Match_Date, (Winner <> 1) FROM {_DATED}
),
dated AS (SELECT * FROM apps WHERE Match_Date IS NOT NULL),
last AS (SELECT Team, max(Match_Date) AS Last_Date FROM dated GROUP BY Team)
SELECT l.Team, l.Last_Date, count(*) AS Recent_Matches, count(*) FILTER (WHERE d.Won) AS Recent_Wins
FROM dated d JOIN last l ON d.Team IS NOT DISTINCT FROM l.Team
WHERE d.Match_Date >= l.Last_Date - INTERVAL 27 DAY
GROUP BY l.Team, l.Last_Date
"""

HEAD_TO_HEAD_SQL = """
WITH m AS (
  SELECT upper(Team_1) AS h, upper(Team_2) AS a, T1_Score, T2_Score, Winner FROM match_results
  WHERE Team_1 IS NOT NULL AND Team_2 IS NOT NULL AND upper(Team_1) <> upper(Team_2)
),
o AS (
  SELECT CASE WHEN h < a THEN h ELSE a END AS Team_A, CASE WHEN h < a THEN a ELSE h END AS Team_B,
         CASE WHEN h < a THEN Winner = 1 ELSE Winner <> 1 END AS a_won,
         CASE WHEN h < a THEN Winner <> 1 ELSE Winner = 1 END AS b_won,
         CASE WHEN h < a THEN T1_Score ELSE T2_Score END AS a_sets,
         CASE WHEN h < a THEN T2_Score ELSE T1_Score END AS b_sets
  FROM m
)
SELECT Team_A, Team_B, count(*) AS Matches,
       count(*) FILTER (WHERE a_won) AS Team_A_Wins, count(*) FILTER (WHERE b_won) AS Team_B_Wins,
       CAST(coalesce(sum(a_sets), 0) AS BIGINT) AS Team_A_Sets, CAST(coalesce(sum(b_sets), 0) AS BIGINT) AS Team_B_Sets
FROM o GROUP BY Team_A, Team_B
"""

_ALL = ", ".join(MATCH_COLUMNS)

DUPLICATE_MATCH_ROWS_SQL = f"SELECT {_ALL}, count(*) AS Copies FROM match_results GROUP BY ALL HAVING count(*) >= 2"

INVALID_MATCH_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
    CASE WHEN Team_1 IS NULL OR Team_2 IS NULL OR regexp_matches(Team_1, '^\\s*$') OR regexp_matches(Team_2, '^\\s*$') THEN 'team'
         WHEN upper(Team_1) = upper(Team_2) THEN 'same_team'
         WHEN NOT coalesce({FINISHED_SQL}, false) THEN 'score' END AS Reason
  FROM match_results
) WHERE Reason IS NOT NULL
"""

WINNER_FLAG_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT {_ALL}, CAST(CASE WHEN T1_Score = 3 THEN 1 ELSE 0 END AS INTEGER) AS Expected_Winner
  FROM match_results WHERE coalesce({FINISHED_SQL}, false)
) WHERE Winner IS NULL OR (Winner = 1 AND Expected_Winner = 0) OR (Winner <> 1 AND Expected_Winner = 1)
"""

TEAM_NAME_VARIANTS_SQL = """
WITH raw AS (
  SELECT Team_1 AS Raw FROM match_results WHERE Team_1 IS NOT NULL
  UNION ALL
  SELECT Team_2 FROM match_results WHERE Team_2 IS NOT NULL
)
SELECT upper(Raw) AS Team, list_sort(list(DISTINCT Raw)) AS Spellings, count(*) AS Appearances
FROM raw GROUP BY 1 HAVING count(DISTINCT Raw) >= 2
"""

PERCENT_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS Column_Name, count({c}) AS Non_Null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {percent_sql(c)} IS NULL) AS Failed FROM match_results"
    for c in PERCENT_COLUMNS
)


def _scaled(upper: bool) -> str:
    from setpoint.schema import MATCH_FIELDS, SCALED_COLUMNS

    out = []
    for name, kind in MATCH_FIELDS:
        if name in SCALED_COLUMNS:
            out.append(f"{percent_sql(name)} AS {name}" if kind == "STRING" else f"CAST({name} AS DOUBLE) / 100 AS {name}")
        elif upper and name in ("Team_1", "Team_2"):
            out.append(f"upper({name}) AS {name}")
        else:
            out.append(name)
    return ", ".join(out)


PERCENT_TO_FRACTION_SQL = f"SELECT {_scaled(False)} FROM match_results"

CLEAN_MATCHES_SQL = f"SELECT {_scaled(True)} FROM match_results"

TOTAL_SETS_SQL = "SELECT *, T1_Score + T2_Score AS Total_Sets FROM match_results"

MATCH_COUNT_SQL = "SELECT count(*) AS Matches FROM match_results"

MATCHES_BY_TOTAL_SETS_SQL = "SELECT T1_Score + T2_Score AS Total_Sets, count(*) AS Matches FROM match_results GROUP BY 1"

MATCHES_BY_TEAM_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL})
SELECT Team, count(*) AS Matches_Played_Total FROM apps GROUP BY Team
"""

TEAM_TOTALS_SQL = f"""
WITH apps AS ({TEAM_APPEARANCES_SQL})
SELECT Team, count(*) AS Matches_Played_Total,
       CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
       CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
       CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
       CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost
FROM apps GROUP BY Team
"""
