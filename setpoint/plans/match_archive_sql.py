"""Reference SQL (DuckDB dialect) for the jobs of ``match_archive``, over views of the stored tables' names."""

from __future__ import annotations

from setpoint.plans.export_jobs_sql import MATCH_CSV_TYPED_READ_SQL
from setpoint.plans.match_reports_sql import match_date_sql, percent_sql, season_sql
from setpoint.schema import MATCH_COLUMNS, MATCH_FIELDS, SCALED_COLUMNS

_ALL = ", ".join(MATCH_COLUMNS)


def _cleaned(name: str, kind: str) -> str:
    if name in ("Team_1", "Team_2"):
        return f"upper({name})"
    if name in SCALED_COLUMNS:
        return percent_sql(name) if kind == "STRING" else f"CAST({name} AS DOUBLE) / 100"
    return name


MATCH_ARCHIVE_SQL = f"""
WITH records AS ({MATCH_CSV_TYPED_READ_SQL}),
groups AS (SELECT {_ALL}, count(*) AS Copies, min(file_name) AS First_File FROM records GROUP BY {_ALL})
SELECT {season_sql(match_date_sql())} AS Season, {", ".join(f"{_cleaned(*field)} AS {field[0]}" for field in MATCH_FIELDS)}, Copies, First_File
FROM groups
"""


def _key(home: str, away: str) -> str:
    return f"{match_date_sql()} AS d, upper({home}) AS h, upper({away}) AS a"


_FEED = {"Team_1": "HomeTeam", "Team_2": "AwayTeam"}
_FEED_VALUES = ["Date", "Team_1", "Team_2", "T1_Score", "T2_Score", "T1_Sum", "T2_Sum", "Winner"]

MATCH_TABLE_REFRESH_SQL = f"""
WITH known AS (SELECT {_key('Team_1', 'Team_2')} FROM match_results),
results AS (
  SELECT DISTINCT Date, HomeTeam, AwayTeam, T1_Score, T2_Score, T1_Sum, T2_Sum, Winner, {_key('HomeTeam', 'AwayTeam')}
  FROM match_feed
)
SELECT {_ALL}, 'stored' AS Origin FROM match_results
UNION ALL
SELECT {", ".join(_FEED.get(name, name) if name in _FEED_VALUES else f"CAST(NULL AS {kind})" for name, kind in MATCH_FIELDS)}, 'feed'
FROM results r WHERE d IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.d = r.d AND k.h = r.h AND k.a = r.a)
"""
