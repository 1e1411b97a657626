"""Reference SQL (DuckDB dialect) for the export-file jobs, over a view named ``match_files``.

The SQL extracts fields left to right with one field pattern and accepts a
line when exactly 44 fields rejoin to the whole line, a different route from
the job's split-and-check, so the two cross-check each other.
"""

from __future__ import annotations

from setpoint.plans.match_reports_sql import percent_sql
from setpoint.schema import MATCH_FIELDS, MATCH_HEADER, SCALED_COLUMNS

# Each field follows a comma once the line is prefixed with one.
_EXTRACT = ',("(?:[^"]|"")*"|[^,"]*)'


def _field(i: int) -> str:
    raw = f"f[{i + 1}]"
    unquoted = f"CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    return f"nullif({unquoted}, '')"


_INT_OK = " AND ".join(
    f"(v{i} IS NULL OR (regexp_full_match(v{i}, '-?[0-9]+') AND TRY_CAST(v{i} AS INTEGER) IS NOT NULL))"
    for i, (_, kind) in enumerate(MATCH_FIELDS) if kind == "INT"
)

_CLASSIFIED = f"""
WITH heads AS (
  SELECT file_name, line = '{MATCH_HEADER}' AS header_ok FROM match_files WHERE line_no = 1
),
data AS (
  SELECT d.file_name, d.line_no, d.line, coalesce(h.header_ok, false) AS header_ok,
         regexp_extract_all(',' || d.line, '{_EXTRACT}', 1) AS f
  FROM match_files d LEFT JOIN heads h ON d.file_name = h.file_name
  WHERE d.line_no > 1 AND d.line <> ''
),
split AS (
  SELECT *, (len(f) = {len(MATCH_FIELDS)} AND array_to_string(f, ',') = line) AS shape_ok FROM data
),
vals AS (
  SELECT file_name, line_no, line, header_ok, shape_ok, {', '.join(f'{_field(i)} AS v{i}' for i in range(len(MATCH_FIELDS)))}
  FROM split
),
classified AS (
  SELECT *, CASE WHEN NOT header_ok THEN 'header' WHEN NOT shape_ok THEN 'fields'
                 WHEN NOT ({_INT_OK}) THEN 'integer' END AS reason
  FROM vals
)
"""

_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST(v{i} AS INTEGER) AS {name}" if kind == "INT" else f"v{i} AS {name}"
    for i, (name, kind) in enumerate(MATCH_FIELDS)
)

MATCH_CSV_TYPED_READ_SQL = f"{_CLASSIFIED} SELECT file_name, line_no, {_TYPED_COLUMNS} FROM classified WHERE reason IS NULL"

MATCH_CSV_QUARANTINE_SQL = f"{_CLASSIFIED} SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"

_RECORDS = f"({MATCH_CSV_TYPED_READ_SQL})"


def _fraction(name: str, kind: str) -> str:
    if kind == "STRING":
        return f"{percent_sql(name)} AS {name}"
    return f"CAST({name} AS DOUBLE) / 100 AS {name}"


def _clean_columns(upper: bool) -> str:
    out = []
    for name, kind in MATCH_FIELDS:
        if name in SCALED_COLUMNS:
            out.append(_fraction(name, kind))
        elif upper and name in ("Team_1", "Team_2"):
            out.append(f"upper({name}) AS {name}")
        else:
            out.append(name)
    return ", ".join(out)


MATCH_FRACTION_REPORT_SQL = f"SELECT {_clean_columns(False)} FROM {_RECORDS}"

CLEAN_MATCH_REPORT_SQL = f"SELECT {_clean_columns(True)} FROM {_RECORDS}"

TOTAL_SETS_REPORT_SQL = f"SELECT {_clean_columns(True)}, T1_Score + T2_Score AS Total_Sets FROM {_RECORDS}"

MATCH_COUNT_REPORT_SQL = f"SELECT count(*) AS Matches FROM {_RECORDS}"

SETS_DISTRIBUTION_EXPORT_SQL = f"SELECT T1_Score + T2_Score AS Total_Sets, count(*) AS Matches FROM {_RECORDS} GROUP BY 1"

TEAM_MATCHES_EXPORT_SQL = f"""
SELECT Team, count(*) AS Matches_Played_Total FROM (
  SELECT upper(Team_1) AS Team FROM {_RECORDS}
  UNION ALL
  SELECT upper(Team_2) FROM {_RECORDS}
) GROUP BY Team
"""

LEAGUE_TABLE_EXPORT_SQL = f"""
WITH r AS {_RECORDS},
apps AS (
  SELECT upper(Team_1) AS Team, T1_Score AS Sets_Won, T2_Score AS Sets_Lost, T1_Sum AS Points_Won, T2_Sum AS Points_Lost FROM r
  UNION ALL
  SELECT upper(Team_2), T2_Score, T1_Score, T2_Sum, T1_Sum FROM r
),
t AS (
  SELECT Team, count(*) AS Matches_Played_Total,
         CAST(coalesce(sum(Sets_Won), 0) AS BIGINT) AS Sets_Won,
         CAST(coalesce(sum(Sets_Lost), 0) AS BIGINT) AS Sets_Lost,
         CAST(coalesce(sum(Points_Won), 0) AS BIGINT) AS Points_Won,
         CAST(coalesce(sum(Points_Lost), 0) AS BIGINT) AS Points_Lost
  FROM apps GROUP BY Team
)
SELECT *, CAST(row_number() OVER (ORDER BY Matches_Played_Total DESC, Team ASC NULLS LAST) AS INTEGER) AS Rank FROM t
"""
