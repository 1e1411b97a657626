"""Column names and schemas of the match, feed and team tables.

A match record has 44 columns: the date, the two teams, the two set scores,
19 statistics per side and the Winner flag.  ``Team_1`` is the home side and
``Team_2`` the away side; ``T*_Score`` counts sets and ``T*_Sum`` counts
points.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 per-side statistics in file order, with their declared types.
SIDE_STATS: list[tuple[str, str]] = [
    ("Sum", "INT"),
    ("BP", "INT"),
    ("Ratio", "INT"),
    ("Srv_Sum", "INT"),
    ("Srv_Err", "INT"),
    ("Srv_Ace", "INT"),
    ("Srv_Eff", "STRING"),
    ("Rec_Sum", "INT"),
    ("Rec_Err", "INT"),
    ("Rec_Pos", "STRING"),
    ("Rec_Perf", "STRING"),
    ("Att_Sum", "INT"),
    ("Att_Err", "INT"),
    ("Att_Blk", "INT"),
    ("Att_Kill", "INT"),
    ("Att_Kill_Perc", "STRING"),
    ("Att_Eff", "STRING"),
    ("Blk_Sum", "INT"),
    ("Blk_As", "INT"),
]

# The declared match table: (name, SQL type) in file order.
MATCH_FIELDS: list[tuple[str, str]] = (
    [("Date", "STRING"), ("Team_1", "STRING"), ("Team_2", "STRING"),
     ("T1_Score", "INT"), ("T2_Score", "INT")]
    + [(f"T1_{name}", kind) for name, kind in SIDE_STATS]
    + [(f"T2_{name}", kind) for name, kind in SIDE_STATS]
    + [("Winner", "INT")]
)

MATCH_COLUMNS: list[str] = [name for name, _ in MATCH_FIELDS]
INT_COLUMNS: list[str] = [name for name, kind in MATCH_FIELDS if kind == "INT"]
MATCH_DDL: str = ", ".join(f"{name} {kind}" for name, kind in MATCH_FIELDS)

# The header line an export file must start with, exactly.
MATCH_HEADER: str = ",".join(MATCH_COLUMNS)

_PERCENT_STATS = ["Srv_Eff", "Rec_Pos", "Rec_Perf", "Att_Kill_Perc", "Att_Eff"]

# The ten text columns that hold percentages such as '45%'.
PERCENT_COLUMNS: list[str] = [f"T1_{s}" for s in _PERCENT_STATS] + [f"T2_{s}" for s in _PERCENT_STATS]

# The twelve columns turned into fractions: the ten percentages plus the
# attack counts, which the original analysis also divides by 100.
SCALED_COLUMNS: list[str] = (
    [f"T1_{s}" for s in _PERCENT_STATS] + ["T1_Att_Sum"]
    + [f"T2_{s}" for s in _PERCENT_STATS] + ["T2_Att_Sum"]
)

# The six set scores a finished best-of-five match can end with.
FINISHED_SCORES: list[tuple[int, int]] = [(3, 0), (3, 1), (3, 2), (0, 3), (1, 3), (2, 3)]

# Live feed of result files: file metadata plus the result columns.
FEED_FIELDS: list[tuple[str, str]] = [
    ("file_name", "STRING"), ("received_at", "TIMESTAMP"), ("Date", "STRING"),
    ("HomeTeam", "STRING"), ("AwayTeam", "STRING"),
    ("T1_Score", "INT"), ("T2_Score", "INT"), ("T1_Sum", "INT"), ("T2_Sum", "INT"),
    ("Winner", "INT"),
]
FEED_COLUMNS: list[str] = [name for name, _ in FEED_FIELDS]
FEED_DDL: str = ", ".join(f"{name} {kind}" for name, kind in FEED_FIELDS)

# Live feed of single sets.
SET_FEED_FIELDS: list[tuple[str, str]] = [
    ("file_name", "STRING"), ("received_at", "TIMESTAMP"), ("Date", "STRING"),
    ("HomeTeam", "STRING"), ("AwayTeam", "STRING"),
    ("Set_No", "INT"), ("T1_Points", "INT"), ("T2_Points", "INT"),
]

# The saved team table.
TEAM_STATS_FIELDS: list[tuple[str, str]] = [
    ("Team", "STRING"), ("Matches_Played_Total", "BIGINT"),
    ("Sets_Won", "BIGINT"), ("Sets_Lost", "BIGINT"),
    ("Points_Won", "BIGINT"), ("Points_Lost", "BIGINT"), ("Rank", "INT"),
]
TEAM_STATS_COLUMNS: list[str] = [name for name, _ in TEAM_STATS_FIELDS]
TEAM_STATS_DDL: str = ", ".join(f"{name} {kind}" for name, kind in TEAM_STATS_FIELDS)

# The four summed measures of the team table.
TEAM_MEASURES: list[str] = ["Sets_Won", "Sets_Lost", "Points_Won", "Points_Lost"]


_SPARK_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType(),
}


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """Turn (name, SQL type) pairs into a nullable StructType."""
    return T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in fields])


MATCH_SCHEMA: T.StructType = struct_type(MATCH_FIELDS)
FEED_SCHEMA: T.StructType = struct_type(FEED_FIELDS)
SET_FEED_SCHEMA: T.StructType = struct_type(SET_FEED_FIELDS)
TEAM_STATS_SCHEMA: T.StructType = struct_type(TEAM_STATS_FIELDS)
