"""A small league worked out by hand, and percent parsing cases.

The league rows are made up for the test: mixed-case names, a Polish name
in two cases, and a postponed match with NULL scores.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from setpoint.functions import percent_fraction
from setpoint.operators import team_tables as TT
from setpoint.operators.reports import matches_by_total_sets, with_winner_team
from setpoint.schema import MATCH_COLUMNS, MATCH_SCHEMA

LEAGUE = [
    ("Alpha", "Beta", 3, 0, 75, 60, 1),
    ("beta", "Alpha", 3, 2, 110, 105, 1),
    ("ALPHA", "Łódź", 1, 3, 85, 98, 0),
    ("Gamma", "Beta", 3, 1, 97, 88, 1),
    ("Beta", "łódź", 0, 3, 58, 75, 0),
    ("Gamma", "Alpha", None, None, None, None, None),
]


def _league(spark):
    rows = []
    for t1, t2, s1, s2, p1, p2, w in LEAGUE:
        values = dict.fromkeys(MATCH_COLUMNS)
        values.update(Team_1=t1, Team_2=t2, T1_Score=s1, T2_Score=s2, T1_Sum=p1, T2_Sum=p2, Winner=w)
        rows.append(tuple(values[c] for c in MATCH_COLUMNS))
    return spark.createDataFrame(rows, MATCH_SCHEMA)


def test_league_table_by_hand(spark):
    got = {r.Team: tuple(r)[1:] for r in TT.league_table(_league(spark)).collect()}
    assert got == {
        "ALPHA": (4, 6, 6, 265, 268, 1),
        "BETA": (4, 4, 11, 316, 352, 2),
        "GAMMA": (2, 3, 1, 97, 88, 3),
        "ŁÓDŹ": (2, 6, 1, 173, 143, 4),
    }


def test_standings_by_wins_by_hand(spark):
    got = {r.Team: (r.Matches_Won, r.Rank) for r in TT.standings_by_wins(_league(spark)).collect()}
    assert got == {"ŁÓDŹ": (2, 1), "ALPHA": (1, 2), "BETA": (1, 3), "GAMMA": (1, 4)}


def test_total_sets_and_winner_team_by_hand(spark):
    league = _league(spark)
    dist = {r.Total_Sets: r.Matches for r in matches_by_total_sets(league).collect()}
    assert dist == {3: 2, 4: 2, 5: 1, None: 1}
    winners = [r.Winner_Team for r in with_winner_team(league).collect()]
    assert sorted(winners) == sorted(["ALPHA", "BETA", "ŁÓDŹ", "GAMMA", "ŁÓDŹ", "ALPHA"])


def test_percent_parsing_cases(spark):
    cases = [
        ("45%", 0.45), (" 45 % ", 0.45), ("45", 0.45), ("-12%", -0.12), ("37.5%", 0.375),
        ("0%", 0.0), ("", None), ("%", None), ("n/a", None), ("4%5", None), ("37,5%", None),
        ("#DIV/0!", None), ("45%%", None), (None, None),
    ]
    df = spark.createDataFrame([(text,) for text, _ in cases], "v string")
    got = [r[0] for r in df.select(percent_fraction("v")).collect()]
    for (text, want), value in zip(cases, got):
        assert value == want, (text, value, want)
    assert spark.range(1).select(percent_fraction(F.lit(45))).first()[0] == 0.45
