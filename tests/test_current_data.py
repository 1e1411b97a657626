"""Long chains of links, and ranked tables whose data change between two calls."""

from __future__ import annotations

from setpoint.operators.graph import connected_groups
from setpoint.plans import match_reports
from setpoint.schema import MATCH_SCHEMA
from setpoint.session import work_folder


def test_a_long_chain_is_one_group(spark):
    names = [f"T{i * 7919 % 300:03d}" for i in range(300)]
    groups = connected_groups(spark.createDataFrame(list(zip(names, names[1:])) + [("x", "x")], "a string, b string"))
    got = {tuple(r) for r in groups.collect()}
    assert got == {(name, "T000", 300) for name in names} | {("x", "x", 1)}


def test_standings_follow_the_table(spark):
    folder = work_folder(spark, "changing-table")
    for matches in (1, 3):
        rows = [{"Team_1": "A", "Team_2": "B", "Winner": 1}] * matches
        spark.createDataFrame(rows, MATCH_SCHEMA).write.mode("overwrite").parquet(f"{folder}/match_results.parquet")
        table = match_reports.league_table(spark, folder).collect()
        assert [(r.Team, r.Matches_Played_Total, r.Rank) for r in sorted(table, key=lambda r: r.Rank)] == [
            ("A", matches, 1), ("B", matches, 2)
        ]
