"""File audit, winning chances and forecast features against reference SQL and small made-up tables."""

from __future__ import annotations

import pytest

from setpoint.operators.file_audit import audit_files
from setpoint.operators.match_sets import win_chance_by_set_score
from setpoint.plans import match_insights as jobs
from setpoint.plans import match_insights_sql as sql
from setpoint.schema import MATCH_HEADER
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

CASES = [
    (jobs.export_file_audit, sql.EXPORT_FILE_AUDIT_SQL),
    (jobs.win_chance_by_set_score, sql.WIN_CHANCE_BY_SET_SCORE_SQL),
    (jobs.pre_match_features, sql.PRE_MATCH_FEATURES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir(sf))), duck_rows(duck_for(sf_dir(sf)), reference))


def test_chances_leave_out_matches_with_odd_sets(spark):
    def match(name, *sets):
        return [("d", name, None, n, home, away) for n, (home, away) in enumerate(sets, 1)]

    won, lost = (25, 20), (20, 25)
    rows = match("straight", won, won, won) * 2 + match("turned", won, won, lost, lost, lost)
    rows += match("unfinished", won, won) + match("played on", won, won, won, won) + match("draw", won, won, (25, 25), won)
    rows += match("no points", won, won, (None, 25), won) + match("gap", won, won, won)[1:] + match("twice", won, won, won) + [("d", "twice", None, 3, 25, 1)]
    rows += [("d", "unnumbered", None, None, 25, 20)] + match("unnumbered", won, won, won)
    frame = spark.createDataFrame(rows, "Date string, HomeTeam string, AwayTeam string, Set_No int, T1_Points int, T2_Points int")
    got = {(r.Home_Sets, r.Away_Sets): (r.Matches, r.Home_Wins) for r in win_chance_by_set_score(frame).collect()}
    assert got == {(0, 0): (2, 1), (1, 0): (2, 1), (2, 0): (2, 1), (2, 1): (1, 0), (2, 2): (1, 0)}


def test_copies_are_told_by_text_and_line_number(spark):
    record = ",".join(["1"] * 44)
    files = {
        "b": [(1, MATCH_HEADER), (2, record), (3, "")], "a": [(1, MATCH_HEADER), (2, record), (3, "")], "c": [(1, MATCH_HEADER), (3, record), (2, "")],
        "d": [(2, record)], "e": [(1, MATCH_HEADER + " "), (2, record)], "f": [(1, MATCH_HEADER), (2, record), (3, "x")],
    }
    lines = spark.createDataFrame([(name, *line) for name, rows in files.items() for line in rows], "file_name string, line_no int, line string")
    got = {r.file_name: tuple(r)[1:] for r in audit_files(lines).collect()}
    assert got == {
        "a": (True, 1, 1, None), "b": (True, 1, 1, "a"), "c": (True, 1, 1, None), "d": (False, 1, 0, None),
        "e": (False, 1, 0, None), "f": (True, 2, 1, None),
    }
