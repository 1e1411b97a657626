"""The season jobs against their reference SQL, and small leagues made up for these tests."""

from __future__ import annotations

import re

import pytest

from setpoint.operators import reports, seasons
from setpoint.plans import season_reports as jobs
from setpoint.plans import season_reports_sql as sql
from setpoint.schema import MATCH_DDL, MATCH_COLUMNS
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

CASES = [
    (jobs.season_title_race, sql.SEASON_TITLE_RACE_SQL),
    (jobs.winning_factors, sql.WINNING_FACTORS_SQL),
    (jobs.opponent_strength, sql.OPPONENT_STRENGTH_SQL),
    (jobs.season_head_to_head, sql.SEASON_HEAD_TO_HEAD_SQL),
    (jobs.team_form_by_month, sql.TEAM_FORM_BY_MONTH_SQL),
    (jobs.season_records, sql.SEASON_RECORDS_SQL),
    (jobs.conflicting_match_reports, sql.CONFLICTING_MATCH_REPORTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, reference):
    got = job(spark, sf_dir(sf))
    assert_same_rows(spark_rows(got), duck_rows(duck_for(sf_dir(sf)), reference))


def matches(spark, rows):
    """Rows of some columns as a match table; the other columns are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in MATCH_COLUMNS) for row in rows], MATCH_DDL)


def played(day, home, away, winner=1, **more):
    return {"Date": day, "Team_1": home, "Team_2": away, "Winner": winner, **more}


def test_title_race_ties_and_overtaking(spark):
    rows = [
        played("01.10.2020", "b", "c"), played("02.10.2020", "A", "c"), played("03.10.2020", "c", "a", 2), played("03.10.2020", "c", "a", 2),
        played("04.10.2020", "B", "c"), played("04.10.2020", "b", "c"), played("04.10.2020", "b", "c"), played("05.10.2020", "c", None, 2),
        played("TBD", "c", "a"), played("01.07.2021", "c", "a"),
    ]
    got = [tuple(r)[2:] for r in seasons.title_race(matches(spark, rows)).orderBy("Match_Date").collect()]
    assert got == [("B", 1, 1), ("A", 1, 0), ("A", 3, 2), ("B", 4, 1), ("C", 1, 1)]


def test_opponents_met_twice_count_twice(spark):
    rows = [played("01.10.2020", "a", "b"), played("02.10.2020", "a", "b"), played("03.10.2020", "c", "a"), played("04.10.2020", "a", "A")]
    got = {r.Team: (r.Matches, r.Win_Rate, r.Opponent_Win_Rate) for r in seasons.opponent_strength(matches(spark, rows)).collect()}
    assert got == {"A": (3, pytest.approx(2 / 3), pytest.approx(1 / 3)), "B": (2, 0, pytest.approx(2 / 3)), "C": (1, 1, pytest.approx(2 / 3))}


def test_statistic_that_never_varies_has_no_correlation(spark):
    rows = [played("", "a", "b", w, T1_Srv_Eff=f"{x + 1}%", T2_Srv_Eff=f"{x}%", T1_BP=x * w, T2_BP=1) for w, x in ((1, 44), (2, 45), (1, 46))]
    got = {r.Statistic: r for r in reports.winning_factors(matches(spark, rows)).collect()}
    assert len(got) == 19 and got["Srv_Eff"].Matches == 3 and got["Srv_Eff"].Correlation is None
    assert got["BP"].Correlation == pytest.approx(-0.9990, abs=1e-3) and got["Srv_Ace"].Matches == 0
    assert len(reports.winning_factors(matches(spark, [])).collect()) == 19


def test_leads_are_rounded_alike_whether_small_or_huge(spark):
    rows = [
        played("", "a", "b", w, T1_Srv_Eff=f"{x + 1}%", T2_Srv_Eff=f"{x}%", T1_Rec_Pos=f"{x}00000000%", T2_Rec_Pos="0%", T1_BP=x * 1000, T2_BP=None if x == 46 else 0)
        for w, x in ((1, 44), (2, 45), (1, 46), (None, 47), (2, 48))
    ]
    factors = reports.winning_factors(matches(spark, rows))
    got = {r.Statistic: (r.Matches, r.Correlation) for r in factors.collect()}
    assert got["Srv_Eff"] == (4, None)
    assert got["Rec_Pos"] == (4, pytest.approx(-0.5070926, abs=1e-6)) and got["BP"] == (3, pytest.approx(-0.6933752, abs=1e-6))


def test_winning_factors_are_compiled(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # An adaptive plan has no code before it runs.
    try:
        jobs.winning_factors(spark, sf_dir("sf0.001")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # The JVM only interprets longer methods.


def test_only_appearances_that_reach_a_record_are_compared_by_team(spark):
    plan = jobs.season_records(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan  # with the highest figures of each season
