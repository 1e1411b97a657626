"""Every match-table job against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setpoint.operators import reports
from setpoint.plans import match_reports as jobs
from setpoint.plans import match_reports_sql as sql
from setpoint.schema import MATCH_SCHEMA
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

CASES = [
    (jobs.league_table, sql.LEAGUE_TABLE_SQL),
    (jobs.distinct_match_standings, sql.DISTINCT_MATCH_STANDINGS_SQL),
    (jobs.standings_preview, sql.STANDINGS_PREVIEW_SQL),
    (jobs.season_standings, sql.SEASON_STANDINGS_SQL),
    (jobs.team_standings_by_wins, sql.TEAM_STANDINGS_BY_WINS_SQL),
    (jobs.team_full_report, sql.TEAM_FULL_REPORT_SQL),
    (jobs.winner_team, sql.WINNER_TEAM_SQL),
    (jobs.team_appearances, sql.TEAM_APPEARANCES_SQL),
    (jobs.team_roster, sql.TEAM_ROSTER_SQL),
    (jobs.distinct_teams_by_side, sql.DISTINCT_TEAMS_BY_SIDE_SQL),
    (jobs.matches_home, sql.MATCHES_HOME_SQL),
    (jobs.matches_away, sql.MATCHES_AWAY_SQL),
    (jobs.matches_home_away_total, sql.MATCHES_HOME_AWAY_TOTAL_SQL),
    (jobs.matches_won, sql.MATCHES_WON_SQL),
    (jobs.sets_won_by_side, sql.SETS_WON_BY_SIDE_SQL),
    (jobs.sets_lost_by_side, sql.SETS_LOST_BY_SIDE_SQL),
    (jobs.points_won_by_side, sql.POINTS_WON_BY_SIDE_SQL),
    (jobs.points_lost_by_side, sql.POINTS_LOST_BY_SIDE_SQL),
    (jobs.set_score_distribution, sql.SET_SCORE_DISTRIBUTION_SQL),
    (jobs.matches_by_season, sql.MATCHES_BY_SEASON_SQL),
    (jobs.home_advantage_by_season, sql.HOME_ADVANTAGE_BY_SEASON_SQL),
    (jobs.home_away_win_rates, sql.HOME_AWAY_WIN_RATES_SQL),
    (jobs.five_set_share_by_team, sql.FIVE_SET_SHARE_BY_TEAM_SQL),
    (jobs.points_per_set_by_team, sql.POINTS_PER_SET_BY_TEAM_SQL),
    (jobs.team_percent_averages, sql.TEAM_PERCENT_AVERAGES_SQL),
    (jobs.team_skill_totals, sql.TEAM_SKILL_TOTALS_SQL),
    (jobs.team_active_span, sql.TEAM_ACTIVE_SPAN_SQL),
    (jobs.team_recent_form, sql.TEAM_RECENT_FORM_SQL),
    (jobs.head_to_head, sql.HEAD_TO_HEAD_SQL),
    (jobs.duplicate_match_rows, sql.DUPLICATE_MATCH_ROWS_SQL),
    (jobs.invalid_match_rows, sql.INVALID_MATCH_ROWS_SQL),
    (jobs.winner_flag_mismatch, sql.WINNER_FLAG_MISMATCH_SQL),
    (jobs.team_name_variants, sql.TEAM_NAME_VARIANTS_SQL),
    (jobs.percent_parse_failures, sql.PERCENT_PARSE_FAILURES_SQL),
    (jobs.percent_to_fraction, sql.PERCENT_TO_FRACTION_SQL),
    (jobs.clean_matches, sql.CLEAN_MATCHES_SQL),
    (jobs.total_sets, sql.TOTAL_SETS_SQL),
    (jobs.match_count, sql.MATCH_COUNT_SQL),
    (jobs.matches_by_total_sets, sql.MATCHES_BY_TOTAL_SETS_SQL),
    (jobs.matches_by_team, sql.MATCHES_BY_TEAM_SQL),
    (jobs.team_totals, sql.TEAM_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, reference):
    folder = sf_dir(sf)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck_for(folder), reference)
    assert_same_rows(got, want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_seed_left_join_totals(spark, sf):
    from setpoint.plans import feed_reports

    folder = sf_dir(sf)
    got = spark_rows(feed_reports.seed_left_join_totals(spark, folder))
    assert_same_rows(got, duck_rows(duck_for(folder), feed_reports.SEED_LEFT_JOIN_TOTALS_SQL))


def test_only_rows_that_may_repeat_each_other_are_grouped_whole(spark):
    # Made-up rows: one pair of copies, and two rows that differ only in which column is NULL.
    rows = [("1", "A", "B", 3, None), ("1", "A", "B", 3, None), ("2", "A", "B", 3, None), ("2", "A", "B", None, 3)]
    rows += [(str(n), "C", "D", 3, 0) for n in range(3, 50)]
    named = spark.createDataFrame(rows, "Date string, Team_1 string, Team_2 string, T1_Score int, T2_Score int")
    matches = named.select(*[
        (F.col(f.name) if f.name in named.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in MATCH_SCHEMA
    ])
    repeated, single = reports._split_repeated(matches)
    assert repeated.count() + single.count() == len(rows) and single.count() >= 47
    assert [(r.Date, r.Copies) for r in reports.duplicate_match_rows(matches).collect()] == [("1", 2)]
    assert reports.distinct_matches(matches).count() == len(rows) - 1
