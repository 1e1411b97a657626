"""Results joined with the sets reported before them, against plain Python over two runs of the stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from setpoint.plans import stream_jobs
from setpoint.schema import FEED_SCHEMA, SET_FEED_SCHEMA
from setpoint.session import work_folder
from setpoint.streaming.confirmations import MATCH, RESULT, SET, confirmed_results
from setpoint.streaming.feed import FEED_CSV_OPTIONS
from tests.conftest import sf_dir


def plain_reports(results, sets):
    first, of_match = {}, {}
    for row in results:
        result = tuple(row[c] for c in MATCH + RESULT)
        first[result] = min(row["received_at"], first.get(result, row["received_at"]))
    for row in sets:
        of_match.setdefault(tuple(row[c] for c in MATCH), []).append((row["received_at"], tuple(row[c] for c in SET)))
    reports = []
    for result, at in first.items():
        near = {one for received, one in of_match.get(result[:3], []) if at - dt.timedelta(hours=3) <= received <= at}
        score = [sum(None not in (one[i], one[3 - i]) and one[i] > one[3 - i] for one in near) for i in (1, 2)]
        near = sorted(near, key=lambda one: [(n is not None, n or 0) for n in one])
        reports.append((*result, at, near, score == list(result[3:5])))
    return sorted(reports, key=str)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_reports_equal_plain_python_across_a_restart(spark, sf):
    results = spark.read.schema(FEED_SCHEMA).parquet(f"{sf_dir(sf)}/match_feed.parquet")
    sets = spark.read.schema(SET_FEED_SCHEMA).parquet(f"{sf_dir(sf)}/match_set_feed.parquet")
    cut = F.to_timestamp(F.lit("2024-01-15 00:00:00"))
    feed, set_feed, work = (work_folder(spark, f"test-{name}") for name in ("feed", "sets", "work"))
    for part in (F.col("received_at") < cut, F.col("received_at") >= cut):
        for rows, folder in ((results, feed), (sets, set_feed)):
            rows.where(part).coalesce(2).write.mode("append").options(**FEED_CSV_OPTIONS).csv(folder)
        got = stream_jobs.live_match_reports(spark, feed, set_feed, work)
    rows = [(*r[:9], [tuple(one) for one in r.Sets], r.Confirmed) for r in got.collect()]
    want = plain_reports([r.asDict() for r in results.collect()], [r.asDict() for r in sets.collect()])
    assert sorted(rows, key=str) == want
    assert 0 < sum(r[-1] for r in want) < len(want)


def test_sets_are_attached_to_stored_results_for_all_matches_at_once(spark):
    # Made-up results and sets: match A has a set at the first counted moment and one just too early.
    at = dt.datetime(2024, 1, 1, 12)
    results = spark.createDataFrame(
        [("1", "A", None, 1, 0, 25, 20, 1, at), ("1", "B", None, 1, 0, 25, 20, 1, at)],
        "Date string, HomeTeam string, AwayTeam string, T1_Score int, T2_Score int, T1_Sum int, T2_Sum int, Winner int, "
        "First_Received_At timestamp",
    )
    sets = spark.createDataFrame(
        [(at - dt.timedelta(hours=3), "1", "A", None, 1, 25, 20), (at - dt.timedelta(hours=3, microseconds=1), "1", "A", None, 2, 25, 20)],
        "received_at timestamp, Date string, HomeTeam string, AwayTeam string, Set_No int, T1_Points int, T2_Points int",
    )
    got = {r.HomeTeam: ([tuple(one) for one in r.Sets], r.Confirmed) for r in confirmed_results(results, sets).collect()}
    assert got == {"A": ([(1, 25, 20)], True), "B": ([], False)}
