"""A league table that starts from export files and follows the feed, over rows made up for these tests."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from setpoint.plans import stream_jobs
from setpoint.plans import stream_jobs_sql as sql
from setpoint.schema import FEED_COLUMNS, MATCH_COLUMNS, SET_FEED_SCHEMA
from setpoint.session import work_folder
from setpoint.sources.csv_files import read_team_table, write_report
from setpoint.streaming.feed import DEDUP_KEY, FEED_CSV_OPTIONS
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

NAMES = ['"Quoted", with a comma', " leading and trailing ", "ß and ł", '"', "a\\", "#1", "tab\there", None]


def export(folder, name, pairs):
    """An export file of matches that the home team won 3-1 with 90 to 80 points."""
    figures = {"T1_Score": 3, "T2_Score": 1, "T1_Sum": 90, "T2_Sum": 80, "Winner": 1}
    with open(folder / name, "w", newline="", encoding="utf-8") as file:
        lines = csv.writer(file, lineterminator="\n")
        lines.writerow(MATCH_COLUMNS)
        for home, away in pairs:
            row = {"Team_1": home, "Team_2": away, **figures}
            lines.writerow([row.get(c, "") if row.get(c) is not None else "" for c in MATCH_COLUMNS])


def deliver(spark, folder, file_name, pairs, arrived="2024-01-20 10:00:00"):
    """A feed file of matches that the away team won 3-0 with 75 to 50 points."""
    frame = spark.createDataFrame([(file_name, arrived, *pair) for pair in pairs], "file_name string, at string, HomeTeam string, AwayTeam string")
    figures = {"T1_Score": 0, "T2_Score": 3, "T1_Sum": 50, "T2_Sum": 75, "Winner": 0}
    frame = frame.withColumns({"received_at": F.to_timestamp("at"), "Date": F.lit("20.01.2024"), **{c: F.lit(n) for c, n in figures.items()}})
    frame.select(FEED_COLUMNS).coalesce(1).write.mode("append").options(**FEED_CSV_OPTIONS).csv(folder)


def played(table):
    return {r.Team: r.Matches_Played_Total for r in table.collect()}


def test_live_table_runs_on_and_restarts(spark, tmp_path):
    export(tmp_path, "2020.csv", [(name, "Rival") for name in NAMES])
    feed, work, target = (work_folder(spark, f"test-{name}") for name in ("feed", "work", "saved"))
    deliver(spark, feed, "a", [("Rival", NAMES[0]), (None, "new")])

    running = stream_jobs.start_live_table(spark, str(tmp_path), feed, work)
    running.processAllAvailable()
    upper = [name and name.upper().replace("ß", "SS") for name in NAMES]
    want = {name: 1 for name in upper} | {"RIVAL": 9, upper[0]: 2, None: 2, "NEW": 1}
    assert played(stream_jobs.live_table(spark, work)) == want
    deliver(spark, feed, "b", [("rival", " leading and trailing ")])
    running.processAllAvailable()
    running.stop()
    want |= {"RIVAL": 10, upper[1]: 2}
    assert played(stream_jobs.live_table(spark, work)) == want

    # A restart neither counts a file twice nor starts from changed export files.
    export(tmp_path, "2021.csv", [("Late", "Late")])
    deliver(spark, feed, "c", [("new", "new")])
    running = stream_jobs.start_live_table(spark, str(tmp_path), feed, work)
    running.processAllAvailable()
    running.stop()
    saved = stream_jobs.save_live_table(spark, work, target)
    assert played(saved) == want | {"NEW": 3}
    first = saved.where("Rank = 1").first()
    assert tuple(first) == ("RIVAL", 10, 8 + 0 + 0, 24 + 3 + 3, 8 * 80 + 50 + 50, 8 * 90 + 75 + 75, 1)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        stream_jobs.save_live_table(spark, work, target)


@pytest.mark.parametrize("name", [*NAMES, "", " ", ",", "two\nlines", "\r\n", "null"])
def test_team_names_survive_a_saved_table(spark, name):
    target = work_folder(spark, "test-names")
    table = spark.createDataFrame([(name, 1, 2, 3, 4, 5, 1)], "Team string, Matches_Played_Total long, Sets_Won long, Sets_Lost long, Points_Won long, Points_Lost long, Rank int")
    write_report(table, target)
    assert read_team_table(spark, target).collect() == table.collect()


def test_first_arrivals_are_passed_on_once(spark):
    feed, work = work_folder(spark, "test-feed"), work_folder(spark, "test-work")

    def arrivals():
        rows = spark.read.parquet(f"{work}/arrivals").collect()
        return sorted(((r.batch_id, r.HomeTeam, r.First_File) for r in rows), key=str)

    deliver(spark, feed, "b", [("A", "X"), ("A", "X"), ("B", "X")])
    deliver(spark, feed, "a", [("A", "X")])
    stream_jobs.stream_feed_dedup(spark, feed, work)
    assert arrivals() == [(0, "A", "a"), (0, "B", "b")]
    deliver(spark, feed, "c", [("A", "X"), ("C", "X"), (None, "X")])
    deliver(spark, feed, "d", [("C", "X")], arrived="2024-01-20 11:00:00")
    final = stream_jobs.stream_feed_dedup(spark, feed, work)
    assert arrivals() == [(0, "A", "a"), (0, "B", "b"), (1, "C", "c"), (1, None, "c")]
    assert {r.HomeTeam: (r.Copies, r.First_File) for r in final.collect()} == {"A": (4, "a"), "B": (1, "b"), "C": (2, "c"), None: (1, "c")}
    assert final.columns == [*DEDUP_KEY, "First_Received_At", "First_File", "Copies"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_points_by_set_equal_sql_over_two_runs(spark, sf):
    rows = spark.read.schema(SET_FEED_SCHEMA).parquet(f"{sf_dir(sf)}/match_set_feed.parquet")
    feed, work = work_folder(spark, "test-feed"), work_folder(spark, "test-work")
    for part in (F.col("Set_No") <= 2, (F.col("Set_No") > 2) | F.col("Set_No").isNull()):
        rows.where(part).coalesce(2).write.mode("append").options(**FEED_CSV_OPTIONS).csv(feed)
        got = stream_jobs.stream_points_by_set(spark, feed, work)
    con = duck_for(sf_dir(sf))
    assert_same_rows(spark_rows(got), duck_rows(con, sql.STREAM_POINTS_BY_SET_SQL))
