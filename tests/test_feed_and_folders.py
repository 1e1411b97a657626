"""Feed streams drained in one run or several, and jobs on folders of CSV files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setpoint.plans import export_jobs, stream_jobs
from setpoint.schema import FEED_COLUMNS, FEED_SCHEMA
from setpoint.session import work_folder
from setpoint.sources.csv_files import read_team_table
from setpoint.sources.export_lines import read_export_lines
from setpoint.streaming.feed import FEED_CSV_OPTIONS
from tests.conftest import sf_dir, spark_rows

# Made-up results: file, arrival, match date, home and away team.
EARLY = [
    ("a.csv", "2024-01-20 10:05:00", "19.01.2024", "Alpha", "Beta"),
    ("a.csv", "2024-01-20 10:05:00", "2024-01-19", "Beta", "Gamma"),
    ("b.csv", "2024-01-20 10:40:00", "05.01.2024", "Alpha", "Gamma"),
    ("c.csv", "2024-01-20 11:10:00", "06.01.2024", "Gamma", "Alpha"),
]
LATER = [
    ("d.csv", "2024-01-20 11:59:59", "TBD", "Alpha", None),
    ("e.csv", "2024-01-20 23:30:00", "19.01.2024", "Alpha", "Beta"),
    ("e.csv", "2024-01-20 23:30:00", "01.01.2024", "Alpha", "Beta"),
]


def _deliver(spark, rows, folder):
    """Add the rows to the feed folder, as matches that the home team won 3-1 with 90 to 80 points."""
    frame = spark.createDataFrame(rows, "file_name string, arrived string, Date string, HomeTeam string, AwayTeam string")
    numbers = {"T1_Score": 3, "T2_Score": 1, "T1_Sum": 90, "T2_Sum": 80, "Winner": 1}
    frame = frame.withColumns({"received_at": F.to_timestamp("arrived"), **{c: F.lit(n) for c, n in numbers.items()}})
    frame.select(FEED_COLUMNS).coalesce(1).write.mode("append").options(**FEED_CSV_OPTIONS).csv(folder)


def _hours(df):
    return {r.hour: (r.Files, r.Rows) for r in df.select(F.hour("Window_Start").alias("hour"), "Files", "Rows").collect()}


def _days(df):
    return {str(r.Match_Date): r.Matches for r in df.collect()}


@pytest.mark.parametrize("job,read,first,last", [
    (stream_jobs.stream_hourly_arrivals, _hours, {10: (2, 3), 11: (1, 1)}, {10: (2, 3), 11: (2, 2), 23: (1, 2)}),
    (stream_jobs.stream_daily_results_watermarked, _days,
     {"2024-01-19": 2, "2024-01-06": 1}, {"2024-01-19": 3, "2024-01-06": 1}),
], ids=["hourly", "daily"])
def test_several_runs_give_what_one_run_gives(spark, job, read, first, last):
    feed, work = work_folder(spark, "test-feed"), work_folder(spark, "test-work")
    _deliver(spark, EARLY, feed)
    assert read(job(spark, feed, work)) == first
    _deliver(spark, LATER, feed)
    assert read(job(spark, feed, work)) == last
    assert read(job(spark, feed, work)) == last
    assert read(job(spark, feed)) == last


def test_hourly_arrivals_of_an_empty_feed(spark):
    feed = work_folder(spark, "test-feed")
    spark.createDataFrame([], FEED_SCHEMA).write.options(**FEED_CSV_OPTIONS).csv(feed)
    assert _hours(stream_jobs.stream_hourly_arrivals(spark, feed)) == {}


def test_running_totals_go_on_from_a_saved_table(spark):
    feed, work, saved = (work_folder(spark, f"test-{name}") for name in ("feed", "work", "saved"))
    _deliver(spark, EARLY, feed)
    running = stream_jobs.start_team_totals(spark, feed, work)
    running.processAllAvailable()
    running.stop()
    _deliver(spark, LATER, feed)
    nothing = spark.createDataFrame([], "Team string, Matches_Played_Total long, Sets_Won long, Sets_Lost long, Points_Won long, Points_Lost long")
    stream_jobs.team_stats_stream_snapshot(spark, feed, nothing, work=work, target=saved)
    table = {r.Team: r for r in read_team_table(spark, saved).collect()}
    assert {team: row.Matches_Played_Total for team, row in table.items()} == {"ALPHA": 6, "BETA": 4, "GAMMA": 3, None: 1}
    assert (table["ALPHA"].Rank, table["ALPHA"].Sets_Won, table["ALPHA"].Points_Lost) == (1, 16, 490)
    again = stream_jobs.team_stats_stream_snapshot(spark, feed, read_team_table(spark, saved))
    assert {r.Team: r.Matches_Played_Total for r in again.collect()} == {"ALPHA": 12, "BETA": 8, "GAMMA": 6, None: 2}


def test_batches_joined_to_the_saved_table(spark):
    feed, work = work_folder(spark, "test-feed"), work_folder(spark, "test-work")
    seed = spark.createDataFrame([("ALPHA", 10), ("OMEGA", 5)], "Team string, Matches_Played_Total long")
    for rows in (EARLY, LATER):
        _deliver(spark, rows, feed)
        joined = stream_jobs.stream_batch_join(spark, feed, seed, work)
    got = sorted((r.Batch_Id, r.Team, r.Matches_Played_Total, r.New_Matches_Played) for r in joined.collect())
    assert got == [(0, "ALPHA", 10, 3), (0, "OMEGA", 5, None), (1, "ALPHA", 10, 3), (1, "OMEGA", 5, None)]


def test_league_table_from_a_folder_of_split_files(spark, tmp_path):
    stored = spark.read.parquet(f"{sf_dir('sf0.001')}/match_files.parquet").select("file_name", "line_no", "line")
    files: dict[str, list[str]] = {}
    for row in stored.orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row.line)
    for number, lines in enumerate(files.values()):
        (tmp_path / f"part{number % 3}").mkdir(exist_ok=True)
        (tmp_path / f"part{number % 3}" / f"{number}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_export_lines(spark, str(tmp_path))
        assert spark_rows(lines.select("line_no", "line")) == spark_rows(stored.select("line_no", "line"))
        got = export_jobs.league_table_export(spark, "", records=export_jobs.csv_match_records(spark, str(tmp_path)))
        assert spark_rows(got) == spark_rows(export_jobs.league_table_export(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
