"""Loading and refreshing the stored match table, and Spark's own reading of export files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setpoint.plans import match_archive as jobs
from setpoint.plans import match_archive_sql as sql
from setpoint.plans.export_jobs import match_csv_quarantine, match_csv_typed_read
from setpoint.schema import FEED_COLUMNS, MATCH_COLUMNS, MATCH_HEADER
from setpoint.session import work_folder
from setpoint.sources.csv_files import read_matches
from setpoint.sources.tables import match_feed, match_files, match_results
from setpoint.sources.versioned_tables import read_current, replace_table
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_archive_equals_sql_and_counts_every_record(spark, sf):
    folder, target = sf_dir(sf), work_folder(spark, "test-archive")
    archive = jobs.load_match_archive(match_files(spark, folder), target)
    assert_same_rows(spark_rows(archive), duck_rows(duck_for(folder), sql.MATCH_ARCHIVE_SQL))
    assert archive.agg(F.sum("Copies")).first()[0] == match_csv_typed_read(spark, folder).count()
    assert_same_rows(spark_rows(read_current(spark, f"{target}/quarantine")), spark_rows(match_csv_quarantine(spark, folder)))
    assert "PartitionFilters: [isnotnull(Season" in archive.where("Season = 2020")._jdf.queryExecution().toString()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refreshed_table_equals_sql_and_a_second_run_adds_nothing(spark, sf):
    folder, target = sf_dir(sf), work_folder(spark, "test-refresh")
    feed = match_feed(spark, folder)
    once = jobs.match_table_refresh(spark, folder, target)
    assert_same_rows(spark_rows(once), duck_rows(duck_for(folder), sql.MATCH_TABLE_REFRESH_SQL))
    aside = read_current(spark, f"{target}/set_aside")
    assert aside.columns == FEED_COLUMNS and 0 < aside.count() < feed.count()
    again = jobs.refresh_match_table(read_current(spark, f"{target}/matches"), feed, target)
    assert again.count() == once.count() and again.where("Origin = 'feed'").count() == 0


def test_failed_write_leaves_the_old_table(spark):
    path = work_folder(spark, "test-versions")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    old = replace_table(spark.range(100), path)
    broken = old.repartition(4).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("the write breaks off"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="breaks off"):
        replace_table(broken, path)
    assert read_current(spark, path).count() == 100
    replace_table(read_current(spark, path).where("id < 7"), path)
    assert read_current(spark, path).count() == 7


def test_refresh_adds_each_new_result_once(spark):
    # Made-up results.
    matches = match_results(spark, sf_dir("sf0.001")).limit(0)
    rows = [("01.10.2023", "a", "b", 3), ("2023-10-01", "A", "B", 3), ("01.10.2023", "a", "b", 3), ("01.10.2023", "a", "b", 2), ("TBD", "a", "b", 3), ("01.10.2023", None, "b", 3)]
    feed = spark.createDataFrame(rows, "Date string, HomeTeam string, AwayTeam string, T1_Score int").withColumns(
        {c: F.lit(None).cast("int") for c in ("T2_Score", "T1_Sum", "T2_Sum", "Winner")}
    )
    got = jobs.new_results(matches, feed)
    assert got.columns == MATCH_COLUMNS
    assert sorted((r.Date, r.Team_1, r.T1_Score) for r in got.collect()) == [("01.10.2023", "a", 2), ("01.10.2023", "a", 3), ("2023-10-01", "A", 3)]
    assert jobs.new_results(got.limit(1), feed).count() == 0


@pytest.mark.parametrize("infer", [False, True])
def test_csv_scan_keeps_quoted_names(spark, tmp_path, infer):
    record = ["01.10.2020", '"Sets, Aces ""&"" Co"', " Beta "] + ["3", "1"] + ["7"] * 38 + ["1"]
    (tmp_path / "season").mkdir()
    (tmp_path / "season" / "a.csv").write_text("\n".join([MATCH_HEADER, ",".join(record), ",".join([""] * 43 + ["0"])]), encoding="utf-8")
    got = read_matches(spark, str(tmp_path), infer=infer)
    assert got.columns == MATCH_COLUMNS
    rows = sorted((r.Team_1, r.Team_2, r.T1_Score, r.Winner) for r in got.where("Team_1 IS NOT NULL").collect())
    assert rows == [('Sets, Aces "&" Co', " Beta ", 3, 1)] and got.count() == 2


def test_csv_scan_rejects_a_reordered_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([MATCH_HEADER.replace("Team_1,Team_2", "Team_2,Team_1"), ",".join(["1"] * 44)]), encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        read_matches(spark, str(tmp_path)).collect()
