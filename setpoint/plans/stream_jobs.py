"""Streaming jobs over a folder of feed files, each drained to completion.

Every job takes the feed folder and a work folder.  The work folder holds the
checkpoint and the job's output; calling a job again with the same work
folder resumes from the checkpoint and processes only files that arrived
since.  Without a work folder a new one is taken under the session's shared
checkpoint folder.  Each job returns the final output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from setpoint.plans.export_jobs import csv_match_records, league_table_export
from setpoint.schema import FEED_SCHEMA, SET_FEED_SCHEMA
from setpoint.session import work_folder
from setpoint.sources.csv_files import read_report, read_team_table, write_report
from setpoint.sources.folders import is_complete
from setpoint.streaming import feed as S
from setpoint.streaming.confirmations import REPORT, confirmed_results
from setpoint.streaming.update_log import UpdateLog


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or work_folder(spark, name)


def _update(spark, feed_path, work, name, build, key) -> DataFrame:
    folder = _work(spark, work, name)
    updates = build(S.read_feed_stream(spark, feed_path))
    return S.run_update_job(spark, updates, key, f"{folder}/log", f"{folder}/checkpoint")


def _append(spark, feed_path, work, name, build) -> DataFrame:
    folder = _work(spark, work, name)
    rows = build(S.read_feed_stream(spark, feed_path))
    return S.run_append_job(spark, rows, f"{folder}/out", f"{folder}/checkpoint")


def stream_match_count(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Number of result rows received; 0 for an empty feed."""
    out = _update(spark, feed_path, work, "stream_match_count", S.match_count_updates, [])
    return out.agg(F.coalesce(F.max("Matches"), F.lit(0)).cast("bigint").alias("Matches"))


def stream_matches_by_total_sets(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Received matches per number of sets played."""
    out = _update(spark, feed_path, work, "stream_total_sets", S.total_sets_updates, ["Total_Sets"])
    return out.select("Total_Sets", F.col("Matches").cast("bigint").alias("Matches"))


def stream_matches_by_team(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Each team's received matches on either side."""
    out = _update(spark, feed_path, work, "stream_team_matches", S.team_match_updates, ["Team"])
    return out.select("Team", F.col("Matches_Played_Total").cast("bigint").alias("Matches_Played_Total"))


def stream_feed_dedup(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Distinct result lines with their first arrival, first file and number of copies.

    Each line's first arrival is also passed on once, as the stream runs, to the
    folder ``arrivals`` in the work folder; later repeats are dropped there.
    """
    folder = _work(spark, work, "stream_feed_dedup")
    updates = S.feed_dedup_updates(S.read_feed_stream(spark, feed_path))
    out = S.run_update_job(
        spark, updates, S.DEDUP_KEY, f"{folder}/log", f"{folder}/checkpoint",
        record=lambda log, batch, batch_id: S.pass_on_first_arrivals(log, batch, batch_id, f"{folder}/arrivals"),
    )
    return out.select(*S.DEDUP_KEY, *S.FIRST_ARRIVAL, "Copies")


def stream_points_by_set(spark: SparkSession, set_feed_path: str, work: str | None = None) -> DataFrame:
    """Points per set of each team and set number, from the feed of single sets."""
    folder = _work(spark, work, "stream_points_by_set")
    updates = S.set_point_updates(S.read_feed_stream(spark, set_feed_path, schema=SET_FEED_SCHEMA))
    return S.run_update_job(spark, updates, ["Team", "Set_No"], f"{folder}/log", f"{folder}/checkpoint")


def live_match_reports(spark: SparkSession, feed_path: str, set_feed_path: str, work: str | None = None) -> DataFrame:
    """Each match result once, with the sets reported shortly before it and whether they agree."""
    folder = _work(spark, work, "live_match_reports")
    reports = UpdateLog(f"{folder}/log", S.DEDUP_KEY, StructType.fromDDL(REPORT))

    def report(changed: DataFrame, batch_id: int) -> None:
        # The sets are taken in here, after the batch's results have been listed, so none sent before a result is missed.
        sets = S.run_append_job(
            spark, S.read_feed_stream(spark, set_feed_path, schema=SET_FEED_SCHEMA), f"{folder}/sets", f"{folder}/sets-checkpoint"
        )
        reports.record(confirmed_results(changed.where("Is_New"), sets), batch_id)

    updates = S.feed_dedup_updates(S.read_feed_stream(spark, feed_path))
    S.write_update_log(updates, reports, f"{folder}/checkpoint", record=report).awaitTermination()
    return reports.current(spark)


def stream_hourly_arrivals(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Files and result rows received per UTC hour: the closed hours emitted so far and the hour still open."""
    folder = _work(spark, work, "stream_hourly")
    closed = _append(spark, feed_path, folder, "stream_hourly", S.closed_hour_files)
    if closed.isEmpty() and S.read_feed_files(spark, feed_path).isEmpty():
        return S.hourly_arrivals(closed)
    return S.hourly_arrivals(closed.union(S.open_hour_files(spark, f"{folder}/checkpoint")))


def stream_daily_results_watermarked(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Received matches per match date, dropping results that arrive more than two weeks after the match."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    out = _update(spark, feed_path, work, "stream_daily", lambda feed: S.daily_result_updates(feed, tz), ["Match_Date"])
    return out.withColumn("Matches", F.col("Matches").cast("bigint"))


def stream_distinct_teams_by_side(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Each (Team, Side) once, appended when first seen."""
    return _append(spark, feed_path, work, "stream_team_sides", S.distinct_team_sides).select("Team", "Side")


def stream_team_roster(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Each team once, appended when first seen."""
    return _append(spark, feed_path, work, "stream_roster", S.team_names)


def stream_late_results(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Side output of results reported more than a week after the match."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return _append(spark, feed_path, work, "stream_late", lambda feed: S.late_results(feed, tz))


def stream_feed_quarantine(spark: SparkSession, feed_path: str, work: str | None = None) -> DataFrame:
    """Side output of results that cannot be a finished match between two teams."""
    return _append(spark, feed_path, work, "stream_quarantine", S.quarantined_results)


def stream_batch_join(spark: SparkSession, feed_path: str, seed: DataFrame, work: str | None = None) -> DataFrame:
    """Per micro-batch: the saved team table with that batch's team totals as New_ columns."""
    folder = _work(spark, work, "stream_batch_join")
    query = S.attach_each_batch(S.read_feed_stream(spark, feed_path), seed, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/out").withColumnRenamed("batch_id", "Batch_Id")


def start_team_totals(spark: SparkSession, feed_path: str, work: str) -> StreamingQuery:
    """Keep team totals up to date as files arrive, until the returned query is stopped.

    ``team_stats_stream_snapshot`` with the same work folder then goes on from there.
    """
    updates = S.team_total_updates(S.read_feed_stream(spark, feed_path))
    return S.write_update_log(updates, _team_log(work, updates), f"{work}/checkpoint", trigger_once=False)


def _team_log(work: str, updates: DataFrame) -> UpdateLog:
    return UpdateLog(f"{work}/log", ["Team"], updates.schema)


# -- a live league table: export files first, then the feed ------------------

def start_live_table(spark: SparkSession, exports: str, feed_path: str, work: str) -> StreamingQuery:
    """Start from the team table of the export files and keep it up to date as result files arrive.

    The first call saves that table as a CSV folder in the work folder.  Later
    calls with the same work folder find it there and go on from the checkpoint,
    whatever has happened to the export files since.  Stop the returned query to end.
    """
    if not is_complete(spark, f"{work}/start"):
        league_table_export(spark, "", target=f"{work}/start", records=csv_match_records(spark, exports))
    return start_team_totals(spark, feed_path, work)


def live_table(spark: SparkSession, work: str) -> DataFrame:
    """The league table as it stands: the saved start plus all results counted so far, ranked."""
    nothing = S.team_total_updates(spark.createDataFrame([], FEED_SCHEMA))
    return S.snapshot_table(read_team_table(spark, f"{work}/start"), _team_log(work, nothing).current(spark))


def save_live_table(spark: SparkSession, work: str, target: str) -> DataFrame:
    """Save the league table as it stands to a new CSV folder, which must not exist, and read it back."""
    write_report(live_table(spark, work), target)
    return read_team_table(spark, target)


def team_stats_stream_snapshot(
    spark: SparkSession, feed_path: str, seed: DataFrame, work: str | None = None, target: str | None = None
) -> DataFrame:
    """Keep team totals from the feed under a checkpoint, then save seed plus totals, ranked.

    ``seed`` is a saved team table, such as an earlier snapshot read by ``read_team_table``.

    The snapshot goes to ``target`` (or a new folder in the work folder) and
    fails if that folder exists; the saved snapshot is returned.
    """
    folder = _work(spark, work, "team_stats_stream")
    totals = S.run_update_job(
        spark, S.team_total_updates(S.read_feed_stream(spark, feed_path)), ["Team"],
        f"{folder}/log", f"{folder}/checkpoint",
    )
    snapshot = S.snapshot_table(seed, totals)
    target = target or work_folder(spark, "team_stats_snapshot")
    write_report(snapshot, target)
    return read_report(spark, target, snapshot.schema)
