"""Structured Streaming over the live feed of result files.

The feed is a folder that receives small CSV files with a header row and the
columns of ``FEED_SCHEMA``.  Every job here:

* reads the folder as a file stream with the declared schema (no inference);
* keeps its progress and state under a checkpoint folder, so a restart picks
  up new files only and never counts a file twice;
* runs with ``availableNow`` so a call processes everything present, then
  stops; the same function serves a long-running trigger.

Running aggregates (counts, totals) are written in update mode into an
``UpdateLog``, which a replayed micro-batch does not change.  Append-only
outputs (rosters, side outputs) use the Parquet file sink, which is
exactly-once with the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from setpoint.functions import match_date, total_sets, utc_date
from setpoint.operators.appearances import appearances
from setpoint.operators.ranking import rank_by_measure
from setpoint.operators.reports import invalid_reason
from setpoint.schema import FEED_COLUMNS, FEED_SCHEMA, TEAM_MEASURES
from setpoint.streaming.update_log import UpdateLog

# Feed files keep white space in values and write arrival times with microseconds.
FEED_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = FEED_SCHEMA
) -> DataFrame:
    """The feed folder as a streaming DataFrame with its declared schema, that of the match feed by default."""
    reader = (
        spark.readStream.schema(schema)
        .options(**FEED_CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files now in the feed folder as a plain DataFrame."""
    return spark.read.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS).option("recursiveFileLookup", "true").csv(path)


def _feed_appearances(feed: DataFrame, measures: bool = True) -> DataFrame:
    return appearances(feed, home_team="HomeTeam", away_team="AwayTeam", measures=measures)


# -- running aggregates through the update log -----------------------------

def write_update_log(updates: DataFrame, log: UpdateLog, checkpoint: str, trigger_once: bool = True, record=None) -> StreamingQuery:
    """Start a streaming aggregate in update mode that records each batch's changed rows in ``log``.

    ``record`` is called instead of the log's own function, if given.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(record or log.record)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_update_job(
    spark: SparkSession, updates: DataFrame, key: Sequence[str], path: str, checkpoint: str, record=None
) -> DataFrame:
    """Drain the stream through the update log at ``path`` and return the current value of every key."""
    log = UpdateLog(path, key, updates.schema)
    write_update_log(updates, log, checkpoint, record=record and (lambda batch, batch_id: record(log, batch, batch_id))).awaitTermination()
    return log.current(spark)


def run_append_job(spark: SparkSession, rows: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Drain an append-only stream into a Parquet folder and return everything written."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(sink)


# -- the stream definitions ------------------------------------------------

def match_count_updates(feed: DataFrame) -> DataFrame:
    """Running number of result rows received."""
    return feed.groupBy().agg(F.count(F.lit(1)).alias("Matches"))


def total_sets_updates(feed: DataFrame) -> DataFrame:
    """Running number of received matches per number of sets played."""
    return feed.groupBy(total_sets().alias("Total_Sets")).agg(F.count(F.lit(1)).alias("Matches"))


def team_match_updates(feed: DataFrame) -> DataFrame:
    """Running number of each team's received appearances."""
    return _feed_appearances(feed, measures=False).groupBy("Team").agg(
        F.count(F.lit(1)).alias("Matches_Played_Total")
    )


def team_total_updates(feed: DataFrame) -> DataFrame:
    """Running team totals: appearances and the four measures (NULLs add nothing)."""
    return _feed_appearances(feed).groupBy("Team").agg(
        F.count(F.lit(1)).alias("Matches_Played_Total"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TEAM_MEASURES],
    )


DEDUP_KEY = ["Date", "HomeTeam", "AwayTeam", "T1_Score", "T2_Score", "T1_Sum", "T2_Sum", "Winner"]


FIRST_ARRIVAL = ["First_Received_At", "First_File"]


def feed_dedup_updates(feed: DataFrame) -> DataFrame:
    """One row per distinct result line: first arrival, its file, the number of copies and whether it is new.

    The earliest (received_at, file_name) pair is a struct minimum, so the
    first file is the smallest name among the rows of the first arrival.  The
    current time is that of the micro-batch, also if it is replayed: a line is
    new in the batch in which all its copies so far have arrived.
    """
    first, now = F.min(F.struct("received_at", "file_name")), F.current_timestamp()
    return (
        feed.withColumn("_now", now).groupBy(*DEDUP_KEY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("Copies"), (F.min("_now") == F.max("_now")).alias("Is_New"))
        .select(
            *DEDUP_KEY,
            F.col("_first.received_at").alias("First_Received_At"),
            F.col("_first.file_name").alias("First_File"),
            "Copies", "Is_New",
        )
    )


def pass_on_first_arrivals(log: UpdateLog, changed: DataFrame, batch_id: int, target: str) -> None:
    """Record a micro-batch of ``feed_dedup_updates`` and add its new lines, without Copies, to ``target``.

    The lines go to the batch's own folder, so a replayed batch passes nothing on twice.
    """
    log.record(changed, batch_id)
    # Read back, because using the batch itself again would compute the stream's state a second time.
    recorded = log.changes(changed.sparkSession, batch_id)
    recorded.where("Is_New").select(*DEDUP_KEY, *FIRST_ARRIVAL).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def set_point_updates(sets: DataFrame) -> DataFrame:
    """Running sets and points of each team per set number, from the feed of single sets."""
    complete = sets.where(F.col("T1_Points").isNotNull() & F.col("T2_Points").isNotNull())
    points = {"Own": (F.col("T1_Points"), F.col("T2_Points")), "Other": (F.col("T2_Points"), F.col("T1_Points"))}
    sides = appearances(complete, home_team="HomeTeam", away_team="AwayTeam", measures=False, extra=points, keep=["Set_No"])
    return sides.groupBy("Team", "Set_No").agg(
        F.count(F.lit(1)).alias("Sets"), F.sum("Own").alias("Points_Won"), F.sum("Other").alias("Points_Lost")
    ).withColumn("Points_Per_Set", F.col("Points_Won") / F.col("Sets"))


def closed_hour_files(feed: DataFrame) -> DataFrame:
    """Rows received per (hour, file), for an append-only sink.

    Files arrive in the order of received_at, so the first row of a later hour
    closes an hour: its files are then emitted once and leave the state.
    """
    return (
        feed.withWatermark("received_at", "0 seconds")
        .groupBy(F.window("received_at", "1 hour").alias("w"), "file_name")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select(F.col("w.start").alias("Window_Start"), "file_name", "Rows")
    )


def open_hour_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows of ``closed_hour_files`` still to come, as the checkpoint of a stopped stream holds them."""
    state = spark.read.format("statestore").load(checkpoint)
    hour = F.col("w.start").alias("Window_Start")
    return state.select("key.*", "value.*").toDF("w", "file_name", "Rows").select(hour, "file_name", "Rows")


def hourly_arrivals(per_file: DataFrame) -> DataFrame:
    """Files and rows per hour from the per-(hour, file) counts."""
    return per_file.groupBy("Window_Start").agg(
        F.count(F.lit(1)).alias("Files"), F.sum("Rows").cast("bigint").alias("Rows")
    )


def days_late(session_time_zone: str) -> Column:
    """Days from the match to the UTC day on which its result arrived; NULL without a match date."""
    return F.datediff(utc_date("received_at", session_time_zone), match_date("Date"))


def daily_result_updates(feed: DataFrame, session_time_zone: str, days: int = 14) -> DataFrame:
    """Running matches per match date, without results that arrive more than ``days`` days after the match.

    Lateness is a property of the row, so the counts do not depend on how the
    files fall into micro-batches.  The state is one row per match date.
    """
    return (
        feed.where(days_late(session_time_zone) <= days)
        .groupBy(match_date("Date").alias("Match_Date"))
        .agg(F.count(F.lit(1)).alias("Matches"))
    )


def distinct_team_sides(feed: DataFrame) -> DataFrame:
    """Each (Team, Side) once, the first time it appears (state: one row per pair)."""
    return _feed_appearances(feed, measures=False).dropDuplicates(["Team", "Side"])


def team_names(feed: DataFrame) -> DataFrame:
    """Each team once, from either side, the first time it appears."""
    return _feed_appearances(feed, measures=False).select("Team").dropDuplicates(["Team"])


def late_results(feed: DataFrame, session_time_zone: str, days: int = 7) -> DataFrame:
    """Feed rows whose match date is more than ``days`` days before their UTC arrival day."""
    return feed.select(*FEED_COLUMNS, days_late(session_time_zone).cast("int").alias("Days_Late")).where(F.col("Days_Late") > days)


def quarantined_results(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be a finished match between two teams, with the first failed check."""
    return feed.select(*FEED_COLUMNS, invalid_reason("HomeTeam", "AwayTeam").alias("Reason")).where(
        F.col("Reason").isNotNull()
    )


# -- batch helpers for the team table --------------------------------------

def feed_team_totals(feed: DataFrame) -> DataFrame:
    """Per-team totals of a batch of feed rows, named as new figures (New_*)."""
    return team_total_updates(feed).select(
        "Team",
        F.col("Matches_Played_Total").alias("New_Matches_Played"),
        *[F.col(c).alias(f"New_{c}") for c in TEAM_MEASURES],
    )


def attach_to_seed(seed: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Every seed row with the new figures of its team (NULL when it had none).

    Teams absent from the seed are dropped.  The per-team totals are small
    (one row per team), so the join costs one row per team, never per match.
    """
    return seed.join(new_totals, on="Team", how="left")


def snapshot_table(seed: DataFrame, totals: DataFrame) -> DataFrame:
    """Seed figures plus streamed totals per team (missing side counts 0), ranked afresh."""
    measures = ["Matches_Played_Total", *TEAM_MEASURES]
    combined = seed.select("Team", *measures).unionByName(totals.select("Team", *measures))
    table = combined.groupBy("Team").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in measures]
    )
    return rank_by_measure(table, "Matches_Played_Total").select("Team", *measures, "Rank")


def attach_each_batch(feed: DataFrame, seed: DataFrame, out: str, checkpoint: str):
    """Start a stream that writes, per micro-batch, the seed with that batch's team totals.

    Each batch overwrites ``out/batch_id=N``, so a replayed batch rewrites its
    own output.  Returns the started query.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attach_to_seed(seed, feed_team_totals(batch)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
