"""Jobs that keep the stored match table: loading it from export files and adding results from the feed.

Both replace the table as a whole; a job that fails leaves readers with the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.functions import match_date, team_key
from setpoint.operators.reports import normalize_teams, to_fractions, with_season
from setpoint.schema import FEED_COLUMNS, MATCH_COLUMNS, MATCH_FIELDS
from setpoint.session import stored, work_folder
from setpoint.sources.export_lines import classify_export_lines
from setpoint.sources.tables import match_feed, match_results
from setpoint.sources.versioned_tables import replace_table

RESULT_COLUMNS = [c for c in FEED_COLUMNS if c not in ("file_name", "received_at")]


def distinct_records(records: DataFrame) -> DataFrame:
    """Match records without repeats, cleaned, with their season, number of copies and first file.

    Records repeat each other if all 44 columns are equal before cleaning, in one file or several.
    """
    groups = records.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("Copies"), F.min("file_name").alias("First_File"))
    return normalize_teams(to_fractions(with_season(groups))).select("Season", *MATCH_COLUMNS, "Copies", "First_File")


def load_match_archive(lines: DataFrame, target: str) -> DataFrame:
    """Load the lines of export files into one match table stored by season, and return it.

    ``lines`` has file_name, line_no and line, as ``read_export_lines`` gives them.
    They are parsed once: malformed lines, and all lines of a file with a wrong
    header, go to the table ``target/quarantine`` with the reason, the other
    records to ``target/matches``.
    """
    parsed = stored(classify_export_lines(lines), "parsed-exports")
    replace_table(parsed.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"), f"{target}/quarantine")
    records = distinct_records(parsed.where("reason IS NULL"))
    # Whole seasons per file where they are small; adaptive execution splits a large one.
    return replace_table(records.hint("rebalance", "Season"), f"{target}/matches", partition_by=["Season"])


def new_results(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed's results of matches that ``matches`` lacks, as match records; equal results come once.

    A match is told by its date and both names, so results without one of these are left out.
    """
    def key(home: str, away: str) -> list:
        return [match_date("Date").alias("_day"), team_key(home).alias("_home"), team_key(away).alias("_away")]

    known = matches.select(*key("Team_1", "Team_2")).distinct()
    results = feed.select(*RESULT_COLUMNS).distinct().select("*", *key("HomeTeam", "AwayTeam")).dropna(subset=["_day", "_home", "_away"])
    missing = results.join(known, ["_day", "_home", "_away"], "left_anti").withColumnsRenamed({"HomeTeam": "Team_1", "AwayTeam": "Team_2"})
    return missing.select(*[
        F.col(name) if name in missing.columns else F.lit(None).cast(kind).alias(name) for name, kind in MATCH_FIELDS
    ])


def refresh_match_table(matches: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Write the match table with the feed's further results to ``target/matches``, and return it.

    ``matches`` can be the current version of that table: a second run then adds
    nothing.  Origin tells stored rows from new ones.  Feed rows without a match
    date or a team name go to ``target/set_aside``.
    """
    unnamed = match_date("Date").isNull() | F.col("HomeTeam").isNull() | F.col("AwayTeam").isNull()
    replace_table(feed.where(unnamed).select(*FEED_COLUMNS), f"{target}/set_aside")
    kept = matches.select(*MATCH_COLUMNS, F.lit("stored").alias("Origin"))
    return replace_table(kept.union(new_results(matches, feed).withColumn("Origin", F.lit("feed"))), f"{target}/matches")


def match_table_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The stored match table with the feed's results of matches that it lacks, written to ``target`` or a new folder."""
    target = target or work_folder(spark, "match-table")
    return refresh_match_table(match_results(spark, data_dir), match_feed(spark, data_dir), target)
