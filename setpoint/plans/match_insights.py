"""Jobs that judge files, sets and teams: the audit of export files, winning chances and forecast features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.operators.file_audit import audit_files
from setpoint.operators.forecasts import pre_match_features as features
from setpoint.operators.match_sets import win_chance_by_set_score as win_chance
from setpoint.session import work_folder
from setpoint.sources.tables import load_table, match_files, match_results
from setpoint.sources.versioned_tables import replace_table


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each export file is accepted, how many of its records are usable and which file it copies."""
    return audit_files(match_files(spark, data_dir))


def win_chance_by_set_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the home side wins the match from each running set score."""
    return win_chance(load_table(spark, data_dir, "match_set_feed"))


def pre_match_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The training table for match forecasts, saved to ``target`` or a new folder."""
    return replace_table(features(match_results(spark, data_dir)), target or work_folder(spark, "forecast-features"))
