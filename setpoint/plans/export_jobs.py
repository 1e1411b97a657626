"""Whole jobs over the raw CSV export files, held as the ``match_files`` line table.

Each job reads the export lines, keeps the valid typed records (whole files
with a wrong header and malformed lines go to the quarantine), then cleans,
aggregates and, for the export jobs, writes a CSV folder under the session's
shared work folder and returns the written report read back.  The export jobs
also take ``records`` from elsewhere, such as ``csv_match_records`` of a folder
of export files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.operators import reports as R
from setpoint.operators import team_tables as TT
from setpoint.schema import MATCH_COLUMNS
from setpoint.session import work_folder
from setpoint.sources.csv_files import read_report, write_report
from setpoint.sources.export_lines import quarantined_lines, read_export_lines, typed_match_records
from setpoint.sources.tables import match_files


def match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid typed records of the export files, without their file and line numbers."""
    return typed_match_records(match_files(spark, data_dir)).select(*MATCH_COLUMNS)


def match_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with file_name, line_no and the 44 typed columns."""
    return typed_match_records(match_files(spark, data_dir))


def match_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines with the reason: 'header', 'fields' or 'integer'."""
    return quarantined_lines(match_files(spark, data_dir))


def match_fraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed records with the twelve scaled columns as fractions."""
    return R.to_fractions(match_records(spark, data_dir))


def clean_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractions plus upper-cased team names."""
    return R.normalize_teams(R.to_fractions(match_records(spark, data_dir)))


def match_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of valid match records."""
    return R.match_count(match_records(spark, data_dir))


def total_sets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned records plus the number of sets played."""
    return R.with_total_sets(clean_match_report(spark, data_dir))


def csv_match_records(spark: SparkSession, folder: str) -> DataFrame:
    """The valid typed records of the CSV export files in a folder and its subfolders."""
    return typed_match_records(read_export_lines(spark, folder)).select(*MATCH_COLUMNS)


def _export(spark: SparkSession, report: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    write_report(report, target, mode=mode)
    return read_report(spark, target, report.schema)


def sets_distribution_export(
    spark: SparkSession, data_dir: str, target: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Matches per number of sets, written to a new CSV folder (fails if it exists)."""
    report = R.matches_by_total_sets(records or match_records(spark, data_dir))
    return _export(spark, report, target or work_folder(spark, "sets_distribution"))


def team_matches_export(
    spark: SparkSession, data_dir: str, target: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Matches per team on either side, written to a new CSV folder (fails if it exists)."""
    report = R.matches_per_team(records or match_records(spark, data_dir))
    return _export(spark, report, target or work_folder(spark, "team_matches"))


def league_table_export(
    spark: SparkSession, data_dir: str, target: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """The ranked league table from the export files, written as CSV, replacing the folder."""
    report = TT.league_table(records or match_records(spark, data_dir))
    return _export(spark, report, target or work_folder(spark, "league_table"), "overwrite")
