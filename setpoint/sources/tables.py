"""Loading the stored tables of a data folder.

Tables are Parquet folders or files named ``<table>.parquet`` inside one data
folder; Spark prunes columns and pushes filters into the scan, so a job that
reads two of the 44 match columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, for example ``match_results``."""
    return spark.read.parquet(table_path(data_dir, name))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped match table: one row per reported match, 44 columns."""
    return load_table(spark, data_dir, "match_results")


def match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw CSV export files: file_name, line_no, line."""
    return load_table(spark, data_dir, "match_files")


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result lines of the live feed with their file name and arrival time."""
    return load_table(spark, data_dir, "match_feed")


def team_stats_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved team table the running statistics start from."""
    return load_table(spark, data_dir, "team_stats_seed")
