"""CSV folders: reading match files with Spark's CSV reader and writing reports.

Values are written and read with surrounding white space kept, because team
names that differ only in white space are different teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from setpoint.schema import MATCH_SCHEMA, TEAM_STATS_SCHEMA

# White space is kept, and a quote inside a quoted field is doubled.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def read_matches(spark: SparkSession, path: str, infer: bool = False, **options: str) -> DataFrame:
    """Read the match CSV files with a header row in a folder and its subfolders.

    By default the declared 44-column schema is applied and each file's header
    is checked against it (a reordered header fails instead of swapping
    columns).  With ``infer`` the column types are inferred from the values,
    at the cost of an extra pass over the files.
    """
    reader = spark.read.options(header="true", recursiveFileLookup="true", **CSV_OPTIONS).options(**options)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(MATCH_SCHEMA).option("enforceSchema", "false").csv(path)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a CSV folder with a header row.

    ``mode='errorifexists'`` fails without writing when the folder exists;
    ``mode='overwrite'`` replaces it.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", "true").csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a CSV report folder written by ``write_report``, every value as it was.

    Texts can hold line breaks, so each file is read whole.  A quoted empty field
    is an empty text and an unquoted one NULL.
    """
    read = (
        spark.read.option("header", "true").options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", "\0")
        .schema(schema).csv(path)
    )
    texts = [name for name, kind in read.dtypes if kind == "string"]
    return read.withColumns({c: F.when(F.col(c) == "\0", "").otherwise(F.col(c)) for c in texts})


def read_team_table(spark: SparkSession, path: str) -> DataFrame:
    """A team table saved as a CSV report, to start the running team statistics from."""
    return read_report(spark, path, TEAM_STATS_SCHEMA)
