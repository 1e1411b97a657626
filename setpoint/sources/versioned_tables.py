"""Stored tables that are replaced as a whole.

Each version is a folder ``version=N`` below the table's path.  Readers take the
newest version that was written to the end, so a job that fails on the way leaves
them with the old table.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from setpoint.sources.folders import complete_folders


def replace_table(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``table`` as the new version of the table at ``path``, then read it back.

    ``table`` may be derived from the current version.  A half-written version is overwritten.
    """
    spark = table.sparkSession
    version = max(complete_folders(spark, path, "version"), default=0) + 1
    table.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/version={version}")
    return spark.read.schema(table.schema).parquet(f"{path}/version={version}").select(*table.columns)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = complete_folders(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(versions[max(versions)])
