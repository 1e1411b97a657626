"""Listing and removing folders in the file system that Spark reads from, be it local or a store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The subfolders ``name=N`` of ``path`` that Spark has finished writing, by N in rising order."""
    folder, files = _path(spark, path)
    marks = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{name}=*/_SUCCESS")) or []
    found = [mark.getPath().getParent() for mark in marks]
    return dict(sorted((int(one.getName().partition("=")[2]), one.toString()) for one in found))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has written the folder to the end."""
    folder, files = _path(spark, f"{path}/_SUCCESS")
    return files.exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    folder, files = _path(spark, path)
    files.delete(folder, True)
