"""The stored values of a running aggregate.

Every micro-batch writes the rows that it changed to its own folder.  A
micro-batch that Spark replays after a failure overwrites that folder with the
same rows, so nothing counts twice.  After every ``every`` batches all current
rows are written to a snapshot, and readers need only that and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from setpoint.sources.folders import complete_folders, remove_folder


@dataclass
class UpdateLog:
    """The log at ``path`` of rows with the columns of ``schema``, one current row per ``key``.

    What a snapshot replaces is kept until the next snapshot, for readers that have
    already started, and then removed if this object has written it.
    """

    path: str
    key: Sequence[str]
    schema: StructType
    every: int = 50
    _written: dict[str, int] = field(default_factory=dict)  # folder -> last batch in it

    def record(self, changed: DataFrame, batch_id: int) -> None:
        """Store the changed rows of a micro-batch; serves as a ``foreachBatch`` function."""
        self._write(changed, f"{self.path}/changes/batch_id={batch_id}", batch_id)
        if (batch_id + 1) % self.every == 0:
            spark = changed.sparkSession
            self._write(self.current(spark, before=batch_id), f"{self.path}/snapshots/batch_id={batch_id}", batch_id)
            for folder, last in list(self._written.items()):
                if last < batch_id - self.every:
                    remove_folder(spark, folder)
                    del self._written[folder]

    def _write(self, rows: DataFrame, folder: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._written[folder] = batch_id

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a recorded micro-batch has changed."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/changes/batch_id={batch_id}")

    def folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The folders that hold the current rows: the newest snapshot, if any, and all later batches.

        ``before`` leaves out snapshots of that batch and later ones.
        """
        snapshots = complete_folders(spark, f"{self.path}/snapshots", "batch_id")
        newest = max((n for n in snapshots if before is None or n < before), default=-1)
        changes = complete_folders(spark, f"{self.path}/changes", "batch_id")
        later = [folder for n, folder in changes.items() if n > newest]
        return [snapshots[newest], *later] if newest >= 0 else later

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current row of every key."""
        folders = self.folders(spark, before)
        if not folders:
            return spark.createDataFrame([], self.schema)
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch_id=(\d+)/[^/]+$", 1).cast("long")
        logged = spark.read.schema(self.schema).parquet(*folders).withColumn("_batch", number)
        values = [c for c in self.schema.names if c not in self.key]
        latest = logged.groupBy(*self.key).agg(F.max_by(F.struct(*values), "_batch").alias("_latest"))
        return latest.select(*[F.col(f"_latest.{c}") if c in values else F.col(c) for c in self.schema.names])
