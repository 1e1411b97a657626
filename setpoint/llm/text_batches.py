"""Running a Python function over the texts of a DataFrame in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE = 256
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python about BATCH_BYTES at a time, unless the session has a limit of its own.

    By default a batch takes up to 64 MB, which Spark and Python each hold more than once per task.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    docs: DataFrame, compute: Callable[[], Callable[[list[str | None]], dict[str, pa.Array]]], added: str, keep_text: bool = False,
) -> DataFrame:
    """Replace the column text by the columns that a function computes from it.

    ``compute`` is called once per task and returns the function, which turns a
    list of texts into Arrow arrays by column name.  ``added`` declares these
    columns in order.  All other columns pass through untouched, with ``keep_text``
    text too.  A task holds about BATCH_BYTES of texts and the results of SLICE
    texts at a time.
    """
    limit_batches(docs.sparkSession)
    others = [c for c in docs.columns if keep_text or c != "text"]
    schema = StructType([docs.schema[c] for c in others] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                new = work(part.column("text").to_pylist())
                yield pa.record_batch([part.column(c) for c in others] + list(new.values()), names=others + list(new))

    return docs.mapInArrow(run, schema)
