"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.session import sent_if_short

ROWS_PER_TASK = 100_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds`` - 1, by the CRC-32 of its id as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def with_labels(rows: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The rows of all labelled documents, with their ``label`` in the column label.

    A document labelled more than once takes the larger label.  Missing ids and labels are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return rows.join(sent_if_short(known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))), "doc_id")


def in_few_tasks(rows: DataFrame, count: int) -> DataFrame:
    """Rows that a fit goes through many times, in tasks of about ROWS_PER_TASK rows."""
    return rows.coalesce(max(2, count // ROWS_PER_TASK))
