"""The update log over many batches, replays and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setpoint.session import work_folder
from setpoint.sources.folders import complete_folders
from setpoint.streaming.update_log import UpdateLog


def batch(spark, number):
    """In batch n the running count of key n % 4 and of the NULL key rises to n."""
    return spark.createDataFrame([(number % 4, number), (None, number)], "key long, n long")


def current(log, spark):
    return {r.key: r.n for r in log.current(spark).collect()}


@pytest.fixture
def log(spark):
    return UpdateLog(work_folder(spark, "test-log"), ["key"], batch(spark, 0).schema, every=5)


def test_readers_open_a_bounded_number_of_folders(spark, log):
    assert current(log, spark) == {}
    most = 0
    for number in range(33):
        log.record(batch(spark, number), number)
        most = max(most, len(log.folders(spark)))
    assert most <= 5
    assert current(log, spark) == {0: 32, 1: 29, 2: 30, 3: 31, None: 32}
    # What snapshots have replaced is removed one snapshot later.
    assert min(complete_folders(spark, f"{log.path}/changes", "batch_id")) >= 20
    assert len(complete_folders(spark, f"{log.path}/snapshots", "batch_id")) == 2


def test_replayed_batches_and_restarts_change_nothing(spark, log):
    for number in range(10):
        log.record(batch(spark, number), number)
    want = current(log, spark)
    log.record(batch(spark, 9), 9)  # the batch that writes a snapshot
    assert current(log, spark) == want
    again = UpdateLog(log.path, ["key"], log.schema, every=5)
    again.record(batch(spark, 9), 9)
    assert current(again, spark) == want
    for number in range(10, 21):
        again.record(batch(spark, number), number)
    assert current(again, spark) == {0: 20, 1: 17, 2: 18, 3: 19, None: 20}


def test_interrupted_snapshot_is_not_read(spark, log):
    for number in range(4):
        log.record(batch(spark, number), number)
    broken = batch(spark, 4).withColumn("n", F.raise_error(F.lit("the write breaks off")).cast("long"))
    with pytest.raises(Exception, match="breaks off"):
        broken.write.parquet(f"{log.path}/snapshots/batch_id=4")
    assert current(log, spark) == {0: 0, 1: 1, 2: 2, 3: 3, None: 3}
