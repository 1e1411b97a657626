"""Session settings and the shared work folder of a job.

Jobs that write (exports, stream checkpoints, stream sinks) put their folders
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, read
from the session.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job session should carry: adaptive execution re-plans joins and
# partition counts from run-time sizes and splits skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "setpoint",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# The folder a local session without a checkpoint setting was given, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a new temporary folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId)
    if root:
        return root.rstrip("/")
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="setpoint-")
    context.setCheckpointDir(root)
    _LOCAL_ROOTS[context.applicationId] = root
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/setpoint/{purpose}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large intermediate result as Parquet under the shared checkpoint folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no recomputation.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHORT_ROWS = 3_000_000


def sent_if_short(pairs: DataFrame) -> DataFrame:
    """Pairs of numbers to join with texts: sent to every task if there are at most SHORT_ROWS.

    Then the texts stay where they are.  Longer lists are left to Spark, which shuffles both sides.
    """
    return F.broadcast(pairs) if pairs.count() <= SHORT_ROWS else pairs
