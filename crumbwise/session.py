"""Session settings, shared scratch folders and the broadcast size check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a model- or lexicon-derived table may have to be broadcast.
# Above it the join falls back to a shuffle join.  Settable per session.
BROADCAST_MAX_ROWS_CONF = "crumbwise.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crumbwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job state that must survive the loss of an executor (stream checkpoints, staged
    tables, upsert targets) goes below it.  Raises when the session names none, since a
    machine-local default would not survive on a cluster.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/crumbwise/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table that several steps read to the checkpoint root, and read it from there."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when its known row count is within the session's limit.

    ``rows`` must be a proven bound (a count of a model or lexicon table), never an
    estimate of data that grows with the input.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))
    return F.broadcast(df) if rows <= limit else df
