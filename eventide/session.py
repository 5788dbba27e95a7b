"""Spark session set-up and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC event times, adaptive execution (runtime
# re-planning, skew-join splitting and broadcast of small sides whose size is
# measured at run time), and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(app_name: str = "eventide", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and lineage cuts go below it, so
    that any executor (and a restarted driver) can reach them.  Raises if the
    cluster names no such folder: a machine-local fallback would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def job_checkpoint(spark: SparkSession, job: str, checkpoint_dir: str | None = None) -> str:
    """The checkpoint folder of a streaming job: ``checkpoint_dir`` or ``<checkpoint root>/<job>``.

    The default is stable across runs, so a restarted job resumes from its
    own checkpoint instead of reprocessing or skipping input.
    """
    return checkpoint_dir or os.path.join(checkpoint_root(spark), job)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan consumes one intermediate result twice (a self-join of
    pre-aggregated cells, a watermark table joined back to its rows): the
    expensive steps below it then run once, and a lost executor's share is
    read back instead of recomputed.  Without a checkpoint folder the
    DataFrame is returned as it is and each consumer recomputes it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialise a summary table and mark it for broadcasting if it has few rows.

    For join sides that are expected to stay small (one row per source, hour
    or bucket).  The row count decides: beyond ``max_rows`` the table is
    returned unmarked and the join shuffles as usual.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else df
