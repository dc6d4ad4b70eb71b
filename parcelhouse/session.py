"""Session helpers: the shared checkpoint folder and materialisation."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_ROWS = 50_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a folder under its SQL warehouse
    directory. On a cluster that would be one machine's own disk, so there a
    missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared checkpoint folder and cut its lineage.

    Later plans start from the checkpoint files: they stay short, hold no
    executor memory, and survive the loss of the executors that computed
    them. Spark's context cleaner removes the files of dropped results when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df: DataFrame) -> DataFrame:
    """``materialize`` for a table of a bounded domain, which joins then send to every task.

    Spark's own estimate of such a table follows the rows it came from, so the other side of a join would be
    shuffled before the true size is known. A table of more than ``SMALL_ROWS`` rows is left to that estimate.
    """
    kept = materialize(df)
    return F.broadcast(kept) if kept.count() <= SMALL_ROWS else kept


def job_output_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
