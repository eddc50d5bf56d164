"""The shared working folder for checkpoints, stream state and job outputs.

On a cluster every executor must see it, so it is the folder the cluster
names in ``spark.checkpoint.dir``, or the one given to ``setCheckpointDir``.
Only a local session without either gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (created on local sessions if unset)."""
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="threadpulse-")
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, for plans that use them more than once.

    The work behind them is done once, also if executors are lost later on.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
