"""Shared folders for checkpoints and warehouse runs.

On a cluster every executor must see the same folder, so the location comes
from the session's ``spark.checkpoint.dir``.  Only when that is unset (a
local session, for example in tests) a fresh temporary folder is taken.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_made: list[str] = []  # run folders of this process


def _local_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh temporary folder, for sessions whose tasks run on this machine."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder that all executors share")
    return tempfile.mkdtemp(prefix=prefix)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None)
    folder = configured or _local_folder(spark, "strata-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_root(spark: SparkSession) -> str:
    """Base folder for data this library writes: the configured checkpoint
    folder, or a fresh local one when none is configured."""
    configured = spark.conf.get(_CONF, None)
    if configured:
        return configured.rstrip("/")
    ensure_checkpoint_dir(spark)
    folder = spark.conf.get("strata.local.root", None)
    if not folder:
        folder = _local_folder(spark, "strata-")
        spark.conf.set("strata.local.root", folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    folder = f"{shared_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.append(folder)
    return folder


def remove_made(spark: SparkSession, folder: str) -> bool:
    """Remove ``folder`` with all it holds, if this process made it; says whether it did."""
    if not any(folder == made or folder.startswith(f"{made}/") for made in _made):
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that several jobs use."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
