"""Where jobs keep the tables they store between steps.

Jobs write their stored tables and streaming checkpoints under the folder the
cluster names in ``spark.checkpoint.dir``, so every executor can reach them and
a lost executor never takes a stage's output with it. Each run takes a fresh
sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without
    either gets a private folder of its own; a cluster session without a
    shared folder is refused, since a machine-local folder would lose data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="postpulse-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system. A file system that cannot be
    reached raises, so a stored table is never taken for a missing one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"
