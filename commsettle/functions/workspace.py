"""Where a job keeps checkpoints and run outputs.

On a cluster this is the shared folder named by `spark.checkpoint.dir`.
Only a local master, where every task runs on this machine, may fall
back to a fresh private temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting the context's dir to it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        master = sc.master or ""
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="commsettle-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root (as a path or URI string)."""
    root = checkpoint_root(spark)
    return os.path.join(root, *parts) if "://" not in root else "/".join([root.rstrip("/"), *parts])


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    import uuid

    return work_dir(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
