"""Where jobs keep what they write: the shared folder the cluster names.

Jobs that need room for intermediate tables, models or stream checkpoints take
it from the session's ``spark.checkpoint.dir``, which on a cluster points at
shared storage every executor can reach. Only a local session without that
setting gets a fresh folder of its own, which this process remembers.
Every run takes a new, uniquely named sub-folder, so runs never collide and a
job only ever removes folders it created itself.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new folder."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on storage shared by all executors")
    return _local_root()


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tripcast-")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tripcast/{name}-{uuid.uuid4().hex[:12]}"
