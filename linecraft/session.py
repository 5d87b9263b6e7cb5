"""Session helpers: where intermediate tables and job outputs go.

Intermediate tables are written to the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor can reach). Only a local-mode session with no such folder gets a
fresh folder of its own, because on a single machine a local folder is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local-mode session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage so that "
            "intermediate tables survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="linecraft-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job named ``name``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` once to the checkpoint folder and return the checkpointed frame.

    An eager checkpoint runs the plan once to count and again to write; persisting first makes
    the write read the computed partitions instead. The lineage of the checkpointed frame starts
    at the written files, which survive a lost executor. Spark does not carry the plan's
    partitioning over to the checkpointed frame; use :func:`pinned` for a frame that later joins
    should reuse without a shuffle.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = kept.checkpoint(eager=True)
    kept.unpersist()
    return fixed


def pinned(df, partitions: int, *cols):
    """Checkpoint ``df``, hash-partition it on ``cols`` and keep it cached.

    Joins and aggregations on ``cols`` (with ``partitions`` partitions) reuse the cached
    partitioning and move only their other side. Its lineage is the checkpoint plus one shuffle,
    so a cached block lost with an executor is rebuilt from the written files. Call
    ``unpersist()`` when the frame is no longer needed.
    """
    from pyspark import StorageLevel

    kept = cut_lineage(df).repartition(partitions, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def stored(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it as read from there.

    Cheaper than :func:`cut_lineage` for large frames: the rows are compressed, never cached, and a
    reader takes only the columns it needs.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
