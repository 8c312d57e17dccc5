"""Session settings and the shared scratch folder that jobs write into.

Jobs that must write their result (sorted files, band folders, key-value
exports) and streaming jobs that keep checkpoints need a folder every executor
can reach. The cluster names it in ``spark.checkpoint.dir``; this module reads
that setting from the session and only falls back to a private folder when the
session runs in local mode without it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins from
# runtime sizes, merges small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (running counts, join sides) lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Largest measured table that a job broadcasts to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "linecraft", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder under the session's checkpoint directory for job outputs.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a local
    session without it gets a fresh private folder, which is also registered
    as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="linecraft-checkpoints-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage "
                "that every executor can reach"
            )
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under :func:`shared_root`."""
    return f"{shared_root(spark)}/linecraft/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
