"""Session settings and the shared folder that jobs write into.

Jobs that store tables write under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage that
every executor and the driver can reach.  Each run takes a fresh folder of
its own there, so runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a session for these jobs should carry.  AQE re-plans joins from
#: runtime sizes (broadcast only when the measured side is small, split
#: skewed partitions), and timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "vaultspark") -> SparkSession:
    """A session with the recommended settings, for running the jobs locally."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a scratch folder only in local mode when unset.

    On a cluster an unset checkpoint directory is an error: a folder on one
    machine's disk is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="vaultspark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one run of one job, under the checkpoint directory."""
    return join_path(checkpoint_root(spark), "vaultspark", f"{name}-{uuid.uuid4().hex}")


def join_path(*parts: str) -> str:
    """Join URI or path parts with ``/`` (works for ``file:``, ``s3a:`` and plain paths)."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def empty_frame(spark: SparkSession, schema) -> "DataFrame":
    """An empty DataFrame with ``schema`` that the optimizer sees as empty.

    Built as a false filter over one row, it folds to an empty local
    relation, so joins against it are pruned at planning time instead of
    running as shuffles over an empty input.
    """
    from pyspark.sql import functions as F

    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))
