"""Session helpers: where jobs may write intermediate files, and a local session
for command-line use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    It is read from ``spark.checkpoint.dir``, which every session must set;
    :func:`local_session` does.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach; "
            "jobs keep intermediate tables and checkpoints there"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "eventcast", cores: str = "*", folder: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Intermediate tables go to ``folder``, or to a new temporary one.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config(CHECKPOINT_KEY, folder or tempfile.mkdtemp(prefix="eventcast-"))
        .getOrCreate()
    )
