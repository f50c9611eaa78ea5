"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution with skew
# handling, Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints, stores, models and stream checkpoints all live
    under it, so every executor sees them and they survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder every executor can reach")


# Version of the output layout (bundles, stores, stream checkpoints). A job
# whose plan or bundle format changes bumps it, so a restarted stream never
# resumes from a checkpoint written by an incompatible plan.
LAYOUT = "layout-4"


def dataset_tag(source_dir: str) -> str:
    """Stable short name for a source folder, used to keep outputs apart."""
    norm = source_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def new_run_dir(spark: SparkSession, kind: str, source_dir: str | None = None) -> str:
    """A fresh folder for one run's outputs; nothing is ever overwritten."""
    parts = [shared_dir(spark), "churnlens", LAYOUT, kind]
    if source_dir is not None:
        parts.append(dataset_tag(source_dir))
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    parts.append(f"{stamp}-{uuid.uuid4().hex[:8]}")
    return "/".join(parts)


def kind_dir(spark: SparkSession, kind: str, source_dir: str | None = None) -> str:
    parts = [shared_dir(spark), "churnlens", LAYOUT, kind]
    if source_dir is not None:
        parts.append(dataset_tag(source_dir))
    return "/".join(parts)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` on any Hadoop file system; empty if absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
