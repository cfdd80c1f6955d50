"""Spark session helpers shared by the jobs, streaming queries and tests."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Fits and tables submitted to Spark at once. Small ones use few tasks each, so several in flight keep
# the executors busy (as MLlib's own ``CrossValidator(parallelism=...)`` does).
PARALLELISM = 12


def build_session(app: str = "dugout", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive query execution stays on so Spark can coalesce small shuffle partitions, split
    skewed join partitions and switch joins to broadcast once a side's real size is known.
    ANSI mode stays on; the jobs use the ``try_`` functions where bad input must become NULL.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when none is configured.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be shared storage; without
    it a cluster session raises. A local session without it gets a fresh temporary folder.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="dugout-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = PARALLELISM) -> list:
    """Run independent fits or writes from driver threads; Spark schedules their jobs side by side."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
