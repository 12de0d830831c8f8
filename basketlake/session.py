"""Session helpers: building a tuned SparkSession and locating shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every basketlake job relies on: adaptive execution (coalescing and skew-join
# splitting at run time), UTC as the session clock, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "basketlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir``, whatever its scheme: a plain
    or ``file:`` path may be storage that every machine mounts. Only a local-mode session that
    names none (local runs and tests) gets a fresh local folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="basketlake-ckpt-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run's outputs.

    The path keeps the scheme of the shared folder, so it means the same on every machine
    whatever the default file system is.
    """
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a source table stored as ``<dir>/<name>.parquet``."""
    return os.path.join(sf_dir, f"{name}.parquet")


def materialize(df, label: str):
    """Write ``df`` as Parquet into a fresh folder below the shared folder and read it back.

    Cuts lineage like ``checkpoint()`` but stores columnar, compressed files, which is much
    cheaper for wide or large intermediate tables that are read several times.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
