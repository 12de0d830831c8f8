"""Parquet lake folders: declared-schema scans, run-date snapshots and quarantine."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.contracts import BRONZE_BY_TABLE
from basketlake.session import table_path


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table ``<source_dir>/<name>.parquet`` with its declared schema when one exists."""
    contract = BRONZE_BY_TABLE.get(name)
    reader = spark.read
    if contract is not None:
        reader = reader.schema(contract.schema)
    return reader.parquet(table_path(source_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType,
                 run_date: str | dt.date | None = None) -> DataFrame:
    """Read a lake table with its declared schema, optionally one run date only.

    The run-date filter is on a partition column (or pushed into the Parquet scan), so
    other dates are pruned rather than read.
    """
    df = spark.read.schema(schema).parquet(path)
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    return df


def union_snapshots(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read several snapshot folders as one table, matching columns by name.

    A column missing from a snapshot is null there; columns are cast to the declared types.
    """
    frames = []
    for path in paths:
        part = spark.read.parquet(path)
        cols = []
        for f in schema.fields:
            if f.name in part.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        frames.append(part.select(*cols))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_snapshot(df: DataFrame, path: str, run_date: str | dt.date,
                   partition_col: str = "run_date") -> None:
    """Write an uncleaned snapshot under one ISO run date, replacing only that date."""
    value = F.lit(str(run_date)).cast("date")
    (df.drop(partition_col).withColumn(partition_col, value)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a whole table, optionally partitioned."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_run_id() -> str:
    """A run id of its own for a run that names none, so that no run replaces another's rejects."""
    return uuid.uuid4().hex


def write_quarantine(rejects: DataFrame, path: str, reason: str | Column, run_id: str,
                     quarantine_ts: Column | None = None) -> int:
    """Store rejected rows with a reason, the run id and the write time.

    Rows go to the ``_run_id`` partition of ``path``; a rerun with the same run id replaces
    its own rows, so quarantine stays idempotent per run. Without rejects, nothing is written
    unless the run left some before: these give way to an empty partition. Returns the number
    of rows written. ``run_id`` may hold letters, digits and ``-_.`` only, as it names a folder.
    """
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(f"run id not usable as a folder name: {run_id!r}")
    if rejects.isEmpty():
        partition = f"{path}/_run_id={run_id}"
        if folder_exists(rejects.sparkSession, partition):
            rejects.limit(0).write.mode("overwrite").parquet(partition)
        return 0
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    written = Observation("quarantined")
    stamped = rejects.withColumns({
        "_rejection_reason": reason_col,
        "_quarantine_ts": quarantine_ts if quarantine_ts is not None else F.current_timestamp(),
        "_run_id": F.lit(run_id),
    }).observe(written, F.count(F.lit(1)).alias("n"))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_run_id").parquet(path))
    return int(written.get["n"])


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [
        T.StructField("_rejection_reason", T.StringType()),
        T.StructField("_quarantine_ts", T.TimestampType()),
        T.StructField("_run_id", T.StringType()),
    ])
    return spark.read.schema(full).parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def lake_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)
