"""Expose lake folders as catalog tables with discovered partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   schema: T.StructType, partition_column: str) -> None:
    """Create an external Parquet table over ``path`` (if absent) and recover its partitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
              f"PARTITIONED BY ({partition_column}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{name}")


def register_tables(spark: SparkSession, database: str, folders: dict[str, tuple[str, T.StructType]],
                    partition_column: str = "run_date") -> DataFrame:
    """Register each folder and report partitions found and rows visible through the catalog."""
    reports = []
    for name, (path, schema) in folders.items():
        register_table(spark, database, name, path, schema, partition_column)
        partitions = spark.sql(f"SHOW PARTITIONS {database}.{name}").count()
        rows = spark.table(f"{database}.{name}").count()
        reports.append((name, partition_column, partitions, rows))
    return spark.createDataFrame(
        reports, "table_name string, partition_column string, partitions bigint, rows bigint")


def layer_row_report(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Row count per lake folder with status OK (rows), EMPTY (no rows) or ERR (unreadable)."""
    report = []
    for label, path in folders.items():
        try:
            n = spark.read.parquet(path).count()
            report.append((label, n, "OK" if n > 0 else "EMPTY"))
        except Exception:
            report.append((label, None, "ERR"))
    return spark.createDataFrame(report, "label string, rows bigint, status string") \
                .withColumn("rows", F.col("rows").cast("bigint"))
