"""Relational database sources and sinks through Spark's JDBC data source.

Reads are split into parallel ranges of a numeric key. The range bounds only divide the
work: Spark still reads rows outside them (and null keys) in the first and last ranges.
When no bounds are given they come from the table's own min and max, since hard-coded
bounds that miss the data put every row in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Min and max of the partition column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    lo, hi = row["LO"] if "LO" in row else row[0], row["HI"] if "HI" in row else row[1]
    return int(lo or 0), int(hi or 0)


def jdbc_partitioned_scan(spark: SparkSession, url: str, table: str, column: str,
                          num_partitions: int, lower: int | None = None, upper: int | None = None,
                          properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``column``; every row exactly once."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, column, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=num_partitions, properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 50_000,
                properties: dict | None = None) -> None:
    """Append rows to a database table in batched inserts."""
    (df.write.mode("append").option("batchsize", str(batch_size))
       .jdbc(url, table, properties=dict(properties or {})))


def jdbc_insert_if_absent(spark: SparkSession, df: DataFrame, url: str, table: str, key: list[str],
                          properties: dict | None = None, batch_size: int = 50_000) -> DataFrame:
    """Append the rows whose key is not yet in the database table; return what was appended.

    Assumes a single writer: the anti join and the append are not one transaction.
    """
    existing = spark.read.jdbc(url, table, properties=dict(properties or {})).select(*key)
    new = df.join(existing, key, "left_anti")
    jdbc_append(new, url, table, batch_size, properties)
    return new.select(*[F.col(c) for c in df.columns])
