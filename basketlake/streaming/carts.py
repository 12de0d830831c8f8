"""Every shopper's cart, kept current from the click stream.

For each shopper and product the newest event decides. After n batches, the table of batch n holds the deciding
events of the last k batches, k being the largest power of two that divides n. So the carts are always the newest
events in a few tables (no more than n has binary digits), and an event is rewritten only about as often.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.dedup import keep_first
from basketlake.plans.lake_jobs import SILVER_CLICKSTREAM_SQL
from basketlake.sources.lake import lake_path
from basketlake.streaming.clickstream import replace_batch, read_silver_batch, run_silver_clickstream

CART_EVENTS = ["add_to_cart", "remove_from_cart", "purchase"]
DECIDING = "user_id bigint, product_id bigint, event_ts timestamp, event_id string, event_type string, session_id string"


def deciding_events(events: DataFrame) -> DataFrame:
    """The newest event of each shopper and product; of several at one time, that with the highest id."""
    return keep_first(events, ["user_id", "product_id"], [F.desc("event_ts"), F.desc("event_id")])


def tables_upto(n: int) -> Iterator[int]:
    """Numbers of the tables that together hold the first ``n`` batches."""
    while n > 0:
        yield n
        n -= n & -n


def _stored(spark: SparkSession, lake_root: str) -> DataFrame:
    return spark.read.schema(f"{DECIDING}, _upto int").parquet(lake_path(lake_root, "gold", "carts"))


def update_carts(spark: SparkSession, lake_root: str, batch: int) -> None:
    """Add the silver events of a batch. Doing it again writes the same rows to the same place."""
    n = batch + 1
    columns = [field.split()[0] for field in DECIDING.split(", ")]
    events = (read_silver_batch(spark, lake_root, batch)
              .filter(F.col("event_type").isin(CART_EVENTS) & F.col("product_id").isNotNull()).select(columns))
    merged = [table for table in tables_upto(n - 1) if table > n - (n & -n)]
    if merged:
        events = events.unionByName(_stored(spark, lake_root).filter(F.col("_upto").isin(merged)).select(columns))
    replace_batch(deciding_events(events).withColumn("_upto", F.lit(n)), lake_path(lake_root, "gold", "carts"), ["_upto"])


def run_carts(spark: SparkSession, landing_path: str, lake_root: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    """Bring the silver click events and the carts up to date with all deliveries landed so far, then stop.

    Run it again, after a stop or a failure at any point, and it goes on from the checkpoint.
    """
    spark.createDataFrame([], f"{DECIDING}, _upto int").write.mode("append").partitionBy("_upto") \
        .parquet(lake_path(lake_root, "gold", "carts"))
    run_silver_clickstream(spark, landing_path, lake_root, checkpoint, max_files_per_trigger,
                           then=lambda batch: update_carts(spark, lake_root, batch))


def read_carts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Products now in each shopper's cart, with the session and time in which they were put there."""
    stored = _stored(spark, lake_root)
    newest = stored.agg(F.max("_upto")).first()[0] or 0
    held = deciding_events(stored.filter(F.col("_upto").isin(list(tables_upto(newest)))))
    return held.filter("event_type = 'add_to_cart'").select(
        "user_id", "product_id", "session_id", F.col("event_ts").alias("added_at"))


# Expected result (DuckDB dialect, source tables as views), for tests.
CARTS_SQL = f"""
SELECT user_id, product_id, session_id, event_ts AS added_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_ts DESC, event_id DESC) AS newest
      FROM ({SILVER_CLICKSTREAM_SQL})
      WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND product_id IS NOT NULL)
WHERE newest = 1 AND event_type = 'add_to_cart'"""
