"""Exploration summaries of orders, basket lines and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.operators.ranking import global_positions


def orders_by_eval_set(orders: DataFrame) -> DataFrame:
    """Order count per eval_set exactly as stored (null is its own group), sorted by set."""
    return orders.groupBy("eval_set").agg(F.count(F.lit(1)).alias("n")).orderBy("eval_set")


def global_reorder_rate(lines: DataFrame) -> DataFrame:
    """Number of basket lines and the share that are reorders."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.avg(F.col("reordered").cast("double")).alias("reorder_rate"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "rows",
                        F.lit(len(df.columns)).cast("int").alias("cols"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Number of shoppers per order count."""
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return per_user.groupBy("n_orders").agg(F.count(F.lit(1)).alias("users"))


def product_long_tail(lines: DataFrame) -> DataFrame:
    """Purchases per product, popularity rank and cumulative share of all purchases.

    Lines are pre-aggregated per product (map-side partial counts), then ranked with a
    distributed global ordering, so a hot product never concentrates lines in one task.
    """
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    ranked = global_positions(per_product, [F.col("purchases").desc(), F.col("product_id").asc()],
                              value="purchases")
    all_lines = ranked.agg(F.max("_cum")).first()[0]
    return ranked.select("product_id", "purchases", F.col("_pos").cast("bigint").alias("rank"),
                         (F.col("_cum") / F.lit(all_lines)).alias("cumulative_share"))


def reorder_rate_by_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, reorders and reorder rate per department label (null label is its own group).

    Lines are first reduced to one row per product, so the join with the catalog handles
    one row per product however skewed product popularity is.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("reordered") == 1, 1).otherwise(0)).alias("reorders"))
    labelled = per_product.join(products.select("product_id", "department"), "product_id", "left")
    return (labelled.groupBy("department")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("reorders").cast("bigint").alias("reorders"))
            .withColumn("reorder_rate", F.col("reorders") / F.col("lines")))


def order_time_patterns(orders: DataFrame) -> DataFrame:
    """Order count per (weekday, hour)."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("n"))


def _is_missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(name).isNull() | F.isnan(F.col(name))
    return F.col(name).isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Declared type, null count (NaN counts as null) and distinct non-null values per column."""
    aggs = []
    for f in df.schema.fields:
        present = F.when(~_is_missing(df, f.name), F.col(f.name))
        aggs += [F.count_if(_is_missing(df, f.name)).alias(f"n__{f.name}"),
                 F.count_distinct(present).alias(f"d__{f.name}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                     F.col(f"n__{f.name}").alias("nulls"),
                     F.col(f"d__{f.name}").alias("distinct_values"))
            for f in df.schema.fields]
    return wide.select(F.inline(F.array(*rows)))
