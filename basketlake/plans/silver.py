"""Silver cleaning jobs: bronze extracts to typed, validated, one-row-per-key tables.

Each job has a pure transform (bronze DataFrame in, silver DataFrame out) that downstream
queries compose freely, and a ``run_*`` function that also writes silver, quarantines
rows with a null mandatory key and reports row counts.

Order of steps matters: orders deduplicate *before* the range check, so an order whose
preferred (newest) copy is out of range is dropped even if an older copy was valid;
basket lines are checked *before* deduplication, so a valid copy survives an invalid one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import (BRONZE_AISLES, BRONZE_DEPARTMENTS, BRONZE_ORDER_ITEMS,
                                  BRONZE_ORDERS, BRONZE_PRODUCTS, SILVER_ORDER_ITEMS,
                                  SILVER_ORDERS, SILVER_PRODUCTS)
from basketlake.functions.casting import cast_to_schema, nan_to_null
from basketlake.functions.text import normalize_label, normalize_product_name
from basketlake.operators.dedup import dedup_by_composite_key, keep_first, newest_then_rest
from basketlake.operators.filters import all_present, null_key_rejects, valid_line, valid_order_time
from basketlake.sources.lake import lake_path, new_run_id, overwrite_table, write_quarantine
from basketlake.sources.versions import Versions


def run_stamp(run_ts: dt.datetime | None) -> Column:
    """The run's processing time: fixed when given, else the query's current timestamp."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def audit_columns(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with ``_silver_ts``, the same value on all rows of the run."""
    return df.withColumn("_silver_ts", run_stamp(run_ts))


# ---------------------------------------------------------------- orders

def chosen_orders(bronze: DataFrame) -> DataFrame:
    """Per order_id the preferred bronze row (keys present), before any range check."""
    typed = cast_to_schema(bronze, BRONZE_ORDERS.schema)
    keyed = typed.filter(all_present(["order_id", "user_id"]))
    return keep_first(keyed, ["order_id"], newest_then_rest(keyed, ["order_id"]))


def to_silver_orders(chosen: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Range-check chosen rows and shape them as silver orders."""
    return chosen.filter(valid_order_time()).select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        nan_to_null(F.col("days_since_prior_order")).cast("float").alias("days_since_prior_order"),
        run_stamp(run_ts).alias("_silver_ts"),
    )


def clean_orders(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver orders: drop null keys, keep the newest copy per order, then check ranges."""
    return to_silver_orders(chosen_orders(bronze), run_ts)


# ---------------------------------------------------------------- basket lines

def clean_order_items(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver basket lines: check keys and domains first, then one line per (order, product)."""
    typed = cast_to_schema(bronze, BRONZE_ORDER_ITEMS.schema)
    valid = typed.filter(all_present(["order_id", "product_id"]) & valid_line())
    kept = dedup_by_composite_key(valid)
    return kept.select("order_id", "product_id", "add_to_cart_order", "reordered",
                       run_stamp(run_ts).alias("_silver_ts"))


# ---------------------------------------------------------------- catalog

def latest_by_id(df: DataFrame, key: str) -> DataFrame:
    """Newest snapshot row per id; ties go to the remaining columns ascending, nulls last."""
    rows = df.filter(F.col(key).isNotNull())
    return keep_first(rows, [key], newest_then_rest(rows, [key]))


def clean_dimension(df: DataFrame, key: str, label: str) -> DataFrame:
    """Newest label per id, lower-cased with outer spaces removed.

    The ids are smallints, so the result never exceeds 65,536 rows: a proven bound that
    makes it safe to broadcast.
    """
    typed = cast_to_schema(df, BRONZE_AISLES.schema if key == "aisle_id" else BRONZE_DEPARTMENTS.schema)
    latest = latest_by_id(typed, key)
    return latest.select(key, normalize_label(F.col(label)).alias(label))


def latest_products(products: DataFrame) -> DataFrame:
    """Per product the newest snapshot row that has a name."""
    typed = cast_to_schema(products, BRONZE_PRODUCTS.schema)
    named = typed.filter(F.col("product_name").isNotNull())
    return latest_by_id(named, "product_id")


def attach_labels(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Left-join aisle and department labels by id; products are never lost or repeated.

    Label tables hold one row per smallint id, so they are broadcast.
    """
    return (products
            .join(F.broadcast(aisles), "aisle_id", "left")
            .join(F.broadcast(departments), "department_id", "left"))


def clean_products(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver products: newest named row per product, clean name, labels joined, stamped."""
    latest = latest_products(products).withColumn(
        "product_name_clean", normalize_product_name(F.col("product_name")))
    enriched = attach_labels(latest,
                             clean_dimension(aisles, "aisle_id", "aisle"),
                             clean_dimension(departments, "department_id", "department"))
    return enriched.select(
        "product_id", "product_name", "aisle_id", "department_id", "product_name_clean",
        "aisle", "department", run_stamp(run_ts).alias("_silver_ts"))


# ---------------------------------------------------------------- jobs

@dataclass
class JobResult:
    """Outcome of a job: the table it published (read back) and its row report."""
    table: DataFrame
    report: dict = field(default_factory=dict)


def _read_back(spark: SparkSession, path: str, contract) -> DataFrame:
    return spark.read.schema(contract.schema).parquet(path).select(*contract.columns)


def _run_cleaning(spark: SparkSession, bronze: DataFrame, clean, table: str, contract,
                  required: list[str], lake_root: str, run_ts, run_id: str) -> JobResult:
    quarantined = write_quarantine(null_key_rejects(bronze, required),
                                   lake_path(lake_root, "quarantine", table),
                                   f"null_mandatory_key in {table}", run_id, run_stamp(run_ts))

    rows_in, rows_out = Observation(f"in_{table}"), Observation(f"out_{table}")
    silver = clean(bronze.observe(rows_in, F.count(F.lit(1)).alias("n")), run_ts)
    silver = silver.observe(rows_out, F.count(F.lit(1)).alias("n"))
    path = lake_path(lake_root, "silver", table)
    overwrite_table(silver, path, contract.partition_by)
    n_in, n_out = rows_in.get["n"], rows_out.get["n"]
    report = {"table": table, "rows_in": n_in, "rows_out": n_out,
              "dropped": n_in - n_out, "quarantined": quarantined}
    return JobResult(_read_back(spark, path, contract), report)


def run_silver_orders(spark: SparkSession, bronze: DataFrame, lake_root: str,
                      run_ts: dt.datetime | None = None, run_id: str | None = None) -> JobResult:
    """Clean bronze orders into silver (partitioned by eval_set), quarantining null keys."""
    return _run_cleaning(spark, bronze, clean_orders, "orders", SILVER_ORDERS,
                         ["order_id", "user_id"], lake_root, run_ts, run_id or new_run_id())


def run_silver_order_items(spark: SparkSession, bronze: DataFrame, table: str, lake_root: str,
                           run_ts: dt.datetime | None = None, run_id: str | None = None) -> JobResult:
    """Clean bronze basket lines (``order_products_prior`` or ``_train``) into silver."""
    return _run_cleaning(spark, bronze, clean_order_items, table, SILVER_ORDER_ITEMS,
                         ["order_id", "product_id"], lake_root, run_ts, run_id or new_run_id())


def label_coverage(enriched: DataFrame) -> DataFrame:
    """Products, and how many lack an aisle or a department label; a warning, never a failure."""
    return enriched.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("aisle").isNull()).alias("null_aisle"),
        F.count_if(F.col("department").isNull()).alias("null_department"),
    )


def run_silver_products(spark: SparkSession, products: DataFrame, aisles: DataFrame,
                        departments: DataFrame, lake_root: str,
                        run_ts: dt.datetime | None = None) -> JobResult:
    """Build silver products, write them by department_id and read them back with the contract."""
    silver = clean_products(products, aisles, departments, run_ts)
    coverage = Observation("coverage")
    silver = silver.observe(
        coverage, F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("aisle").isNull()).alias("null_aisle"),
        F.count_if(F.col("department").isNull()).alias("null_department"))
    path = lake_path(lake_root, "silver", "products")
    overwrite_table(silver, path, SILVER_PRODUCTS.partition_by)
    report = dict(coverage.get)
    report["warning"] = bool(report["null_aisle"] or report["null_department"])
    return JobResult(_read_back(spark, path, SILVER_PRODUCTS), report)


# ---------------------------------------------------------------- incremental merge

def merge_orders(state: DataFrame, extract: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge one bronze orders extract into a silver state that keeps ``run_date``.

    ``state`` holds silver order columns plus the run_date of each order's chosen row. Per order
    the newest run_date wins, and the extract on a tie. An extract row equal to the state's changes
    nothing, not even ``_silver_ts``, so a rerun is a no-op. A winner that fails the range check
    removes the order, exactly as a full rebuild would.
    """
    values = ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
              "days_since_prior_order", "run_date"]
    chosen = chosen_orders(extract).withColumns({
        "days_since_prior_order": nan_to_null(F.col("days_since_prior_order")).cast("float"),
        "_silver_ts": run_stamp(run_ts)})
    old = state.select("order_id", F.struct(*values, "_silver_ts").alias("old"))
    new = chosen.select("order_id", F.struct(*values, "_silver_ts").alias("new"))
    older = F.coalesce(F.col("new.run_date") < F.col("old.run_date"), F.col("old.run_date").isNotNull())
    same = F.struct(*[f"new.{c}" for c in values]).eqNullSafe(F.struct(*[f"old.{c}" for c in values]))
    stays = F.col("old").isNotNull() & (F.col("new").isNull() | older | same)
    winner = F.when(stays, F.col("old")).otherwise(F.col("new"))
    return (old.join(new, "order_id", "full").select("order_id", winner.alias("winner"))
            .select("order_id", "winner.*").filter(valid_order_time()))


def publish_merged_orders(versions: Versions, extract: DataFrame, quarantine_path: str, run_id: str,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge an extract into the current version of silver orders and publish the result as one step.

    Rows updated, inserted and removed appear together. Null-key rows go to quarantine under ``run_id``.
    Without a current version the extract starts the table.
    """
    spark = extract.sparkSession
    write_quarantine(null_key_rejects(extract, ["order_id", "user_id"]), quarantine_path,
                     "null_mandatory_key in orders", run_id, run_stamp(run_ts))
    current, path = versions.current(), versions.new_path()
    merged = (merge_orders(spark.read.parquet(current), extract, run_ts) if current
              else initial_order_state(extract, run_ts))
    merged.write.parquet(path)
    versions.publish(path, run_id)
    return spark.read.parquet(path)


def initial_order_state(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver orders that also keep the run_date of each order's chosen row."""
    chosen = chosen_orders(bronze)
    return chosen.filter(valid_order_time()).select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        nan_to_null(F.col("days_since_prior_order")).cast("float").alias("days_since_prior_order"),
        "run_date", run_stamp(run_ts).alias("_silver_ts"))


# ---------------------------------------------------------------- expected-result SQL
# Standalone SQL stating each cleaning result over the raw source tables, used to test
# the jobs. The run time is fixed at 2026-03-24 00:00:00 UTC.

SILVER_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY run_date DESC NULLS LAST, user_id ASC NULLS LAST, eval_set ASC NULLS LAST,
               order_number ASC NULLS LAST, order_dow ASC NULLS LAST,
               order_hour_of_day ASC NULLS LAST, days_since_prior_order ASC NULLS LAST) AS rn
  FROM basket_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       CAST(CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END AS FLOAT)
         AS days_since_prior_order,
       TIMESTAMP '2026-03-24 00:00:00' AS _silver_ts
FROM ranked
WHERE rn = 1 AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
"""


def silver_order_items_sql(table: str) -> str:
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, product_id
      ORDER BY run_date DESC NULLS LAST, add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
  FROM {table}
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND reordered IN (0, 1) AND add_to_cart_order >= 1
)
SELECT order_id, product_id, add_to_cart_order, reordered,
       TIMESTAMP '2026-03-24 00:00:00' AS _silver_ts
FROM ranked WHERE rn = 1
"""


SILVER_ORDER_ITEMS_PRIOR_SQL = silver_order_items_sql("order_products_prior")
SILVER_ORDER_ITEMS_TRAIN_SQL = silver_order_items_sql("order_products_train")

SILVER_PRODUCTS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY run_date DESC NULLS LAST, product_name ASC NULLS LAST, aisle_id ASC NULLS LAST,
               department_id ASC NULLS LAST) AS rn
  FROM products WHERE product_name IS NOT NULL AND product_id IS NOT NULL
), a AS (
  SELECT aisle_id, regexp_replace(lower(aisle), '^ +| +$', '', 'g') AS aisle,
         row_number() OVER (PARTITION BY aisle_id ORDER BY run_date DESC, aisle) AS rn
  FROM aisles
), d AS (
  SELECT department_id, regexp_replace(lower(department), '^ +| +$', '', 'g') AS department,
         row_number() OVER (PARTITION BY department_id ORDER BY run_date DESC, department) AS rn
  FROM departments
)
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id,
       regexp_replace(regexp_replace(lower(p.product_name), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'),
                      '^ +| +$', '', 'g') AS product_name_clean,
       a.aisle, d.department, TIMESTAMP '2026-03-24 00:00:00' AS _silver_ts
FROM p
LEFT JOIN a ON a.aisle_id = p.aisle_id AND a.rn = 1
LEFT JOIN d ON d.department_id = p.department_id AND d.rn = 1
WHERE p.rn = 1
"""
