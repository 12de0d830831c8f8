"""Row rules, deduplication, profiles, summaries and quality gates over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import (BRONZE_ORDERS, SILVER_ORDER_ITEMS, SILVER_ORDERS,
                                  SILVER_PRODUCTS)
from basketlake.operators import explore, filters, quality
from basketlake.operators.dedup import dedup_by_composite_key, dedup_by_key
from basketlake.plans.silver import (SILVER_ORDER_ITEMS_PRIOR_SQL, SILVER_ORDERS_SQL,
                                     SILVER_PRODUCTS_SQL, audit_columns, run_stamp)
from basketlake.plans.tables import LakeTables
from basketlake.session import new_work_dir
from basketlake.sources.lake import lake_path, parquet_scan, write_quarantine
from basketlake.session import table_path

SOURCE_TABLES = ["basket_orders", "order_products_prior", "order_products_train", "products",
                 "aisles", "departments", "catalog_pages", "click_events"]


def project_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.project_columns(LakeTables(spark, source_dir).orders, ["user_id", "order_id", "order_number"])


def prior_lines_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.require_not_null(LakeTables(spark, source_dir).prior, ["order_id", "product_id"])


def orders_in_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.range_filter(LakeTables(spark, source_dir).orders)


def prior_lines_valid_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.membership_filter(LakeTables(spark, source_dir).prior)


def train_lines_valid_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.minimum_filter(LakeTables(spark, source_dir).train)


def order_null_key_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.null_key_rejects(LakeTables(spark, source_dir).orders, ["order_id", "user_id"])


def orders_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_by_key(LakeTables(spark, source_dir).orders, "order_id")


def prior_lines_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_by_composite_key(LakeTables(spark, source_dir).prior)


def stamped_train_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return audit_columns(t.train, t.run_ts)


def prior_lines_of_date(spark: SparkSession, source_dir: str, run_date: str = "2026-03-16") -> DataFrame:
    """Prior basket lines of one extract, read with the declared schema."""
    from basketlake.contracts import BRONZE_ORDER_ITEMS
    return parquet_scan(spark, table_path(source_dir, "order_products_prior"), BRONZE_ORDER_ITEMS.schema, run_date)


def orders_by_eval_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.orders_by_eval_set(LakeTables(spark, source_dir).silver_orders)


def global_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.global_reorder_rate(LakeTables(spark, source_dir).silver_prior)


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.table_shapes({name: spark.read.parquet(table_path(source_dir, name))
                                 for name in SOURCE_TABLES})


def orders_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.column_profile(LakeTables(spark, source_dir).orders)


def orders_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.orders_per_user(LakeTables(spark, source_dir).silver_orders)


def product_long_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_long_tail(LakeTables(spark, source_dir).silver_prior)


def reorder_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return explore.reorder_rate_by_department(t.silver_prior, t.silver_products)


def order_time_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_time_patterns(LakeTables(spark, source_dir).silver_orders)


def prior_null_rate_gate(spark: SparkSession, source_dir: str, max_null_rate: float = 0.02) -> DataFrame:
    return quality.null_rate_gate(LakeTables(spark, source_dir).prior, max_null_rate)


def lines_to_orders_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return quality.join_cardinality(t.prior, t.orders, "order_id")


def order_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected order rows with every reason they fail cleaning, written to quarantine."""
    t = LakeTables(spark, source_dir)
    tagged = quality.tag_order_rejections(t.orders)
    _, rejected = quality.split_rejections(tagged)
    path = lake_path(new_work_dir(spark, "order-rejections"), "quarantine", "orders")
    write_quarantine(rejected, path, F.array_join("reasons", ","), "rejections", run_stamp(t.run_ts))
    return rejected.select("order_id", "user_id", "order_dow", "order_hour_of_day", "run_date", "reasons")


def orders_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.enforce_order_contract(LakeTables(spark, source_dir).orders, BRONZE_ORDERS)


def sample_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return quality.expectation_checks(t.orders, t.products, t.prior)


def layer_report(t: LakeTables, max_null_rate: float) -> DataFrame:
    """One row per check: bronze null rates, silver schemas and the silver-to-gold join ratio."""
    bronze = {"basket_orders": t.orders, "order_products_prior": t.prior, "products": t.products}
    silver_tables = {"orders": (t.silver_orders, SILVER_ORDERS.schema),
                     "order_products_prior": (t.silver_prior, SILVER_ORDER_ITEMS.schema),
                     "products": (t.silver_products, SILVER_PRODUCTS.schema)}
    return quality.quality_gate(bronze, silver_tables, t.silver_prior, t.silver_orders, max_null_rate)


def data_quality_gate(spark: SparkSession, source_dir: str, max_null_rate: float = 0.05,
                      lake_root: str | None = None, fail_run: bool = False) -> DataFrame:
    """Check every layer; write the report, and to quarantine the rows behind failed null rates.

    Then the run's outcome is written beside the report (``run_status``): failed if any check did.
    Returns the report. With ``fail_run``, any failed check ends the run with an error after that.
    Output goes to ``lake_root``, or else to a new folder below the shared one.
    """
    report = check_layers(LakeTables(spark, source_dir), lake_root or new_work_dir(spark, "quality-gate"),
                          max_null_rate)
    if fail_run:
        quality.enforce_gate(report)
    return report


def check_layers(t: LakeTables, root: str, max_null_rate: float) -> DataFrame:
    """Write the report of every layer, the rows behind failed null rates and the outcome below ``root``."""
    spark = t.spark
    layer_report(t, max_null_rate).write.mode("overwrite").parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    sources = {"basket_orders": t.orders, "order_products_prior": t.prior, "products": t.products}
    for row in report.filter(~F.col("passed") & (F.col("check_name") == "null_rate")).collect():
        table, column = row["name"].split(".", 1)
        missing = F.col(column).isNull()
        if column == "days_since_prior_order":
            missing = missing | F.isnan(column)
        write_quarantine(sources[table].filter(missing), lake_path(root, "quarantine", table),
                         f"null_rate {column}", f"quality-gate-{column}")
    failed = report.filter(~F.col("passed")).count()
    spark.createDataFrame([("failed" if failed else "passed", failed)], "status string, failed_checks bigint") \
        .write.mode("overwrite").json(f"{root}/run_status")
    return report


def catalog_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product name, aisle and department changes between catalog snapshots."""
    return quality.snapshot_changes(LakeTables(spark, source_dir).products, "product_id",
                                    ["product_name", "aisle_id", "department_id"])


def order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders re-delivered by a later extract with changed values, field by field."""
    return quality.order_corrections(LakeTables(spark, source_dir).orders)


def silver_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return LakeTables(spark, source_dir).silver_orders.select(*[f for f in SILVER_ORDERS.columns])



# ---------------------------------------------------------------- expected-result SQL
# Standalone SQL (DuckDB dialect, source tables as views) stating each result, for tests.

PROJECT_COLUMNS_SQL = "SELECT user_id, order_id, order_number FROM basket_orders"

REQUIRE_NOT_NULL_SQL = """
SELECT * FROM order_products_prior WHERE order_id IS NOT NULL AND product_id IS NOT NULL"""

RANGE_FILTER_SQL = """
SELECT * FROM basket_orders WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23"""

MEMBERSHIP_FILTER_SQL = "SELECT * FROM order_products_prior WHERE reordered IN (0, 1)"

MINIMUM_FILTER_SQL = "SELECT * FROM order_products_train WHERE add_to_cart_order >= 1"

NULL_KEY_REJECTS_SQL = "SELECT * FROM basket_orders WHERE order_id IS NULL OR user_id IS NULL"

DEDUP_BY_KEY_SQL = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, run_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY run_date DESC NULLS LAST, user_id ASC NULLS LAST, eval_set ASC NULLS LAST,
                 order_number ASC NULLS LAST, order_dow ASC NULLS LAST,
                 order_hour_of_day ASC NULLS LAST, days_since_prior_order ASC NULLS LAST) AS rn
      FROM basket_orders WHERE order_id IS NOT NULL)
WHERE rn = 1"""

DEDUP_BY_COMPOSITE_KEY_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, run_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY run_date DESC NULLS LAST, add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
      FROM order_products_prior WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1"""

AUDIT_COLUMNS_SQL = """
SELECT *, TIMESTAMP '2026-03-24 00:00:00' AS _silver_ts FROM order_products_train"""

PARQUET_SCAN_SQL = "SELECT * FROM order_products_prior WHERE run_date = DATE '2026-03-16'"

ORDERS_BY_EVAL_SET_SQL = f"""
SELECT eval_set, count(*) AS n FROM ({SILVER_ORDERS_SQL}) GROUP BY eval_set"""

GLOBAL_REORDER_RATE_SQL = f"""
SELECT count(*) AS lines, avg(reordered) AS reorder_rate FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL})"""

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS cols"
    for t in SOURCE_TABLES)

_PROFILE = [("order_id", "bigint", False), ("user_id", "bigint", False), ("eval_set", "string", False),
            ("order_number", "int", False), ("order_dow", "smallint", False),
            ("order_hour_of_day", "smallint", False), ("days_since_prior_order", "double", True),
            ("run_date", "date", False)]

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS nulls, "
       f"count(DISTINCT {c}) FILTER (WHERE NOT isnan({c})) AS distinct_values "
       if nan else f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values ")
    + "FROM basket_orders" for c, t, nan in _PROFILE)

ORDERS_PER_USER_SQL = f"""
SELECT n_orders, count(*) AS users
FROM (SELECT user_id, count(*) AS n_orders FROM ({SILVER_ORDERS_SQL}) GROUP BY user_id)
GROUP BY n_orders"""

PRODUCT_LONG_TAIL_SQL = f"""
WITH p AS (SELECT product_id, count(*) AS purchases FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) GROUP BY product_id)
SELECT product_id, purchases,
       row_number() OVER (ORDER BY purchases DESC, product_id) AS rank,
       sum(purchases) OVER (ORDER BY purchases DESC, product_id ROWS UNBOUNDED PRECEDING)
         / (SELECT sum(purchases) FROM p) AS cumulative_share
FROM p"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""
SELECT p.department, count(*) AS lines, CAST(sum(CASE WHEN l.reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS reorders,
       sum(CASE WHEN l.reordered = 1 THEN 1 ELSE 0 END) / count(*) AS reorder_rate
FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) l LEFT JOIN ({SILVER_PRODUCTS_SQL}) p USING (product_id)
GROUP BY p.department"""

ORDER_TIME_PATTERNS_SQL = f"""
SELECT order_dow, order_hour_of_day, count(*) AS n FROM ({SILVER_ORDERS_SQL})
GROUP BY order_dow, order_hour_of_day"""

NULL_RATE_GATE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_rate, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.02 AS passed FROM order_products_prior"
    for c in ["order_id", "product_id", "add_to_cart_order", "reordered", "run_date"])

JOIN_CARDINALITY_GATE_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM order_products_prior WHERE order_id IS NOT NULL GROUP BY order_id),
     r AS (SELECT order_id, count(*) AS n FROM basket_orders WHERE order_id IS NOT NULL GROUP BY order_id),
     j AS (SELECT l.n AS ln, r.n AS rn FROM l FULL OUTER JOIN r USING (order_id))
SELECT CAST(coalesce(sum(ln), 0) AS BIGINT) AS left_rows, CAST(coalesce(sum(rn), 0) AS BIGINT) AS right_rows,
       count(ln) AS left_keys, count(rn) AS right_keys,
       count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NOT NULL) AS matched_keys,
       CAST(coalesce(sum(ln * rn), 0) AS BIGINT) AS joined_rows,
       CAST(coalesce(sum(ln) FILTER (WHERE rn IS NULL), 0) AS BIGINT) AS unmatched_left_rows,
       coalesce(sum(ln * rn), 0) <= coalesce(sum(ln), 0) AS passed
FROM j"""

TAG_REJECTIONS_SQL = """
WITH ranked AS (
  SELECT *, CASE WHEN order_id IS NULL THEN NULL ELSE row_number() OVER (
      PARTITION BY order_id
      ORDER BY run_date DESC NULLS LAST, user_id ASC NULLS LAST, eval_set ASC NULLS LAST,
               order_number ASC NULLS LAST, order_dow ASC NULLS LAST,
               order_hour_of_day ASC NULLS LAST, days_since_prior_order ASC NULLS LAST) END AS rn
  FROM basket_orders
), tagged AS (
  SELECT order_id, user_id, order_dow, order_hour_of_day, run_date,
         list_filter([CASE WHEN order_id IS NULL THEN 'null_order_id' END,
                      CASE WHEN user_id IS NULL THEN 'null_user_id' END,
                      CASE WHEN NOT coalesce(order_dow BETWEEN 0 AND 6, false) THEN 'bad_order_dow' END,
                      CASE WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 'bad_hour' END,
                      CASE WHEN order_id IS NOT NULL AND rn > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM ranked
)
SELECT * FROM tagged WHERE len(reasons) > 0"""

ENFORCE_CONTRACT_SQL = """
WITH k AS (SELECT order_id, count(*) AS n FROM basket_orders WHERE order_id IS NOT NULL GROUP BY order_id),
rules AS (
  SELECT o.*, list_filter([CASE WHEN o.order_id IS NULL THEN 'not_null_order_id' END,
                           CASE WHEN o.user_id IS NULL THEN 'not_null_user_id' END,
                           CASE WHEN length(o.eval_set) > 10 THEN 'eval_set_length' END,
                           CASE WHEN k.n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS broken
  FROM basket_orders o LEFT JOIN k USING (order_id)
)
SELECT rule, order_id, user_id, eval_set, order_number, run_date
FROM (SELECT *, unnest(broken) AS rule FROM rules)"""

EXPECTATION_CHECKS_SQL = """
SELECT 'orders_columns' AS check_name, CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL SELECT 'orders_ids_not_null', count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL),
                 count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL) = 0 FROM basket_orders
UNION ALL SELECT 'products_columns', 0, true
UNION ALL SELECT 'products_id_not_null', count(*) FILTER (WHERE product_id IS NULL),
                 count(*) FILTER (WHERE product_id IS NULL) = 0 FROM products
UNION ALL SELECT 'prior_reordered_domain', count(*) FILTER (WHERE reordered IS NULL OR reordered NOT IN (0, 1)),
                 count(*) FILTER (WHERE reordered IS NULL OR reordered NOT IN (0, 1)) = 0 FROM order_products_prior"""

DATA_QUALITY_GATE_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze_to_silver' AS stage, '{t}.{c}' AS name, 'null_rate' AS check_name, "
     f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'days_since_prior_order' else ''}) / count(*) AS value, "
     f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'days_since_prior_order' else ''}) / count(*) <= 0.05 AS passed "
     f"FROM {t}"
     for t, cols in (("basket_orders", ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                                        "order_hour_of_day", "days_since_prior_order", "run_date"]),
                     ("order_products_prior", ["order_id", "product_id", "add_to_cart_order", "reordered", "run_date"]),
                     ("products", ["product_id", "product_name", "aisle_id", "department_id", "run_date"]))
     for c in cols]
    + [f"SELECT 'bronze_to_silver', '{t}', 'schema', 1.0, true" for t in ["orders", "order_products_prior", "products"]]
    + [f"""SELECT 'silver_to_gold', 'order_products_prior.orders', 'join_rows_ratio',
              (SELECT count(*) FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) l JOIN ({SILVER_ORDERS_SQL}) o USING (order_id))
              / (SELECT count(*) FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL})),
              (SELECT count(*) FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) l JOIN ({SILVER_ORDERS_SQL}) o USING (order_id))
              <= (SELECT count(*) FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}))"""])


def _changes_sql(table: str, key: str, fields: list[str], kinds: dict[str, str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in fields)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {key} ORDER BY run_date) AS prev_{c}" for c in fields)
    parts = " UNION ALL ".join(
        f"SELECT {key}, prev_date AS previous_run_date, run_date, '{c}' AS field, "
        f"{kinds.get(c, 'CAST(prev_' + c + ' AS VARCHAR)')} AS old_value, "
        f"{kinds.get(c, 'CAST(' + c + ' AS VARCHAR)').replace('prev_', '')} AS new_value "
        f"FROM l WHERE prev_date IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}"
        for c in fields)
    return f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, run_date ORDER BY {order}) AS rn
                          FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1),
     l AS (SELECT *, {lags}, lag(run_date) OVER (PARTITION BY {key} ORDER BY run_date) AS prev_date FROM s)
{parts}"""


CATALOG_CHANGES_SQL = _changes_sql("products", "product_id", ["product_name", "aisle_id", "department_id"], {})

ORDER_CORRECTIONS_SQL = _changes_sql(
    "basket_orders", "order_id",
    ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"],
    {"days_since_prior_order": "CASE WHEN isnan(prev_days_since_prior_order) THEN 'NaN' "
                               "ELSE CAST(prev_days_since_prior_order AS VARCHAR) END"})
