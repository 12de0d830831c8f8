"""Catalog jobs over a source folder: listing and lookup endpoints in batch, label
normalisation, foreign keys, coverage and the raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.dates import run_date_stamp
from basketlake.functions.text import normalize_label, normalize_product_name
from basketlake.operators import catalog
from basketlake.operators.quality import foreign_key_violations
from basketlake.plans.silver import SILVER_PRODUCTS_SQL, label_coverage
from basketlake.plans.tables import LakeTables
from basketlake.sources import catalog_api

# Snapshot used by the enrichment job: the newest full catalog snapshot.
ENRICH_SNAPSHOT = "2026-03-16"


def filter_products_dept4(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products of department 4 (any aisle)."""
    return catalog.filter_products(LakeTables(spark, source_dir).silver_products, department_id=4)


def filtered_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match counts of the listing filters: department 4, department 0 and no filter."""
    cases = {"department_4": {"department_id": 4}, "department_0": {"department_id": 0}, "none": {}}
    return catalog.filtered_totals(LakeTables(spark, source_dir).silver_products, cases)


def list_products_page(spark: SparkSession, source_dir: str, page: int = 3, page_size: int = 100,
                       department_id: int | None = 4) -> DataFrame:
    """One listing page (default: page 3 of 100 items, department 4)."""
    return catalog.list_products_page(LakeTables(spark, source_dir).silver_products, page, page_size,
                                      department_id=department_id)


def product_lookup_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records of every product id appearing in train basket lines."""
    t = LakeTables(spark, source_dir)
    return catalog.product_lookup(t.silver_products, t.train.select("product_id"))


def enrich_products(spark: SparkSession, source_dir: str, snapshot: str = ENRICH_SNAPSHOT) -> DataFrame:
    """Products of one snapshot with that snapshot's raw aisle and department labels."""
    t = LakeTables(spark, source_dir)
    day = F.lit(snapshot).cast("date")
    return catalog.enrich_products(t.products.filter(F.col("run_date") == day),
                                   t.aisles.filter(F.col("run_date") == day),
                                   t.departments.filter(F.col("run_date") == day))


def product_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose aisle or department id has no parent in any snapshot."""
    t = LakeTables(spark, source_dir)
    return foreign_key_violations(t.products, {"aisle_id": t.aisles, "department_id": t.departments})


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products lacking an aisle or department label (a warning, never a failure)."""
    return label_coverage(LakeTables(spark, source_dir).silver_products)


def list_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments of the newest snapshot in id order, with position."""
    departments = catalog.newest_snapshot(LakeTables(spark, source_dir).departments)
    return catalog.list_dimension(departments, "department_id", "department")


def normalized_aisle_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aisles row with its normalised label."""
    a = LakeTables(spark, source_dir).aisles
    return a.select("aisle_id", "run_date", "aisle", normalize_label(F.col("aisle")).alias("label_clean"))


def normalized_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every named products row with its clean name."""
    p = LakeTables(spark, source_dir).products.filter(F.col("product_name").isNotNull())
    return p.select("product_id", "run_date", "product_name",
                    normalize_product_name(F.col("product_name")).alias("name_clean"))


def page_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver catalog as listing documents of 1,000 items."""
    return catalog.page_documents(LakeTables(spark, source_dir).silver_products, 1000)


def conform_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing items of the latest successful responses checked against the product record."""
    return catalog_api.conform_records(LakeTables(spark, source_dir).catalog_pages)


def listing_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item of the catalog listing as the endpoint sent it, page by page."""
    return catalog_api.listing_items(LakeTables(spark, source_dir).catalog_pages)


def aisles_from_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements of the latest successful aisles response as typed rows."""
    rows = catalog_api.dimension_rows(LakeTables(spark, source_dir).catalog_pages, "aisles", "aisle_id", "aisle")
    return rows.select("aisle_id", "aisle")


def run_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot partition value (UTC ISO date) of every API fetch."""
    pages = LakeTables(spark, source_dir).catalog_pages
    return pages.select("fetch_id", run_date_stamp(F.col("fetched_at")).alias("run_partition"))


# ---------------------------------------------------------------- expected-result SQL
# Standalone SQL (DuckDB dialect, source tables as views) stating each result, for tests.

_PRODUCT_COLS = "product_id, product_name, aisle_id, department_id"

FILTER_PRODUCTS_DEPT4_SQL = f"SELECT {_PRODUCT_COLS} FROM ({SILVER_PRODUCTS_SQL}) WHERE department_id = 4"

FILTERED_TOTAL_SQL = f"""
SELECT 'department_4' AS case_name, count(*) FILTER (WHERE department_id = 4) AS total FROM ({SILVER_PRODUCTS_SQL})
UNION ALL SELECT 'department_0', count(*) FILTER (WHERE department_id = 0) FROM ({SILVER_PRODUCTS_SQL})
UNION ALL SELECT 'none', count(*) FROM ({SILVER_PRODUCTS_SQL})"""

LIST_PRODUCTS_PAGE_SQL = f"""
WITH m AS (SELECT {_PRODUCT_COLS} FROM ({SILVER_PRODUCTS_SQL}) WHERE department_id = 4)
SELECT (SELECT count(*) FROM m) AS total, CAST(3 AS INTEGER) AS page, CAST(100 AS INTEGER) AS page_size, m.*
FROM m ORDER BY product_id LIMIT 100 OFFSET 200"""

PRODUCT_LOOKUP_TRAIN_SQL = f"""
SELECT {_PRODUCT_COLS} FROM ({SILVER_PRODUCTS_SQL})
WHERE product_id IN (SELECT product_id FROM order_products_train WHERE product_id IS NOT NULL)"""

ENRICH_PRODUCTS_SQL = """
WITH a AS (SELECT DISTINCT aisle_id, aisle FROM aisles WHERE run_date = DATE '2026-03-16'),
     d AS (SELECT DISTINCT department_id, department FROM departments WHERE run_date = DATE '2026-03-16')
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department
FROM products p LEFT JOIN a ON a.aisle_id = p.aisle_id LEFT JOIN d ON d.department_id = p.department_id
WHERE p.run_date = DATE '2026-03-16'"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT product_id, run_date, 'aisle_id' AS fk, aisle_id AS value FROM products
WHERE aisle_id IS NOT NULL AND aisle_id NOT IN (SELECT aisle_id FROM aisles)
UNION ALL
SELECT product_id, run_date, 'department_id', department_id FROM products
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)"""

JOIN_COVERAGE_SQL = f"""
SELECT count(*) AS products, count(*) FILTER (WHERE aisle IS NULL) AS null_aisle,
       count(*) FILTER (WHERE department IS NULL) AS null_department
FROM ({SILVER_PRODUCTS_SQL})"""

LIST_DEPARTMENTS_SQL = """
WITH d AS (SELECT department_id, department, row_number() OVER (
             PARTITION BY department_id ORDER BY department) AS rn FROM departments
           WHERE run_date = (SELECT max(run_date) FROM departments))
SELECT CAST(row_number() OVER (ORDER BY department_id) AS INTEGER) AS position, department_id, department
FROM d WHERE rn = 1"""

NORMALIZED_AISLE_LABELS_SQL = """
SELECT aisle_id, run_date, aisle, regexp_replace(lower(aisle), '^ +| +$', '', 'g') AS label_clean FROM aisles"""

NORMALIZED_PRODUCT_NAMES_SQL = """
SELECT product_id, run_date, product_name,
       regexp_replace(regexp_replace(lower(product_name), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'),
                      '^ +| +$', '', 'g') AS name_clean
FROM products WHERE product_name IS NOT NULL"""

RUN_PARTITIONS_SQL = """
SELECT fetch_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS run_partition FROM catalog_pages"""


def json_integer_sql(doc: str, field: str, sql_type: str) -> str:
    """A JSON integer member, or a string member holding a whole number, as ``sql_type``."""
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type({doc}, {path}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({doc}->>{path} AS {sql_type}) "
            f"WHEN json_type({doc}, {path}) = 'VARCHAR' AND regexp_full_match(trim({doc}->>{path}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({doc}->>{path}) AS {sql_type}) END")


def json_text_sql(doc: str, field: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' THEN {doc}->>'$.{field}' END"


LISTING_ITEMS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM catalog_pages WHERE endpoint = 'products' AND http_status = 200) WHERE rn = 1
), env AS (
  SELECT run_date, {json_integer_sql('body', 'page', 'INTEGER')} AS pg,
         coalesce(CAST(json_extract(body, '$.items[*]') AS JSON[]), []) AS items
  FROM latest
)
SELECT run_date, pg AS page, CAST(i + 1 AS INTEGER) AS item_index, items[i + 1] AS item
FROM (SELECT *, unnest(range(len(items))) AS i FROM env)"""

CONFORM_RECORDS_SQL = f"""
WITH typed AS (
  SELECT page, item_index,
         {json_integer_sql('item', 'product_id', 'BIGINT')} AS product_id,
         {json_text_sql('item', 'product_name')} AS product_name,
         {json_integer_sql('item', 'aisle_id', 'SMALLINT')} AS aisle_id,
         {json_integer_sql('item', 'department_id', 'SMALLINT')} AS department_id
  FROM ({LISTING_ITEMS_SQL}))
SELECT page, item_index, product_id, product_name, aisle_id, department_id,
       NULLIF(concat_ws(',', CASE WHEN product_id IS NULL THEN 'product_id' END,
                             CASE WHEN product_name IS NULL THEN 'product_name' END,
                             CASE WHEN aisle_id IS NULL THEN 'aisle_id' END,
                             CASE WHEN department_id IS NULL THEN 'department_id' END), '') AS error
FROM typed"""

AISLES_FROM_API_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM catalog_pages WHERE endpoint = 'aisles' AND http_status = 200) WHERE rn = 1
), el AS (SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM latest)
SELECT coalesce({json_integer_sql('e', 'aisle_id', 'SMALLINT')}, {json_integer_sql('e', 'id', 'SMALLINT')}) AS aisle_id,
       coalesce({json_text_sql('e', 'aisle')}, {json_text_sql('e', 'label')}) AS aisle
FROM el"""
