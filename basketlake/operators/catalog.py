"""Catalog queries: the listing and detail endpoints answered as batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.contracts import PRODUCT_ITEM
from basketlake.operators.dedup import keep_first, newest_then_rest
from basketlake.operators.ranking import global_positions

PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_id", "department_id"]
MAX_PAGE_SIZE = 1000
DEFAULT_PAGE_SIZE = 500


def filter_products(products: DataFrame, department_id: int | None = None,
                    aisle_id: int | None = None) -> DataFrame:
    """Equality filters combined with AND; an absent filter keeps all rows and 0 is a real value."""
    out = products
    if department_id is not None:
        out = out.filter(F.col("department_id") == F.lit(department_id))
    if aisle_id is not None:
        out = out.filter(F.col("aisle_id") == F.lit(aisle_id))
    return out.select(*PRODUCT_COLUMNS)


def filtered_totals(products: DataFrame, cases: dict[str, dict]) -> DataFrame:
    """Matching-row count for each named filter case, all counted in one pass."""
    aggs = []
    for name, params in cases.items():
        cond = F.lit(True)
        if params.get("department_id") is not None:
            cond = cond & (F.col("department_id") == F.lit(params["department_id"]))
        if params.get("aisle_id") is not None:
            cond = cond & (F.col("aisle_id") == F.lit(params["aisle_id"]))
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    wide = products.agg(*aggs)
    return wide.unpivot([], list(cases), "case_name", "total")


def validate_page(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")


def list_products_page(products: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE,
                       department_id: int | None = None, aisle_id: int | None = None) -> DataFrame:
    """One page of the filtered catalog in product_id order, with the total match count.

    The page is a top-k with offset (``TakeOrderedAndProject``); the total is a scalar count.
    """
    validate_page(page, page_size)
    matching = filter_products(products, department_id, aisle_id)
    total = matching.count()
    rows = matching.orderBy("product_id").offset((page - 1) * page_size).limit(page_size)
    return rows.select(F.lit(total).cast("bigint").alias("total"),
                       F.lit(page).cast("int").alias("page"),
                       F.lit(page_size).cast("int").alias("page_size"), *PRODUCT_COLUMNS)


def product_lookup(products: DataFrame, requested_ids: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Products for the requested ids; absent ids give no row, repeats give one."""
    ids = requested_ids.select(F.col(id_col).alias("product_id")).filter(F.col("product_id").isNotNull())
    return products.join(ids, "product_id", "left_semi").select(*PRODUCT_COLUMNS)


def newest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the newest run date, so ids that it no longer lists are left out."""
    newest = df.agg(F.max("run_date").alias("run_date"))   # one row
    return df.join(F.broadcast(newest), "run_date", "left_semi")


def latest_labels(df: DataFrame, key: str, label: str) -> DataFrame:
    """Newest snapshot label per id, unchanged (at most 65,536 smallint ids)."""
    rows = df.filter(F.col(key).isNotNull())
    return keep_first(rows, [key], newest_then_rest(rows, [key])).select(key, label)


def enrich_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Attach aisle and department labels by id; every product row is kept exactly once.

    Label tables are one row per smallint id, a bounded size, so they are broadcast.
    """
    a = latest_labels(aisles, "aisle_id", "aisle")
    d = latest_labels(departments, "department_id", "department")
    return (products.select(*PRODUCT_COLUMNS)
            .join(F.broadcast(a), "aisle_id", "left")
            .join(F.broadcast(d), "department_id", "left")
            .select(*PRODUCT_COLUMNS, "aisle", "department"))


def product_detail(latest_products: DataFrame, aisles: DataFrame, departments: DataFrame,
                   requested_ids: DataFrame) -> DataFrame:
    """Detail records of requested products with raw (unnormalised) labels."""
    found = product_lookup(latest_products, requested_ids)
    return enrich_products(found, aisles, departments)


def list_dimension(df: DataFrame, key: str, label: str) -> DataFrame:
    """All ids of a dimension ascending, with 1-based position; labels unchanged.

    Dimension ids are smallints, so the unpartitioned ranking sees at most 65,536 rows.
    """
    latest = latest_labels(df, key, label)
    return latest.select(F.row_number().over(Window.orderBy(key)).alias("position"), key, label)


def head_sample(df: DataFrame, key: list[str], n: int = 1000) -> DataFrame:
    """The first ``n`` rows in key order, then the other columns, nulls first; not random."""
    rest = [c for c in df.columns if c not in key]
    order = [F.col(c).asc_nulls_first() for c in key + rest]
    return df.orderBy(*order).limit(n)


def page_documents(products: DataFrame, page_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """The catalog as listing documents: one JSON body of total, page, page_size, items per page.

    Positions come from a distributed range ordering, so each page gathers at most
    ``page_size`` items and no task holds the whole catalog.
    """
    validate_page(1, page_size)
    rows = products.select(*PRODUCT_COLUMNS)
    total = rows.count()
    ranked = global_positions(rows, [F.col("product_id").asc()])
    ranked = ranked.withColumn("page", ((F.col("_pos") - 1) / page_size).cast("int") + 1)
    item = F.struct(F.col("_pos"), *[F.col(c) for c in PRODUCT_COLUMNS])
    pages = ranked.groupBy("page").agg(F.sort_array(F.collect_list(item)).alias("items"))
    items = F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in PRODUCT_COLUMNS]))
    body = F.to_json(F.struct(F.lit(total).alias("total"), F.col("page"),
                              F.lit(page_size).alias("page_size"), items.alias("items")),
                     {"ignoreNullFields": "false"})
    return pages.select(F.col("page").cast("int").alias("page"), body.alias("body"))


ENVELOPE_SCHEMA = ("struct<total:bigint,page:int,page_size:int,items:array<struct<product_id:bigint,"
                   "product_name:string,aisle_id:smallint,department_id:smallint>>>")


def decode_page_documents(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Back from listing documents to product rows (one per item)."""
    env = pages.select(F.from_json(F.col(body_col), ENVELOPE_SCHEMA).alias("e"))
    return env.select(F.inline("e.items")).select(
        *[F.col(f.name).cast(f.dataType) for f in PRODUCT_ITEM.fields])
