"""Keyed loads of CSV exports into target tables, enforcing the table contracts.

Rows breaking a rule are returned as violations and not loaded. Within a file the first
row of a key (in file order) loads; a key already in the target is skipped, so existing
rows never change and loading the same file twice is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.contracts import (BRONZE_AISLES, BRONZE_DEPARTMENTS, BRONZE_ORDER_ITEMS,
                                  BRONZE_ORDERS, BRONZE_PRODUCTS, TableContract)
from basketlake.sources.files import (append_rows, bind_by_name, file_order, insert_if_absent,
                                      passes, read_csv_text, rule_violations)
from basketlake.sources.lake import folder_exists

_INT_RANGES = {T.ShortType: "smallint", T.IntegerType: "int", T.LongType: "bigint"}


@dataclass
class LoadResult:
    target: DataFrame
    violations: DataFrame
    appended: int


def contract_rules(contract: TableContract) -> dict[str, Column]:
    """Rules of a contract over typed rows that keep their raw text in ``_raw_<col>``."""
    rules = {}
    for name in contract.required:
        rules[f"not_null_{name}"] = F.col(name).isNotNull()
    for name, limit in contract.max_lengths.items():
        rules[f"{name}_length"] = F.col(name).isNull() | (F.length(name) <= limit)
    for f in contract.schema.fields:
        if isinstance(f.dataType, tuple(_INT_RANGES)) and f.name != "run_date":
            rules[f"{f.name}_type"] = F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull()
    return rules


def read_export(spark: SparkSession, path: str, schema: T.StructType, multiline: bool,
                nan_as_null: tuple[str, ...] = ()) -> DataFrame:
    """A CSV export bound by header name, typed, with raw text kept for type rules and file order."""
    text = file_order(read_csv_text(spark, path, multiline))
    raw = text.select("*", *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields])
    return bind_by_name(raw, schema, nan_as_null)


def load_export(spark: SparkSession, path: str, target_path: str, contract: TableContract,
                schema: T.StructType, extra_rules: dict[str, Column] | None = None,
                multiline: bool = True, nan_as_null: tuple[str, ...] = ()) -> LoadResult:
    """Load one CSV export into a keyed Parquet target."""
    rows = read_export(spark, path, schema, multiline, nan_as_null)
    rules = contract_rules(contract)
    rules.update(extra_rules or {})
    keep = [f.name for f in schema.fields]
    violations = rule_violations(rows, rules, keep)
    valid = rows.filter(passes(rules))
    target = (spark.read.schema(schema).parquet(target_path)
              if folder_exists(spark, target_path) else None)
    new = insert_if_absent(target, valid, list(contract.key), [F.col("_file_pos").asc()])
    new = new.select(*keep).checkpoint(eager=True)
    appended = new.count()
    if appended or target is None:
        append_rows(new, target_path)
    return LoadResult(spark.read.schema(schema).parquet(target_path), violations, appended)


ORDER_EXPORT = BRONZE_ORDERS.without("run_date")
LINE_EXPORT = BRONZE_ORDER_ITEMS.without("run_date")


def load_orders(spark: SparkSession, path: str, target_path: str) -> LoadResult:
    """Orders export into the keyed orders target; blank or NaN day gaps become null."""
    return load_export(spark, path, target_path, BRONZE_ORDERS, ORDER_EXPORT, multiline=False,
                       nan_as_null=("days_since_prior_order",))


def load_lines(spark: SparkSession, path: str, target_path: str) -> LoadResult:
    """Basket-line export into its target, keyed by (order_id, product_id)."""
    return load_export(spark, path, target_path, BRONZE_ORDER_ITEMS, LINE_EXPORT, multiline=False)


def load_catalog(spark: SparkSession, paths: dict[str, str], target_root: str) -> dict[str, LoadResult]:
    """Departments, then aisles, then products; product foreign keys must exist among the
    loaded parents (parents are smallint-keyed, so they are broadcast to the checks)."""
    dep = load_export(spark, paths["departments"], f"{target_root}/departments", BRONZE_DEPARTMENTS,
                      BRONZE_DEPARTMENTS.without("run_date"))
    ais = load_export(spark, paths["aisles"], f"{target_root}/aisles", BRONZE_AISLES,
                      BRONZE_AISLES.without("run_date"))
    dep_ids = F.broadcast(dep.target.select(F.col("department_id").alias("_dep")).distinct())
    ais_ids = F.broadcast(ais.target.select(F.col("aisle_id").alias("_ais")).distinct())

    schema = BRONZE_PRODUCTS.without("run_date")
    rows = read_export(spark, paths["products"], schema, multiline=True)
    rows = (rows.join(ais_ids, rows["aisle_id"] == ais_ids["_ais"], "left")
                .join(dep_ids, rows["department_id"] == dep_ids["_dep"], "left"))
    rules = contract_rules(BRONZE_PRODUCTS)
    rules["aisle_id_exists"] = F.col("aisle_id").isNull() | F.col("_ais").isNotNull()
    rules["department_id_exists"] = F.col("department_id").isNull() | F.col("_dep").isNotNull()
    keep = [f.name for f in schema.fields]
    violations = rule_violations(rows, rules, keep)
    target_path = f"{target_root}/products"
    target = (spark.read.schema(schema).parquet(target_path)
              if folder_exists(spark, target_path) else None)
    new = insert_if_absent(target, rows.filter(passes(rules)), ["product_id"],
                           [F.col("_file_pos").asc()]).select(*keep).checkpoint(eager=True)
    appended = new.count()
    if appended or target is None:
        append_rows(new, target_path)
    prod = LoadResult(spark.read.schema(schema).parquet(target_path), violations, appended)
    return {"departments": dep, "aisles": ais, "products": prod}
