"""Table contracts: one declaration per table drives reading, casting, validation and writing."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    max_lengths: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def without(self, *names: str) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name not in names])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, SHORT = T.LongType(), T.IntegerType(), T.ShortType()
DOUBLE, FLOAT, STRING = T.DoubleType(), T.FloatType(), T.StringType()
DATE, TIMESTAMP = T.DateType(), T.TimestampType()

# Bronze layer: uncleaned extracts, one run_date partition per extract.
BRONZE_ORDERS = TableContract(
    "orders",
    _schema(("order_id", LONG), ("user_id", LONG), ("eval_set", STRING), ("order_number", INT),
            ("order_dow", SHORT), ("order_hour_of_day", SHORT),
            ("days_since_prior_order", DOUBLE), ("run_date", DATE)),
    key=("order_id",), required=("order_id", "user_id"), partition_by=("run_date",),
    max_lengths={"eval_set": 10},
)

BRONZE_ORDER_ITEMS = TableContract(
    "order_products",
    _schema(("order_id", LONG), ("product_id", LONG), ("add_to_cart_order", SHORT),
            ("reordered", SHORT), ("run_date", DATE)),
    key=("order_id", "product_id"), required=("order_id", "product_id"), partition_by=("run_date",),
)

BRONZE_PRODUCTS = TableContract(
    "products",
    _schema(("product_id", LONG), ("product_name", STRING), ("aisle_id", SHORT),
            ("department_id", SHORT), ("run_date", DATE)),
    key=("product_id",), required=("product_id", "product_name"), partition_by=("run_date",),
    max_lengths={"product_name": 500},
)

BRONZE_AISLES = TableContract(
    "aisles", _schema(("aisle_id", SHORT), ("aisle", STRING), ("run_date", DATE)),
    key=("aisle_id",), required=("aisle_id", "aisle"), partition_by=("run_date",),
    max_lengths={"aisle": 200},
)

BRONZE_DEPARTMENTS = TableContract(
    "departments", _schema(("department_id", SHORT), ("department", STRING), ("run_date", DATE)),
    key=("department_id",), required=("department_id", "department"), partition_by=("run_date",),
    max_lengths={"department": 100},
)

CATALOG_PAGES = TableContract(
    "catalog_pages",
    _schema(("fetch_id", LONG), ("endpoint", STRING), ("run_date", DATE), ("page", INT),
            ("page_size", INT), ("fetched_at", TIMESTAMP), ("http_status", SHORT), ("body", STRING)),
    key=("fetch_id",),
)

CLICK_EVENTS = TableContract(
    "click_events",
    _schema(("seq_no", LONG), ("shard", SHORT), ("arrival_ts", TIMESTAMP), ("payload", STRING)),
    key=("seq_no",),
)

# Silver layer: typed, validated, one row per key, stamped with the run time.
SILVER_ORDERS = TableContract(
    "orders",
    _schema(("order_id", LONG), ("user_id", LONG), ("eval_set", STRING), ("order_number", INT),
            ("order_dow", SHORT), ("order_hour_of_day", SHORT),
            ("days_since_prior_order", FLOAT), ("_silver_ts", TIMESTAMP)),
    key=("order_id",), required=("order_id", "user_id"), partition_by=("eval_set",),
)

SILVER_ORDER_ITEMS = TableContract(
    "order_products",
    _schema(("order_id", LONG), ("product_id", LONG), ("add_to_cart_order", SHORT),
            ("reordered", SHORT), ("_silver_ts", TIMESTAMP)),
    key=("order_id", "product_id"), required=("order_id", "product_id"),
)

SILVER_PRODUCTS = TableContract(
    "products",
    _schema(("product_id", LONG), ("product_name", STRING), ("aisle_id", SHORT),
            ("department_id", SHORT), ("product_name_clean", STRING), ("aisle", STRING),
            ("department", STRING), ("_silver_ts", TIMESTAMP)),
    key=("product_id",), required=("product_id", "product_name"), partition_by=("department_id",),
)

# Catalog API item as the listing endpoint returns it.
PRODUCT_ITEM = _schema(("product_id", LONG), ("product_name", STRING), ("aisle_id", SHORT),
                       ("department_id", SHORT))

# Clean click event as written to the silver click stream.
SILVER_CLICK_EVENTS = _schema(
    ("event_id", STRING), ("user_id", LONG), ("session_id", STRING), ("event_type", STRING),
    ("product_id", LONG), ("query", STRING), ("device", STRING), ("event_ts", TIMESTAMP),
    ("arrival_ts", TIMESTAMP), ("year", INT), ("month", INT), ("day", INT))

# Allowed click event types; case and spacing matter.
EVENT_TYPES = ("view", "add_to_cart", "remove_from_cart", "search", "purchase")

BRONZE_BY_TABLE = {
    "basket_orders": BRONZE_ORDERS,
    "order_products_prior": BRONZE_ORDER_ITEMS,
    "order_products_train": BRONZE_ORDER_ITEMS,
    "products": BRONZE_PRODUCTS,
    "aisles": BRONZE_AISLES,
    "departments": BRONZE_DEPARTMENTS,
    "catalog_pages": CATALOG_PAGES,
    "click_events": CLICK_EVENTS,
}
