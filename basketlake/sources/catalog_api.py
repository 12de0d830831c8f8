"""The catalog API: landed raw responses to typed rows, and a paged source for live fetches.

Raw responses land in a table of (fetch_id, endpoint, run_date, page, page_size,
fetched_at, http_status, body). The products endpoint answers pages of
``{total, page, page_size, items}``; aisles and departments answer plain JSON arrays.
"""

from __future__ import annotations

import json
import math
import time
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.functions import json as J
from basketlake.operators.dedup import keep_first

PRODUCT_FIELDS = [("product_id", T.LongType()), ("product_name", T.StringType()),
                  ("aisle_id", T.ShortType()), ("department_id", T.ShortType())]


class IncompleteListing(RuntimeError):
    """The pages fetched do not add up to the total the listing announced."""


def latest_responses(pages: DataFrame, endpoint: str, paged: bool = True) -> DataFrame:
    """Successful (status 200) responses of an endpoint, the latest fetch per page."""
    ok = pages.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
    key = ["page"] if paged else ["endpoint"]
    return keep_first(ok, key, [F.col("fetched_at").desc(), F.col("fetch_id").desc()])


def decode_envelopes(responses: DataFrame) -> DataFrame:
    """Page envelope fields and the items array of each response."""
    v = J.parse_variant(F.col("body"))
    return responses.select(
        "fetch_id", "run_date", F.col("page").alias("request_page"),
        J.as_integer(J.field(v, "total")).alias("total"),
        J.as_integer(J.field(v, "page"), T.IntegerType()).alias("page"),
        J.as_integer(J.field(v, "page_size"), T.IntegerType()).alias("page_size"),
        F.coalesce(J.elements(v, "$.items"), F.array().cast("array<variant>")).alias("items"))


def envelope_items(envelopes: DataFrame) -> DataFrame:
    """One row per item with its page and 1-based position in the page."""
    return envelopes.select("fetch_id", "run_date", "page", "total", "page_size",
                            F.posexplode("items").alias("pos", "item")) \
                    .withColumn("item_index", (F.col("pos") + 1).cast("int")).drop("pos")


def check_listing(envelopes: DataFrame) -> tuple[int, int, int]:
    """Validate a listing: pages 1..ceil(total/page_size) present, their items adding up to total.

    Reads only one summary row per page. Returns (total, page_size, pages).
    """
    summary = envelopes.select("page", "total", "page_size", F.size("items").alias("n")).collect()
    first = [r for r in summary if r["page"] == 1]
    if not first or first[0]["total"] is None or not first[0]["page_size"]:
        raise IncompleteListing("page 1 of the listing is missing or malformed")
    total, size = int(first[0]["total"]), int(first[0]["page_size"])
    pages = math.ceil(total / size) if total > 0 else 0
    counts = {r["page"]: r["n"] for r in summary}
    missing = [p for p in range(1, pages + 1) if p not in counts]
    if missing:
        raise IncompleteListing(f"pages missing from the listing: {missing[:10]}")
    got = sum(counts[p] for p in range(1, pages + 1))
    if got != total:
        raise IncompleteListing(f"listing announced {total} items but pages hold {got}")
    return total, size, pages


def typed_product_items(items: DataFrame) -> DataFrame:
    """Items forced into the product record: integers from JSON integers or whole-number
    strings, the name only from a JSON string; anything else, or a missing field, is null."""
    cols = []
    for name, dtype in PRODUCT_FIELDS:
        v = J.field(F.col("item"), name)
        cols.append((J.as_string(v) if isinstance(dtype, T.StringType) else J.as_integer(v, dtype))
                    .alias(name))
    return items.select("page", "item_index", *cols, "run_date")


def bronze_product_rows(catalog_pages: DataFrame) -> DataFrame:
    """Typed product rows from the latest successful listing pages; fails on a wrong total."""
    envelopes = decode_envelopes(latest_responses(catalog_pages, "products"))
    total, size, pages = check_listing(envelopes)
    in_range = envelopes.filter(F.col("page").between(1, pages))
    typed = typed_product_items(envelope_items(in_range))
    return typed.select("product_id", "product_name", "aisle_id", "department_id", "run_date")


def listing_items(catalog_pages: DataFrame) -> DataFrame:
    """Items of a landed listing as JSON text, by page and position in the page.

    Each page is its latest successful response. Fails unless pages 1 to the last one that the first
    announces are there and hold the announced total.
    """
    envelopes = decode_envelopes(latest_responses(catalog_pages, "products")).withColumn("page", F.col("request_page"))
    _, _, pages = check_listing(envelopes)
    items = envelope_items(envelopes.filter(F.col("page").between(1, pages)))
    return items.select("page", "item_index", F.to_json("item").alias("item"))


def conform_records(catalog_pages: DataFrame) -> DataFrame:
    """Every listing item checked against the product record.

    ``error`` names, comma-separated in field order, the fields that are missing, null or of
    the wrong kind; it is null for a conforming item. Failing fields are null.
    """
    items = envelope_items(decode_envelopes(latest_responses(catalog_pages, "products")))
    typed = typed_product_items(items)
    failures = F.array_compact(F.array(*[
        F.when(F.col(name).isNull(), F.lit(name)) for name, _ in PRODUCT_FIELDS]))
    return typed.select(
        F.col("page").cast("int").alias("page"), "item_index",
        *[name for name, _ in PRODUCT_FIELDS],
        F.when(F.size(failures) > 0, F.array_join(failures, ",")).alias("error"))


def dimension_rows(catalog_pages: DataFrame, endpoint: str, key: str, label: str,
                   aliases: tuple[str, str] = ("id", "label")) -> DataFrame:
    """Elements of the latest successful unpaged array response as typed (id, label) rows.

    Members are looked up by name (``key``/``label``, or the generic ``id``/``label``);
    a missing member is null; the label is kept exactly as sent.
    """
    latest = latest_responses(catalog_pages, endpoint, paged=False)
    v = J.parse_variant(F.col("body"))
    rows = latest.select("run_date", F.explode(J.elements(v)).alias("e"))
    key_v = F.coalesce(J.field(F.col("e"), key), J.field(F.col("e"), aliases[0]))
    label_v = F.coalesce(J.field(F.col("e"), label), J.field(F.col("e"), aliases[1]))
    return rows.select(J.as_integer(key_v, T.ShortType()).alias(key),
                       J.as_string(label_v).alias(label), "run_date")


# ---------------------------------------------------------------- paged source

def _http_fetcher(options: dict):
    base = options["url"].rstrip("/")
    timeout = float(options.get("timeout", "30"))
    retries = int(options.get("retries", "3"))
    size = options.get("page_size", "1000")

    def fetch(page: int) -> dict | None:
        url = f"{base}/products?page={page}&page_size={size}"
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return json.loads(resp.read().decode("utf-8"))
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(2 ** attempt)
        return None

    return fetch


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _PagePartition(InputPartition):
        def __init__(self, page: int):
            super().__init__(page)
            self.page = page

    class CatalogListingReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = dict(options)
            first = _http_fetcher(self.options)(1)
            if not first:
                raise IncompleteListing("page 1 of the listing is missing")
            self.total = int(first["total"])
            self.page_size = int(first["page_size"])

        def partitions(self):
            pages = math.ceil(self.total / self.page_size) if self.total > 0 else 0
            return [_PagePartition(p) for p in range(1, pages + 1)]

        def read(self, partition):
            doc = _http_fetcher(self.options)(partition.page)
            if doc is None:
                raise IncompleteListing(f"page {partition.page} is missing")
            for i, item in enumerate(doc.get("items") or [], start=1):
                yield (partition.page, i, json.dumps(item, ensure_ascii=False))

    class CatalogListingSource(DataSource):
        """``spark.read.format("catalog_listing")``: one partition per page of the listing.

        Page 1 is fetched while planning to learn total and page_size; pages 2..N are then
        fetched in parallel by the tasks. Options: ``url`` of the endpoint, and optionally
        ``page_size``, ``timeout`` (seconds) and ``retries``.
        """

        @classmethod
        def name(cls):
            return "catalog_listing"

        def schema(self):
            return "page int, item_index int, item string"

        def reader(self, schema):
            return CatalogListingReader(self.options)

except ImportError:
    CatalogListingSource = None


def fetch_listing(spark: SparkSession, **options) -> DataFrame:
    """Fetch the whole listing page by page; fail if the items do not add up to the total.

    The fetched rows are checkpointed to the shared folder once, so the check and every
    later use read the same fetch instead of calling the endpoint again.
    """
    from basketlake.session import shared_dir

    shared_dir(spark)
    spark.dataSource.register(CatalogListingSource)
    df = spark.read.format("catalog_listing").options(**options).load()
    fetched = df.checkpoint(eager=True)
    total = CatalogListingReader(options).total
    n = fetched.count()
    if n != total:
        raise IncompleteListing(f"listing announced {total} items but {n} were fetched")
    return fetched
