"""Sources and sinks: round trips through CSV, snapshots, quarantine, keyed loads and catalogs."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlake.contracts import BRONZE_DEPARTMENTS, BRONZE_ORDER_ITEMS, BRONZE_PRODUCTS, CATALOG_PAGES
from basketlake.operators import catalog
from basketlake.plans.loads import load_export
from basketlake.sources import catalog_api, catalog_tables, files, lake

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 16)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="basketlake-test-")


def products(spark, rows):
    return spark.createDataFrame(rows, BRONZE_PRODUCTS.schema)


def test_csv_round_trip_by_header_name(spark):
    rows = [(1, '12" pie, big', 3, 4, D1), (2, "  lead\ttab", None, 1, D1), (3, "line\nbreak", 7, None, D2),
            (4, "x" * 600, 1, 1, D2), (5, None, 1, 1, D1), (6, "Ñandú café", 2, 2, D1)]
    df = products(spark, rows)
    path = os.path.join(scratch(), "p")
    files.write_csv(df.select("department_id", "product_name", "run_date", "aisle_id", "product_id"), path, True)
    back = files.csv_scan(spark, path, BRONZE_PRODUCTS.schema)
    assert sorted(back.collect(), key=lambda r: r.product_id) == sorted(df.collect(), key=lambda r: r.product_id)


def test_snapshot_rerun_replaces_only_its_date(spark):
    path = os.path.join(scratch(), "orders")
    a = spark.createDataFrame([(1, 1, 1, 0)], "order_id long, product_id long, add_to_cart_order short, reordered short")
    b = spark.createDataFrame([(2, 1, 1, 0), (2, 1, 1, 0)], a.schema)
    lake.write_snapshot(a, path, "2026-03-02")
    lake.write_snapshot(a, path, "2026-03-09")
    lake.write_snapshot(b, path, "2026-03-09")
    got = lake.parquet_scan(spark, path, BRONZE_ORDER_ITEMS.schema).collect()
    assert sorted((r.order_id, str(r.run_date)) for r in got) == [
        (1, "2026-03-02"), (2, "2026-03-09"), (2, "2026-03-09")]
    one = lake.parquet_scan(spark, path, BRONZE_ORDER_ITEMS.schema, "2026-03-02")
    assert one.count() == 1 and one.schema["add_to_cart_order"].dataType.simpleString() == "smallint"


def test_union_snapshots_by_name(spark):
    root = scratch()
    products(spark, [(1, "a", 1, 2, D2)]).write.parquet(f"{root}/s2")
    products(spark, [(1, "old", 1, 9, D1)]).select("run_date", "product_name", "product_id", "aisle_id") \
        .write.parquet(f"{root}/s1")
    got = lake.union_snapshots(spark, [f"{root}/s1", f"{root}/s2"], BRONZE_PRODUCTS.schema).collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", 1, 2, D2), (1, "old", 1, None, D1)]


def test_quarantine_is_idempotent_per_run(spark):
    path = os.path.join(scratch(), "q")
    rejects = spark.createDataFrame([(None, 1, 1, 0, D1), (None, 1, 1, 0, D1)], BRONZE_ORDER_ITEMS.schema)
    assert lake.write_quarantine(rejects, path, "null key", "r1") == 2
    assert lake.write_quarantine(rejects, path, "null key", "r1") == 2
    lake.write_quarantine(rejects.limit(1), path, "null key", "r2")
    q = lake.read_quarantine(spark, path, BRONZE_ORDER_ITEMS.schema)
    assert q.filter(F.col("_run_id") == "r1").count() == 2 and q.count() == 3
    assert lake.write_quarantine(rejects.limit(0), path, "null key", "r1") == 0
    assert [r["_run_id"] for r in lake.read_quarantine(spark, path, BRONZE_ORDER_ITEMS.schema).collect()] == ["r2"]
    empty = os.path.join(scratch(), "none")
    assert lake.write_quarantine(rejects.limit(0), empty, "x", "r1") == 0
    assert not os.path.exists(empty)


def test_insert_if_absent_keeps_existing_rows(spark):
    target = products(spark, [(1, "first", 1, 1, D1)])
    batch = products(spark, [(1, "second", 1, 1, D2), (2, "new", 1, 1, D2), (2, "new", 1, 1, D2)])
    new = files.insert_if_absent(target, batch, ["product_id"], [F.col("product_name")])
    assert [(r.product_id, r.product_name) for r in new.collect()] == [(2, "new")]
    both = target.unionByName(new)
    assert files.insert_if_absent(both, batch, ["product_id"], [F.col("product_name")]).count() == 0


def test_register_tables_counts_partitions_and_rows(spark):
    root = scratch()
    df = products(spark, [(1, "a", 1, 1, D1), (2, "b", 1, 1, D2), (2, "b", 1, 1, D2)])
    df.write.partitionBy("run_date").parquet(f"{root}/products")
    folders = {"products": (f"{root}/products", BRONZE_PRODUCTS.schema)}
    db = "test_bronze_" + os.path.basename(root).replace("-", "_")
    for _ in range(2):
        report = catalog_tables.register_tables(spark, db, folders).collect()
    assert [(r.table_name, r.partitions, r.rows) for r in report] == [("products", 2, 3)]


def test_layer_row_report_statuses(spark):
    root = scratch()
    products(spark, [(1, "a", 1, 1, D1)]).write.parquet(f"{root}/full")
    products(spark, []).write.parquet(f"{root}/empty")
    report = {r.label: (r.rows, r.status) for r in catalog_tables.layer_row_report(
        spark, {"full": f"{root}/full", "empty": f"{root}/empty", "missing": f"{root}/missing"}).collect()}
    assert report == {"full": (1, "OK"), "empty": (0, "EMPTY"), "missing": (None, "ERR")}


# Catalog API responses below are made up for the tests.
def responses(spark, bodies):
    rows = [(i, ep, D2, page, 1000 if page else None, dt.datetime(2026, 3, 23, 1, 0, i, tzinfo=dt.timezone.utc),
             status, body) for i, (ep, page, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, CATALOG_PAGES.schema)


def listing(total, page, items):
    return json.dumps({"total": total, "page": page, "page_size": 1000, "items": items})


def test_bronze_products_types_and_totals(spark):
    items = [{"product_id": 1, "product_name": "A", "aisle_id": 3, "department_id": 4},
             {"product_id": "2", "product_name": "B", "aisle_id": "7", "department_id": None, "extra": 1},
             {"product_id": 3, "aisle_id": 2.5, "department_id": 1}]
    pages = responses(spark, [("products", 1, 504, '{"message": "timeout"}'),
                              ("products", 1, 200, listing(3, 1, items)),
                              ("products", 2, 200, listing(3, 2, [])),
                              ("aisles", None, 200, '[{"aisle_id": 1, "aisle": "x\\t"}, {"id": "2", "label": " y"}]')])
    got = {r.product_id: tuple(r) for r in catalog_api.bronze_product_rows(pages).collect()}
    assert got[1] == (1, "A", 3, 4, D2)
    assert got[2] == (2, "B", 7, None, D2)
    assert got[3] == (3, None, None, 1, D2)
    errors = {r.item_index: r.error for r in catalog_api.conform_records(pages).collect()}
    assert errors == {1: None, 2: "department_id", 3: "product_name,aisle_id"}
    aisles = sorted(tuple(r)[:2] for r in catalog_api.dimension_rows(pages, "aisles", "aisle_id", "aisle").collect())
    assert aisles == [(1, "x\t"), (2, " y")]


def test_newest_snapshot_leaves_out_retired_ids(spark):
    rows = [(1, "old", D1), (2, "retired", D1), (1, "new", D2), (3, "added", D2)]
    departments = spark.createDataFrame(rows, BRONZE_DEPARTMENTS.schema)
    listed = catalog.list_dimension(catalog.newest_snapshot(departments), "department_id", "department")
    assert sorted(map(tuple, listed.select("position", "department_id", "department").collect())) == [
        (1, 1, "new"), (2, 3, "added")]
    assert catalog.newest_snapshot(departments.limit(0)).count() == 0


def test_short_listing_fails(spark):
    pages = responses(spark, [("products", 1, 200, listing(5, 1, [{"product_id": 1}]))])
    with pytest.raises(catalog_api.IncompleteListing):
        catalog_api.bronze_product_rows(pages)


def test_listing_items_come_from_the_latest_responses(spark):
    items1 = [{"product_id": i, "product_name": f"p{i}"} for i in range(1000)]
    items2 = [{"product_id": 1000 + i, "product_name": "q"} for i in range(5)]
    pages = responses(spark, [("products", 1, 200, listing(1005, 1, items1)),
                              ("products", 2, 504, "{}"),
                              ("products", 2, 200, listing(1005, 2, items2)),
                              ("products", 2, 200, listing(1005, 2, items2))])
    rows = catalog_api.listing_items(pages).collect()
    assert len(rows) == 1005
    assert {(r.page, r.item_index) for r in rows} == {(1, i) for i in range(1, 1001)} | {(2, i) for i in range(1, 6)}
    assert json.loads([r.item for r in rows if r.page == 2 and r.item_index == 5][0]) == items2[4]
    with pytest.raises(catalog_api.IncompleteListing):
        catalog_api.listing_items(pages.filter("page = 1")).collect()


def test_listing_is_fetched_page_by_page(spark):
    root, items = scratch(), [{"product_id": i, "product_name": f"é{i}"} for i in range(5)]
    for page in (1, 2, 3):   # files take the place of an endpoint
        answer = {"total": 5, "page": page, "page_size": 2, "items": items[2 * page - 2:2 * page]}
        with open(f"{root}/products?page={page}&page_size=2", "w") as body:
            json.dump(answer, body)
    fetched = catalog_api.fetch_listing(spark, url=f"file://{root}", page_size="2")
    rows = fetched.orderBy("page", "item_index").collect()
    assert [(r.page, r.item_index) for r in rows] == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    assert [json.loads(r.item) for r in rows] == items


def test_listing_pages_and_documents(spark):
    p = spark.createDataFrame([(i, f"n{i}", i % 3, i % 5 if i % 7 else None) for i in range(2500)],
                              "product_id long, product_name string, aisle_id short, department_id short")
    page = catalog.list_products_page(p, page=3, page_size=100, department_id=0).collect()
    matching = sorted(i for i in range(2500) if i % 7 and i % 5 == 0)
    assert [r.product_id for r in page] == matching[200:300] and page[0].total == len(matching)
    assert catalog.list_products_page(p, page=99, page_size=1000).count() == 0
    with pytest.raises(ValueError):
        catalog.list_products_page(p, page=0)
    with pytest.raises(ValueError):
        catalog.list_products_page(p, page=1, page_size=1001)
    docs = catalog.page_documents(p, 1000)
    bodies = {r.page: json.loads(r.body) for r in docs.collect()}
    assert sorted(bodies) == [1, 2, 3] and len(bodies[3]["items"]) == 500
    assert bodies[2]["items"][0]["product_id"] == 1000 and bodies[1]["total"] == 2500
    back = catalog.decode_page_documents(docs)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in p.collect())


def test_first_row_in_file_order_loads_whatever_the_file_sizes(spark):
    export = os.path.join(scratch(), "export")
    os.makedirs(export)
    header = "department_id,department\n"
    with open(f"{export}/a.csv", "w") as small, open(f"{export}/b.csv", "w") as large:
        small.write(header + "7,first\n7,second\n")
        large.write(header + "7,third\n" + "".join(f"{i},{'x' * 90}\n" for i in range(8, 3000)))
    contract = BRONZE_DEPARTMENTS
    loaded = load_export(spark, export, os.path.join(scratch(), "target"), contract, contract.without("run_date"))
    assert loaded.target.filter("department_id = 7").first()["department"] == "first"
    assert loaded.appended == 2993
