"""Cleaning rules on small hand-built rows: keys, deduplication order, ranges, casts, text."""

import datetime as dt

from pyspark.sql import functions as F

from basketlake.contracts import BRONZE_AISLES, BRONZE_DEPARTMENTS, BRONZE_ORDER_ITEMS, BRONZE_ORDERS, BRONZE_PRODUCTS
from basketlake.functions.casting import cast_to_schema
from basketlake.functions.text import normalize_label, normalize_product_name
from basketlake.operators import filters
from basketlake.operators.dedup import dedup_by_key
from basketlake.plans import silver

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)


def orders(spark, rows):
    return spark.createDataFrame(rows, BRONZE_ORDERS.schema)


def lines(spark, rows):
    return spark.createDataFrame(rows, BRONZE_ORDER_ITEMS.schema)


def test_null_keys_are_dropped(spark):
    df = orders(spark, [(1, 100, "prior", 1, 0, 10, 3.0, D1), (None, 101, "prior", 2, 1, 9, None, D1),
                        (3, 102, "train", 1, 3, 8, 7.0, D1)])
    assert silver.clean_orders(df).count() == 2
    assert filters.null_key_rejects(df, ["order_id", "user_id"]).count() == 1


def test_duplicate_orders_keep_one(spark):
    df = orders(spark, [(1, 100, "prior", 1, 0, 1, None, D1), (1, 100, "prior", 1, 0, 1, None, D1),
                        (2, 101, "prior", 1, 0, 1, None, D1)])
    assert silver.clean_orders(df).count() == 2


def test_weekday_range(spark):
    df = orders(spark, [(i, 1, "prior", 1, dow, 5, None, D1) for i, dow in enumerate([0, 3, 6, 7])])
    assert filters.range_filter(df).count() == 3


def test_hours_and_nulls_fail_the_range(spark):
    df = orders(spark, [(i, 1, "prior", 1, 2, h, None, D1) for i, h in enumerate([-1, 0, 23, 24, None])])
    kept = sorted(r.order_hour_of_day for r in filters.range_filter(df).collect())
    assert kept == [0, 23]


def test_reorder_flag_and_cart_position(spark):
    df = lines(spark, [(1, 1, 1, 0, D1), (2, 1, 1, 1, D1), (3, 1, 1, 2, D1), (4, 1, 0, 1, D1)])
    assert filters.membership_filter(df).count() == 3
    assert filters.minimum_filter(df).count() == 3
    assert silver.clean_order_items(df).count() == 2


def test_orders_deduplicate_before_range_check(spark):
    # The newest copy of order 5 is out of range: the order is dropped although the older copy is valid.
    df = orders(spark, [(5, 1, "prior", 1, 2, 10, None, D1), (5, 1, "prior", 1, 2, 24, None, D2)])
    assert silver.clean_orders(df).count() == 0


def test_lines_check_before_deduplication(spark):
    # The newest copy has flag 2; the valid older copy survives.
    df = lines(spark, [(5, 9, 1, 0, D1), (5, 9, 1, 2, D2)])
    out = silver.clean_order_items(df).collect()
    assert [(r.order_id, r.product_id, r.reordered) for r in out] == [(5, 9, 0)]


def test_newest_snapshot_wins(spark):
    df = orders(spark, [(7, 1, "prior", 1, 2, 10, None, D1), (7, 1, "prior", 1, 2, 11, None, D2)])
    assert dedup_by_key(df).collect()[0].order_hour_of_day == 11


def test_ties_go_to_remaining_columns_nulls_last(spark):
    df = orders(spark, [(7, 1, "prior", 1, 2, None, None, D1), (7, 1, "prior", 1, 2, 11, None, D1),
                        (7, 1, "prior", 1, 2, 11, float("nan"), D1), (7, 1, "prior", 1, 2, 11, 4.0, D1)])
    r = dedup_by_key(df).collect()[0]
    assert (r.order_hour_of_day, r.days_since_prior_order) == (11, 4.0)


def test_nan_gap_becomes_null_in_silver(spark):
    df = orders(spark, [(1, 1, "prior", 1, 2, 3, float("nan"), D1)])
    assert silver.clean_orders(df).collect()[0].days_since_prior_order is None


def test_eval_set_and_gap_are_not_validated(spark):
    df = orders(spark, [(1, 1, " PRIOR", -4, 2, 3, 99.0, D1)])
    r = silver.clean_orders(df).collect()[0]
    assert (r.eval_set, r.order_number, r.days_since_prior_order) == (" PRIOR", -4, 99.0)


def test_safe_casts_give_null_not_errors(spark):
    text = spark.createDataFrame(
        [("1", "x", "prior", "2", "3.7", "65539", "NaN", "2026-03-02"),
         (" 12 ", "5", "train", "1", "6", "23", "", None)],
        ",".join(f"{c} string" for c in BRONZE_ORDERS.columns))
    rows = cast_to_schema(text, BRONZE_ORDERS.schema).orderBy("order_id").collect()
    assert rows[0].user_id is None and rows[0].order_dow is None and rows[0].order_hour_of_day is None
    assert rows[0].days_since_prior_order != rows[0].days_since_prior_order  # NaN
    assert rows[1].order_id == 12 and rows[1].order_hour_of_day == 23 and rows[1].run_date is None


def test_product_name_cleaning(spark):
    df = spark.createDataFrame([("  Organic  Milk  ",), ("A\tB C\n\x0bD  ",), ("ÉCLAIR  Café",)], "n string")
    got = [r[0] for r in df.select(normalize_product_name(F.col("n"))).collect()]
    assert got == ["organic milk", "a b c d", "éclair café"]


def test_label_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Fresh  Fruit \t",), ("DAIRY ",)], "l string")
    got = [r[0] for r in df.select(normalize_label(F.col("l"))).collect()]
    assert got == ["fresh  fruit \t", "dairy"]
    twice = df.select(normalize_label(normalize_label(F.col("l")))).collect()
    assert [r[0] for r in twice] == got


def test_products_keep_unknown_and_null_labels(spark):
    p = spark.createDataFrame([(1, "Milk", 999, 3, D1), (2, "Eggs", 1, None, D1), (3, None, 1, 3, D1),
                               (1, "Milk", 999, 3, D1)], BRONZE_PRODUCTS.schema)
    a = spark.createDataFrame([(1, " Dairy ", D1)], BRONZE_AISLES.schema)
    d = spark.createDataFrame([(3, "Fresh\t", D1)], BRONZE_DEPARTMENTS.schema)
    rows = {r.product_id: r for r in silver.clean_products(p, a, d).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].aisle is None and rows[1].department == "fresh\t"
    assert rows[2].aisle == "dairy" and rows[2].department is None


def test_identical_snapshots_do_not_multiply_products(spark):
    p = spark.createDataFrame([(i, f"P{i}", 1, 1, d) for i in range(3) for d in (D1, D2)], BRONZE_PRODUCTS.schema)
    a = spark.createDataFrame([(1, "x", d) for d in (D1, D2)], BRONZE_AISLES.schema)
    d_ = spark.createDataFrame([(1, "y", d) for d in (D1, D2)], BRONZE_DEPARTMENTS.schema)
    assert silver.clean_products(p, a, d_).count() == 3


def test_merge_matches_full_rebuild(spark):
    old = [(1, 1, "prior", 1, 1, 5, None, D1), (2, 1, "prior", 2, 1, 5, 3.0, D1), (3, 2, "prior", 1, 1, 5, None, D1)]
    new = [(2, 1, "prior", 2, 1, 24, 3.0, D2), (3, 2, "prior", 1, 1, 6, None, D2), (4, 3, "train", 1, 1, 1, None, D2),
           (1, None, "prior", 1, 1, 9, None, D2)]
    state = silver.initial_order_state(orders(spark, old))
    merged = silver.merge_orders(state, orders(spark, new))
    merged = merged.checkpoint()
    again = silver.merge_orders(merged, orders(spark, new), dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
    full = silver.clean_orders(orders(spark, old + new))
    cols = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
    want = sorted(tuple(r) for r in full.select(*cols).collect())
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == want
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == want
