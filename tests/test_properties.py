"""Laws checked on generated rows: results do not depend on partitioning, nothing is lost."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlake.contracts import BRONZE_ORDERS
from basketlake.operators import catalog
from basketlake.operators.dedup import dedup_by_key
from basketlake.plans import silver

DATES = [dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)]

order_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 12)),            # order_id, repeated keys likely
        st.one_of(st.none(), st.integers(0, 4)),             # user_id
        st.sampled_from(["prior", "train", " PRIOR", "test"]),
        st.integers(1, 5),
        st.one_of(st.none(), st.integers(-1, 8)),            # weekday, some out of range
        st.one_of(st.none(), st.integers(-1, 25)),           # hour, some out of range
        st.one_of(st.none(), st.just(float("nan")), st.floats(0, 30, allow_nan=False)),
        st.sampled_from(DATES),
    ),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def as_key(r):
    """A sortable canonical form of a row (None and NaN included)."""
    return repr(tuple("NaN" if isinstance(v, float) and v != v else v for v in r))


@SETTINGS
@given(order_rows)
def test_dedup_does_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_ORDERS.schema)
    a = sorted(map(as_key, dedup_by_key(df).collect()))
    b = sorted(map(as_key, dedup_by_key(df.repartition(5)).collect()))
    c = sorted(map(as_key, silver.clean_orders(df.repartition(3)).drop("_silver_ts").collect()))
    d = sorted(map(as_key, silver.clean_orders(df.coalesce(1)).drop("_silver_ts").collect()))
    assert a == b and c == d


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=300, unique=True), st.integers(1, 60))
def test_listing_documents_cover_each_product_once(spark, ids, page_size):
    df = spark.createDataFrame([(i, f"p{i}", i % 7, None) for i in ids],
                               "product_id long, product_name string, aisle_id short, department_id short")
    docs = catalog.page_documents(df, page_size).collect()
    seen = [item["product_id"] for d in docs for item in json.loads(d.body)["items"]]
    assert sorted(seen) == sorted(ids)
    for d in docs:
        items = [item["product_id"] for item in json.loads(d.body)["items"]]
        assert items == sorted(items) and len(items) <= page_size
